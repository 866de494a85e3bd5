"""The owners' transaction ledger, from overlapping wallet polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.functions.columns import owner_from_subject, utc_timestamp
from tradelane.operators.dedup import first_per_key
from tradelane.operators.merges import insert_new

LEDGER_KEYS = ("transaction_id", "is_buy")
LEDGER_COLUMNS = (
    "transaction_id",
    "is_buy",
    "date",
    "type_id",
    "location_id",
    "unit_price",
    "quantity",
    "client_id",
    "journal_ref_id",
    "is_personal",
    "owner_id",
    "last_update",
)


def typed_transactions(wallet_rows: DataFrame) -> DataFrame:
    """Wallet rows in ledger shape: parsed date, owner id from the subject, poll time."""
    return wallet_rows.select(
        "transaction_id",
        "is_buy",
        utc_timestamp("date").alias("date"),
        "type_id",
        "location_id",
        "unit_price",
        "quantity",
        "client_id",
        "journal_ref_id",
        "is_personal",
        owner_from_subject("subject").alias("owner_id"),
        F.col("polled_at").alias("last_update"),
    )


def ledger_batch(wallet_rows: DataFrame) -> DataFrame:
    """One row per (transaction, side): the copy from the earliest poll."""
    first = first_per_key(wallet_rows, list(LEDGER_KEYS), [F.col("polled_at").asc()])
    return typed_transactions(first)


def wallet_ledger(stored: DataFrame, wallet_rows: DataFrame) -> DataFrame:
    """The ledger after loading ``wallet_rows``: unseen keys are appended, stored rows stay."""
    return insert_new(stored, ledger_batch(wallet_rows), list(LEDGER_KEYS), null_safe=False)


def ledger_load_audit(wallet_rows: DataFrame) -> DataFrame:
    """Per poll, as if polls were loaded in time order: rows, new keys, known rows, ledger size.

    A key is new in the poll that first brings it, so one aggregation finds each
    key's first poll; the ledger size is a running sum over the (few) polls.
    """
    per_poll = wallet_rows.groupBy("polled_at").agg(F.count(F.lit(1)).alias("batch_rows"))
    firsts = (
        wallet_rows.groupBy(*LEDGER_KEYS)
        .agg(F.min("polled_at").alias("polled_at"))
        .groupBy("polled_at")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    # One row per poll: the running total is over poll-level rows, not transactions.
    running = Window.orderBy("polled_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_poll.join(firsts, "polled_at", "left")
        .withColumn("new_keys", F.coalesce(F.col("new_keys"), F.lit(0)))
        .select(
            "polled_at",
            "batch_rows",
            "new_keys",
            (F.col("batch_rows") - F.col("new_keys")).alias("known_rows"),
            F.sum("new_keys").over(running).alias("ledger_rows"),
        )
    )
