"""Replies to paged requests, as fetched, turned into the maintained tables.

A reply names its ``resource``, the ``scope_id`` it was asked for (a region,
structure, contract or owner), its page, poll and fetch time.  It is good if its
status is 200 and its body is a JSON array of records; all others are returned
as rejects with a reason, to be asked again.

Replies come twice, late and out of order.  Every decoded row therefore keeps
its ``seen``, its place among all replies, and each table states which place
wins.  :func:`keep_best` lets a batch's rows in only where they beat the stored
copy, so batches may be loaded in any order, or again, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import boolean_flag, iso_date, url_query_number, utc_timestamp
from tradelane.operators.dedup import first_per_key
from tradelane.plans.contracts import CONTRACT_COLUMNS, CONTRACT_FIELDS, ITEM_EXCHANGE, LINE_COLUMNS, LINE_KEYS
from tradelane.plans.history import HISTORY_COLUMNS, HISTORY_KEYS
from tradelane.plans.orders import ORDER_COLUMNS, ORDER_RECORD_SCHEMA
from tradelane.plans.wallet import LEDGER_COLUMNS, LEDGER_KEYS
from tradelane.schemas import flat_schema
from tradelane.sources.responses import bad_elements, json_records
from tradelane.sources.store import TableStore, merge_batch

ORDER_RESOURCES = ("region_orders", "structure_orders")
RESOURCES = (*ORDER_RESOURCES, "contracts", "contract_items", "wallet", "history")

TAGS = ("resource", "scope_id", "page", "request_url", "polled_at", "fetched_at", "response_id")

CONTRACT_RECORD = flat_schema(
    "contract_id bigint, type string, issuer_id bigint, issuer_corporation_id bigint, start_location_id bigint, "
    "end_location_id bigint, price double, reward double, collateral double, buyout double, volume double, "
    "days_to_complete int, title string, for_corporation boolean, date_issued string, date_expired string"
)
LINE_RECORD = flat_schema(
    "record_id bigint, type_id bigint, item_id bigint, quantity bigint, is_included boolean, "
    "is_blueprint_copy boolean, material_efficiency double, time_efficiency double, runs double"
)
TRANSACTION_RECORD = flat_schema(
    "transaction_id bigint, is_buy boolean, date string, type_id bigint, location_id bigint, unit_price double, "
    "quantity bigint, client_id bigint, journal_ref_id bigint, is_personal boolean"
)
DAY_RECORD = flat_schema("date string, average double, highest double, lowest double, order_count bigint, volume bigint")


def decoded(replies: DataFrame, schema, *resources: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of the named resources: one row per array element, with the reply's tags and ``pos``."""
    return json_records(replies.where(F.col("resource").isin(*resources)), schema, carry=TAGS, index="pos")


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Replies of all known resources that hold no array of records, with the reason."""
    rejects = decoded(replies, flat_schema("error string"), *RESOURCES)[1]
    return rejects.select("response_id", "resource", "scope_id", "page", "request_url", "status", "polled_at", "reason")


# ---------------------------------------------------------------- current orders


def newest_complete_pages(replies: DataFrame) -> DataFrame:
    """``response_id`` of the pages that make up each market's newest complete poll.

    A poll is complete if every page that was answered at all has a good answer;
    a page's latest good answer counts.  Only tags are shuffled, never bodies.
    """
    rejects = decoded(replies, ORDER_RECORD_SCHEMA, *ORDER_RESOURCES)[1].select("response_id", F.lit(True).alias("bad"))
    tags = replies.where(F.col("resource").isin(*ORDER_RESOURCES)).select(*TAGS).join(rejects, "response_id", "left")
    answer = F.when(F.col("bad").isNull(), F.struct("fetched_at", "response_id"))
    pages = tags.groupBy("resource", "scope_id", "polled_at", "page").agg(F.max(answer).alias("answer"))
    polls = pages.groupBy("resource", "scope_id", "polled_at").agg(
        F.every(F.col("answer").isNotNull()).alias("complete"), F.collect_list("answer.response_id").alias("pages")
    )
    newest = polls.where("complete").groupBy("resource", "scope_id").agg(F.max_by("pages", "polled_at").alias("pages"))
    return newest.select(F.explode("pages").alias("response_id"))


def current_orders(replies: DataFrame) -> DataFrame:
    """The order book from each market's newest complete poll, one row per order.

    An order in several markets is taken from the latest poll, then from a region
    before a structure, then from the lowest scope, page and position.
    """
    chosen = replies.join(newest_complete_pages(replies), "response_id", "left_semi")
    rows = decoded(chosen, ORDER_RECORD_SCHEMA, *ORDER_RESOURCES)[0]
    place = [F.col("polled_at").desc(), F.col("resource") != ORDER_RESOURCES[0], F.col("scope_id"), F.col("page"), F.col("pos")]
    best = first_per_key(rows, ["order_id"], place)
    return best.withColumns({"issued": utc_timestamp("issued"), "last_update": F.col("polled_at")}).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------- tables that keep what they took in


def keep_best(
    store: TableStore, table: str, batch: DataFrame, keys: Sequence[str], latest: bool = False, by: str | None = None
) -> DataFrame:
    """Take in the batch's rows that beat the stored copy of their key; return the table, one row per key.

    The smallest ``seen`` wins, or the greatest with ``latest``.  Only the parts of
    the table that the batch has keys in are read and written.
    """
    best = lambda rows: first_per_key(rows, keys, [F.col("seen").desc() if latest else F.col("seen").asc()])
    return merge_batch(store, table, best(batch), keys, lambda stored, new: best(stored.unionByName(new)), by)


def contract_sightings(replies: DataFrame) -> DataFrame:
    """Per contract of a batch: the fields first seen, the last poll that listed it, and if any called it an exchange."""
    rows = decoded(replies, CONTRACT_RECORD, "contracts")[0].withColumns(
        {
            "region_id": F.col("scope_id"),
            "for_corporation": boolean_flag("for_corporation"),
            "date_issued": utc_timestamp("date_issued"),
            "date_expired": utc_timestamp("date_expired"),
            "seen": F.struct("polled_at", "fetched_at", "response_id", "pos"),
            "last_update": F.col("polled_at"),
            "exchange": F.coalesce(F.col("type") == ITEM_EXCHANGE, F.lit(False)),
        }
    )
    return merged_sightings(rows)


def merged_sightings(rows: DataFrame) -> DataFrame:
    """One row per contract; merging merged rows again changes nothing."""
    merged = rows.groupBy("contract_id").agg(
        F.min_by(F.struct(*CONTRACT_FIELDS), "seen").alias("first"),
        F.max("last_update").alias("last_update"), F.min("seen").alias("seen"), F.bool_or("exchange").alias("exchange"),
    )
    return merged.select("contract_id", "first.*", "last_update", "seen", "exchange")


def load_contracts(store: TableStore, replies: DataFrame) -> DataFrame:
    """Add a batch's sightings to the kept ones; return the contracts table."""
    batch = contract_sightings(replies)
    store.append("contract_sightings", batch)
    return merged_sightings(store.read_appended("contract_sightings", batch.schema)).select(*CONTRACT_COLUMNS)


def load_contract_lines(store: TableStore, replies: DataFrame) -> DataFrame:
    """Add a batch's unseen lines; return those of contracts known as item exchanges.

    Lines are kept even before their contract is known, and appear once it is.
    """
    rows = decoded(replies, LINE_RECORD, "contract_items")[0].withColumns(
        {
            "contract_id": F.col("scope_id"),
            "item_id": F.when(F.col("item_id") > 0, F.col("item_id")),
            "is_included": boolean_flag("is_included"),
            "is_blueprint_copy": boolean_flag("is_blueprint_copy"),
            "last_update": F.col("fetched_at"),
            "seen": F.struct("fetched_at", "response_id", "pos"),
        }
    )
    lines = keep_best(store, "contract_lines", rows.select(*LINE_COLUMNS, "seen"), LINE_KEYS)
    listed = decoded(replies, CONTRACT_RECORD, "contracts")[0].where(F.col("type") == ITEM_EXCHANGE)
    exchanges = listed.select("contract_id").distinct()
    store.append("exchange_contracts", exchanges)
    known = store.read_appended("exchange_contracts", exchanges.schema)
    return lines.join(known, "contract_id", "left_semi").select(*LINE_COLUMNS)


def load_transactions(store: TableStore, replies: DataFrame) -> DataFrame:
    """Add a batch's unseen transactions to the ledger; return the ledger."""
    rows = decoded(replies, TRANSACTION_RECORD, "wallet")[0].withColumns(
        {
            "date": utc_timestamp("date"),
            "owner_id": F.col("scope_id"),
            "last_update": F.col("polled_at"),
            "seen": F.struct("polled_at", "fetched_at", "response_id", "pos"),
        }
    )
    return keep_best(store, "wallet_ledger", rows.select(*LEDGER_COLUMNS, "seen"), LEDGER_KEYS).select(*LEDGER_COLUMNS)


def history_days(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(days, rejects)``: days without a valid item or date are rejects with a reason."""
    rows = decoded(replies, DAY_RECORD, "history")[0].withColumns(
        {"type_id": url_query_number("request_url", "type_id"), "day": iso_date("date")}
    )
    reason = F.when(F.col("type_id").isNull(), F.lit("type_not_a_number")).when(F.col("day").isNull(), F.lit("bad_date"))
    judged = rows.withColumn("reason", reason)
    days = judged.where("reason IS NULL").withColumns(
        {
            "region_id": F.col("scope_id"), "date": F.col("day"), "last_update": F.col("fetched_at"),
            "seen": F.struct("fetched_at", "response_id", "pos"),
        }
    )
    return days.select(*HISTORY_COLUMNS, "seen"), judged.where("reason IS NOT NULL").select("response_id", "pos", "date", "reason")


def load_history(store: TableStore, replies: DataFrame) -> DataFrame:
    """Add a batch's days; return the history, the copy fetched last per region, item and day.

    The table has one part per region, and a batch leaves the files of other regions as they are.
    """
    days = history_days(replies)[0].where("region_id IS NOT NULL")
    return keep_best(store, "market_history", days, HISTORY_KEYS, latest=True, by="region_id").select(*HISTORY_COLUMNS)


def rejected_elements(replies: DataFrame) -> DataFrame:
    """Elements of good replies that no table takes in: those that are no records, and days without a valid item or date."""
    known = replies.where(F.col("resource").isin(*RESOURCES))
    broken = bad_elements(known, ["response_id", "resource"]).withColumn("reason", F.lit("not_a_record"))
    days = history_days(replies)[1].select("response_id", F.lit("history").alias("resource"), "pos", F.col("date").alias("element"), "reason")
    return broken.unionByName(days)
