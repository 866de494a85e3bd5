"""The transaction ledger kept current from a stream of wallet polls.

Each micro-batch is reduced to one row per (transaction, side), its earliest
copy, and appended unless the ledger holds that key from the same or an earlier
poll.  Reading the ledger keeps the earliest copy per key, so the result does
not depend on the order in which polls arrive.  Because the
choice is made against the stored ledger, a micro-batch that is run again
after a failure, or a poll that arrives twice, adds nothing.  Keys never
expire: a transaction that turns up days late is still recognised, which a
watermark-bounded deduplication could not promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelane.operators.dedup import first_per_key
from tradelane.plans.wallet import LEDGER_KEYS, ledger_batch
from tradelane.schemas import LEDGER_SCHEMA
from tradelane.sources.store import TableStore
from tradelane.streaming.sources import adaptive

LEDGER_TABLE = "wallet_ledger"


def append_unseen(store: TableStore, polls: DataFrame, table: str = LEDGER_TABLE) -> None:
    """Append the transactions of ``polls`` that the stored ledger lacks or has from a later poll only.

    Transaction ids grow over time, so the batch's id range is taken first (one
    small aggregate) and the stored ledger is read only in that range: Parquet
    row-group statistics then skip the files of older transactions, and a
    micro-batch costs about its own size rather than the ledger's.  An empty
    micro-batch writes nothing.
    """
    # Kept before any shuffle, so that those after it still adapt to the batch's size.
    polls = polls.persist()
    try:
        lo, hi = polls.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        if lo is None:
            return
        stored = store.read_appended(table, LEDGER_SCHEMA).where(F.col("transaction_id").between(lo, hi))
        known = stored.select(*LEDGER_KEYS, F.col("last_update").alias("stored_update"))
        batch = ledger_batch(polls)
        same = [batch[key] == known[key] for key in LEDGER_KEYS]
        store.append(table, batch.join(known, [*same, known["stored_update"] <= batch["last_update"]], "left_anti"))
    finally:
        polls.unpersist()


def stream_ledger(
    wallet_stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = LEDGER_TABLE,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ledger stream; returns the running query.

    ``available_now`` works through every landed poll and stops (a scheduled
    catch-up run); otherwise the query keeps running, triggered every
    ``processing_time``.
    """
    writer = (
        wallet_stream.writeStream.queryName(f"{table}_stream")
        .foreachBatch(lambda batch, _batch_id: append_unseen(store, adaptive(batch), table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ledger(store: TableStore, table: str = LEDGER_TABLE) -> DataFrame:
    """The ledger: the earliest polled copy of each transaction and side."""
    return first_per_key(store.read_appended(table, LEDGER_SCHEMA), list(LEDGER_KEYS), [F.col("last_update").asc()])
