"""The public contracts table kept current from a stream of contract polls.

Polls may land in any order and a micro-batch may be run twice.  Each
micro-batch therefore appends one row per contract it saw, with the place of
the sighting that supplied its fields (poll time, region rank, page, position).
Readers take each contract's fields from its earliest sighting and its
``last_update`` from the latest poll.  That result does not depend on order or
repeats, so it equals the batch load of all polls however they arrived.

After every few micro-batches the appended rows are folded into the contracts
table and the next ones go to a new folder.  A read thus covers the table and a
few micro-batches, however many polls there were.  Merging a row twice changes
nothing, so a fold that stops half-way is simply made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelane.plans.contracts import CONTRACT_FIELDS, SEEN, STATE_SCHEMA, keep_contracts, sightings_batch
from tradelane.schemas import flat_schema
from tradelane.sources.store import TableStore
from tradelane.streaming.sources import adaptive

CONTRACTS_TABLE = "contracts"
FOLD_SCHEMA = flat_schema("fold bigint")
FOLD_EVERY = 16


def _folds(store: TableStore, table: str) -> int:
    """How often the appended sightings have been folded in; each fold starts a new folder."""
    return store.read_appended(f"{table}_folds", FOLD_SCHEMA).count()


def _appended(store: TableStore, table: str) -> DataFrame:
    """One row per contract from the sightings appended since the last fold."""
    rows = store.read_appended(f"{table}_since_{_folds(store, table)}", STATE_SCHEMA)
    return _merged(rows)


def _merged(rows: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*CONTRACT_FIELDS), SEEN).alias("first")
    merged = rows.groupBy("contract_id").agg(first, F.max("last_update").alias("last_update"), F.min(SEEN).alias(SEEN))
    return merged.select("contract_id", "first.*", "last_update", SEEN)


def append_polls(store: TableStore, polls: DataFrame, table: str = CONTRACTS_TABLE) -> None:
    """Add the contracts of a batch of polls to the stored sightings."""
    batch = sightings_batch(polls).select(*STATE_SCHEMA.fieldNames())
    store.append(f"{table}_since_{_folds(store, table)}", batch)


def fold(store: TableStore, table: str = CONTRACTS_TABLE) -> None:
    """Merge the appended sightings into the contracts table."""
    keep_contracts(store, _appended(store, table), table)
    store.append(f"{table}_folds", store.spark.createDataFrame([(_folds(store, table) + 1,)], FOLD_SCHEMA))


def stream_contracts(
    contract_stream: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = CONTRACTS_TABLE,
    available_now: bool = True,
    processing_time: str | None = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Start the contracts stream; returns the running query."""

    def take(batch: DataFrame, batch_id: int) -> None:
        append_polls(store, adaptive(batch), table)
        if batch_id % fold_every == fold_every - 1:
            fold(store, table)

    writer = (
        contract_stream.writeStream.queryName(f"{table}_stream")
        .foreachBatch(take)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_contracts(store: TableStore, table: str = CONTRACTS_TABLE) -> DataFrame:
    """The contracts table: one row per contract, from all sightings so far."""
    return _merged(store.read_parts(table, STATE_SCHEMA).unionByName(_appended(store, table))).drop(SEEN)
