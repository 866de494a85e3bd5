"""Public contracts and the item lines of item-exchange contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelane.functions.columns import (
    boolean_flag,
    nan_to_null,
    numeric_flag,
    positive_id,
    utc_timestamp,
)
from tradelane.operators.dedup import first_per_key
from tradelane.operators.merges import insert_new, merge_first_seen
from tradelane.schemas import CONTRACT_SCHEMA
from tradelane.sources.store import TableStore, merge_batch

ITEM_EXCHANGE = "item_exchange"

# Where a sighting sits among the polls: the earliest poll, then the region's
# place in the polled list, the page and the position on it.
SIGHTING_ORDER = ("polled_at", "region_rank", "page", "pos")

CONTRACT_FIELDS = (
    "region_id",
    "type",
    "issuer_id",
    "issuer_corporation_id",
    "start_location_id",
    "end_location_id",
    "price",
    "reward",
    "collateral",
    "buyout",
    "volume",
    "days_to_complete",
    "title",
    "for_corporation",
    "date_issued",
    "date_expired",
)
CONTRACT_COLUMNS = ("contract_id", *CONTRACT_FIELDS, "last_update")

LINE_KEYS = ("contract_id", "item_id", "record_id", "quantity")
LINE_COLUMNS = (
    "contract_id",
    "record_id",
    "type_id",
    "item_id",
    "quantity",
    "is_included",
    "is_blueprint_copy",
    "material_efficiency",
    "time_efficiency",
    "runs",
    "last_update",
)


def first_sightings(contract_feed: DataFrame) -> DataFrame:
    """One raw row per contract: its first sighting, plus ``last_update`` = latest poll.

    A single aggregation keyed by contract: ``min_by`` on the sighting order picks
    the first sighting and ``max`` the last poll, and map-side partial
    aggregation collapses the many repeat sightings before the shuffle.
    """
    order = F.struct(*SIGHTING_ORDER)
    agg = contract_feed.groupBy("contract_id").agg(
        F.min_by(F.struct(*CONTRACT_FIELDS), order).alias("first"),
        F.max("polled_at").alias("last_update"),
    )
    return agg.select("contract_id", "first.*", "last_update")


def typed_contracts(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Contract rows with parsed dates and a boolean corporation flag.

    ``keep`` names further columns of ``rows`` to carry after the table's own.
    """
    return rows.withColumns(
        {
            "for_corporation": numeric_flag("for_corporation"),
            "date_issued": utc_timestamp("date_issued"),
            "date_expired": utc_timestamp("date_expired"),
        }
    ).select(*CONTRACT_COLUMNS, *keep)


def contract_batch(contract_feed: DataFrame) -> DataFrame:
    """The contracts seen in a batch of polls, one typed row each."""
    return typed_contracts(first_sightings(contract_feed))


SEEN = "first_seen"
SEEN_TYPE = T.StructType(
    [
        T.StructField("polled_at", T.TimestampNTZType(), True),
        T.StructField("region_rank", T.IntegerType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("pos", T.IntegerType(), True),
    ]
)
STATE_SCHEMA = T.StructType([*CONTRACT_SCHEMA.fields, T.StructField(SEEN, SEEN_TYPE, True)])


def sightings_batch(polls: DataFrame) -> DataFrame:
    """One typed row per contract of ``polls``, with the place of its first sighting."""
    order = F.struct(*[F.col(c).cast(SEEN_TYPE[c].dataType).alias(c) for c in SIGHTING_ORDER])
    agg = polls.groupBy("contract_id").agg(
        F.min_by(F.struct(*CONTRACT_FIELDS, order.alias(SEEN)), order).alias("first"),
        F.max("polled_at").alias("last_update"),
    )
    rows = agg.select("contract_id", "first.*", F.col("last_update").cast("timestamp_ntz"))
    return typed_contracts(rows, keep=[SEEN])


def keep_contracts(store: TableStore, batch: DataFrame, table: str = "contracts") -> DataFrame:
    """Upsert a batch of sightings into the kept contracts and return them all, with their first sighting.

    The earliest sighting supplies a contract's fields and the latest poll its
    ``last_update``, so polls may be loaded late, in any order or again.
    """
    merge = lambda stored, new: merge_first_seen(stored, new, ["contract_id"], SEEN, "last_update", null_safe=False)
    return merge_batch(store, table, batch, ["contract_id"], merge)


def exchange_contracts(contract_feed: DataFrame) -> DataFrame:
    """Ids of contracts that any poll lists as an item exchange; repeats collapse before the shuffle."""
    return contract_feed.where(F.col("type") == ITEM_EXCHANGE).select("contract_id").distinct()


def unloaded_contracts(contract_feed: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Contracts ever sighted as item exchanges that have no loaded line, with the region first seen."""
    exchanges = exchange_contracts(contract_feed)
    firsts = first_sightings(contract_feed).join(exchanges, "contract_id", "left_semi")
    # One row per loaded contract: the partial distinct on the map side keeps a
    # contract with a huge number of lines from sending them all to one reducer.
    loaded = contract_lines.select("contract_id").where(F.col("contract_id").isNotNull()).distinct()
    return firsts.join(loaded, "contract_id", "left_anti").select("contract_id", "region_id")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with coerced ids, flags and efficiencies."""
    return lines.select(
        "contract_id",
        "record_id",
        "type_id",
        positive_id("item_id").alias("item_id"),
        "quantity",
        boolean_flag("is_included").alias("is_included"),
        numeric_flag("is_blueprint_copy").alias("is_blueprint_copy"),
        nan_to_null("material_efficiency").alias("material_efficiency"),
        nan_to_null("time_efficiency").alias("time_efficiency"),
        nan_to_null("runs").alias("runs"),
        F.col("fetched_at").alias("last_update"),
    )


def line_batch(contract_feed: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Cleaned lines of item-exchange contracts, one per line key (the earliest fetched)."""
    # The lines are reduced first, on their whole key, which spreads even a contract
    # holding a large share of all lines over many tasks.  Every line of a contract
    # passes or fails the semi join together, so the order of the two does not matter.
    lines = first_per_key(typed_lines(contract_lines), list(LINE_KEYS), [F.col("last_update").asc()])
    return lines.join(exchange_contracts(contract_feed), "contract_id", "left_semi")


def keep_contract_items(store: TableStore, contract_feed: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Insert the unseen line keys of a batch into the kept contract items and return them all."""
    merge = lambda stored, batch: insert_new(stored, batch, list(LINE_KEYS))
    return merge_batch(store, "contract_items", line_batch(contract_feed, contract_lines), LINE_KEYS, merge)
