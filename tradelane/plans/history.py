"""Daily price history per region and item, decoded from fetched responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import iso_date, url_query_number, url_region
from tradelane.operators.dedup import first_per_key
from tradelane.sources.store import TableStore, merge_batch

HISTORY_KEYS = ("region_id", "type_id", "date")
HISTORY_COLUMNS = (
    "region_id",
    "type_id",
    "date",
    "average",
    "highest",
    "lowest",
    "order_count",
    "volume",
    "last_update",
)


def _parsed(price_history: DataFrame) -> DataFrame:
    return price_history.withColumns(
        {
            "region_key": url_region("request_url"),
            "type_key": url_query_number("request_url", "type_id"),
            "day": iso_date("date"),
        }
    ).withColumn(
        "reason",
        F.when(F.col("region_key").isNull(), F.lit("region_not_a_number"))
        .when(F.col("type_key").isNull(), F.lit("type_not_a_number"))
        .when(F.col("day").isNull(), F.lit("bad_date")),
    )


def decode_history(price_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history rows, rejects with a reason).

    Region and item come from the request URL; a series fetched more than once
    keeps the latest fetch for each day.
    """
    parsed = _parsed(price_history)
    rejects = parsed.where(F.col("reason").isNotNull()).select(*price_history.columns, "reason")
    good = parsed.where(F.col("reason").isNull()).select(
        F.col("region_key").alias("region_id"),
        F.col("type_key").alias("type_id"),
        F.col("day").alias("date"),
        "average",
        "highest",
        "lowest",
        "order_count",
        "volume",
        F.col("fetched_at").alias("last_update"),
    )
    return latest_days(good), rejects


def latest_days(rows: DataFrame) -> DataFrame:
    """One row per region, item and day: the copy fetched last."""
    return first_per_key(rows, list(HISTORY_KEYS), [F.col("last_update").desc()])


def keep_history(store: TableStore, rows: DataFrame) -> DataFrame:
    """Merge decoded days into the kept history, which has one part per region; return it.

    Only the regions that the batch brought are read and written again.
    """
    merge = lambda stored, batch: latest_days(stored.unionByName(batch))
    return merge_batch(store, "market_history", rows, HISTORY_KEYS, merge, by="region_id")
