"""The location directory: stations and player structures, from lookup replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import location_kind
from tradelane.operators.dedup import distinct_keys, first_per_key

OK = 200
DENIED = 403
COUNTING_STATUSES = (OK, DENIED)

DIRECTORY_COLUMNS = (
    "location_id",
    "name",
    "pos_type",
    "acl",
    "owner_id",
    "system_id",
    "solar_system_id",
    "last_update",
)


def split_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counting replies, rejects): 200 and 403 count; every other status is a reject."""
    counting = F.col("status").isin(*COUNTING_STATUSES)
    return replies.where(counting), replies.where(~counting | F.col("status").isNull())


def directory_rows(replies: DataFrame) -> DataFrame:
    """One row per location from its latest counting reply.

    A 200 reply gives the location's fields with ``acl`` true; a 403 gives a
    stub with ``acl`` false and null fields, replacing any earlier row.
    """
    counting, _ = split_replies(replies)
    latest = first_per_key(counting, ["location_id"], [F.col("fetched_at").desc()])
    ok = F.col("status") == OK
    return latest.select(
        "location_id",
        F.when(ok, F.col("name")).alias("name"),
        location_kind("location_id").alias("pos_type"),
        ok.alias("acl"),
        F.when(ok, F.col("owner_id")).alias("owner_id"),
        F.when(ok, F.col("system_id")).alias("system_id"),
        F.when(ok, F.col("solar_system_id")).alias("solar_system_id"),
        F.col("fetched_at").alias("last_update"),
    )


def structure_poll_list(directory: DataFrame) -> DataFrame:
    """Accessible player structures whose markets the next order snapshot should poll."""
    return directory.where(
        (F.col("pos_type") == "structure") & F.col("acl") & (F.col("solar_system_id") > 0)
    ).select("location_id", "solar_system_id")


def unknown_locations(directory: DataFrame, *referencing: tuple[DataFrame, str]) -> DataFrame:
    """Location ids referenced by other tables that the directory lacks.

    Each referencing table is reduced to its distinct ids first (partial
    aggregation on the executors), so only distinct ids are shuffled.
    """
    candidates = None
    for df, column in referencing:
        ids = distinct_keys(df.select(F.col(column).alias("location_id")), "location_id")
        candidates = ids if candidates is None else candidates.unionByName(ids)
    return (
        candidates.distinct()
        .join(directory.select("location_id"), "location_id", "left_anti")
        .select("location_id", location_kind("location_id").alias("pos_type"))
    )
