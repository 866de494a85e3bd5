"""Alliance rosters and corporation profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.functions.columns import utc_timestamp
from tradelane.operators.dedup import first_per_key
from tradelane.operators.merges import upsert_columns

ROSTER_COLUMNS = (
    "corporation_id",
    "alliance_id",
    "alliance_name",
    "name",
    "ticker",
    "ceo_id",
    "member_count",
    "tax_rate",
    "date_founded",
    "home_station_id",
    "last_update",
)

# Profile columns a refresh overwrites on corporations already stored.
REFRESHED_PROFILE_COLUMNS = ("ceo_id", "member_count", "tax_rate", "alliance_id")


def _members(rosters: DataFrame) -> DataFrame:
    """One row per distinct corporation id of each roster row; null or empty lists give none."""
    return rosters.select(
        "*", F.explode(F.array_distinct("corporation_ids")).alias("corporation_id")
    ).where(F.col("corporation_id").isNotNull())


def corporation_roster(rosters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Members of each alliance's latest roster, with their profile details.

    The join is on corporation *and* alliance, so a corporation whose profile
    names another alliance (it moved) is dropped.
    """
    latest = first_per_key(rosters, ["alliance_id"], [F.col("fetched_at").desc()])
    members = _members(latest).select("alliance_id", "alliance_name", "corporation_id")
    return members.join(profiles, ["corporation_id", "alliance_id"]).select(
        "corporation_id",
        "alliance_id",
        "alliance_name",
        "name",
        "ticker",
        "ceo_id",
        "member_count",
        "tax_rate",
        utc_timestamp("date_founded").alias("date_founded"),
        "home_station_id",
        F.col("fetched_at").alias("last_update"),
    )


def roster_changes(rosters: DataFrame) -> DataFrame:
    """Corporations that joined or left each alliance between its two latest roster fetches."""
    fetch_rank = F.dense_rank().over(Window.partitionBy("alliance_id").orderBy(F.col("fetched_at").desc()))
    recent = rosters.withColumn("fetch_rank", fetch_rank).where(F.col("fetch_rank") <= 2)
    twice = recent.where(F.col("fetch_rank") == 2).select("alliance_id").distinct()
    presence = (
        _members(recent)
        .groupBy("alliance_id", "corporation_id")
        .agg(
            F.max(F.col("fetch_rank") == 1).alias("in_newer"),
            F.max(F.col("fetch_rank") == 2).alias("in_older"),
        )
        .where(F.col("in_newer") != F.col("in_older"))
    )
    return presence.join(twice, "alliance_id", "left_semi").select(
        "alliance_id",
        "corporation_id",
        F.when(F.col("in_newer"), F.lit("joined")).otherwise(F.lit("left")).alias("change"),
    )


def refresh_profiles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Refresh the listed profile columns of stored corporations and insert new ones."""
    return upsert_columns(stored, batch, ["corporation_id"], REFRESHED_PROFILE_COLUMNS, null_safe=False)
