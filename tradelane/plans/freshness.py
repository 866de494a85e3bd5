"""Which feeds need a refresh, and when the engine last ran."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedAge:
    """A feed, the table column holding its load time, and its age limit in seconds."""

    feed: str
    table: DataFrame
    column: str
    limit_seconds: int


# Age limits of the refreshed feeds, in seconds.
ORDERS_LIMIT = 5 * 60
CONTRACTS_LIMIT = 5 * 60
HISTORY_LIMIT = 24 * 60 * 60
ROSTER_LIMIT = 3 * 24 * 60 * 60


def newest_loads(feeds: Sequence[FeedAge]) -> DataFrame:
    """One row per feed: its newest load time (null when the table is empty) and limit."""
    rows = None
    for f in feeds:
        one = f.table.agg(F.max(f.column).alias("newest")).select(
            F.lit(f.feed).alias("feed"),
            F.col("newest").cast("timestamp_ntz").alias("newest"),
            F.lit(f.limit_seconds).cast("long").alias("limit_seconds"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def table_freshness(feeds: Sequence[FeedAge], as_of: _dt.datetime | Column | None = None) -> DataFrame:
    """Age and staleness of each feed at ``as_of``.

    ``age_seconds`` is whole seconds, rounded down; a feed is stale when its exact
    age is strictly above the limit or it has never been loaded.  Without ``as_of``
    the newest load across the feeds is used, i.e. the state right after the
    last load.
    """
    loads = newest_loads(feeds)
    if as_of is None:
        # ``loads`` holds one row per feed, so a window over all of it is a few
        # rows in one task; a scalar subquery would scan every feed a second time.
        at = F.max("newest").over(Window.partitionBy())
    elif isinstance(as_of, Column):
        at = as_of
    else:
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        # Zone-less UTC wall time, built from text so no session zone is applied.
        at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.col("newest"), at)
    age = F.floor(micros / F.lit(1_000_000)).cast("long")
    return loads.select(
        "feed",
        "newest",
        age.alias("age_seconds"),
        "limit_seconds",
        (F.col("newest").isNull() | (micros > F.col("limit_seconds") * 1_000_000)).alias("stale"),
    )


def latest_run(run_log: DataFrame) -> DataFrame:
    """The run with the highest id and its time (not the latest time); empty for an empty log.

    Should the highest id occur twice, its latest time is reported.  Spark runs
    this as a top-1 per partition and one final pick, never a full sort.
    """
    return run_log.orderBy(F.col("id").desc(), F.col("time").desc_nulls_last()).limit(1).select("id", "time")


def next_run(run_log: DataFrame, now: _dt.datetime) -> DataFrame:
    """The log row of a run that starts at ``now``: the greatest id so far plus one, or 1."""
    return run_log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("id")).withColumn(
        "time", F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    )


def time_between_runs(run_log: DataFrame) -> DataFrame:
    """Each run with the time since the run before it, as whole days and the hours left over.

    A clock that went back gives negative days and hours from 0 to below 24.  The
    log has one row per run of a scheduled script, so one window orders it all.
    """
    before = F.lag("time").over(Window.orderBy("id"))
    seconds = F.floor(F.timestamp_diff("MICROSECOND", before, F.col("time")) / 1_000_000)
    return run_log.select(
        "id", "time", F.floor(seconds / 86_400).cast("long").alias("days"), (F.pmod(seconds, F.lit(86_400)) / 3_600).alias("hours")
    )
