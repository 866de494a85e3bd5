"""Order lifecycles loaded in batches, in any order and repeatedly, equal one load of every poll."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradelane.plans import orders, reference_sql
from tradelane.session import run_folder
from tradelane.sources.store import TableStore


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_lifecycles_do_not_depend_on_batches(spark, request, tables):
    root = request.getfixturevalue(tables)
    feed = spark.read.parquet(f"{root}/market_feed.parquet")
    times = sorted(r[0] for r in feed.select("polled_at").distinct().collect())
    late, middle, early = times[7:], times[3:8], times[:3]
    path = run_folder(spark, "lifecycles")
    # The poll in two batches is also split by page, and one batch comes twice.
    for batch in (
        feed.where(F.col("polled_at").isin(late)), feed.where(F.col("polled_at").isin(middle) & (F.col("page") < 3)),
        feed.where(F.col("polled_at").isin(late)), feed.where(F.col("polled_at").isin(early)), feed.where(F.col("polled_at").isin(middle)),
    ):
        found = orders.load_lifecycles(TableStore(spark, path, buckets=4), batch)
    assert_same_rows(found, root, reference_sql("order_lifecycle"))


def test_poll_numbers_stay(spark):
    rows = lambda *days: spark.createDataFrame([(f"2026-01-0{d}", 0) for d in days], "day string, feed_rank int").select(
        F.col("day").cast("timestamp_ntz").alias("polled_at"), "feed_rank"
    )
    store = TableStore(spark, run_folder(spark, "polls"))
    first = {tuple(r) for r in orders.numbered_polls(store, rows(5, 3, 5)).collect()}
    both = {tuple(r) for r in orders.numbered_polls(store, rows(1, 3, 7)).collect()}
    assert first < both and sorted(number for _, number in both) == [0, 1, 2, 3]
    assert {tuple(r) for r in orders.numbered_polls(store, rows()).collect()} == both
