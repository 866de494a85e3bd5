"""Scheduled loads against a plain replay, in one go and continued from a store."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradelane.plans import reference_sql, scheduling
from tradelane.schemas import flat_schema
from tradelane.session import run_folder
from tradelane.sources.store import TableStore
from tradelane.sources.tables import Feeds


def at(seconds):
    return dt.datetime(2026, 1, 1) + dt.timedelta(seconds=seconds)


def test_a_load_depends_on_the_last_run_that_loaded(spark):
    # Made-up runs: exactly 300 s is still fresh, and so is a run whose clock went back.
    seconds = [0, 200, 300, 301, 50, 601, 602]
    runs = spark.createDataFrame([(i, at(s)) for i, s in enumerate(seconds)], "id long, time timestamp_ntz")
    none = spark.createDataFrame([], scheduling.LOADS_SCHEMA)
    planned = scheduling.planned_loads(runs, none).where("table_name = 'orders'").orderBy("run_id")
    assert [r["loaded"] for r in planned.collect()] == [True, False, False, True, False, False, True]
    assert scheduling.planned_loads(runs, none).where("table_name = 'ledger' AND loaded").count() == len(seconds)


def test_polls_go_to_the_first_load_that_can_take_them(spark):
    loads = [(1, 100, True), (2, 50, True), (3, 100, True), (4, 300, False), (5, 200, True)]
    planned = spark.createDataFrame([(r, "ledger", at(s), loaded) for r, s, loaded in loads], "run_id long, table_name string, time timestamp_ntz, loaded boolean")
    found = spark.createDataFrame([("ledger", at(s), n) for s, n in [(40, 1), (100, 2), (101, 4), (250, 8)]], "table_name string, time timestamp_ntz, n long")
    before = spark.createDataFrame([("ledger", 10)], "table_name string, n_before long")
    rows = scheduling.dealt_to_runs(planned, found, before).orderBy("run_id").collect()
    assert [(r["new_rows"], r["total_rows"]) for r in rows] == [(3, 13), (0, 13), (0, 13), (0, 13), (4, 17)]


def test_runs_continue_from_the_kept_tables(spark, odd):
    feeds = Feeds(spark, odd)
    path = run_folder(spark, "schedule")
    middle = feeds.run_log.agg(F.percentile("id", 0.5).cast("long")).first()[0]
    for runs in (feeds.run_log.where(F.col("id") <= middle), feeds.run_log, feeds.run_log):
        store = TableStore(spark, path)
        found = scheduling.scheduled_loads(store, runs, feeds.market_feed, feeds.contract_feed, feeds.wallet_feed)
    assert_same_rows(found, odd, reference_sql("scheduled_loads"))
    last = found.groupBy("table_name").agg(F.max_by("total_rows", "run_id").alias("n"))
    sizes = {r["table_name"]: r["n"] for r in last.collect()}
    assert store.read_parts("order_lifecycle", flat_schema("order_id bigint")).count() == sizes["orders"]
