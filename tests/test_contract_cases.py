"""Small hand-worked cases of single jobs.  All rows are made up for the tests."""

import datetime as dt

from tradelane.functions.columns import iso_date, utc_timestamp
from tradelane import jobs
from tradelane.plans import contracts, freshness, geography
from tradelane.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA
from tradelane.session import run_folder
from tradelane.sources.store import TableStore
from tradelane.streaming.ledger import append_unseen, read_ledger


def test_text_with_a_trailing_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2026-10-07T04:44:49Z\n", "2026-10-07\n"), ("2026-10-07T04:44:49Z", "2026-10-07")], "t string, d string")
    found = rows.select(utc_timestamp("t"), iso_date("d")).collect()
    assert tuple(found[0]) == (None, None)
    assert tuple(found[1]) == (dt.datetime(2026, 10, 7, 4, 44, 49), dt.date(2026, 10, 7))


def test_history_keeps_its_column_types(spark, sf001):
    assert jobs.market_history_load(spark, sf001).dtypes == [(f.name, f.dataType.simpleString()) for f in HISTORY_SCHEMA]


def test_a_contract_counts_as_exchange_from_any_sighting(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/contract_feed.parquet").limit(1).collect()[0].asDict()
    later = feed["polled_at"] + dt.timedelta(hours=6)
    schema = spark.read.parquet(f"{sf001}/contract_feed.parquet").schema
    seen = [feed | {"contract_id": 1, "type": "unknown", "region_id": 7}, feed | {"contract_id": 1, "type": "item_exchange", "region_id": 8, "polled_at": later}]
    lines = spark.createDataFrame([(None,)], "contract_id bigint")
    found = contracts.unloaded_contracts(spark.createDataFrame([[r[c] for c in schema.names] for r in seen], schema), lines)
    assert [tuple(r) for r in found.collect()] == [(1, 7)]


def test_the_ledger_keeps_the_earliest_poll_in_any_order(spark, sf001):
    polls = spark.read.parquet(f"{sf001}/wallet_feed.parquet")
    times = [r[0] for r in polls.select("polled_at").distinct().orderBy("polled_at").limit(3).collect()]
    expected = None
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        store = TableStore(spark, run_folder(spark, "ledger-order"))
        for i in order:
            append_unseen(store, polls.where(polls.polled_at == times[i]))
        rows = sorted(map(str, read_ledger(store).select(*LEDGER_SCHEMA.names).collect()))
        expected = expected or rows
        assert rows == expected and rows


def test_a_complete_map_misses_nothing(spark):
    nodes = spark.createDataFrame(
        [(1, "region", [2]), (2, "constellation", [3, 4]), (3, "system", None)], "node_id bigint, kind string, children array<bigint>"
    )
    full = nodes.selectExpr(
        "node_id", "kind", "'n' AS name", "'' AS description", "CAST(NULL AS bigint) AS parent_id", "children",
        "named_struct('x', 0D, 'y', 0D, 'z', 0D) AS position", "0D AS security_status", "'' AS security_class",
        "1L AS star_id", "array(1L) AS planets", "array(1L) AS stargates",
    )
    assert [r[0] for r in geography.build_geography(full)[1].collect()] == [4]
    fetched = full.union(full.where("node_id = 3").withColumn("node_id", full.node_id + 1))
    assert geography.build_geography(fetched)[1].count() == 0


def test_time_between_runs_when_a_clock_goes_back(spark):
    log = spark.createDataFrame([(1, dt.datetime(2026, 1, 2, 6)), (5, dt.datetime(2026, 1, 2, 0))], "id bigint, time timestamp_ntz")
    rows = [tuple(r) for r in freshness.time_between_runs(log).orderBy("id").select("days", "hours").collect()]
    assert rows == [(None, None), (-1, 18.0)]
