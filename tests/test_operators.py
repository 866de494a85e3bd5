"""Keyed writes, first-row choice, column cleaning and freshness on small hand-made tables."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tradelane.functions import columns as C
from tradelane.operators.dedup import first_per_key
from tradelane.operators.merges import (
    insert_new,
    merge_first_seen,
    replace_by_key,
    upsert_columns,
    upsert_touch,
)
from tradelane.plans import freshness
from tradelane.sources.store import COMMIT_SCHEMA, TableStore

SCHEMA = "k long, j long, v string, t long"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def stored(spark):
    return spark.createDataFrame([(1, 1, "a", 10), (2, None, "b", 20)], SCHEMA)


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([(2, None, "B", 25), (3, 3, "c", 30)], SCHEMA)


def test_insert_new_keeps_stored_rows_and_replays_add_nothing(stored, batch):
    once = insert_new(stored, batch, ["k", "j"])
    assert _sorted(once) == _sorted(stored.unionByName(batch.where("k = 3")))
    assert _sorted(insert_new(once, batch, ["k", "j"])) == _sorted(once)


def test_upsert_touch_moves_only_the_touch_column_forward(stored, batch):
    out = upsert_touch(stored, batch, ["k"], "t")
    assert _sorted(out) == sorted([(1, 1, "a", 10), (2, None, "b", 25), (3, 3, "c", 30)], key=str)
    # An older batch replayed later does not move the time back.
    old = batch.withColumn("t", F.lit(5).cast("long"))
    assert _sorted(upsert_touch(out, old, ["k"], "t")) == _sorted(out)


def test_replace_by_key(stored, batch):
    out = replace_by_key(stored, batch, ["k"])
    assert _sorted(out) == sorted([(1, 1, "a", 10), (2, None, "B", 25), (3, 3, "c", 30)], key=str)


def test_upsert_columns_writes_incoming_nulls(spark, stored):
    batch = spark.createDataFrame([(1, None, None, 99)], SCHEMA)
    out = upsert_columns(stored, batch, ["k"], ["j", "t"])
    assert _sorted(out) == sorted([(1, None, "a", 99), (2, None, "b", 20)], key=str)


def test_merge_first_seen_is_order_free(spark):
    schema = "k long, v string, seen struct<p:long, q:long>, t long"
    a = spark.createDataFrame([(1, "late", (5, 0), 5), (2, "x", (1, 0), 1)], schema)
    b = spark.createDataFrame([(1, "early", (2, 9), 2), (3, "y", (4, 0), 4)], schema)
    empty = spark.createDataFrame([], schema)
    ab = merge_first_seen(merge_first_seen(empty, a, ["k"], "seen", "t"), b, ["k"], "seen", "t")
    ba = merge_first_seen(merge_first_seen(empty, b, ["k"], "seen", "t"), a, ["k"], "seen", "t")
    assert _sorted(ab) == _sorted(ba)
    row = [r for r in ab.collect() if r["k"] == 1][0]
    assert (row["v"], row["t"]) == ("early", 5)
    assert _sorted(merge_first_seen(ab, a, ["k"], "seen", "t")) == _sorted(ab)


def test_first_per_key_follows_the_order_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 2, "second"), (1, 1, "first"), (None, 5, "n2"), (None, 3, "n1")], "k long, o long, v string"
    )
    out = first_per_key(df, ["k"], [F.col("o").asc()])
    assert _sorted(out) == sorted([(1, 1, "first"), (None, 3, "n1")], key=str)


def test_column_cleaning(spark):
    # Made-up raw values covering the malformed cases of the feeds.
    df = spark.createDataFrame(
        [
            ("2026-10-07T04:44:49Z", float("nan"), "PILOT:NET:42", "/v1/markets/10000002/history/?type_id=34"),
            ("2026-02-30T00:00:00Z", 1.0, "PILOT:NET:x", "/v1/markets/abc/history/?type_id=34"),
            ("2026-10-07", -1.0, None, None),
            ("", 0.5, "PILOT", "/v1/markets/7/history/?type_id=3.5"),
        ],
        "issued string, flag double, subject string, url string",
    )
    out = df.select(
        C.utc_timestamp("issued").alias("ts"),
        C.numeric_flag("flag").alias("flag"),
        C.positive_id("flag").alias("id"),
        C.owner_from_subject("subject").alias("owner"),
        C.url_region("url").alias("region"),
        C.url_query_number("url", "type_id").alias("type_id"),
    ).collect()
    assert out[0]["ts"] == dt.datetime(2026, 10, 7, 4, 44, 49)
    assert [r["ts"] for r in out[1:]] == [None, None, None]
    assert [r["flag"] for r in out] == [False, True, False, True]
    # A positive fraction is truncated to its whole part.
    assert [r["id"] for r in out] == [None, 1, None, 0]
    assert [r["owner"] for r in out] == [42, None, None, None]
    assert [r["region"] for r in out] == [10000002, None, None, 7]
    assert [r["type_id"] for r in out] == [34, 34, None, None]


def test_attribute_level_takes_the_last_match_truncated(spark):
    df = spark.createDataFrame(
        [([(633, 2.0), (422, 1.0), (633, 5.9)],), ([],), (None,), ([(633, -3.9)],)],
        "attrs array<struct<attribute_id:long, value:double>>",
    )
    got = [r[0] for r in df.select(C.attribute_level("attrs", 633)).collect()]
    assert got == [5, None, None, -3]


def test_freshness_limit_is_strict(spark):
    t0 = dt.datetime(2026, 1, 1, 12, 0, 0)
    loads = spark.createDataFrame([(t0,)], "polled_at timestamp_ntz")
    empty = spark.createDataFrame([], "polled_at timestamp_ntz")
    feeds = [
        freshness.FeedAge("orders", loads, "polled_at", 300),
        freshness.FeedAge("never", empty, "polled_at", 300),
    ]
    at_limit = {r["feed"]: r for r in freshness.table_freshness(feeds, t0 + dt.timedelta(seconds=300)).collect()}
    assert (at_limit["orders"]["age_seconds"], at_limit["orders"]["stale"]) == (300, False)
    assert at_limit["never"]["stale"] is True and at_limit["never"]["newest"] is None
    past = freshness.table_freshness(feeds, t0 + dt.timedelta(seconds=300, microseconds=999_999)).collect()
    assert {r["feed"]: (r["age_seconds"], r["stale"]) for r in past}["orders"] == (300, True)
    later = freshness.table_freshness(feeds, t0 + dt.timedelta(seconds=301)).collect()
    assert {r["feed"]: r["stale"] for r in later}["orders"] is True


def test_query_scan_pushes_the_filter_into_the_scan(spark, sf001):
    from tradelane.sources.tables import query_scan

    df = query_scan(
        spark,
        sf001,
        "SELECT DISTINCT location_id FROM market_feed WHERE feed = 'structure'",
        ("market_feed",),
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,structure)]" in plan
    assert df.count() == spark.read.parquet(f"{sf001}/market_feed.parquet").where("feed = 'structure'").select(
        "location_id"
    ).distinct().count()


def test_replace_audited_counts_the_written_rows(spark, stored, batch, tmp_path):
    from tradelane.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    first = store.replace_audited("t", stored)
    assert (first["rows_before"], first["rows_after"], first["rows_added"]) == (0, 2, 0 + 2)
    second = store.replace_audited("t", insert_new(store.read("t"), batch, ["k", "j"]))
    assert (second["rows_before"], second["rows_after"], second["rows_added"]) == (2, 3, 1)
    assert store.read("t").count() == 3


def test_fresh_store_tracks_its_own_commits(spark, stored, batch, tmp_path):
    from tradelane.sources.store import TableStore

    fresh = TableStore(spark, str(tmp_path / "fresh"), fresh=True)
    assert fresh.current("t") is None
    assert fresh.read("t", stored.schema).count() == 0
    assert fresh.read_appended("log", stored.schema).count() == 0
    fresh.replace("t", stored)
    fresh.replace("t", insert_new(fresh.read("t"), batch, ["k", "j"]))
    fresh.append("log", batch)
    assert fresh.read("t").count() == 3
    assert fresh.read_appended("log", stored.schema).count() == batch.count()
    # The commit log is still written, so a store opened later on the folder sees the same version.
    reopened = TableStore(spark, str(tmp_path / "fresh"))
    assert reopened.current("t") == fresh.current("t")
    assert reopened.read("t").exceptAll(fresh.read("t")).count() == 0


def test_time_text_helpers(spark):
    t = dt.datetime(2026, 10, 7, 4, 44, 49, 123456)
    df = spark.createDataFrame([(t, t + dt.timedelta(hours=49, minutes=3, seconds=7))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(
        C.offset_text("a").alias("text"),
        C.elapsed_parts("a", "b").alias("age"),
        C.elapsed_seconds("a", "b").alias("secs"),
    ).first()
    assert row["text"] == "2026-10-07 04:44:49.123456Z"
    assert (row["age"]["hours"], row["age"]["minutes"], row["age"]["seconds"]) == (49, 3, 7)
    assert row["secs"] == 49 * 3600 + 3 * 60 + 7
    back = spark.createDataFrame([(row["text"],)], "s string").select(C.offset_timestamp("s").alias("t")).first()
    assert back["t"].replace(tzinfo=None) == t


def test_store_tells_a_missing_table_from_a_failed_read(spark, tmp_path):
    class Unreadable:
        @property
        def read(self):
            raise AnalysisException("made up for the test: no permission to read")

    store = TableStore(spark, str(tmp_path))
    assert store.read("prices") is None and store.read_appended("prices", COMMIT_SCHEMA).isEmpty()
    store.spark = Unreadable()
    with pytest.raises(AnalysisException):
        store.read("prices")
    with pytest.raises(AnalysisException):
        store.read_appended("prices", COMMIT_SCHEMA)
