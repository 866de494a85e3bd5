"""Tables kept in parts: a load reads and writes only what it has rows for."""

from pyspark.sql import functions as F

from tradelane.operators.merges import insert_new, replace_by_key
from tradelane.session import run_folder
from tradelane.sources.store import TableStore, merge_batch


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_write_replaces_only_its_parts(spark):
    path = run_folder(spark, "parts")
    df = lambda *r: spark.createDataFrame(r, "region long, value string")
    store = TableStore(spark, path)
    schema = df().schema
    assert store.read_parts("t", schema).count() == 0
    store.replace_parts("t", df((1, "a"), (2, "b"), (2, "c")), "region")
    before = store.parts("t")
    store.replace_parts("t", df((2, "d"), (3, "e")), "region")
    store.replace_parts("t", df(), "region")
    after = TableStore(spark, path).parts("t")
    assert after[1] == before[1] and after[2] != before[2]
    assert rows(TableStore(spark, path).read_parts("t", schema)) == [(1, "a"), (2, "d"), (3, "e")]
    assert rows(store.read_parts("t", schema, [2])) == [(2, "d")]


def test_a_small_batch_leaves_other_buckets_unread(spark):
    table = spark.range(1000).select("id", (F.col("id") % 7).alias("value"))
    store = TableStore(spark, run_folder(spark, "buckets"), buckets=8)
    plans = []

    def merge(stored, batch):
        plans.append(stored.inputFiles())
        return replace_by_key(stored, batch, ["id"])

    merge_batch(store, "t", table, ["id"], merge)
    before = store.parts("t")
    batch = spark.createDataFrame([(5, 99), (5000, 1)], "id long, value long")
    found = merge_batch(store, "t", batch, ["id"], merge)
    after = store.parts("t")
    changed = {bucket for bucket in before if before[bucket] != after[bucket]}
    assert len(before) == 8 and 1 <= len(changed) <= 2
    assert {int(file.split("bucket=")[1].split("/")[0]) for file in plans[0]} == changed
    assert rows(found) == sorted([(i, i % 7) for i in range(1000) if i != 5] + [(5, 99), (5000, 1)])


def test_keys_with_nulls_have_a_bucket_too(spark):
    df = lambda *r: spark.createDataFrame(r, "a long, b string")
    store = TableStore(spark, run_folder(spark, "null-keys"))
    for _ in range(2):
        found = merge_batch(store, "t", df((None, "x"), (1, "y")), ["a"], lambda s, b: insert_new(s, b, ["a"]))
    assert found.count() == 2
