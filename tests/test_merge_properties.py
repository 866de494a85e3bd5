"""Generated batches: replaying a load changes nothing and partitioning never changes a result."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelane.operators.merges import (
    insert_new,
    merge_first_seen,
    replace_by_key,
    upsert_columns,
    upsert_touch,
)

SCHEMA = "k long, v string, t long"
KEYS = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", None]), st.integers(0, 100)), max_size=12)
SET_KEYS = st.integers(min_value=0, max_value=5)
SET_ROWS = st.lists(st.tuples(SET_KEYS, st.sampled_from(["a", "b", None]), st.integers(0, 100)), max_size=12)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _one_per_key(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@SETTINGS
@given(stored=ROWS, batch=ROWS, parts=st.integers(1, 5))
def test_insert_new(spark, stored, batch, parts):
    s = spark.createDataFrame(_one_per_key(stored), SCHEMA)
    b = spark.createDataFrame(_one_per_key(batch), SCHEMA)
    once = insert_new(s, b, ["k"])
    assert _sorted(insert_new(once, b, ["k"])) == _sorted(once)
    assert _sorted(insert_new(s.repartition(parts), b.repartition(parts + 1), ["k"])) == _sorted(once)
    assert len({r[0] for r in once.collect()}) == once.count()


@SETTINGS
@given(stored=ROWS, batch=ROWS)
def test_upsert_touch_replay(spark, stored, batch):
    s = spark.createDataFrame(_one_per_key(stored), SCHEMA)
    b = spark.createDataFrame(_one_per_key(batch), SCHEMA)
    once = upsert_touch(s, b, ["k"], "t")
    assert _sorted(upsert_touch(once, b, ["k"], "t")) == _sorted(once)


@SETTINGS
@given(a=ROWS, b=ROWS)
def test_merge_first_seen_commutes(spark, a, b):
    schema = "k long, v string, seen long, t long"
    da = spark.createDataFrame([(k, v, t, t) for k, v, t in _one_per_key(a)], schema)
    db = spark.createDataFrame([(k, v, t + 1000, t + 1000) for k, v, t in _one_per_key(b)], schema)
    empty = spark.createDataFrame([], schema)
    ab = merge_first_seen(merge_first_seen(empty, da, ["k"], "seen", "t"), db, ["k"], "seen", "t")
    ba = merge_first_seen(merge_first_seen(empty, db, ["k"], "seen", "t"), da, ["k"], "seen", "t")
    assert _sorted(ab) == _sorted(ba)


@SETTINGS
@given(stored=SET_ROWS, batch=SET_ROWS)
def test_plain_keys_match_null_safe_keys_when_keys_are_set(spark, stored, batch):
    s = spark.createDataFrame(_one_per_key(stored), SCHEMA)
    b = spark.createDataFrame(_one_per_key(batch), SCHEMA)
    seen_schema = "k long, v string, seen long, t long"
    sa = spark.createDataFrame([(k, v, t, t) for k, v, t in _one_per_key(stored)], seen_schema)
    sb = spark.createDataFrame([(k, v, t + 1, t + 1) for k, v, t in _one_per_key(batch)], seen_schema)
    for merge in (
        lambda x, y, ns: insert_new(x, y, ["k"], null_safe=ns),
        lambda x, y, ns: replace_by_key(x, y, ["k"], null_safe=ns),
        lambda x, y, ns: upsert_touch(x, y, ["k"], "t", null_safe=ns),
        lambda x, y, ns: upsert_columns(x, y, ["k"], ["v"], null_safe=ns),
    ):
        assert _sorted(merge(s, b, False)) == _sorted(merge(s, b, True))
    assert _sorted(merge_first_seen(sa, sb, ["k"], "seen", "t", null_safe=False)) == _sorted(
        merge_first_seen(sa, sb, ["k"], "seen", "t")
    )
