"""Comparing a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_text=False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        return _norm(json.loads(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items() if x is not None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalized(rows, json_columns=(), columns=()):
    idx = {columns.index(c) for c in json_columns if c in columns}
    return [tuple(_norm(v, i in idx) for i, v in enumerate(r)) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, root: str, sql: str, json_columns=(), ordered_by=None):
    """Same column names, same multiset of rows; with ``ordered_by`` also the same order of that column."""
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g = normalized([tuple(r) for r in got], json_columns, cols)
    e = normalized(expected, json_columns, cols)
    assert len(g) == len(e), (len(g), len(e))
    gs, es = sorted(g, key=_key), sorted(e, key=_key)
    for a, b in zip(gs, es):
        assert a == b, (a, b)
    if ordered_by is not None:
        i = cols.index(ordered_by)
        assert [r[i] for r in g] == [r[i] for r in e]
