"""Keyed writes expressed as joins: insert-if-new, touch, replace and column upserts.

Each function takes the stored table state and a batch and returns the new
state as a DataFrame; the caller writes it as a new version (see
:class:`~tradelane.sources.store.TableStore`).  Both sides are shuffled once on
the key; nothing is collected.  A batch must already hold one row per key
(use :func:`tradelane.operators.dedup.first_per_key`).

Key comparisons are null-safe by default, so a key with a null part matches
the same key and replaying a batch never adds a row twice.  Spark runs a
null-safe equi-join on rewritten keys (``coalesce(k, default)``, ``isnull(k)``),
so a side already hash partitioned on its key is shuffled again.  Where every
key column is never null, pass ``null_safe=False``: the join then uses the key
as it is and keeps a batch's existing partitioning (the batches here come out of
a dedup or an aggregation on that very key), leaving only the stored side to move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_STORED = "__in_stored"
_IN_BATCH = "__in_batch"


def _key_frame(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The key columns under private names, so joining a table to itself stays unambiguous."""
    return df.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)])


def _same(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else a == b


def _anti(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``."""
    if not null_safe:
        return left.join(right.select(*keys), list(keys), "left_anti")
    rk = _key_frame(right, keys)
    cond = None
    for i, k in enumerate(keys):
        c = _same(left[k], rk[f"__key_{i}"], null_safe)
        cond = c if cond is None else cond & c
    return left.join(rk, cond, "left_anti")


def new_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Batch rows whose key is not stored yet."""
    return _anti(batch, stored, keys, null_safe)


def insert_new(stored: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Add unseen keys; stored rows always win."""
    return stored.unionByName(new_rows(stored, batch, keys, null_safe).select(*stored.columns))


def replace_by_key(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = True, newest: str | None = None
) -> DataFrame:
    """Batch rows replace whole stored rows with the same key; other stored rows stay.

    With ``newest``, a stored row stays if it is later in that column, so batches may come late.
    """
    if newest is None:
        return batch.select(*stored.columns).unionByName(_anti(stored, batch, keys, null_safe))
    take = F.col(f"b.{_IN_BATCH}") & (F.col(f"s.{_IN_STORED}").isNull() | (F.col(f"b.{newest}") >= F.col(f"s.{newest}")))
    columns = [F.when(take, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in stored.columns]
    return _outer(stored, batch, keys, null_safe).select(*columns)


def _outer(stored: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Full outer join on the key; each side is flagged so presence is known."""
    s = stored.withColumn(_IN_STORED, F.lit(True)).alias("s")
    b = batch.withColumn(_IN_BATCH, F.lit(True)).alias("b")
    cond = None
    for k in keys:
        c = _same(F.col(f"s.{k}"), F.col(f"b.{k}"), null_safe)
        cond = c if cond is None else cond & c
    return s.join(b, cond, "full_outer")


def _key(c: str) -> Column:
    """A key column of an outer-joined pair: the stored side's when present, else the batch's."""
    return F.when(F.col(f"s.{_IN_STORED}"), F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c)


def upsert_touch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], touch: str, null_safe: bool = True
) -> DataFrame:
    """Insert unseen keys; on a match change only ``touch``, and only forward in time.

    Every other column keeps its stored value even if the batch holds a new one.
    Taking the greater ``touch`` makes replaying an older batch harmless.
    """
    j = _outer(stored, batch, keys, null_safe)
    out = []
    for c in stored.columns:
        if c in keys:
            out.append(_key(c))
        elif c == touch:
            out.append(F.greatest(F.col(f"s.{c}"), F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"s.{_IN_STORED}"), F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


def upsert_columns(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """On a match overwrite only ``columns`` (with the batch value, even a null); insert unseen keys.

    Presence flags decide, not ``coalesce``, so an incoming null does overwrite.
    """
    j = _outer(stored, batch, keys, null_safe)
    listed = set(columns)
    out = []
    for c in stored.columns:
        if c in keys:
            out.append(_key(c))
        elif c in listed:
            out.append(F.when(F.col(f"b.{_IN_BATCH}"), F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"s.{_IN_STORED}"), F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


def publish_if_clean(failures: DataFrame) -> bool:
    """True when a batch had no failed keys, so its table may be written.

    Runs one small job that stops at the first failure it finds.
    """
    return failures.isEmpty()


def merge_first_seen(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    seen: str,
    touch: str,
    null_safe: bool = True,
) -> DataFrame:
    """Keep, per key, the fields of the earliest sighting and the latest ``touch``.

    ``seen`` is a sortable column (a struct of the sighting order) carried by both
    sides.  The side with the smaller ``seen`` supplies every other column, and
    ``touch`` is the greater of the two, so merging batches in any order, or the
    same batch twice, ends in the same state.
    """
    j = _outer(stored, batch, keys, null_safe)
    s_seen, b_seen = F.col(f"s.{seen}"), F.col(f"b.{seen}")
    take_batch = s_seen.isNull() | (b_seen.isNotNull() & (b_seen < s_seen))
    out = []
    for c in stored.columns:
        if c in keys:
            out.append(_key(c))
        elif c == touch:
            out.append(F.greatest(F.col(f"s.{c}"), F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return j.select(*out)
