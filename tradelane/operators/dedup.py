"""Choosing one row per key.

The feeds deliver the same entity many times (every poll, sometimes twice per
poll).  Picking "the first" needs an explicit order, so every helper here takes
one; ``dropDuplicates`` would keep an arbitrary row.

``first_per_key`` ranks rows with ``row_number`` over a window partitioned by
the key.  For a ``rank == 1`` filter Spark adds a partial group limit before
the shuffle, so each map task forwards at most one row per key and a hot key
cannot pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; null keys group together."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def distinct_rows(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Remove exact duplicates after dropping bookkeeping columns (page, position)."""
    return df.drop(*drop).distinct()


def distinct_keys(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct non-null values of the key columns, to drive the next lookup."""
    out = df.select(*cols)
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out.distinct()
