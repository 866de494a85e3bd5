"""Embedding vectors as whole numbers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds neither nulls, NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down and held within 64 bits."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter vectors are filled with zeros, which add nothing to an inner product."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    filled = np.arange(lengths.max(initial=1)) < lengths[:, None]
    out = np.zeros(filled.shape, np.int64)
    out[filled] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
