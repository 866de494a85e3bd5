"""The vectors with the highest inner products to each query, exactly.

Vectors are compared in blocks.  Every vector is cut into segments, and each
segment is described by its mean and deviation.  These bound the inner product
from above, which is the distance from below, so most pairs of a block can be
dismissed with few segments, more of them with many, and only the rest are
computed in full.

A pair is dismissed against the k-th best score that its query is known to
reach.  That score comes from a sample of the vectors, which is searched in the
same way with a smaller sample, and so on; the last search covers all vectors.
So a search returns a few hundred pairs a query, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelane.llm.staging import staged
from tradelane.llm.vectors import is_finite, matrix, whole_numbers

SEGMENTS = (4, 16)
QUERIES = 1024
VECTORS = 4096
# Each sample holds one vector in so many of the next one.
STEP = 16
# Where more pairs than this share are left, one matrix product costs less than picking them.
FEW = 1 / 32
# The least score of a query of which nothing is known yet.
ANY = -(1 << 63)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that their products bound an inner product."""
    parts = vectors.reshape(len(vectors), segments, -1)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * np.sqrt(parts.shape[2])


def reaching(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, row of the vector and score of all pairs that reach ``least`` of their query.

    For queries without a least score (``ANY``), the k-th best score here is taken.
    """
    width = min(queries.shape[1], vectors.shape[1])
    fill = ((0, 0), (0, -width % SEGMENTS[-1]))
    queries, vectors = np.pad(queries[:, :width], fill), np.pad(vectors[:, :width], fill)
    lengths = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max()) for m in (queries, vectors)]
    reach, known = lengths[0] * lengths[1], (least > ANY).all()
    if reach < 1 << 53:
        # Every partial sum is a whole number that floating point holds exactly.
        kind = np.float32 if reach < 1 << 24 else np.float64
        queries, vectors, least = queries.astype(kind), vectors.astype(kind), least.astype(kind)
        left = _not_dismissed(queries, vectors, least - kind(1e-4 * reach)) if known else None
        if left is not None:
            i, j = left
            scores = np.einsum("ij,ij->i", queries[i], vectors[j])
            good = scores >= least[i]
            return i[good], j[good], scores[good].astype(np.int64)
        scores = queries @ vectors.T
    else:
        exact = queries.astype(object) @ vectors.astype(object).T
        scores = np.clip(exact, ANY, -ANY - 1).astype(np.int64)
    if not known and scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    i, j = np.nonzero(scores >= least[:, None])
    return i, j, scores[i, j].astype(np.int64)


def _not_dismissed(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Pairs whose segments allow the least score, or None if they are too many to pick."""
    left = None
    for segments in SEGMENTS:
        a, b = statistics(queries, segments), statistics(vectors, segments)
        if left is None:
            may = a @ b.T >= least[:, None]
            if may.mean() < FEW:
                left = np.nonzero(may)
        else:
            i, j = left
            may = np.einsum("ij,ij->i", a[i], b[j]) >= least[i]
            left = i[may], j[may]
    return left


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows as one: every number column as one binary value, and ``vector`` as a matrix."""
    numbers = [c for c in rows.columns if c != "vector"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                held = {c: [part[c].to_numpy(zero_copy_only=False).tobytes()] for c in numbers}
                yield pa.RecordBatch.from_pydict(held | {"vector": [matrix(part["vector"]).tobytes()]})

    return rows.select(*numbers, "vector").mapInArrow(blocks, ", ".join(f"{c} binary" for c in [*numbers, "vector"]))


def _best_pairs(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best pairs of each query with each block of vectors, or fewer, if a query's bound excludes them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                read = lambda name: np.frombuffer(pair[name], np.int64)
                query, row, id = read("query"), read("row"), read("id")
                asked, others = (read(name).reshape(len(n), -1) for name, n in (("asked", query), ("vector", row)))
                # One more, since a query meets itself.
                i, j, score = reaching(asked, others, read("least"), k + 1)
                tied = (score == read("least")[i]) & (id[j] > read("last_id")[i])
                good = ~tied & (query[i] != row[j])
                i, j, score = i[good], j[good], score[good]
                order = np.lexsort((row[j], id[j], ~score, i))
                i, j, score = i[order], j[order], score[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                i, j, score = i[place < k], j[place < k], score[place < k]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (query[i], row[j], id[j], score)], names=["query", "row", "id", "score"])

    # Blocks against blocks: Spark broadcasts the queries only if their files are small enough.
    return vectors.crossJoin(queries.withColumnRenamed("vector", "asked")).mapInArrow(compare, "query long, row long, id long, score long")


def highest_products(rows: DataFrame, is_query: Column, k: int, scale: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    Components are multiplied by ``scale`` and rounded down; the score is the
    inner product of these whole numbers, held within 64 bits.  Equal scores go
    to the smaller id.  Rows without an id, and vectors that are null or hold a
    null or a non-finite number, take no part.  A shorter vector counts as
    filled up with zeros.  Rows that share an id are separate vectors and
    separate queries.  With ``k`` rows or fewer, each query gets all others.
    """
    usable = rows.where(F.col(id).isNotNull() & is_finite(F.col(vector))).select(
        F.col(id).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
    )
    usable = staged(usable, "vectors")
    asking = usable.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"), "vector")
    samples, count = 0, usable.count()
    while count > VECTORS * STEP**samples:
        samples += 1
    bounded = asking.withColumns({"least": F.lit(ANY), "last_id": F.lit(ANY)})
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    for sample in range(samples, -1, -1):
        part = usable.where(F.pmod(F.xxhash64("row"), F.lit(STEP**sample)) == 0).select("row", "id", "vector")
        queries = staged(in_blocks(bounded.drop("query_id"), QUERIES), "queries")
        found = _best_pairs(queries, in_blocks(part, VECTORS), k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if sample:
            last = found.where(F.col("rank") == k).select("query", F.col("score").alias("least"), F.col("id").alias("last_id"))
            bounded = asking.join(last, "query", "left").fillna(ANY, ["least", "last_id"])
    return found.join(asking.select("query", "query_id"), "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")
