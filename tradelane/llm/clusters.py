"""Vectors grouped around moving centroids, with exact whole-number arithmetic.

Vectors are sorted along a Hilbert curve and stored in blocks of neighbours,
each with its smallest and largest value per component.  This box tells which
centroids can be nearest to any vector in the block; the others are not
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.llm.staging import staged
from tradelane.llm.vectors import is_finite, matrix, whole_numbers

BLOCK = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place on the Hilbert curve of each row of grid cells, as bytes that sort like the curve.

    At each level, from coarse to fine, the half that a cell lies in turns or
    mirrors the axes of all finer levels (J. Skilling, "Programming the Hilbert
    curve", 2004).
    """
    axes = cells.T.astype(np.uint8).copy()
    for level in range(bits - 1, 0, -1):
        finer = np.uint8((1 << level) - 1)
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= (axes[-1] >> level & 1) * np.uint8((1 << level) - 1)
    axes ^= turned
    planes = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes, axis=0).T]


def possible_nearest(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``.

    The centroid nearest to the middle rules out every other one that is farther
    away wherever in the box the vector lies.
    """
    middle = (low + high) // 2
    rival = centroids[((centroids - middle) ** 2).sum(axis=1).argmin()]
    ahead = centroids - rival
    gained = 2 * np.where(ahead > 0, high, low) * ahead + rival**2 - centroids**2
    return np.flatnonzero(gained.sum(axis=1) >= 0)


def assigned(vectors: np.ndarray, centroids: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of the candidates for each vector, the smaller number first, and the squared distance."""
    near = centroids[candidates]
    largest = max(np.abs(vectors).max(), np.abs(near).max())
    # Matrix products are fastest in floating point, which is exact below 2^53.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    v, c = vectors.astype(kind), near.astype(kind)
    distances = (v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)
    best = distances.argmin(axis=1)
    return candidates[best], distances[np.arange(len(v)), best].astype(np.int64)


def hilbert_blocks(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Blocks of neighbouring vectors with their boxes; ``rows`` has ``id`` and ``vector``.

    ``cuts`` holds three values per component, which part it into four cells.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            cells = sum((vectors > cut).astype(np.uint8) for cut in cuts)
            keys = pa.array(hilbert_keys(cells, 2), pa.binary())
            packed = pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, batch["id"], packed], names=["key", "id", "vector"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                packed = b"".join(part["vector"].to_pylist())
                vectors = np.frombuffer(packed, "<i4").reshape(part.num_rows, -1)
                row = [[part["id"].to_pylist()], [packed], [vectors.min(axis=0).tobytes()], [vectors.max(axis=0).tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[0], pa.list_(pa.int64())), *(pa.array(r, pa.binary()) for r in row[1:])], names=["ids", "vectors", "low", "high"]
                )

    # The id parts equal vectors, however many there are.
    curve = rows.mapInArrow(keyed, "key binary, id long, vector binary").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return curve.select("id", "vector").mapInArrow(blocks, "ids array<long>, vectors binary, low binary, high binary")


def _compared(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of each block."""
    for batch in batches:
        for block in batch.to_pylist():
            low, high = (np.frombuffer(block[side], "<i4").astype(np.int64) for side in ("low", "high"))
            vectors = np.frombuffer(block["vectors"], "<i4").reshape(-1, len(low)).astype(np.int64)
            yield block["ids"], vectors, *assigned(vectors, centroids, possible_nearest(low, high, centroids))


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for _, vectors, clusters, _ in _compared(batches, centroids):
            order = np.argsort(clusters, kind="stable")
            found, starts = np.unique(clusters[order], return_index=True)
            totals[found] += np.add.reduceat(np.pad(vectors[order], ((0, 0), (0, 1)), constant_values=1), starts)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["at", "total"])

    totals = np.zeros(k * (width + 1), np.int64)
    for at, total in blocks.mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        totals[at] = total
    totals = totals.reshape(k, width + 1)
    counts = totals[:, width:]
    return np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), centroids)


def clustered(
    rows: DataFrame, clusters: int, rounds: int, seed: int, width: int = 64, scale: int = 256, id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    Components are multiplied by ``scale`` and rounded down, and held within the
    range whose squared distances fit 64 bits (26 bits and a sign for 64
    components).  The first centroids are the vectors whose ids have the smallest
    hashes; fewer vectors give fewer centroids.  Equal distances go to the smaller
    number.  Vectors that are null, have another ``width``, or hold a null or a
    non-finite number are left out.  Rows that share an id, or have none, are
    clustered one by one.
    """
    limit = isqrt((1 << 58) // width)
    held = F.transform(whole_numbers(F.col(vector), scale), lambda x: F.greatest(F.least(x, F.lit(limit)), F.lit(-limit)))
    usable = is_finite(F.col(vector)) & (F.size(vector) == width)
    kept = staged(rows.where(usable).select(F.col(id).cast("long").alias("id"), held.alias("vector")), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = kept.orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    # Quartiles of the first centroids, a random sample, part the space well enough; results do not depend on them.
    cuts = np.quantile(centroids, [0.25, 0.5, 0.75], axis=0) if first else np.zeros((3, width))
    blocks = staged(hilbert_blocks(kept, cuts), "blocks")
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distances in _compared(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found.astype(np.int32)), pa.array(distances)], names=["id", "cluster", "distance"]
            )

    result = staged(blocks.mapInArrow(final, "id long, cluster int, distance long"), "clusters")
    return result.withColumnRenamed("id", id), centroids
