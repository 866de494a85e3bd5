"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; near copies differ in few of them.  Equal
fingerprints are merged first.  Two fingerprints that differ in at most
``distance`` bits agree on at least ``spare`` of ``distance + spare`` blocks of
bits, so each fingerprint is filed in one shard per choice of blocks.  Within a
shard, a vantage-point tree splits the fingerprints by their Hamming distance
to one of them; by the triangle inequality only those near the boundary belong
to both halves.  A leaf is searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.components import components
from tradelane.llm.staging import staged

LEAF = 128
# Fingerprints that may share a shard by chance before more blocks are used.
SHARD = 2048


def simhash(text: str, shingle: int) -> int:
    """Majority bits of the hashes of all shingles, as a signed 64-bit number."""
    from xxhash import xxh64_digest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    hashes = list(map(xxh64_digest, [joined[a:b] for a, b in spans], repeat(42)))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = np.frombuffer(b"".join(hashes[i : i + 4096]), np.uint8)
        ones += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return prints(F.coalesce(text, F.lit("")))


def _spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``distance``, one fewer than each cluster's size."""
    if len(values) <= LEAF and np.count_nonzero(np.bitwise_count(values[:, None] ^ values) <= distance) == len(values):
        return []
    links = []
    while len(values):
        queue, values = [values[0]], values[1:]
        while queue and len(values):
            one = queue.pop()
            near = np.bitwise_count(values ^ one) <= distance
            if near.any():
                found = values[near]
                links += zip(repeat(one), found)
                queue.extend(found)
                values = values[~near]
    return links


def near_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between distinct fingerprints of one shard, by a vantage-point tree."""
    links, shards = [], [values]
    while shards:
        values = shards.pop()
        if len(values) > LEAF:
            far = np.bitwise_count(values ^ values[0])
            middle = np.median(far)
            inner, outer = values[far <= middle + distance], values[far > middle]
            if len(inner) < len(values) and len(outer):
                shards += [inner, outer]
                continue
        links += _spanning_links(values, distance)
    return links


def block_masks(distance: int, rows: int) -> list[int]:
    """Masks of which two fingerprints within ``distance`` agree on at least one."""
    for spare in range(1, 65 - distance):
        blocks = distance + spare
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        if rows >> (64 * spare // blocks) <= SHARD or spare == 3:
            return [sum(chosen) for chosen in combinations(parts, spare)]
    return [0]


def linked(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect everything within ``distance``.

    ``prints`` has one column of distinct fingerprints.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = block_masks(distance, prints.count())
    column = F.col(prints.columns[0])
    filed = F.array(*[
        F.struct(F.lit(i).alias("choice"), column.bitwiseAND(F.lit(signed(m)).cast("long")).alias("bits")) for i, m in enumerate(masks)
    ])
    shards = prints.select(column.alias("value"), F.explode(filed).alias("shard")).repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = last = None
        for batch in batches:
            shard = batch["shard"]
            keys = np.stack([shard.field("choice").to_numpy().astype(np.int64), shard.field("bits").to_numpy()], axis=1)
            values = batch["value"].to_numpy().view(np.uint64)
            if held is not None:
                keys, values = np.concatenate([last, keys]), np.concatenate([held, values])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield links(np.split(values, cuts)[:-1])
            start = cuts[-1] if len(cuts) else 0
            held, last = values[start:], keys[start:]
        if held is not None:
            yield links([held])

    def links(groups: list[np.ndarray]) -> pa.RecordBatch:
        found = [link for g in groups if len(g) > 1 for link in near_links(g, distance)]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return shards.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (signed 64 bits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; the component is named by the smallest id in it.  Null and empty texts
    have fingerprint 0 and are linked like any others.
    """
    prints = staged(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(linked(distinct.select("print"), distance))
    named = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(names, "root").select("print", "component_id")
    return prints.join(classes, "print").select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component_id")
