"""Vector search, clustering and resampling against plain versions of the same rules.

All rows are made up for the tests, with null, empty, repeated and very large values among them.
"""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelane.llm import clusters, resampling, top_k

rng = np.random.default_rng(11)


def vector_rows(n, width=8, scale=1.0):
    rows = [(i, (rng.normal(size=width) * scale).round(3).tolist()) for i in range(n)]
    common = rows[3][1]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [], [0.5], common, common, common]
    return rows + [(n + i, v) for i, v in enumerate(odd)] + [(5, common), (None, common)]


def table(spark, rows):
    return spark.createDataFrame([(*row, 7, 8) for row in rows], "vec_id long, embedding array<double>, row int, score int").repartition(3)


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def held(x):
    """Whole numbers beyond 64 bits count as the greatest or least that fits."""
    return max(-(2**63), min(2**63 - 1, x))


def plain_top(rows, k, every):
    kept = [(i, [held(math.floor(64 * x)) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for at, (query, q) in enumerate(kept):
        if query % every == 0:
            scores = [(-held(sum(a * b for a, b in zip(q, v))), i) for other, (i, v) in enumerate(kept) if other != at]
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e5, 1e12, 1e17])
def test_highest_products_equal_all_pairs(spark, monkeypatch, scale):
    # Small blocks, so that samples, several blocks and dismissed pairs all occur.
    monkeypatch.setattr(top_k, "VECTORS", 40)
    rows = vector_rows(300, scale=scale)
    found = top_k.highest_products(table(spark, rows), F.col("vec_id") % 5 == 0, k=6, scale=64)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_top(rows, 6, 5)


def test_few_or_no_vectors(spark):
    few = vector_rows(4)
    assert sorted(map(tuple, top_k.highest_products(table(spark, few), F.col("vec_id") % 2 == 0, 20, 64).collect())) == plain_top(few, 20, 2)
    assert top_k.highest_products(table(spark, few).limit(0), F.lit(True), 20, 64).count() == 0


def test_segments_dismiss_no_pair_that_reaches_its_score():
    centres = rng.normal(size=(20, 64)) * 300
    vectors = np.floor(centres[rng.integers(0, 20, 2000)] + rng.normal(size=(2000, 64)) * 30).astype(np.int64)
    queries = vectors[:100]
    scores = queries @ vectors.T
    least = np.sort(scores, axis=1)[:, -10]
    assert top_k._not_dismissed(queries.astype(float), vectors.astype(float), least.astype(float)) is not None
    i, j, found = top_k.reaching(queries, vectors, least, 10)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(scores >= least[:, None]))))
    assert (found == scores[i, j]).all()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for width, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), axis=-1).reshape(-1, width)
        keys = clusters.hilbert_keys(cells, bits)
        ordered = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def plain_clusters(rows, k, rounds, seed, width, limit):
    kept = [(i, [max(-limit, min(limit, math.floor(256 * x))) for x in v]) for i, v in rows if usable(v) and len(v) == width]
    name = lambda i: sha256(f"{seed}:{'null' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (name(r[0]), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return sorted(((i is None, i or 0), *nearest(v)[::-1]) for i, v in kept), centroids


@pytest.mark.parametrize("scale", [0.1, 1e6])
def test_clusters_equal_plain_ones(spark, monkeypatch, scale):
    monkeypatch.setattr(clusters, "BLOCK", 16)
    rows = vector_rows(400, scale=scale)
    found, centroids = clusters.clustered(table(spark, rows), clusters=12, rounds=3, seed=2, width=8)
    expected, expected_centroids = plain_clusters(rows, 12, 3, 2, 8, math.isqrt(2**58 // 8))
    assert centroids.tolist() == expected_centroids
    assert sorted(((r["vec_id"] is None, r["vec_id"] or 0), r["cluster"], r["distance"]) for r in found.collect()) == expected


def test_clusters_of_few_or_no_vectors(spark):
    few = table(spark, vector_rows(4))
    found, centroids = clusters.clustered(few, clusters=40, rounds=2, seed=2, width=8)
    assert len(centroids) == found.count() == 9
    found, centroids = clusters.clustered(few.limit(0), clusters=40, rounds=2, seed=2, width=8)
    assert found.count() == len(centroids) == 0


def test_boxes_rule_out_only_farther_centroids():
    centroids = rng.integers(-50, 50, (30, 4))
    fewer = 0
    for _ in range(200):
        vectors = rng.integers(-50, 50, 4) + rng.integers(-6, 7, (20, 4))
        possible = clusters.possible_nearest(vectors.min(axis=0), vectors.max(axis=0), centroids)
        nearest = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(possible)
        fewer += len(possible) < len(centroids)
    assert fewer == 200


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_resampling(docs, target, percent, seed, longest, buckets, least_words):
    def hashed(text):
        w = words_of(text)
        return [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = Counter(b for _, text in docs for b in hashed(text)), Counter(b for text in target for b in hashed(text))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    out = []
    for id, text in docs:
        h = int(sha256(f"{seed}:{'null' if id is None else id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in hashed(text))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([id, len(hashed(text)), weight, score, None, len(words_of(text))])
    able = sorted((r for r in out if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_a_plain_version(spark, longest):
    vocabulary = ["Alpha", "beta", "Éa", "x1", "ζeta", "0", "don't", "tail end", "A_b", "KK"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 40)))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "x" * 100_000), (603, "beta " * 50_000), (None, "alpha " * 30), (7, "alpha " * 30), (7, "alpha " * 30)]
    target = ["alpha éa " * 20, None, "x1"]
    table = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, rank int, found double").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resampled(table, wanted, 30, 2024, longest, buckets=50)
    assert sorted(map(tuple, got.collect()), key=str) == plain_resampling(docs, target, 30, 2024, longest, 50, 20)


def test_resampling_without_rows(spark):
    docs = spark.createDataFrame([(1, "one two " * 20), (2, None)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.resampled(none, docs, 10, 1).count() == 0
    assert {r["rank"] for r in resampling.resampled(docs, none, 100, 1).collect()} == {1, None}


def test_kth_key_is_exact_at_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rows = spark.createDataFrame([(i % 7, i) for i in range(60)], "a long, b long").repartition(4)
    key = F.struct("a", "b")
    ordered = sorted((i % 7, i) for i in range(60))
    for k in (1, 2, 31, 60):
        assert tuple(rows.select(resampling.kth_key(rows, key, k).alias("key")).first()["key"]) == ordered[k - 1]
