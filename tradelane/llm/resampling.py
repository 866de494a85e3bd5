"""Drawing the documents that look most like a target text, at random but weighted.

Words and runs of words are hashed into buckets.  A bucket gains weight by how
much more frequent it is in the target than in the corpus, and a document's
weight is the sum over its features, read from one array.  Gumbel noise added
to the weights turns "the highest scores" into a random draw by weight, without
replacement.

The k-th highest score is found without sorting the corpus: random keys cut the
rest into ranges, exact counts tell which range holds the k-th key, and only
that range is looked at again.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelane.llm.staging import staged

PIVOTS = 32
# Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: str, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest_run`` words."""
    words = text.encode("utf-8", "surrogatepass").translate(LETTERS).split()
    runs = [words, *([b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest_run + 1))]
    hashed = np.fromiter((h for run in runs for h in map(crc32, run)), np.uint32)
    return len(words), (hashed % buckets).astype(np.uint32)


def with_features(docs: DataFrame, longest_run: int, buckets: int, text: str) -> DataFrame:
    """``docs`` with ``found``: ``n_words``, ``n_features`` and the features' buckets as packed numbers."""
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows = [features(t, longest_run, buckets) for t in texts]
        return pd.DataFrame([(n, len(b), b.astype(kind).tobytes()) for n, b in rows], columns=["n_words", "n_features", "buckets"])

    return docs.withColumn("found", hashed(F.coalesce(F.col(text), F.lit(""))))


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket; one number per bucket comes to the driver."""
    kind = np.min_scalar_type(buckets - 1)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                held += np.bincount(np.frombuffer(packed.as_buffer(), kind), minlength=buckets)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["bucket", "n"])

    counted = found.select("found.buckets").mapInArrow(totals, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weight(packed: Column, gain: np.ndarray) -> Column:
    """Sum of the gains of a document's features."""
    kind = np.min_scalar_type(len(gain) - 1)

    @F.pandas_udf("long")
    def summed(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(b, kind)].sum()) for b in rows], dtype="int64")

    return summed(packed)


def noise(id: Column, seed: int) -> Column:
    """A thousand times a Gumbel number drawn from the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit("null"))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_key(rows: DataFrame, key: Column, k: int) -> Column:
    """The ``k``-th smallest key (from 1) as a literal; ``key`` is a struct that differs in every row.

    Each turn draws some keys at random, counts the rows before, at and between
    them, and goes on with the range that holds the k-th.
    """
    keys = rows.select(key.alias("key"))
    turn = 0
    while True:
        drawn = keys.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS)
        # As one text, which Spark reads back as one constant.
        n_pivots, text = drawn.agg(F.count("*"), F.to_json(F.sort_array(F.collect_list("key")))).first()
        pivots = F.from_json(F.lit(text), T.ArrayType(keys.schema["key"].dataType))
        # Range 2i lies before the i-th pivot (from 0) and after the one before it; range 2i + 1 is that pivot.
        before = F.size(F.filter(pivots, lambda p: p < F.col("key")))
        at = F.exists(pivots, lambda p: p == F.col("key")).cast("int")
        counts = dict(keys.groupBy((2 * before + at).alias("range")).count().collect())
        for place in range(2 * n_pivots + 1):
            n = counts.get(place, 0)
            if k <= n:
                break
            k -= n
        i, is_pivot = divmod(place, 2)
        if is_pivot:
            return pivots[i]
        if i:
            keys = keys.where(F.col("key") > pivots[i - 1])
        if i < n_pivots:
            keys = keys.where(F.col("key") < pivots[i])
        turn += 1


def ranked(rows: DataFrame, key: Column) -> DataFrame:
    """``rows`` with their ``rank`` by ``key``, from 1, without gathering them in one task."""
    # The high bits of the row number are the partition's place, the low 33 the place in it.
    ordered = staged(rows.orderBy(key).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    # One row per partition, so a single window over all of them stays small.
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.withColumn("part", part).join(starts, "part").withColumn("rank", rank).drop("part", "start", "place")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, longest_run: int = 1, buckets: int = 10_000,
    least_words: int = 20, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document its id, ``n_features``, ``weight``, ``score`` and ``rank``, which is null if it was not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down: those with the highest scores, then the smallest ids, null
    last.  A null text has no words.  Rows that share an id have the same noise;
    each is drawn for itself.  Without documents or target texts the result is
    empty, or weighted by the corpus alone.
    """
    numbered = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = staged(with_features(numbered, longest_run, buckets, "text").drop("text"), "features")
    wanted = with_features(target.select(F.col(text).alias("text")), longest_run, buckets, "text")
    gain = gains(bucket_totals(found, buckets), bucket_totals(wanted, buckets))
    scored = found.select("id", "row", "found.n_words", "found.n_features", weight(F.col("found.buckets"), gain).alias("weight"))
    scored = staged(scored.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "scored")
    may = F.col("n_words") >= least_words
    key = F.struct((-F.col("score")).alias("score"), F.col("id").isNull().alias("unnamed"), F.col("id"), F.col("row"))
    drawn = scored.where(may).count() * percent // 100
    is_drawn = may & (key <= kth_key(scored.where(may), key, drawn)) if drawn else F.lit(False)
    rest = scored.where(~is_drawn).withColumn("rank", F.lit(None).cast("long"))
    out = ranked(scored.where(is_drawn), key).unionByName(rest) if drawn else rest
    return out.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
