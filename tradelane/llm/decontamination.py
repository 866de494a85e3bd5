"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes only the words that its mask selects, so a changed word
under a gap does not hide a match.  Hashes of the documents pass a fixed-size
Bloom filter of the benchmark's hashes before they are joined to them exactly.
Around each hit the whole item is laid over the document word by word, and an
overlap counts if at most one word in five was replaced.  Stretches around hits
are compared once however many documents hold them, and in blocks, so the work
grows with the length of a text even where it repeats one word.

Words are runs of ASCII letters and digits and of characters beyond ASCII, in
lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.llm.staging import staged

# However one word in five is replaced in nine or more words, one of these masks fits between the replaced ones.
MASKS = ("11111", "110111", "11010011")
SPAN = max(map(len, MASKS))
# Items of fewer words than any mask have one that selects all of them.
SHORT = len(MASKS[0])
# Shorter items must be there word for word.
EXACT_BELOW = 9
# Words of context kept on each side of a hit; an overlap has hits closer than this.
REACH = 64
# Short texts are hashed together up to this many words; their arrays fit a processor's cache.
WORDS_TOGETHER = 1 << 15
# An item is laid over this many places of a stretch at a time.
BLOCK = 4096
FILTER_BITS = 24
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code per word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def seed_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """A 64-bit hash per place of the mask, over the selected words only."""
    n = len(codes) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, int(mask, 2), np.uint64)
    for k in (i for i, on in enumerate(mask) if on == "1"):
        out = (out ^ codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def grouped_codes(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    """Word codes of every text in turn, in groups of ``WORDS_TOGETHER`` words at most or a single text."""
    group, size = [], 0
    for text in texts:
        codes = word_codes(text)
        if group and size + len(codes) > WORDS_TOGETHER:
            yield group
            group, size = [], 0
        group.append(codes)
        size += len(codes)
    if group:
        yield group


def _seeds(items: DataFrame) -> DataFrame:
    """All seed hashes of the benchmark: gram, item, body, place and ``size``, the item's number of words."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, body, text in zip(batch["item"], batch["body"], batch["text"].to_pylist()):
                codes = word_codes(text)
                size = len(codes)
                for mask in ["1" * size] if 0 < size < SHORT else MASKS:
                    grams = seed_hashes(codes, mask).view(np.int64)
                    n = len(grams)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams), pa.array([item.as_py()] * n, item.type), pa.array([body.as_py()] * n, pa.int64()),
                         pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, size, np.int32))],
                        names=["gram", "item", "body", "place", "size"],
                    )

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(hashes, f"gram long, item {kind}, body long, place int, size int").distinct()


def _bloom(seeds: DataFrame) -> np.ndarray:
    """Bits set for two positions of every hash; its size does not depend on the benchmark."""
    size = 1 << FILTER_BITS
    position = F.explode(F.array(F.expr(f"gram & {size - 1}L"), F.expr(f"shiftrightunsigned(gram, {FILTER_BITS}) & {size - 1}L")))
    # Spark numbers the bits of a bitmap from 1.
    bit = F.col("position") + 1
    parts = seeds.select(position.alias("position")).groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = np.zeros(size // 8, np.uint8)
    for part in parts.collect():
        out[(part["part"] - 1) * len(part["bits"]) :][: len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return out


def _regions(docs: DataFrame, bloom: np.ndarray, short: list[int]) -> DataFrame:
    """Stretches of documents around possible hits, with their words and a hash of their contents.

    Hits of items of ``short`` words need no words around them: they are the
    overlap.  Those of a document form one row without words.
    """
    low = np.uint64((1 << FILTER_BITS) - 1)

    def maybe(grams: np.ndarray) -> np.ndarray:
        hit = np.ones(len(grams), bool)
        for bit in (grams & low, (grams >> np.uint64(FILTER_BITS)) & low):
            hit &= (bloom[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return np.flatnonzero(hit)

    def hits(texts: list[np.ndarray], masks: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number, places and hashes of each text that may have hits; all texts are hashed at once."""
        codes, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
        found = []
        for mask in masks:
            hashes = seed_hashes(codes, mask)
            at = maybe(hashes)
            # A mask may not reach into the next text.
            at = at[at + len(mask) <= ends[np.searchsorted(ends, at, "right")]]
            found.append((at, hashes[at].view(np.int64)))
        at, gram = map(np.concatenate, zip(*found))
        order = np.argsort(at, kind="stable")
        at, gram = at[order], gram[order]
        numbers, firsts = np.unique(np.searchsorted(ends, at, "right"), return_index=True)
        for i, first, last in zip(numbers, firsts, [*firsts[1:], len(at)]):
            yield i, at[first:last] - (ends[i] - len(texts[i])), gram[first:last]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, words, grams, places = [], [], [], [], []
            row = 0
            for texts in grouped_codes(text.as_py() for text in batch["text"]):
                for n in short:
                    for i, at, gram in hits(texts, ["1" * n]):
                        rows.append(row + i)
                        starts.append(0)
                        words.append(b"")
                        grams.append(gram)
                        places.append(at)
                for i, at, gram in hits(texts, MASKS):
                    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > REACH) + 1):
                        start = max(0, int(at[part[0]]) - REACH)
                        rows.append(row + i)
                        starts.append(start)
                        words.append(texts[i][start : int(at[part[-1]]) + SPAN + REACH].tobytes())
                        grams.append(gram[part])
                        places.append(at[part] - start)
                row += len(texts)
            # The hits follow from the words, but for items without words around them.
            stretch = [blake2b(w + p.tobytes() + g.tobytes(), digest_size=16).digest() for w, p, g in zip(words, places, grams)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(stretch, pa.binary()),
                 pa.array(words, pa.binary()), pa.array(grams, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                names=["doc", "start", "stretch", "words", "grams", "places"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc {kind}, start long, stretch binary, words binary, grams array<long>, places array<long>")


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Longest overlap of an item laid over a document from word ``shift`` on: first word, words, equal words.

    At least four in five of its words are equal.  It begins and ends with an
    equal word, or where the item does.
    """
    first, last = max(0, shift), min(len(doc), shift + len(item))
    same = doc[first:last] == item[first - shift : last - shift]
    if not same.any():
        return first, 0, 0
    begins, ends = same.copy(), same.copy()
    begins[0] |= first == shift
    ends[-1] |= last == shift + len(item)
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A stretch has enough equal words if this sum does not fall over it.
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
    earliest = np.searchsorted(-np.minimum.accumulate(total[starts]), -total[stops])
    # No stretch ends where even the least sum is too high.
    lengths = stops - np.append(starts, len(same))[earliest]
    best = int(lengths.argmax())
    stop, n = int(stops[best]), int(lengths[best])
    return first + stop - n, n, int(same[stop - n : stop].sum())


def _merged(found: DataFrame) -> DataFrame:
    """Overlaps of an item that share words as one: the best of them, and the words from the first to the last."""
    own = Window.partitionBy("stretch", "item", "body").orderBy("low", "high")
    before = F.max("high").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("low") >= before, F.lit(True)).cast("int"))
    return apart.withColumn("island", F.sum("apart").over(own)).groupBy("stretch", "item", "body", "island").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.max(F.struct("equal", (-F.col("first")).alias("early"), "n")).alias("best"),
    )


def contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Overlaps of documents with benchmark items: id, item_id, first_word, n_words, n_equal, covered_from, covered_words.

    An overlap needs ``min_words`` words, or all words of a shorter item.  Items
    of fewer than nine words match only without replaced words.  Where an item
    fits at several places that share words, the one with most equal words is
    returned, and ``covered_from`` and ``covered_words`` tell what all of them
    cover.  Texts that are null or hold no word never match.  Repeated rows give
    each overlap once.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"), F.xxhash64(item_text).alias("body"))
    seeds = staged(_seeds(items), "seeds")
    short = sorted(r["size"] for r in seeds.where(F.col("size") < SHORT).select("size").distinct().collect())
    regions = staged(_regions(docs.select(F.col(id).alias("doc"), F.col(text).alias("text")), _bloom(seeds), short), "stretches")
    stretches = regions.dropDuplicates(["stretch"])
    hits = stretches.select("stretch", F.explode(F.arrays_zip("grams", "places")).alias("hit"))
    shift = F.col("hit.places") - F.col("place")
    shifts = hits.join(seeds, F.col("hit.grams") == F.col("gram")).groupBy(
        "stretch", "item", "body", "size", F.floor(shift / BLOCK).alias("block")
    ).agg(F.collect_set(shift).alias("shifts"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, (begin, words, shifts, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("begin", "words", "shifts", "text")))):
                words, item, last = np.frombuffer(words, np.uint32), word_codes(text), None
                for shift in sorted(shifts):
                    if len(item) < SHORT:
                        first, n, equal = shift, len(item), len(item)
                    else:
                        first, n, equal = overlap(words, item, shift - begin)
                        first += begin
                    if n < min(min_words, len(item)) or (n != equal and len(item) < EXACT_BELOW):
                        continue
                    if last and last[0] <= first < last[1]:
                        last[1] = max(last[1], first + n)
                        if equal > last[4]:
                            last[2:] = first, n, equal
                    else:
                        last = [first, first + n, first, n, equal]
                        rows.append(i)
                        out.append(last)
            kept = batch.select(["stretch", "item", "body"]).take(pa.array(rows, pa.int64()))
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, pa.int64()) for c in columns)],
                names=["stretch", "item", "body", "low", "high", "first", "n", "equal"],
            )

    # The text tells items with a null or repeated id apart.
    texts = items.distinct().withColumnsRenamed({"item": "name", "body": "own"})
    pairs = shifts.join(texts, F.col("item").eqNullSafe(F.col("name")) & (F.col("body") == F.col("own")))
    begin = F.greatest(F.col("block") * BLOCK, F.lit(0))
    # Only the words that the item can lie over at these places.
    part = F.expr(f"substring(words, int(4 * begin + 1), int(4 * ((block + 1) * {BLOCK} + size - begin)))")
    laid = pairs.withColumn("begin", begin).join(stretches.select("stretch", "words"), "stretch").select(
        "stretch", "item", "body", "begin", part.alias("words"), "shifts", "text"
    )
    kind = benchmark.schema[item_id].dataType.simpleString()
    found = _merged(laid.mapInArrow(verify, f"stretch binary, item {kind}, body long, low long, high long, first long, n long, equal long"))
    return regions.select("doc", "start", "stretch").join(found, "stretch").select(
        F.col("doc").alias(id), F.col("item").alias("item_id"), (F.col("start") - F.col("best.early")).alias("first_word"),
        F.col("best.n").alias("n_words"), F.col("best.equal").alias("n_equal"),
        (F.col("start") + F.col("low")).alias("covered_from"), (F.col("high") - F.col("low")).alias("covered_words"),
    ).distinct()
