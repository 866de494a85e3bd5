"""Long repeated passages, found by suffix order and longest previous factors.

A passage is any string of ``length`` bytes.  Sorting all suffixes of a corpus
is out of reach, but only suffixes that can have a match matter:

1. Every passage has an anchor, the 64-byte string in it with the least hash.
   Equal passages have equal anchors at equal places.  Passages in a row that
   share an anchor form a segment.
2. Segments whose anchor occurs once hold no repeat and are dropped.
3. The others meet by anchor.  There the suffixes are sorted to the depth of a
   passage.  Suffixes with equal passages form a run in suffix order; one with
   a smaller position before or after it in its run has a previous factor of at
   least ``length`` bytes, and its passage is a later copy.

Texts are compared as UTF-8 bytes, and never across documents.  To compare
words instead, each word is first written as a code of eight bytes.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.staging import staged
from tradelane.llm.token_ids import in_chunks

GRAM = 64
CHUNK = 1 << 20
BATCH_BYTES = 1 << 19
# Anchors with more segments than this are compared by Spark in ever smaller blocks.
CROWD = 5000
BLOCKS = (64, 8, 1)
WORD_CODE = 8


def _hashed(part: np.ndarray) -> np.ndarray:
    """Hash of every anchor-sized string."""
    gram, size = part.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        gram = (gram[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) + gram[size:]
        size *= 2
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    return gram


def _ordered(gram: np.ndarray) -> np.ndarray:
    """Hashes with their places in the low bits, so that the leftmost of equal ones is the least."""
    return (gram & ~np.uint64(0x1FFFFF)) | np.arange(len(gram), dtype=np.uint64)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: first passage, number of passages, hash of their anchor."""
    starts, counts, hashes = [], [], []
    for begin in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(len(text) - begin, CHUNK + length - 1), begin)
        gram = _hashed(part)
        least = _ordered(gram)
        size, window = 1, length - GRAM + 1
        while 2 * size <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if window > size:
            least = np.minimum(least[: size - window], least[window - size :])
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        starts.append(first + begin)
        counts.append(np.diff(np.append(first, len(least))))
        hashes.append(gram[(least[first] & np.uint64(0x1FFFFF)).astype(np.int64)])
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(hashes).view(np.int64)


def _ranked(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
    return out


def passage_ranks(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Place of each start's passage in suffix order, equal for equal passages (prefix doubling)."""
    text = np.frombuffer(data, np.uint8)
    key = np.zeros(len(text) - 7, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | text[k : len(text) - 7 + k]
    rank, depth = _ranked(key), 8
    while 2 * depth <= length:
        rank = _ranked(rank[:-depth] * len(text) + rank[depth:])
        depth *= 2
    return _ranked(rank[starts] * len(text) + rank[starts + length - depth])


def _flags(groups: list[list[tuple]], length: int, keep_first: bool) -> Iterator[tuple]:
    """Repeated passages of segments that met by anchor: (id, body, first start, last start).

    A segment is (id, body, start, bytes); segments come sorted by position.
    """
    together, alone = [], []
    for group in groups:
        rows: dict[bytes, list[tuple]] = {}
        for row in group:
            same = rows.setdefault(row[3], [])
            if not same or same[-1][:3] != row[:3]:
                same.append(row)
        (together if len(rows) > 1 else alone).extend(rows.values())
    for rows in alone:
        if len(rows) > 1:
            for row in rows[1:] if keep_first else rows:
                yield (*row[:3], row[2] + len(row[3]) - length)
    if not together:
        return
    data = b"".join(rows[0][3] for rows in together)
    passages = np.array([len(rows[0][3]) - length + 1 for rows in together])
    offsets = np.cumsum([0, *(len(rows[0][3]) for rows in together)])[:-1]
    segment = np.repeat(np.arange(len(together)), passages)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(passages) - passages, passages)
    rank = passage_ranks(data, offsets[segment] + inner, length)
    order = {row[:3]: i for i, row in enumerate(sorted((rows[0] for rows in together), key=lambda r: r[:3]))}
    position = np.array([order[rows[0][:3]] for rows in together])[segment]
    copies = np.bincount(rank, np.array([len(rows) for rows in together])[segment])[rank]
    least = np.full(rank.max() + 1, len(order))
    np.minimum.at(least, rank, position)
    repeated, later = copies > 1, least[rank] < position
    ends = np.cumsum(passages)
    for rows, begin, end in zip(together, ends - passages, ends):
        for i, row in enumerate(rows):
            if keep_first and i:
                yield (*row[:3], row[2] + int(end - begin) - 1)
                continue
            flag = np.concatenate(([False], (later if keep_first else repeated)[begin:end], [False]))
            edges = np.flatnonzero(flag[1:] != flag[:-1]).tolist()
            for a, b in zip(edges[::2], edges[1::2]):
                yield (*row[:2], row[2] + a, row[2] + b - 1)


SPANS = "id long, body long, first long, last long"


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "body", "first", "last"])


def blocks(data: bytes, place: int, size: int, length: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Cut a segment into blocks of up to ``size`` passages: first passage, anchor's place, core, bytes.

    ``place`` is where the anchor starts.  Blocks are aligned to it, so equal
    passages lie at the same place of their blocks.  The core is what all
    passages that a block can have share, so blocks with equal passages have
    equal cores.
    """
    passages = len(data) - length + 1
    for k in range(-place // size, (passages - 1 - place) // size + 1):
        low = place + k * size
        first, end = max(0, low), min(passages, low + size)
        yield first, place - first, data[low + size - 1 : low + length], data[first : end + length - 1]


def _crowded(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated passages of very frequent anchors, found by Spark in whole blocks where it can.

    Of equal blocks, all (or all but the earliest) are repeated from end to end,
    and the earliest stands for them from then on.  Blocks that share their core
    with different ones are cut smaller and compared again, down to one passage.
    """

    def cut(size: int):
        def smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for id, body, start, place, data in zip(*(batch[c].to_pylist() for c in ("id", "body", "start", "place", "data"))):
                    if place is None:
                        place = int(_ordered(_hashed(np.frombuffer(data, np.uint8, length))).min() & np.uint64(0x1FFFFF))
                    rows += ((id, body, start + first, at, core, part) for first, at, core, part in blocks(data, place, size, length))
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.binary()) for c in columns[4:])],
                    names=["id", "body", "start", "place", "core", "data"],
                )

        return smaller

    key = ["id", "body", "start"]
    last = F.col("start") + F.octet_length("data") - length
    left = segments.dropDuplicates(key).select(*key, F.lit(None).cast("long").alias("place"), F.encode(F.col("anchor").cast("string"), "UTF-8").alias("core"), "data")
    spans = None
    for size in (None, *BLOCKS):
        if size:
            left = left.mapInArrow(cut(size), "id long, body long, start long, place long, core binary, data binary")
        left = staged(left.withColumns({"core": F.md5("core"), "code": F.md5("data")}), "blocks")
        kinds = staged(left.groupBy("core", "code").agg(F.count("*").alias("n"), F.min(F.struct(*key)).alias("least")), "kinds")
        # One row per document and content, however often the document repeats it.
        runs = F.collect_list(F.struct(F.col("start").alias("first"), last.alias("last")))
        held = left.groupBy("id", "body", "core", "code").agg(runs.alias("runs"))
        found = held.join(kinds.where("n > 1").select("core", "code", "least"), ["core", "code"])
        if keep_first:
            found = found.withColumn("runs", F.filter("runs", lambda run: F.struct("id", "body", run["first"].alias("start")) != F.col("least")))
        found = found.select("id", "body", "runs")
        spans = found if spans is None else spans.union(found)
        mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = left.join(kinds.join(mixed, "core", "left_semi").select("least.*"), key, "left_semi").select(*key, "place", "data")
    return spans


def repeated_passages(
    docs: DataFrame, length: int, keep_first: bool, id: str = "doc_id", text: str = "text", body: Column | None = None,
    coded: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
) -> DataFrame:
    """Repeated passages by document: id, body (hash of the text, if not given), ``runs`` with the ``first`` and ``last`` start of each.

    A document may have several rows, and runs may overlap.
    With ``keep_first``, the earliest occurrence by id and position is left out,
    and rows equal in id and text count as one document.  Without it, such rows
    repeat each other from end to end.  ``coded`` gets batches of id, body and
    text, and returns them with the texts to compare.
    """
    body = F.xxhash64(text) if body is None else body
    rows = docs.select(F.col(id).cast("long").alias("id"), body.alias("body"), F.col(text).alias("text"))
    if not coded:
        rows = rows.where(F.octet_length("text") >= length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Coded in the same Python process, since a second one for each task would take as much memory again.
        for batch in in_chunks(coded(batches) if coded else batches):
            found = [anchors(t.as_py().encode("utf-8", "surrogatepass"), length) for t in batch["text"]]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            keys = batch.select(["id", "body"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *(pa.array(np.concatenate([f[k] for f in found])) for k in range(3))] if found else [*keys.columns, *[pa.array([], pa.int64())] * 3],
                names=["id", "body", "start", "passages", "anchor"],
            )

    marks = staged(rows.mapInArrow(find, "id long, body long, start long, passages long, anchor long"), "anchors")
    common = marks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = marks.join(common, "anchor").groupBy("id", "body").agg(
        F.collect_set(F.struct("start", "passages", "anchor", (F.col("n") > CROWD).alias("crowded"))).alias("marks")
    )

    def slice_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id, body, text, marks in zip(*(batch[c] for c in ("id", "body", "text", "marks"))):
                data, marks = text.as_py().encode("utf-8", "surrogatepass"), marks.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([id.as_py()] * len(marks), pa.int64()), pa.array([body.as_py()] * len(marks), pa.int64()),
                     pa.array([m["start"] for m in marks], pa.int64()), pa.array([m["anchor"] for m in marks], pa.int64()),
                     pa.array([m["crowded"] for m in marks], pa.bool_()),
                     pa.array([data[m["start"] : m["start"] + m["passages"] + length - 1] for m in marks], pa.binary())],
                    names=["id", "body", "start", "anchor", "crowded", "data"],
                )

    same = (F.col("id").eqNullSafe(F.col("doc"))) & (F.col("body") == F.col("doc_body"))
    texts = rows.mapInArrow(coded, "id long, body long, text string").where(F.octet_length("text") >= length) if coded else rows
    texts = texts.withColumnsRenamed({"id": "doc", "body": "doc_body"})
    held = shared.join(texts, same).select("id", "body", "text", "marks")
    segments = held.mapInArrow(slice_out, "id long, body long, start long, anchor long, crowded boolean, data binary")
    crowds = common.where(F.col("n") > CROWD).limit(1).count() > 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("anchor", "id", "body", "start", "data"))))
        groups, size = [], 0
        for _, group in groupby(stream, key=lambda r: r[0]):
            groups.append([(-(1 << 63) if r[1] is None else r[1], *r[2:]) for r in group])
            size += sum(len(r[3]) for r in groups[-1])
            if size >= BATCH_BYTES:
                yield _spans(list(_flags(groups, length, keep_first)))
                groups, size = [], 0
        yield _spans(list(_flags(groups, length, keep_first)))

    if crowds:
        segments = staged(segments, "segments")
    met = segments.where(~F.col("crowded")).repartition("anchor").sortWithinPartitions("anchor", "id", "body", "start")
    spans = met.mapInArrow(compare, SPANS).select("id", "body", F.array(F.struct("first", "last")).alias("runs"))
    if crowds:
        least = F.coalesce("id", F.lit(-(1 << 63)))
        spans = spans.union(_crowded(segments.where("crowded").withColumn("id", least), length, keep_first))
    if not keep_first:
        # Every row has one segment that starts at 0.
        rows_each = marks.groupBy("id", "body").agg(F.count_if(F.col("start") == 0).alias("n"), F.max(F.col("start") + F.col("passages") - 1).alias("last"))
        whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), "last"))
        spans = spans.union(rows_each.where("n > 1").select(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "body", whole.alias("runs")))
    return spans


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with what is left of its text.

    ``kept`` has the remaining bytes, ``n_removed`` and ``n_spans`` tell what
    went; columns of these names are replaced.  A null text counts as empty.
    """
    spans = repeated_passages(docs, length, keep_first, id, text)
    cuts = spans.groupBy("id", "body").agg(F.sort_array(F.flatten(F.collect_list("runs"))).alias("cuts"))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    rows = docs.select(
        F.struct(*own).alias("row"), F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("key"), F.xxhash64(text).alias("hash"),
        F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("data"),
    )
    # Not marked deterministic, so that a later filter does not run the function again.
    joined = rows.join(cuts, (F.col("key") == F.col("id")) & (F.col("hash") == F.col("body")), "left")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remaining(data, cuts):
        import pandas as pd

        out = []
        for whole, runs in zip(data, cuts):
            parts, at, spans = [], 0, 0
            for run in runs if runs is not None else ():
                if run["first"] > at or not spans:
                    parts.append(whole[at : run["first"]])
                    spans += 1
                at = max(at, run["last"] + length)
            parts.append(whole[at:])
            kept = b"".join(parts)
            out.append((kept, len(whole) - len(kept), spans))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    cut = joined.select("row", F.when(F.col("cuts").isNotNull(), remaining.asNondeterministic()("data", "cuts")).otherwise(
        F.struct(F.col("data").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    ).alias("left"))
    return cut.select("row.*", "left.*")


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end.

    Words lie between ASCII spaces and control characters.  In scripts written
    without spaces (Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer),
    every character counts as a word.
    """
    text = np.frombuffer(data + b"   ", np.uint8)
    lead, second = text[:-1], text[1:]
    alone = np.flatnonzero(
        ((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xE0) & (second >= 0xB8))
        | ((lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F)) & (second >= 0x80))
    )
    inside = text > 32
    edge = np.concatenate(([True], inside[1:] != inside[:-1]))
    edge[alone] = edge[alone + 3] = True
    before = np.concatenate(([False], inside[:-1]))
    return np.flatnonzero(edge & inside), np.flatnonzero(edge & before)


def without_repeated_words(docs: DataFrame, words: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs``, its text without any ``words`` words in a row that occurred earlier.

    The earliest occurrence by id and position stays.  Spacing between words
    makes no difference.  ``n_removed`` tells how many bytes went; a column of
    this name is replaced.
    """
    from xxhash import xxh64_digest

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            out = []
            for whole in batch["text"].to_pylist():
                hashes = b"".join(xxh64_digest(whole[a:b]) for a, b in zip(*(x.tolist() for x in word_bounds(whole))))
                # Six bytes of each hash make eight characters.
                out.append(b64encode(np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, :6].tobytes()).decode())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["body"], pa.array(out, pa.string())], names=["id", "body", "text"])

    # Fewer bytes cannot hold so many words.
    long = docs.where(F.octet_length(text) >= 2 * words - 1)
    data = long.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("body"), F.encode(text, "UTF-8").alias("data"))
    spans = repeated_passages(data, words * WORD_CODE, True, "id", "data", F.col("body"), coded)
    cuts = spans.groupBy("id", "body").agg(F.sort_array(F.flatten(F.collect_list("runs"))).alias("cuts"))

    @F.pandas_udf("text string, n_removed long")
    def remaining(texts, cuts):
        import pandas as pd

        out = []
        for whole, runs in zip(texts, cuts):
            if runs is None:
                out.append((None, 0))
                continue
            data, parts, at = whole.encode("utf-8", "surrogatepass"), [], 0
            starts, ends = word_bounds(data)
            for run in runs:
                # Only whole words count: codes start at multiples of their size.
                first, last = -(-run["first"] // WORD_CODE), run["last"] // WORD_CODE
                if first <= last:
                    parts.append(data[at : starts[first]])
                    at = max(at, int(ends[last + words - 1]))
            kept = b"".join([*parts, data[at:]])
            out.append((kept.decode("utf-8", "surrogatepass"), len(data) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    own = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"), F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.xxhash64(text).alias("hash"),
    )
    joined = rows.join(cuts, (F.col("key") == F.col("id")) & (F.col("hash") == F.col("body")), "left")
    whole = F.col("row")[text]
    # Not marked deterministic, so that a later filter does not run the function again.
    cut = joined.select("row", F.when(F.col("cuts").isNotNull(), remaining.asNondeterministic()(whole, "cuts")).otherwise(
        F.struct(whole.alias("text"), F.lit(0).cast("long").alias("n_removed"))
    ).alias("left"))
    return cut.select(*(F.col("left.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in own), "left.n_removed")
