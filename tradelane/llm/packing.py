"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of tokens.  Deficit round-robin serves the queues: a
sequence adds each source's share of its tokens to that source's counter, the
source gives the whole part, and the fraction is carried into the next
sequence.  The counters have a closed form, so any task can tell what a
source's n-th token meets without going through the sequences before it, and
deficits carry over partitions as they do over sequences.

Documents are cut freely and every token is used exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.llm.staging import staged
from tradelane.llm.token_ids import encoder, in_chunks

# Keeps the products of the closed form within 64 bits.
MAX_WINDOWS = 1 << 31


@dataclass(frozen=True)
class Phase:
    """A run of ``windows`` sequences with the same mixture.

    ``taken[j]`` tokens come from queue ``j``, starting at its token ``start[j]``.
    """

    first: int
    windows: int
    start: tuple[int, ...]
    taken: tuple[int, ...]

    def served(self, tokens: int, window: np.ndarray) -> np.ndarray:
        """Whole tokens given after ``window`` sequences by queues that give ``tokens`` in the phase."""
        whole, rest = divmod(tokens, self.windows)
        return whole * window + rest * window // self.windows


def schedule(queues: list[int], length: int, shares: list[float] | None = None) -> list[Phase]:
    """Phases that empty all queues into sequences of ``length`` tokens.

    Without ``shares``, every sequence has the mixture of the whole corpus.  With
    them, a phase ends when a queue runs dry, and the others go on in proportion.
    """
    left, start, first, phases = list(queues), [0] * len(queues), 0, []
    shares = shares or [float(q) for q in queues]
    while total := sum(left):
        live = [j for j, n in enumerate(left) if n]
        weight = sum(shares[j] for j in live)
        lasts = min(left[j] * weight / shares[j] for j in live) if total > length else 0
        windows = min(MAX_WINDOWS, max(1, round(lasts) // length))
        room = min(total, windows * length)
        taken = [0] * len(queues)
        # The scarcest queues first: what one cannot give, the later ones do.
        for k, j in enumerate(sorted(live, key=lambda j: left[j] / shares[j])):
            taken[j] = min(left[j], round(room * shares[j] / weight)) if k < len(live) - 1 else min(left[j], room)
            room -= taken[j]
            weight -= shares[j]
        for j in live:  # rounding may leave the last queue short
            more = min(room, left[j] - taken[j])
            taken[j], room = taken[j] + more, room - more
        phases.append(Phase(first, windows, tuple(start), tuple(taken)))
        first += windows
        start = [a + t for a, t in zip(start, taken)]
        left = [n - t for n, t in zip(left, taken)]
    return phases


def cut(phases: list[Phase], queue: int, begin: int, length: int) -> list[tuple[int, int, int, int]]:
    """Pieces of the tokens ``begin`` to ``begin + length`` of a queue: start, length, sequence, offset."""
    pieces, at, end = [], begin, begin + length
    for phase in phases:
        low, taken = phase.start[queue], phase.taken[queue]
        if at >= end or not taken or low + taken <= at:
            continue
        stop = min(end, low + taken)
        before = sum(phase.taken[:queue])
        first = max(0, (at - low) * phase.windows // taken - 2)
        last = min(phase.windows, (stop - low) * phase.windows // taken + 3)
        window = np.arange(first, last + 1)
        ahead = phase.served(before, window)
        given = phase.served(before + taken, window) - ahead
        edges = np.clip(given + low, at, stop)
        for k in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
            offset = int(ahead[k + 1] - ahead[k] + edges[k] - low - given[k])
            pieces.append((int(edges[k]) - begin, int(edges[k + 1] - edges[k]), phase.first + first + k, offset))
        at = stop
    return pieces


def encoded(docs: DataFrame, tokenizer: str, end_id: int, id: str, text: str, source: str) -> DataFrame:
    """Token ids of every document, with its place among its task's documents of that source."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), {}
        for batch in in_chunks(batches):
            ids = [i + end for i in words.encode_all(batch["text"])]
            before = []
            for name, i in zip(batch["source"].to_pylist(), ids):
                before.append(seen.get(name, 0))
                seen[name] = before[-1] + len(i) // 4
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["source"], pa.array(np.full(n, part, np.int32)), pa.array(before, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc", "source", "part", "before", "tokens", "ids"],
            )

    rows = docs.select(F.col(id).alias("doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return staged(rows.mapInArrow(encode, f"doc {kind}, source string, part int, before long, tokens long, ids binary"), "encoded")


def packed(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, shares: Mapping[str, float] | None = None,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Pieces of all documents: doc, source, start, length, doc_tokens, sequence_id, offset, ids.

    ``shares`` gives sources their part of each sequence; sources it leaves out
    share what they hold.  Each share must reach one token a sequence.  Sources
    with fewer tokens than there are sequences form one queue, so there are
    never more queues than tokens in a sequence.  A null source is the empty
    name, a null text an empty document that only holds ``end_id``.
    """
    rows = encoded(docs, tokenizer, end_id, id, text, source)
    parts = rows.groupBy("part", "source").agg(F.sum("tokens").alias("tokens"))
    total = parts.agg(F.sum("tokens").alias("n")).first()["n"] or 0
    named = F.col("source").isin(list(shares)) if shares else F.lit(False)
    large = F.sum("tokens").over(Window.partitionBy("source")) >= -(-total // length)
    queued = staged(parts.withColumn("queue", F.when(named | large, F.concat(F.lit("="), "source")).otherwise("rest")), "queues")

    sizes = {r["queue"]: r["n"] for r in queued.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    rest = sizes.get("rest", 0)
    if len(sizes) > 1 and 0 < rest < -(-total // length):  # too little for a queue of its own
        largest = max((q for q in sizes if q != "rest"), key=sizes.get)
        sizes[largest] += sizes.pop("rest")
        queued = queued.withColumn("queue", F.when(F.col("queue") == "rest", largest).otherwise(F.col("queue")))
    names = sorted(sizes)
    wanted = None
    if shares:
        free = max(1.0 - sum(shares.values()), 1e-3)
        others = sum(n for q, n in sizes.items() if q[1:] not in shares or q == "rest") or 1
        wanted = [shares[q[1:]] if q != "rest" and q[1:] in shares else free * sizes[q] / others for q in names]
        if min(wanted, default=1) * length < sum(wanted):
            raise ValueError("every share must reach one token a sequence")
    phases = schedule([sizes[q] for q in names], length, wanted)
    number = {q: i for i, q in enumerate(names)}

    # A queue runs through the parts in turn, and through its sources within a part.
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    by_part = queued.groupBy("queue", "part").agg(F.sum("tokens").alias("n"))
    by_part = by_part.select("queue", "part", F.coalesce(F.sum("n").over(earlier("queue").orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("tokens").over(earlier("queue", "part").orderBy("source")), F.lit(0))
    bases = queued.withColumn("within", within).join(by_part, ["queue", "part"]).select(
        "part", "source", "queue", (F.col("base") + F.col("within")).alias("base")
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            columns = (batch[c].to_pylist() for c in ("queue", "begin", "tokens", "ids"))
            for i, (queue, begin, tokens, ids) in enumerate(zip(*columns)):
                for start, n, sequence, offset in cut(phases, number[queue], begin, tokens):
                    rows.append(i)
                    out.append((start, n, sequence, offset, ids[4 * start : 4 * (start + n)]))
            start, n, sequence, offset, ids = zip(*out) if out else [()] * 5
            kept = batch.select(["doc", "source", "tokens"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, pa.int64()) for c in (start, n, sequence, offset)), pa.array(ids, pa.binary())],
                names=["doc", "source", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"],
            )

    kind = rows.schema["doc"].dataType.simpleString()
    placed = rows.join(bases, ["part", "source"]).select("doc", "source", "queue", (F.col("base") + F.col("before")).alias("begin"), "tokens", "ids")
    return placed.mapInArrow(
        pieces, f"doc {kind}, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("doc", id)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, 32-bit little-endian, in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
