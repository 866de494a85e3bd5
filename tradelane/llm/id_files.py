"""Token ids in files of fixed-width packed bits.

Every id takes the bits that the vocabulary needs and no more.  Documents are
written in id order in blocks; a block holds whole documents, so one row
answers for a document, and the ids of any range start at a known bit.  Eight
ids always fill ``width`` whole bytes, which makes packing and unpacking a few
numpy operations over all groups of eight at once.

The files are Parquet with a binary ``payload``: Spark writes them to any
store, retries lost tasks without leaving half a file, and skips blocks by the
smallest and largest document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelane.llm.token_ids import encoder, in_chunks

BLOCK_IDS = 1 << 18


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive little-endian bit fields, filled up to a multiple of eight ids."""
    groups = -(-len(ids) // 8)
    lanes = np.zeros(groups * 8, np.uint64)
    lanes[: len(ids)] = ids
    lanes = lanes.reshape(groups, 8)
    out = np.zeros((groups, width), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * width, 8)
        field = lanes[:, k] << np.uint64(shift)
        for b in range(byte, -(-(k + 1) * width // 8)):
            out[:, b] |= (field & np.uint64(255)).astype(np.uint8)
            field >>= np.uint64(8)
    return out.tobytes()


def unpack(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only the bytes that hold them."""
    first, last = start // 8, -(-(start + count) // 8)
    groups = np.frombuffer(payload, np.uint8, (last - first) * width, first * width).reshape(-1, width)
    out = np.empty((last - first, 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * width, 8)
        field = np.zeros(last - first, np.uint64)
        for n, b in enumerate(range(byte, -(-(k + 1) * width // 8))):
            field |= groups[:, b].astype(np.uint64) << np.uint64(8 * n)
        out[:, k] = (field >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - 8 * first :][:count]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write blocks in ascending id order.

    A null text is an empty one.  Rows with a null id come first; rows that share
    an id are all written.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = bits_for(encode.tokenizer.get_vocab_size())
        shard, written = TaskContext.get().partitionId(), 0
        docs, held = [], []

        def block() -> pa.RecordBatch:
            nonlocal written
            lengths = [len(h) // 4 for h in held]
            ids = np.frombuffer(b"".join(held), "<u4")
            row = {
                "shard": [shard], "first_id": [written], "width": [width], "docs": [list(docs)],
                "lengths": [lengths], "payload": [pack(ids, width)],
                "min_doc": [min((d for d in docs if d is not None), default=None)],
                "max_doc": [max((d for d in docs if d is not None), default=None)],
            }
            written += len(ids)
            docs.clear()
            held.clear()
            return pa.RecordBatch.from_pydict(row, schema=SCHEMA)

        size = 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_chunks(batches):
            for doc, ids in zip(batch["id"].to_pylist(), encode.encode_all(batch["text"])):
                docs.append(doc)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    size = 0
        if docs:
            yield block()

    # The text's hash spreads rows that share an id over several ranges.
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    ordered.mapInArrow(blocks, COLUMNS).write.parquet(path)


COLUMNS = (
    "shard int, first_id long, width int, docs array<long>, lengths array<long>, payload binary, min_doc long, max_doc long"
)
SCHEMA = pa.schema([
    ("shard", pa.int32()), ("first_id", pa.int64()), ("width", pa.int32()), ("docs", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("payload", pa.binary()), ("min_doc", pa.int64()), ("max_doc", pa.int64()),
])


def read_ids(spark: SparkSession, path: str, doc: int | None = None) -> DataFrame:
    """The documents in the files: doc_id, start (ids of all earlier documents), ids (32-bit, little-endian).

    With ``doc``, only the blocks that can hold that document are read.
    """
    blocks = spark.read.schema(COLUMNS).parquet(path)
    totals = blocks.groupBy("shard").agg(F.max(F.col("first_id") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row per file, so a single window over all of them stays small.
    base = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = blocks if doc is None else blocks.where((F.col("min_doc") <= doc) & (F.col("max_doc") >= doc))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, out = 0, []
                # All ids of a block are unpacked at once, unless one document is wanted.
                whole = unpack(row["payload"], row["width"], 0, sum(row["lengths"])).astype("<u4") if doc is None else None
                for name, n in zip(row["docs"], row["lengths"]):
                    if doc is None or name == doc:
                        ids = whole[at : at + n] if doc is None else unpack(row["payload"], row["width"], at, n).astype("<u4")
                        out.append((name, row["base"] + row["first_id"] + at, ids.tobytes()))
                    at += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    placed = wanted.join(totals.select("shard", base.alias("base")), "shard")
    return placed.select("base", "first_id", "width", "docs", "lengths", "payload").mapInArrow(documents, "doc_id long, start long, ids binary")
