"""A uniform shuffle of a corpus of any size into equal shards.

The first pass scatters rows over buckets by a seeded hash of their place in
the input, so equal rows spread like any others and every bucket fits in
memory.  The second pass applies a Fisher-Yates shuffle to each bucket and
writes it.  Buckets laid end to end are the shuffled corpus; shards are equal
stretches of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelane.llm.staging import staged

BUCKET_BYTES = 32 << 20


def shuffled(docs: DataFrame, text: str = "text", seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` in random order: two more columns, ``bucket`` and ``place``, give each row's position.

    The order depends on the seed and on how the input is split into files.
    Every row is kept, repeated ones and those full of nulls too.  Columns named
    ``bucket`` or ``place`` are replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("bucket", "place")]
    rows = docs.select(F.struct(*own).alias("row"), F.monotonically_increasing_id().alias("at"))
    size = docs.select(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("n")).first()["n"] or 0
    scattered = rows.withColumn("draw", F.xxhash64(F.lit(seed), "at")).repartition(size // bucket_bytes + 1, "draw")
    plain = scattered.select("row.*", F.col("at").alias("place"))

    def fisher_yates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table, bucket = pa.Table.from_batches(held), TaskContext.get().partitionId()
        # Rows arrive in any order; sorting first makes a repeated task give the same result.
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        np.random.default_rng([seed, bucket]).shuffle(order)
        for start in range(0, len(order), 2000):
            part = table.take(pa.array(order[start : start + 2000]))
            n = len(part)
            part = part.set_column(part.num_columns - 1, "place", pa.array(np.arange(start, start + n)))
            yield from part.append_column("bucket", pa.array(np.full(n, bucket, np.int32))).combine_chunks().to_batches()

    fields = [f for f in docs.schema.fields if f.name not in ("bucket", "place")]
    schema = T.StructType([*fields, T.StructField("place", T.LongType()), T.StructField("bucket", T.IntegerType())])
    return staged(plain.mapInArrow(fisher_yates, schema), "shuffled")


def sharded(docs: DataFrame, shards: int, text: str = "text", seed: int = 17) -> DataFrame:
    """Shuffled rows with ``shard`` (from 0) and ``slot``, gapless in each shard.

    Shards differ by one row at most.  Write the result partitioned by ``shard``.
    Columns named ``bucket``, ``place``, ``shard`` or ``slot`` are replaced or left out; all others stay.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("bucket", "place", "shard", "slot")]
    rows = shuffled(docs, text, seed).select(F.struct(*own).alias("row"), "bucket", "place")
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    # One row per bucket.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that the join is planned by its true size: while it is small, the rows are not shuffled again.
    starts = staged(counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "starts")
    total = rows.count()
    placed = rows.join(starts, "bucket").withColumn("rank", F.col("base") + F.col("place"))
    placed = placed.withColumn("shard", F.expr(f"CAST(rank * {shards} DIV {max(total, 1)} AS int)"))
    first = F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")
    return placed.select("row.*", "shard", (F.col("rank") - first).alias("slot"))
