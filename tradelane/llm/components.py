"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.llm.staging import staged


def _star(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least of them and itself.

    The least neighbour comes from an aggregation with partial results, so a
    node with very many edges gathers nowhere.
    """
    both = edges if smaller_only else edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = both.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node with an edge.

    ``edges`` has two columns of one comparable type.  Large-star and small-star
    steps alternate until nothing changes; each round is written to the shared
    folder, so the plan stays short and lost executors cost one round.
    """
    a, b = edges.columns
    # Written first, since each step reads the edges several times and finding them may be costly.
    now = staged(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "edges")
    seen = None
    while True:
        now = staged(_star(_star(now, False), True), "components")
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        seen = mark
