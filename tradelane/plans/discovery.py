"""Keys referenced by the feeds but not loaded yet: the work list of the next fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.operators.dedup import distinct_keys


def unknown_item_types(type_payloads: DataFrame, **sources: DataFrame) -> DataFrame:
    """Item ids seen in the named tables but absent from the loaded payloads.

    Each source is reduced to its distinct ids on the executors before anything
    is shuffled; ``seen_in`` lists the sources (at most a handful of names) in
    ascending order.
    """
    seen = None
    for name, df in sources.items():
        ids = distinct_keys(df, "type_id").withColumn("source", F.lit(name))
        seen = ids if seen is None else seen.unionByName(ids)
    # A type is fetched again and again; one row per loaded type keeps the anti join's shuffle small.
    loaded = type_payloads.select("type_id").distinct()
    return (
        seen.join(loaded, "type_id", "left_anti")
        .groupBy("type_id")
        .agg(F.sort_array(F.collect_set("source")).alias("seen_in"))
    )
