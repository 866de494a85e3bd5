"""Geography: regions, constellations and solar systems flattened to one row per system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import empty_to_null
from tradelane.operators.dedup import first_per_key

GEOGRAPHY_COLUMNS = (
    "system_id",
    "constellation_id",
    "region_id",
    "system_name",
    "system_position",
    "system_planets",
    "security_class",
    "security_status",
    "star_id",
    "stargates",
    "constellation_name",
    "constellation_position",
    "region_des",
    "region_name",
)


def listed_systems(nodes: DataFrame) -> DataFrame:
    """Every (system, constellation, region) reached by following the child-id lists down.

    Two ``explode`` + equi-join steps; the map is a fixed reference list, so
    each step is small.
    """
    regions = nodes.where(F.col("kind") == "region").select(
        F.col("node_id").alias("region_id"),
        F.col("name").alias("region_name"),
        F.col("description").alias("region_des"),
        F.explode("children").alias("constellation_id"),
    )
    constellations = nodes.where(F.col("kind") == "constellation").select(
        F.col("node_id").alias("constellation_id"),
        F.col("name").alias("constellation_name"),
        F.to_json("position").alias("constellation_position"),
        F.col("children").alias("systems"),
    )
    return regions.join(constellations, "constellation_id").select(
        "region_id",
        "region_name",
        "region_des",
        "constellation_id",
        "constellation_name",
        "constellation_position",
        F.explode("systems").alias("system_id"),
    )


def build_geography(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per reachable system node, listed system ids that have no node).

    A system listed twice gives one row: the listing whose constellation is the
    system's own parent wins, then the lowest constellation and region id.
    Positions become JSON objects and id lists JSON arrays; an empty security
    class becomes null.
    """
    listed = listed_systems(nodes).where(F.col("system_id").isNotNull())
    systems = nodes.where(F.col("kind") == "system").select(
        F.col("node_id").alias("system_id"),
        F.col("parent_id"),
        F.col("name").alias("system_name"),
        F.to_json("position").alias("system_position"),
        F.to_json("planets").alias("system_planets"),
        empty_to_null("security_class").alias("security_class"),
        "security_status",
        "star_id",
        F.to_json("stargates").alias("stargates"),
    )
    reached = listed.join(systems, "system_id")
    rows = first_per_key(
        reached,
        ["system_id"],
        [
            (F.col("constellation_id") == F.col("parent_id")).desc_nulls_last(),
            F.col("constellation_id").asc(),
            F.col("region_id").asc(),
        ],
    ).select(*GEOGRAPHY_COLUMNS)
    failures = listed.select("system_id").distinct().join(systems.select("system_id"), "system_id", "left_anti")
    return rows, failures
