"""Item types, groups, categories and the eleven-column item catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import (
    META_GROUP_ATTRIBUTE,
    META_LEVEL_ATTRIBUTE,
    TECH_LEVEL_ATTRIBUTE,
    attribute_level,
)
from tradelane.operators.dedup import first_per_key

ITEM_TYPE_COLUMNS = (
    "type_id",
    "name",
    "description",
    "group_id",
    "packaged_volume",
    "volume",
    "metalevel",
    "techlevel",
    "metagroup",
    "last_update",
)

CATALOG_COLUMNS = (
    "type_id",
    "type_name",
    "group_id",
    "group_name",
    "category_id",
    "cat_name",
    "packaged_volume",
    "volume",
    "metalevel",
    "techlevel",
    "metagroup",
)


def item_types(type_payloads: DataFrame) -> DataFrame:
    """One typed row per item: the earliest fetched payload, with its levels extracted."""
    first = first_per_key(type_payloads, ["type_id"], [F.col("fetched_at").asc()])
    return first.select(
        "type_id",
        "name",
        "description",
        "group_id",
        "packaged_volume",
        "volume",
        attribute_level("dogma_attributes", META_LEVEL_ATTRIBUTE).alias("metalevel"),
        attribute_level("dogma_attributes", TECH_LEVEL_ATTRIBUTE).alias("techlevel"),
        attribute_level("dogma_attributes", META_GROUP_ATTRIBUTE).alias("metagroup"),
        F.col("fetched_at").alias("last_update"),
    )


def item_groups(groups_feed: DataFrame) -> DataFrame:
    """The groups table: payloads without their member lists, exact duplicates removed."""
    return groups_feed.select("group_id", "name", "category_id", "published").distinct()


def item_categories(categories_feed: DataFrame) -> DataFrame:
    """The categories table: payloads without their member lists, exact duplicates removed."""
    return categories_feed.select("category_id", "name", "published").distinct()


def item_catalog(types: DataFrame, groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Types left-joined to their group and the group's category.

    Groups and categories are short reference lists: Spark broadcasts them when
    their estimated size is under its threshold and shuffles otherwise.  A type
    with an unknown group, or a group with an unknown category, keeps its row
    with nulls; null keys never match.
    """
    g = groups.select(
        "group_id", F.col("name").alias("group_name"), "category_id"
    )
    c = categories.select("category_id", F.col("name").alias("cat_name"))
    return (
        types.join(g, "group_id", "left")
        .join(c, "category_id", "left")
        .select(
            "type_id",
            F.col("name").alias("type_name"),
            *CATALOG_COLUMNS[2:],
        )
    )


def uncategorized_types(catalog: DataFrame) -> DataFrame:
    """Catalog items with no name or no category, which the hauling reports leave out."""
    return catalog.where(F.col("type_name").isNull() | F.col("cat_name").isNull()).select(
        "type_id",
        "group_id",
        "category_id",
        F.when(F.col("group_name").isNull(), F.lit("no_group"))
        .when(F.col("cat_name").isNull(), F.lit("no_category"))
        .otherwise(F.lit("no_name"))
        .alias("reason"),
    )
