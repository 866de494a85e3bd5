"""Reading the landed feed tables.

Every feed is a Parquet table ``<root>/<name>.parquet`` (a file or a folder of
files).  Readers return lazy DataFrames; Catalyst prunes columns and pushes
filters into the Parquet scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed feeds, as the poller writes them.
FEED_TABLES = (
    "market_feed",
    "contract_feed",
    "contract_lines",
    "wallet_feed",
    "price_history",
    "type_payloads",
    "item_groups",
    "item_categories",
    "universe_nodes",
    "location_replies",
    "alliance_rosters",
    "corp_profiles",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one landed table."""
    return spark.read.parquet(table_path(root, name))


class Feeds:
    """Attribute access to the landed tables under one root: ``Feeds(spark, root).market_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def query_scan(spark: SparkSession, root: str, sql: str, tables: tuple[str, ...] = FEED_TABLES) -> DataFrame:
    """Run a SQL query over the landed tables, each visible as a view under its own name.

    The views are lazy scans, so the query's projection, filters and ``DISTINCT``
    reach the Parquet readers exactly as a DataFrame plan's would.
    """
    for name in tables:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql)
