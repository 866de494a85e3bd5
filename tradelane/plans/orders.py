"""Market orders: the current snapshot, the owners' own orders, and order lifecycles.

The market feed holds one row per order listing per poll, from three feeds:
regional pages (``feed_rank`` 0), player-structure pages (1) and the owners'
own orders (2, feed 'character').  One order repeats across polls, on two pages
of one poll, and in both the regional and the structure feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelane.functions.columns import utc_timestamp
from tradelane.operators.dedup import first_per_key
from tradelane.schemas import flat_schema
from tradelane.sources.responses import json_records
from tradelane.sources.store import TableStore, merge_batch

REGIONAL_FEED = 0
STRUCTURE_FEED = 1
CHARACTER_FEED = "character"

# Where a sighting sits in a poll; the lowest wins, so a regional copy beats a
# structure copy and an earlier page beats a later one.
SIGHTING_ORDER = ("feed_rank", "page", "pos")

# Columns of the market orders and own orders tables, in table order.
ORDER_COLUMNS = (
    "order_id",
    "type_id",
    "location_id",
    "is_buy_order",
    "price",
    "volume_total",
    "volume_remain",
    "min_volume",
    "range",
    "duration",
    "issued",
    "last_update",
)


def book_feed_rows(market_feed: DataFrame) -> DataFrame:
    """Sightings from the regional and structure feeds (all polls)."""
    return market_feed.where(F.col("feed_rank").isin(REGIONAL_FEED, STRUCTURE_FEED))


def newest_poll(rows: DataFrame) -> DataFrame:
    """The rows of the newest poll among ``rows``.

    The newest time is a scalar subquery; Spark evaluates it first and pushes
    the equality into the Parquet scan (and would prune a ``polled_at``
    partitioned table down to one folder).
    """
    newest = rows.agg(F.max("polled_at")).scalar()
    return rows.where(F.col("polled_at") == newest)


def current_sightings(market_feed: DataFrame) -> DataFrame:
    """One raw sighting per order from the newest book poll, regional copy first.

    All feed columns are kept, so callers can still tell which feed won.
    """
    rows = newest_poll(book_feed_rows(market_feed))
    return first_per_key(rows, ["order_id"], [F.col(c).asc() for c in SIGHTING_ORDER])


def _typed_orders(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"issued": utc_timestamp("issued"), "last_update": F.col("polled_at")}
    ).select(*ORDER_COLUMNS)


def order_snapshot(market_feed: DataFrame) -> DataFrame:
    """The current order book: one row per order from the newest regional/structure poll."""
    return _typed_orders(current_sightings(market_feed))


def own_orders_snapshot(market_feed: DataFrame) -> DataFrame:
    """The owners' open orders as of their newest poll; repeats within the poll are kept."""
    rows = newest_poll(market_feed.where(F.col("feed") == CHARACTER_FEED))
    return _typed_orders(rows)


LIFECYCLE_FIRST_FIELDS = (
    "type_id",
    "location_id",
    "is_buy_order",
    "price",
    "volume_total",
    "range",
    "duration",
    "issued",
)


POLL_SCHEMA = flat_schema("polled_at timestamp_ntz, number bigint")


def numbered_polls(store: TableStore, market_feed: DataFrame, table: str = "polls") -> DataFrame:
    """Give every poll not met before the next number; return all polls with their numbers."""
    known = store.read_appended(table, POLL_SCHEMA)
    times = book_feed_rows(market_feed).select(F.col("polled_at").cast("timestamp_ntz").alias("polled_at")).distinct()
    last = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).scalar()
    # One row per poll, so a single window over all new ones stays small.
    number = (F.row_number().over(Window.orderBy("polled_at")) - 1 + last).cast("long")
    store.append(table, times.join(known, "polled_at", "left_anti").withColumn("number", number))
    return store.read_appended(table, POLL_SCHEMA)


def lifecycle_state(market_feed: DataFrame, polls: DataFrame) -> DataFrame:
    """What a batch of polls tells about each order, in a form that merges with other batches.

    The first sighting is the earliest poll, then the lowest (feed_rank, page,
    pos); the last sighting is the latest poll, then again the lowest
    (feed_rank, page, pos).  ``polls`` is the set of polls that listed the order:
    a bit for each poll number, 64 to a map entry.

    The rows are shuffled once, by ``order_id``.  Both aggregation levels run on
    that partitioning without another exchange: per order and poll, keeping the
    poll's lowest sighting, then per order.  An order appears
    at most a few times per poll, so grouping by order alone cannot concentrate a
    large share of the rows.
    """
    rows = book_feed_rows(market_feed).withColumn("polled_at", F.col("polled_at").cast("timestamp_ntz")).repartition("order_id")
    in_poll = F.struct(*SIGHTING_ORDER)
    per_poll = rows.groupBy("order_id", "polled_at").agg(
        F.min_by(F.struct(*LIFECYCLE_FIRST_FIELDS), in_poll).alias("first"),
        F.min_by(F.col("volume_remain"), in_poll).alias("volume_remain"),
        F.min(in_poll).alias("place"),
    )
    seen = F.struct("polled_at", "place.*")
    # Greater is later; within a poll, a lower place wins.
    last_seen = F.struct("polled_at", *[(-F.col(f"place.{c}")).alias(c) for c in SIGHTING_ORDER])
    # A poll every five minutes makes 100,000 rows of 16 bytes a year.
    numbered = per_poll.join(F.broadcast(polls), "polled_at").withColumns({"seen": seen, "last_seen": last_seen})
    per_order = numbered.groupBy("order_id").agg(
        F.min_by("first", "seen").alias("first"), F.min("seen").alias("first_seen"),
        F.max_by("volume_remain", "last_seen").alias("volume_remain"), F.max("last_seen").alias("last_seen"),
        F.collect_list("number").alias("numbers"),
    )
    word = lambda number: F.floor(number / 64).cast("long")
    bit = lambda number: F.call_function("shiftleft", F.lit(1).cast("long"), (number % 64).cast("int"))
    in_word = lambda w: F.filter("numbers", lambda number: word(number) == w)
    bits = lambda w: F.reduce(in_word(w), F.lit(0).cast("long"), lambda all_bits, number: all_bits.bitwiseOR(bit(number)))
    words = F.array_distinct(F.transform("numbers", word))
    return per_order.withColumn("polls", F.map_from_entries(F.transform(words, lambda w: F.struct(w, bits(w))))).drop("numbers")


def merge_lifecycles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Both states as one; batches merge in any order, and one that comes again changes nothing."""
    both = lambda _word, a, b: F.coalesce(a, F.lit(0)).bitwiseOR(F.coalesce(b, F.lit(0)))
    # Each order has one row on either side, so the list holds two sets at most.
    polls = F.reduce(
        F.collect_list("polls"), F.create_map().cast(stored.schema["polls"].dataType), lambda a, b: F.map_zip_with(a, b, both)
    )
    return stored.unionByName(batch).groupBy("order_id").agg(
        F.min_by("first", "first_seen").alias("first"), F.min("first_seen").alias("first_seen"),
        F.max_by("volume_remain", "last_seen").alias("volume_remain"), F.max("last_seen").alias("last_seen"), polls.alias("polls"),
    )


def order_lifecycle(state: DataFrame) -> DataFrame:
    """Every order's first-seen fields, first and last poll, latest volume and number of polls."""
    n_polls = F.reduce(F.map_values("polls"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return state.withColumn("n_polls", n_polls).select(
        "order_id",
        *[F.col(f"first.{c}").alias(c) for c in LIFECYCLE_FIRST_FIELDS if c != "issued"],
        utc_timestamp("first.issued").alias("issued"),
        "volume_remain",
        F.col("first_seen.polled_at").alias("create_date"),
        F.when(F.col("n_polls") > 1, F.col("last_seen.polled_at")).alias("update_date"),
        "n_polls",
    )


def load_lifecycles(store: TableStore, market_feed: DataFrame) -> DataFrame:
    """Take a batch of polls into the kept lifecycles and return them all."""
    batch = lifecycle_state(market_feed, numbered_polls(store, market_feed))
    return order_lifecycle(merge_batch(store, "order_lifecycle", batch, ["order_id"], merge_lifecycles))


def page_gaps(market_feed: DataFrame) -> DataFrame:
    """Missing pages of each regional poll: pages 1..highest seen with no row.

    Distinct pages are found with one aggregation; the expected pages are
    generated per (poll, region) from the highest page only, and an anti join
    leaves the gaps.  No page list is collected into one row.
    """
    pages = (
        market_feed.where((F.col("feed_rank") == REGIONAL_FEED) & F.col("region_id").isNotNull())
        .select("polled_at", "region_id", "page")
        .distinct()
    )
    expected = (
        pages.groupBy("polled_at", "region_id")
        .agg(F.max("page").alias("last_page"))
        .where(F.col("last_page") >= 1)
        .select("polled_at", "region_id", F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("page"))
    )
    return expected.join(pages, ["polled_at", "region_id", "page"], "left_anti")


def snapshot_dedup_audit(market_feed: DataFrame) -> DataFrame:
    """Per book poll: raw rows, distinct orders, duplicates removed and structure rows."""
    return (
        book_feed_rows(market_feed)
        .groupBy("polled_at")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.when(F.col("feed_rank") == STRUCTURE_FEED, 1)).alias("structure_rows"),
        )
        .select(
            "polled_at",
            "raw_rows",
            "orders",
            (F.col("raw_rows") - F.col("orders")).alias("duplicates"),
            "structure_rows",
        )
    )


# Price-history endpoint: region in the path, item as the type_id parameter.
HISTORY_URL_TEMPLATE = "https://market.example.net/v3/markets/%d/history/?datasource=main&type_id=%d"


def history_requests(market_feed: DataFrame, url_template: str = HISTORY_URL_TEMPLATE) -> DataFrame:
    """One history request per (region, item) traded in the current regional book."""
    rows = current_sightings(market_feed)
    return (
        rows.where((F.col("feed_rank") == REGIONAL_FEED) & F.col("region_id").isNotNull())
        .select("region_id", "type_id")
        .distinct()
        .withColumn("url", F.format_string(url_template, F.col("region_id"), F.col("type_id")))
    )


# Order listing endpoint: region in the path, page as a parameter.
ORDER_URL_TEMPLATE = "https://market.example.net/v3/markets/%d/orders/?datasource=main&order_type=all&page=%d"


def next_order_pages(market_feed: DataFrame, url_template: str = ORDER_URL_TEMPLATE) -> DataFrame:
    """One request per region and page, up to the highest page of the region's newest poll."""
    regional = market_feed.where((F.col("feed_rank") == REGIONAL_FEED) & F.col("region_id").isNotNull())
    # The greatest (poll, page) pair is the highest page of the newest poll.
    last = regional.groupBy("region_id").agg(F.max(F.struct("polled_at", "page")).alias("last")).where("last.page >= 1")
    pages = last.select("region_id", F.explode(F.sequence(F.lit(1), F.col("last.page"))).alias("page"))
    return pages.withColumn("url", F.format_string(url_template, F.col("region_id"), F.col("page")))


# One market order as the order pages deliver it.
ORDER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("system_id", T.LongType()),
        T.StructField("is_buy_order", T.BooleanType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume_total", T.LongType()),
        T.StructField("volume_remain", T.LongType()),
        T.StructField("min_volume", T.LongType()),
        T.StructField("range", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("issued", T.StringType()),
    ]
)

# Tags every order page response carries: which poll, feed, region and page it answers.
PAGE_TAGS = ("polled_at", "feed_rank", "region_id", "page")

# Columns of decoded feed rows, in order.
FEED_ROW_COLUMNS = (
    "order_id",
    "feed_rank",
    "region_id",
    "page",
    "pos",
    "type_id",
    "location_id",
    "system_id",
    "is_buy_order",
    "price",
    "volume_total",
    "volume_remain",
    "min_volume",
    "range",
    "duration",
    "issued",
    "polled_at",
)


def decode_order_pages(
    responses: DataFrame,
    record_schema: T.StructType = ORDER_RECORD_SCHEMA,
    position: str | None = "pos",
) -> tuple[DataFrame, DataFrame]:
    """Order page responses into feed rows; returns ``(rows, rejects)``.

    Each response carries :data:`PAGE_TAGS`, a ``status`` and a JSON ``body``.
    ``position`` names the column that receives each order's place in its page
    array; pass None when ``record_schema`` already holds a ``pos`` field.
    """
    rows, rejects = json_records(responses, record_schema, carry=PAGE_TAGS, index=position)
    return rows.select(*FEED_ROW_COLUMNS), rejects
