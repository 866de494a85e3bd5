"""Order-book summaries and the four hauling reports between the hub and the outpost.

The book is summarised per side, item and location; a hauling report pairs two
slices of it (an origin market and side, a destination market and side) and
ranks items by margin per unit.  Aggregation happens before pairing: each report
is one aggregation keyed by ``type_id`` over the two markets' orders, with a
conditional measure per slice, so there is no self-join and no pairing of
individual orders.  Partial aggregation on the map side keeps a hot item (or the
hub, a third of all orders) from concentrating raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.functions.columns import freight_profit, ratio, resolve_system

# The trade hub (a station) and the remote outpost (a player structure).
HUB = 60008123
OUTPOST = 1030000000417
# Freight paid per unit of packaged volume when hauling into the outpost.
FREIGHT_RATE = 1400.0

BOOK_COLUMNS = (
    "is_buy_order",
    "type_id",
    "location_id",
    "name",
    "type_name",
    "cat_name",
    "volume",
    "price_min",
    "price_max",
    "order_count",
)

REPORT_CATALOG_COLUMNS = (
    "type_name",
    "group_name",
    "cat_name",
    "packaged_volume",
    "volume",
    "metalevel",
    "techlevel",
    "metagroup",
)
SLICE_MEASURES = ("name", "volume", "price_min", "price_max", "order_count")


def book_measures(mask: Column | None = None, prefix: str = "") -> list[Column]:
    """Remaining volume (0 if none), lowest and highest price, and order count.

    With ``mask`` the measures cover only the rows where it holds.
    """
    def pick(c: Column) -> Column:
        return c if mask is None else F.when(mask, c)

    return [
        F.coalesce(F.sum(pick(F.col("volume_remain"))), F.lit(0)).alias(f"{prefix}volume"),
        F.min(pick(F.col("price"))).alias(f"{prefix}price_min"),
        F.max(pick(F.col("price"))).alias(f"{prefix}price_max"),
        F.count(pick(F.lit(1))).alias(f"{prefix}order_count"),
    ]


def named_items(catalog: DataFrame, *columns: str) -> DataFrame:
    """Catalog rows the book keeps: items with a name and a category."""
    return catalog.where(F.col("type_name").isNotNull() & F.col("cat_name").isNotNull()).select(
        "type_id", *columns
    )


def named_locations(directory: DataFrame) -> DataFrame:
    """Directory rows the book keeps: locations with a name."""
    return directory.where(F.col("name").isNotNull()).select("location_id", "name")


def book_summary(snapshot: DataFrame, catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Per side, item and location: volume, price range and order count.

    Orders are aggregated first; the (much smaller) aggregate then meets the
    catalog and the directory, with the join strategy left to Spark's size
    estimates and adaptive execution.  Keys are the
    grouping keys, so dropping unnamed items and locations after aggregating
    drops exactly the rows an earlier join would have dropped.
    """
    measures = (
        snapshot.where(F.col("is_buy_order").isNotNull())
        .groupBy("is_buy_order", "type_id", "location_id")
        .agg(*book_measures())
    )
    return (
        measures.join(named_items(catalog, "type_name", "cat_name"), "type_id")
        .join(named_locations(directory), "location_id")
        .select(*BOOK_COLUMNS)
    )


def market_book(
    snapshot: DataFrame, catalog: DataFrame, directory: DataFrame, locations: tuple[int, ...] = (HUB, OUTPOST)
) -> DataFrame:
    """:func:`book_summary` for a few markets; the filter reaches the orders before aggregating."""
    in_markets = F.col("location_id").isin(*locations)
    return book_summary(snapshot.where(in_markets), catalog, directory.where(in_markets))


@dataclass(frozen=True)
class Slice:
    """One side of one market's book."""

    location_id: int
    is_buy_order: bool

    @property
    def label(self) -> str:
        """Column prefix of this slice's measures, e.g. ``ask_60008123``."""
        return f"{'bid' if self.is_buy_order else 'ask'}_{self.location_id}"

    def mask(self) -> Column:
        return (F.col("location_id") == F.lit(self.location_id)) & (
            F.col("is_buy_order") == F.lit(self.is_buy_order)
        )


MEASURES = ("volume", "price_min", "price_max", "order_count")


def slice_measures(snapshot: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """One row per item with orders in any of ``slices``: each slice's location and measures.

    Columns are ``<label>_location`` and ``<label>_<measure>`` for each slice.
    Measures only (fixed-width buffers), so the aggregation is hash based with a
    map-side partial step; the filter on the markets reaches the orders first.
    """
    markets = sorted({s.location_id for s in slices})
    orders = snapshot.where(F.col("location_id").isin(*markets) & F.col("is_buy_order").isNotNull())
    columns = []
    for s in dict.fromkeys(slices):
        columns.append(F.max(F.when(s.mask(), F.col("location_id"))).alias(f"{s.label}_location"))
        columns.extend(book_measures(s.mask(), f"{s.label}_"))
    return orders.groupBy("type_id").agg(*columns)


def pair_slices(
    measures: DataFrame, catalog: DataFrame, directory: DataFrame, origin: Slice, dest: Slice
) -> DataFrame:
    """Items with orders in both slices: catalog columns and each slice's measures.

    ``measures`` is :func:`slice_measures` output holding both slices; its
    columns become ``origin_*`` and ``dest_*``.
    """
    pairs = measures.select(
        "type_id",
        *[F.col(f"{origin.label}_{m}").alias(f"origin_{m}") for m in ("location", *MEASURES)],
        *[F.col(f"{dest.label}_{m}").alias(f"dest_{m}") for m in ("location", *MEASURES)],
    ).where((F.col("origin_order_count") > 0) & (F.col("dest_order_count") > 0))
    # The directory holds one row per location, so each name side has at most two rows.
    names = named_locations(directory.where(F.col("location_id").isin(origin.location_id, dest.location_id)))
    for side in ("origin", "dest"):
        side_names = names.select(
            F.col("location_id").alias(f"{side}_location"), F.col("name").alias(f"{side}_name")
        )
        pairs = pairs.join(F.broadcast(side_names), f"{side}_location")
    # The measures are already hash partitioned by type_id, so a shuffle join moves
    # only the catalog; Spark broadcasts it instead when its size allows.
    items = named_items(catalog, *REPORT_CATALOG_COLUMNS)
    return pairs.join(items, "type_id").select(
        "type_id",
        *REPORT_CATALOG_COLUMNS,
        *[f"origin_{m}" for m in SLICE_MEASURES],
        *[f"dest_{m}" for m in SLICE_MEASURES],
    )


def paired_slices(
    snapshot: DataFrame, catalog: DataFrame, directory: DataFrame, origin: Slice, dest: Slice
) -> DataFrame:
    """One row per item with orders in both slices: catalog columns and each slice's measures."""
    return pair_slices(slice_measures(snapshot, [origin, dest]), catalog, directory, origin, dest)


def ranked(report: DataFrame, margin: str) -> DataFrame:
    """Full descending sort by ``margin`` (nulls last), ties by ascending ``type_id``."""
    return report.orderBy(F.col(margin).desc_nulls_last(), F.col("type_id").asc())


def _with_raw(pairs: DataFrame, cost: str, proceeds: str) -> DataFrame:
    profit = F.col(proceeds) - F.col(cost)
    return pairs.withColumns({"raw_profit": profit}).withColumn(
        "raw_margin", ratio(F.col("raw_profit"), F.col(cost))
    )


HAULING_REPORTS = ("export_ask_to_bid", "export_ask_to_ask", "import_bid_to_ask", "import_ask_to_ask")


def report_slices(name: str, hub: int = HUB, outpost: int = OUTPOST) -> tuple[Slice, Slice]:
    """(origin, destination) of a hauling report: where it buys and where it sells."""
    return {
        "export_ask_to_bid": (Slice(outpost, False), Slice(hub, True)),
        "export_ask_to_ask": (Slice(outpost, False), Slice(hub, False)),
        "import_bid_to_ask": (Slice(hub, True), Slice(outpost, False)),
        "import_ask_to_ask": (Slice(hub, False), Slice(outpost, False)),
    }[name]


# The margin each hauling report is ranked by.
RANKED_BY = {
    "export_ask_to_bid": "raw_margin",
    "export_ask_to_ask": "raw_margin",
    "import_bid_to_ask": "net_margin",
    "import_ask_to_ask": "net_margin",
}


def report_margins(name: str, pairs: DataFrame, rate: float = FREIGHT_RATE, rank: bool = True) -> DataFrame:
    """A hauling report's margins on its paired slices, ranked unless ``rank`` is false.

    Exports pay no freight and rank by ``raw_margin``.  Imports deduct freight
    per unit of packaged volume and rank by ``net_margin``.  The bid-to-ask
    import's ``net_margin`` divides by the hub's lowest bid, as the report has
    always defined it; its ``net_margin_on_cost`` divides by the cost paid.
    A report written to a table need not be sorted: file order is not read
    order, so the ranking belongs to whoever delivers the rows.
    """
    if name == "export_ask_to_bid":
        out = _with_raw(pairs, "origin_price_min", "dest_price_max")
    elif name == "export_ask_to_ask":
        out = _with_raw(pairs, "origin_price_min", "dest_price_min")
    elif name == "import_bid_to_ask":
        out = _with_raw(pairs, "origin_price_max", "dest_price_min")
        out = out.withColumn("net_profit", freight_profit("raw_profit", "packaged_volume", rate))
        out = out.withColumns(
            {
                "net_margin": ratio(F.col("net_profit"), F.col("origin_price_min")),
                "net_margin_on_cost": ratio(F.col("net_profit"), F.col("origin_price_max")),
            }
        )
    elif name == "import_ask_to_ask":
        out = _with_raw(pairs, "origin_price_min", "dest_price_min")
        out = out.withColumn("net_profit", freight_profit("raw_profit", "packaged_volume", rate))
        out = out.withColumn("net_margin", ratio(F.col("net_profit"), F.col("origin_price_min")))
    else:
        raise ValueError(f"unknown hauling report {name!r}")
    return ranked(out, RANKED_BY[name]) if rank else out


def _single_report(name, snapshot, catalog, directory, hub, outpost, rate=FREIGHT_RATE) -> DataFrame:
    pairs = paired_slices(snapshot, catalog, directory, *report_slices(name, hub, outpost))
    return report_margins(name, pairs, rate)


def hauling_slices(hub: int = HUB, outpost: int = OUTPOST) -> tuple[Slice, ...]:
    """The slices the four hauling reports read: hub asks, hub bids and outpost asks."""
    return (Slice(hub, False), Slice(hub, True), Slice(outpost, False))


def hauling_reports(
    measures: DataFrame,
    catalog: DataFrame,
    directory: DataFrame,
    hub: int = HUB,
    outpost: int = OUTPOST,
    rate: float = FREIGHT_RATE,
    rank: bool = True,
) -> dict[str, DataFrame]:
    """All four hauling reports from one :func:`slice_measures` of :func:`hauling_slices`.

    The order book is aggregated once for every report; write ``measures``
    first (it is one row per item) so the four reports read it instead of
    aggregating the book four times.
    """
    return {
        name: report_margins(
            name, pair_slices(measures, catalog, directory, *report_slices(name, hub, outpost)), rate, rank
        )
        for name in HAULING_REPORTS
    }


def export_ask_to_bid(snapshot, catalog, directory, hub: int = HUB, outpost: int = OUTPOST) -> DataFrame:
    """Buy at the outpost's best ask, sell into the hub's best bid; ranked by raw margin."""
    return _single_report("export_ask_to_bid", snapshot, catalog, directory, hub, outpost)


def export_ask_to_ask(snapshot, catalog, directory, hub: int = HUB, outpost: int = OUTPOST) -> DataFrame:
    """Buy at the outpost's best ask, list at the hub's best ask; ranked by raw margin."""
    return _single_report("export_ask_to_ask", snapshot, catalog, directory, hub, outpost)


def import_bid_to_ask(
    snapshot, catalog, directory, hub: int = HUB, outpost: int = OUTPOST, rate: float = FREIGHT_RATE
) -> DataFrame:
    """Buy by out-bidding the hub's best bid, ship, list at the outpost's best ask.

    ``net_margin`` divides by the hub's lowest bid, as the report has always
    defined it; ``net_margin_on_cost`` divides by the cost actually paid.
    """
    return _single_report("import_bid_to_ask", snapshot, catalog, directory, hub, outpost, rate)


def import_ask_to_ask(
    snapshot, catalog, directory, hub: int = HUB, outpost: int = OUTPOST, rate: float = FREIGHT_RATE
) -> DataFrame:
    """Buy at the hub's best ask, ship, list at the outpost's best ask; ranked by net margin."""
    return _single_report("import_ask_to_ask", snapshot, catalog, directory, hub, outpost, rate)


def profitable_imports(report: DataFrame) -> DataFrame:
    """Rows of an import report that make a positive net profit, in the report's order."""
    return ranked(report.where(F.col("net_profit") > 0), "net_margin")


def type_bid_summary(snapshot: DataFrame, catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Bids per item over every named location: volume, price range, order count."""
    bids = snapshot.where(F.col("is_buy_order")).join(
        named_locations(directory).select("location_id"), "location_id", "left_semi"
    )
    per_type = bids.groupBy("type_id").agg(*book_measures())
    return per_type.join(named_items(catalog, "type_name", "cat_name"), "type_id").select(
        "type_id", "type_name", "cat_name", "volume", "price_min", "price_max", "order_count"
    )


def located_directory(directory: DataFrame, geography: DataFrame) -> DataFrame:
    """Directory rows with the region of their solar system."""
    systems = geography.select("system_id", "region_id")
    return directory.withColumn("system_key", resolve_system("system_id", "solar_system_id")).join(
        systems, F.col("system_key") == systems["system_id"]
    ).select(directory["location_id"], directory["name"], systems["region_id"])


def regional_tier_summary(
    snapshot: DataFrame,
    catalog: DataFrame,
    directory: DataFrame,
    geography: DataFrame,
    region_id: int | None = None,
    metalevel: int = 5,
    hub: int = HUB,
) -> DataFrame:
    """Both sides together, per item and location, for one region and one meta level.

    ``region_id`` defaults to the hub's region, found through the directory and
    the geography in the same plan.
    """
    located = located_directory(directory, geography)
    if region_id is None:
        region = located.where(F.col("location_id") == F.lit(hub)).select("region_id")
        in_region = located.join(region, "region_id", "left_semi")
    else:
        in_region = located.where(F.col("region_id") == F.lit(region_id))
    tier = catalog.where(F.col("metalevel") == F.lit(metalevel)).select("type_id")
    orders = snapshot.join(tier, "type_id", "left_semi").join(
        in_region.select("location_id", "name"), "location_id"
    )
    # A location has one name, so grouping by it as well keeps one row per (item, location).
    return (
        orders.groupBy("type_id", "location_id", "name")
        .agg(*book_measures())
        .select("type_id", "location_id", "name", "volume", "price_min", "price_max", "order_count")
    )
