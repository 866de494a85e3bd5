"""Trading decisions from the current book: station trades, hauls, contracts and selling times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.functions.columns import ratio
from tradelane.plans.contracts import ITEM_EXCHANGE

HUB = 60008123
OUTPOST = 1030000000417
HUB_REGION = 10000001
FREIGHT_RATE = 1400.0
SALES_DAYS = 30


def station_trading(book: DataFrame) -> DataFrame:
    """Per item and location with both sides in the book: what one unit bought at the bid and sold at the ask earns."""
    side = lambda buy, column: F.max(F.when(F.col("is_buy_order") == buy, F.col(column)))
    pairs = book.groupBy("type_id", "location_id", "name", "type_name").agg(
        side(True, "price_max").alias("best_bid"), side(False, "price_min").alias("best_ask"),
        side(True, "volume").alias("bid_volume"), side(False, "volume").alias("ask_volume"),
        side(True, "order_count").alias("bid_orders"), side(False, "order_count").alias("ask_orders"),
    )
    profit = F.col("best_ask") - F.col("best_bid")
    return pairs.where("bid_orders IS NOT NULL AND ask_orders IS NOT NULL").select(
        "type_id", "location_id", "name", "type_name", "best_bid", "best_ask", profit.alias("profit"),
        ratio(profit, "best_bid").alias("margin"), "bid_volume", "ask_volume", "bid_orders", "ask_orders",
    )


def export_sell_time(report: DataFrame, history: DataFrame) -> DataFrame:
    """Days until everything on offer at the hub is sold, at the pace of each item's last 30 days of sales there."""
    newest = F.max("date").over(Window.partitionBy("type_id"))
    recent = history.where(F.col("region_id") == HUB_REGION).withColumn("newest", newest)
    sold = recent.where(F.col("date") > F.date_sub("newest", SALES_DAYS)).groupBy("type_id").agg(F.sum("volume").alias("sold"))
    daily = F.coalesce(F.col("sold"), F.lit(0)) / F.lit(float(SALES_DAYS))
    return report.join(sold, "type_id", "left").select(
        "type_id", "type_name", "dest_volume", "raw_profit", "raw_margin", daily.alias("daily_volume"),
        ratio("dest_volume", daily).alias("days_to_sell"),
    )


def contract_appraisal(contracts: DataFrame, lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Item-exchange contracts valued at the hub's best bids; blueprint copies and items without a bid count nothing."""
    at_hub = snapshot.where(F.col("is_buy_order") & (F.col("location_id") == HUB) & F.col("price").isNotNull())
    bids = at_hub.groupBy("type_id").agg(F.max("price").alias("bid"))
    unit = F.when(~F.col("is_blueprint_copy"), F.col("bid"))
    worth = F.col("quantity") * F.coalesce(unit, F.lit(0.0))
    totals = lines.join(bids, "type_id", "left").groupBy("contract_id").agg(
        F.sum(F.when(F.col("is_included"), worth).otherwise(0.0)).alias("value"),
        F.sum(F.when(F.col("is_included"), 0.0).otherwise(worth)).alias("asked_value"),
        F.count(F.lit(1)).alias("line_count"), F.count_if(unit.isNull()).alias("unpriced_lines"),
    )
    exchanges = contracts.where(F.col("type") == ITEM_EXCHANGE).select("contract_id", "price", "last_update")
    profit = F.col("value") - F.col("asked_value") - F.col("price")
    return exchanges.join(totals, "contract_id").select(
        "contract_id", "price", "value", "asked_value", profit.alias("profit"), ratio(profit, "price").alias("margin"),
        "line_count", "unpriced_lines", "last_update",
    )


def haul_quantity_plan(snapshot: DataFrame, item_types: DataFrame) -> DataFrame:
    """Units of each item worth hauling from the hub's asks to the outpost's bids, the best matches first.

    Orders are summed by price before anything is sorted.  Each side then fills
    a line of units, cheapest asks and dearest bids first; between two ends on
    that line both prices stay the same, so no unit and no pair is spelt out.
    """
    asks = ~F.col("is_buy_order") & (F.col("location_id") == HUB)
    bids = F.col("is_buy_order") & (F.col("location_id") == OUTPOST)
    orders = snapshot.where((asks | bids) & F.col("price").isNotNull() & (F.col("volume_remain") > 0))
    levels = orders.groupBy("type_id", "is_buy_order", "price").agg(F.sum("volume_remain").alias("units"))
    best_first = Window.partitionBy("type_id", "is_buy_order").orderBy(F.when(F.col("is_buy_order"), -F.col("price")).otherwise(F.col("price")))
    ends = levels.withColumn("end", F.sum("units").over(best_first.rowsBetween(Window.unboundedPreceding, 0)))
    steps = ends.groupBy("type_id", "end").agg(
        F.max(F.when(~F.col("is_buy_order"), F.col("price"))).alias("ask"), F.max(F.when(F.col("is_buy_order"), F.col("price"))).alias("bid")
    )
    # Seen from the far end, the last price met is that of the order a unit belongs to.
    line = Window.partitionBy("type_id").orderBy(F.col("end").desc())
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    matched = steps.select(
        "type_id", F.last("ask", ignorenulls=True).over(upto).alias("ask"), F.last("bid", ignorenulls=True).over(upto).alias("bid"),
        (F.col("end") - F.lead("end", 1, 0).over(line)).alias("units"),
    )
    freight = item_types.where(F.col("packaged_volume").isNotNull()).select("type_id", (F.col("packaged_volume") * FREIGHT_RATE).alias("unit_freight"))
    hauled = matched.join(freight, "type_id").where(F.col("bid") - F.col("ask") - F.col("unit_freight") > 0)
    totals = hauled.groupBy("type_id").agg(
        F.sum("units").alias("quantity"), F.sum(F.col("units") * F.col("ask")).alias("cost"), F.sum(F.col("units") * F.col("bid")).alias("proceeds"),
        (F.sum("units") * F.max("unit_freight")).alias("freight"), F.max("ask").alias("ask_limit"), F.min("bid").alias("bid_limit"),
    )
    profit = F.col("proceeds") - F.col("cost") - F.col("freight")
    return totals.select("type_id", "quantity", "cost", "proceeds", "freight", profit.alias("profit"), "ask_limit", "bid_limit")


def trading_profit(ledger: DataFrame) -> DataFrame:
    """What each sale earned against the oldest purchases of the same owner and item not sold before.

    Units sold beyond the stock stay unmatched for good.  Purchases and matched
    sales both fill one line of units in the order of trade, so the units
    between two ends on it have one purchase and one sale.  The windows keep
    running totals only, and sort and spill for an owner with very many trades.
    """
    trades = ledger.where("owner_id IS NOT NULL AND date IS NOT NULL AND quantity > 0")
    owned = Window.partitionBy("owner_id", "type_id")
    so_far = owned.orderBy("date", ~F.col("is_buy"), "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    bought = F.sum(F.when(F.col("is_buy"), F.col("quantity")).otherwise(0)).over(so_far)
    balance = F.sum(F.when(F.col("is_buy"), F.col("quantity")).otherwise(-F.col("quantity"))).over(so_far)
    counted = trades.withColumns({"bought": bought, "balance": balance})
    oversold = F.greatest(F.lit(0), -F.min("balance").over(so_far))
    placed = counted.withColumn("end", F.when(F.col("is_buy"), F.col("bought")).otherwise(F.col("bought") - F.col("balance") - oversold))

    steps = placed.where("end > 0").groupBy("owner_id", "type_id", "end").agg(
        F.max(F.when(F.col("is_buy"), F.struct("date", "unit_price"))).alias("purchase"),
        # A sale without matched units ends where an earlier one did; the earliest owns the units.
        F.min(F.when(~F.col("is_buy"), F.struct("date", "transaction_id"))).alias("sale"),
    )
    line = owned.orderBy(F.col("end").desc())
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    units = steps.select(
        F.last("purchase", ignorenulls=True).over(upto).alias("purchase"), F.last("sale", ignorenulls=True).over(upto).alias("sale"),
        (F.col("end") - F.lead("end", 1, 0).over(line)).alias("units"),
    ).where("sale IS NOT NULL")
    held = F.timestamp_diff("SECOND", F.col("purchase.date"), F.col("sale.date"))
    matches = units.groupBy(F.col("sale.transaction_id").alias("transaction_id")).agg(
        F.sum("units").alias("matched"), F.sum(F.col("units") * F.col("purchase.unit_price")).alias("cost"),
        (F.sum(F.col("units") * held) / F.sum("units")).alias("held_seconds"),
    )
    sales = trades.where(~F.col("is_buy")).join(matches, "transaction_id", "left")
    matched, cost = F.coalesce("matched", F.lit(0)), F.coalesce("cost", F.lit(0.0))
    revenue = matched * F.col("unit_price")
    return sales.select(
        "transaction_id", "owner_id", "type_id", "date", "quantity", matched.alias("matched"), revenue.alias("revenue"),
        cost.alias("cost"), (revenue - cost).alias("profit"), "held_seconds",
    )
