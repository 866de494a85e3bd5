"""Runnable jobs: read the landed feeds under a root folder, compute, write, return.

Each job takes ``(spark, root)`` where ``root`` holds the landed tables
(``<root>/<table>.parquet``).  Jobs that maintain a table write it through a
:class:`~tradelane.sources.store.TableStore` in a fresh folder under the
cluster's shared checkpoint folder and return what they wrote, read back; the
others return their result lazily.  Jobs that take a ``store`` continue from its
tables; without one they start anew.  Nothing is collected to the driver except
one-row decisions (the publish gate) and the store's commit pointer.

Keyed writes compare keys plainly where the landed tables never hold a null
key (item type, location, system, transaction and side, contract), so a batch
keeps the partitioning its dedup gave it; contract line keys, whose item id
may be null, are compared null-safely.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tradelane.plans import contracts as contract_plans
from tradelane.plans import (
    corporations,
    discovery,
    freshness,
    geography,
    history,
    items,
    locations,
    orders,
    replies,
    reports,
    scheduling,
    trading,
    wallet,
)
from tradelane.schemas import (
    CATALOG_SCHEMA,
    GEOGRAPHY_SCHEMA,
    ITEM_TYPE_SCHEMA,
    LEDGER_SCHEMA,
    RUN_LOG_SCHEMA,
)
from tradelane.operators.merges import insert_new, new_rows, publish_if_clean, replace_by_key
from tradelane.session import run_folder
from tradelane.sources import fields
from tradelane.sources.store import TableStore, merge_batch
from tradelane.sources.tables import Feeds, table_path
from tradelane.streaming import contracts as contract_stream
from tradelane.streaming import ledger as ledger_stream
from tradelane.streaming import replies as reply_stream
from tradelane.streaming.sources import backlog_stream, feed_stream
from tradelane.sources.tsv import read_tsv_table, write_tsv_table


log = logging.getLogger("tradelane")


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """An empty table store for one run, under the shared checkpoint folder."""
    return TableStore(spark, run_folder(spark, label), fresh=True)


def catalog_of(feeds: Feeds) -> DataFrame:
    return items.item_catalog(items.item_types(feeds.type_payloads), feeds.item_groups, feeds.item_categories)


def directory_of(feeds: Feeds) -> DataFrame:
    return locations.directory_rows(feeds.location_replies)


def snapshot_of(feeds: Feeds) -> DataFrame:
    return orders.order_snapshot(feeds.market_feed)


# ---------------------------------------------------------------- items


def item_type_sync(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Insert the item types not stored yet (first payload per type) and return the table."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "item_types")
    stored = store.read("item_types", ITEM_TYPE_SCHEMA)
    store.replace("item_types", insert_new(stored, items.item_types(feeds.type_payloads), ["type_id"], null_safe=False))
    return store.read("item_types")


def item_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Replace the groups, categories and catalog tables; return the catalog."""
    feeds = Feeds(spark, root)
    store = fresh_store(spark, "item_catalog")
    store.replace("item_groups", items.item_groups(feeds.item_groups))
    store.replace("item_categories", items.item_categories(feeds.item_categories))
    store.replace("item_catalog", catalog_of(feeds))
    return store.read("item_catalog", CATALOG_SCHEMA)


def uncategorized_types(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items without a name or category."""
    return items.uncategorized_types(catalog_of(Feeds(spark, root)))


# ---------------------------------------------------------------- geography and locations


def missing_systems(spark: SparkSession, root: str) -> DataFrame:
    """Systems that the map lists but whose fetch failed; none if the map can be published."""
    return geography.build_geography(Feeds(spark, root).universe_nodes)[1]


def geography_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Flatten the map; store new systems only if every listed system was fetched.

    Returns the flattened rows; :func:`missing_systems` lists the failed ones.
    """
    rows, failures = geography.build_geography(Feeds(spark, root).universe_nodes)
    if publish_if_clean(failures):
        store = store or fresh_store(spark, "geography")
        stored = store.read("geography", GEOGRAPHY_SCHEMA)
        store.replace("geography", insert_new(stored, rows, ["system_id"], null_safe=False))
    return rows


def location_directory(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replace directory rows by key from the replies and return the directory."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "locations")
    merge = lambda stored, batch: replace_by_key(stored, batch, ["location_id"], null_safe=False, newest="last_update")
    return merge_batch(store, "locations", directory_of(feeds), ["location_id"], merge)


def location_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Replies that neither found nor denied a location (server errors, unknown ids)."""
    return locations.split_replies(Feeds(spark, root).location_replies)[1]


def structure_poll_list(spark: SparkSession, root: str) -> DataFrame:
    return locations.structure_poll_list(directory_of(Feeds(spark, root)))


def unknown_locations(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return locations.unknown_locations(
        directory_of(feeds),
        (feeds.contract_feed, "start_location_id"),
        (feeds.wallet_feed, "location_id"),
        (feeds.market_feed, "location_id"),
    )


def unknown_item_types(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return discovery.unknown_item_types(
        feeds.type_payloads,
        market_feed=feeds.market_feed,
        contract_lines=feeds.contract_lines,
        wallet_feed=feeds.wallet_feed,
    )


# ---------------------------------------------------------------- corporations


def corporation_roster(spark: SparkSession, root: str) -> DataFrame:
    """Replace the corporations table from the latest rosters; return it."""
    feeds = Feeds(spark, root)
    store = fresh_store(spark, "corporations")
    store.replace("corporations", corporations.corporation_roster(feeds.alliance_rosters, feeds.corp_profiles))
    return store.read("corporations")


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    return corporations.roster_changes(Feeds(spark, root).alliance_rosters)


# ---------------------------------------------------------------- wallet


def wallet_ledger(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append the unseen transactions to the ledger and return the ledger."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "ledger")
    stored = store.read_appended("wallet_ledger", LEDGER_SCHEMA)
    batch = wallet.ledger_batch(feeds.wallet_feed)
    store.append("wallet_ledger", new_rows(stored, batch, list(wallet.LEDGER_KEYS), null_safe=False))
    return store.read_appended("wallet_ledger", LEDGER_SCHEMA)


def wallet_ledger_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the ledger stream over every landed wallet poll and return the ledger.

    The stream's checkpoint and the ledger live in one run folder; running the
    same stream again with that folder resumes where it stopped.
    """
    folder = run_folder(spark, "wallet_ledger_stream")
    store = TableStore(spark, f"{folder}/tables", fresh=True)
    path = table_path(root, "wallet_feed")
    polls = backlog_stream(spark, path, files_per_trigger)
    ledger_stream.stream_ledger(polls, store, f"{folder}/checkpoint").awaitTermination()
    return ledger_stream.read_ledger(store)


def ledger_unknown_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ledger location ids the directory lacks: the next location lookups."""
    feeds = Feeds(spark, root)
    ledger = wallet.ledger_batch(feeds.wallet_feed)
    return locations.unknown_locations(directory_of(feeds), (ledger, "location_id"))


def ledger_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return wallet.ledger_load_audit(Feeds(spark, root).wallet_feed)


# ---------------------------------------------------------------- contracts


def public_contracts_upsert(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the contract feed into the contracts table and return the table."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "contracts")
    batch = contract_plans.sightings_batch(feeds.contract_feed)
    return contract_plans.keep_contracts(store, batch).drop(contract_plans.SEEN)


def contract_items_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Insert the unseen lines of item-exchange contracts and return the items table."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "contract_items")
    return contract_plans.keep_contract_items(store, feeds.contract_feed, feeds.contract_lines)


def contracts_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run the contracts stream over every landed contract poll and return the contracts table."""
    folder = run_folder(spark, "contracts_stream")
    store = TableStore(spark, f"{folder}/tables", fresh=True)
    path = table_path(root, "contract_feed")
    polls = backlog_stream(spark, path, files_per_trigger)
    contract_stream.stream_contracts(polls, store, f"{folder}/checkpoint").awaitTermination()
    return contract_stream.read_contracts(store)


def unloaded_contracts(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return contract_plans.unloaded_contracts(feeds.contract_feed, feeds.contract_lines)


# ---------------------------------------------------------------- orders


def order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace the market orders table with the current book and return it."""
    store = fresh_store(spark, "market_orders")
    log.info("load %s", store.replace_audited("market_orders", snapshot_of(Feeds(spark, root))))
    return store.read("market_orders")


def own_orders_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Replace the own orders table and return it."""
    store = fresh_store(spark, "own_orders")
    store.replace("own_orders", orders.own_orders_snapshot(Feeds(spark, root).market_feed))
    return store.read("own_orders")


def order_lifecycle(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Upsert every order's lifecycle into the lifecycle table and return it."""
    return orders.load_lifecycles(store or fresh_store(spark, "order_lifecycle"), Feeds(spark, root).market_feed)


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    return orders.page_gaps(Feeds(spark, root).market_feed)


def snapshot_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    return orders.snapshot_dedup_audit(Feeds(spark, root).market_feed)


def history_requests(spark: SparkSession, root: str) -> DataFrame:
    return orders.history_requests(Feeds(spark, root).market_feed)


def tsv_bulk_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Replace the order snapshot through headerless TSV and read it back."""
    store = fresh_store(spark, "market_orders_tsv")
    snap = snapshot_of(Feeds(spark, root))
    write_tsv_table(store, "market_orders", snap)
    return read_tsv_table(store, "market_orders", snap.schema)


def next_order_pages(spark: SparkSession, root: str) -> DataFrame:
    """Order page requests for the next market poll."""
    return orders.next_order_pages(Feeds(spark, root).market_feed)


# ---------------------------------------------------------------- history


def market_history_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Merge the decoded history into the history table, kept by region; return it."""
    rows, _rejects = history.decode_history(Feeds(spark, root).price_history)
    return history.keep_history(store or fresh_store(spark, "market_history"), rows)


def market_history_rejects(spark: SparkSession, root: str) -> DataFrame:
    """History rows that could not be decoded, with the reason."""
    return history.decode_history(Feeds(spark, root).price_history)[1]


# ---------------------------------------------------------------- tables from replies as fetched
#
# Each of these jobs continues from the tables in ``store``; without one it starts anew.


def order_pages_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replace the market orders with each market's newest complete poll and return them."""
    store = store or fresh_store(spark, "order_pages")
    store.replace("market_orders", replies.current_orders(Feeds(spark, root).api_responses))
    return store.read("market_orders")


def contract_pages_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Take the fetched contract pages into the contracts table and return it."""
    return replies.load_contracts(store or fresh_store(spark, "contract_pages"), Feeds(spark, root).api_responses)


def contract_line_pages_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Take the fetched item lists into the contract items table and return it."""
    return replies.load_contract_lines(store or fresh_store(spark, "line_pages"), Feeds(spark, root).api_responses)


def wallet_pages_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Append the unseen transactions of the fetched wallet pages to the ledger and return it."""
    return replies.load_transactions(store or fresh_store(spark, "wallet_pages"), Feeds(spark, root).api_responses)


def history_pages_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Take the fetched price history into the history table, kept by region, and return it."""
    return replies.load_history(store or fresh_store(spark, "history_pages"), Feeds(spark, root).api_responses)


def rejected_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies that cannot be decoded, with the reason: the requests to make again."""
    return replies.rejected_replies(Feeds(spark, root).api_responses)


def rejected_elements(spark: SparkSession, root: str) -> DataFrame:
    """Elements of good replies that no table takes in, with the reason."""
    return replies.rejected_elements(Feeds(spark, root).api_responses)


def flatten_replies(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write one flat table per resource from all replies; return the fields found, to notice changes in the API."""
    return fields.flatten_replies(store or fresh_store(spark, "flat_replies"), Feeds(spark, root).api_responses)


def live_tables(spark: SparkSession, root: str) -> DataFrame:
    """Take the recorded replies in as a stream, keep all five market tables current and return their state."""
    folder = run_folder(spark, "live_tables")
    store = TableStore(spark, f"{folder}/tables", fresh=True)
    path = table_path(root, "api_responses")
    landed = feed_stream(spark, path, spark.read.parquet(path).schema)
    reply_stream.stream_replies(landed, store, f"{folder}/checkpoint").awaitTermination()
    return reply_stream.table_states(store)


# ---------------------------------------------------------------- books and reports


def book_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return reports.book_summary(snapshot_of(feeds), catalog_of(feeds), directory_of(feeds))


def two_market_book(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return reports.market_book(snapshot_of(feeds), catalog_of(feeds), directory_of(feeds))


def type_bid_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return reports.type_bid_summary(snapshot_of(feeds), catalog_of(feeds), directory_of(feeds))


def regional_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    geo, _ = geography.build_geography(feeds.universe_nodes)
    return reports.regional_tier_summary(snapshot_of(feeds), catalog_of(feeds), directory_of(feeds), geo)


def _published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Write a hauling report unsorted, then deliver the written rows ranked (one sort)."""
    feeds = Feeds(spark, root)
    pairs = reports.paired_slices(
        snapshot_of(feeds), catalog_of(feeds), directory_of(feeds), *reports.report_slices(name)
    )
    store = fresh_store(spark, name)
    store.replace(name, reports.report_margins(name, pairs, rank=False))
    return reports.ranked(store.read(name), reports.RANKED_BY[name])


def _report(spark: SparkSession, root: str, build) -> DataFrame:
    feeds = Feeds(spark, root)
    return build(snapshot_of(feeds), catalog_of(feeds), directory_of(feeds))


def export_ask_to_bid(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the outpost-ask to hub-bid export report, best margin first."""
    return _published_report(spark, root, "export_ask_to_bid")


def export_ask_to_ask(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the outpost-ask to hub-ask export report, best margin first."""
    return _published_report(spark, root, "export_ask_to_ask")


def import_bid_to_ask(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the hub-bid to outpost-ask import report, best net margin first."""
    return _published_report(spark, root, "import_bid_to_ask")


def import_ask_to_ask(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the hub-ask to outpost-ask import report, best net margin first."""
    return _published_report(spark, root, "import_ask_to_ask")


def hauling_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write all four hauling reports from one aggregation of the book; one row per report written.

    The hub's and the outpost's orders are aggregated once into per-item slice
    measures, and the catalog and the directory are built once.  All three are
    written to the run's store, so each report starts from those tables: the
    book is not aggregated four times, and a lost executor re-reads a written
    table instead of recomputing its lineage.  Each report is written as its
    own table; the rows written are counted while writing.
    """
    feeds = Feeds(spark, root)
    store = fresh_store(spark, "hauling_reports")
    store.replace("market_slices", reports.slice_measures(snapshot_of(feeds), reports.hauling_slices()))
    store.replace("item_catalog", catalog_of(feeds))
    store.replace("locations", directory_of(feeds))
    built = reports.hauling_reports(
        store.read("market_slices"), store.read("item_catalog"), store.read("locations"), rank=False
    )
    written = [(name, store.replace_audited(name, report)["rows_after"]) for name, report in built.items()]
    return spark.createDataFrame(written, "report string, rows long")


def profitable_imports(spark: SparkSession, root: str) -> DataFrame:
    """Items worth buying at the hub and shipping to the outpost, best net margin first."""
    return reports.profitable_imports(_report(spark, root, reports.import_ask_to_ask))


# ---------------------------------------------------------------- trading


def station_trading(spark: SparkSession, root: str) -> DataFrame:
    """What buying at the best bid and selling at the best ask earns, per item and location."""
    return trading.station_trading(book_summary(spark, root))


def export_sell_time(spark: SparkSession, root: str) -> DataFrame:
    """How many days each export would wait for buyers at the hub."""
    days, _rejects = history.decode_history(Feeds(spark, root).price_history)
    return trading.export_sell_time(_report(spark, root, reports.export_ask_to_ask), days)


def contract_appraisal(spark: SparkSession, root: str) -> DataFrame:
    """Item-exchange contracts with the worth of their contents at the hub."""
    feeds = Feeds(spark, root)
    lines = contract_plans.line_batch(feeds.contract_feed, feeds.contract_lines)
    return trading.contract_appraisal(contract_plans.contract_batch(feeds.contract_feed), lines, snapshot_of(feeds))


def trading_profit(spark: SparkSession, root: str) -> DataFrame:
    """What the owners earned on each sale, and how long the goods were held."""
    return trading.trading_profit(wallet.ledger_batch(Feeds(spark, root).wallet_feed))


def haul_quantity_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units of each item worth hauling from the hub to the outpost's bids."""
    feeds = Feeds(spark, root)
    return trading.haul_quantity_plan(snapshot_of(feeds), items.item_types(feeds.type_payloads))


# ---------------------------------------------------------------- freshness


def table_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Staleness of the orders, contracts, history and roster feeds at ``as_of``."""
    feeds = Feeds(spark, root)
    return freshness.table_freshness(
        [
            freshness.FeedAge("orders", feeds.market_feed, "polled_at", freshness.ORDERS_LIMIT),
            freshness.FeedAge("contracts", feeds.contract_feed, "polled_at", freshness.CONTRACTS_LIMIT),
            freshness.FeedAge("history", feeds.price_history, "fetched_at", freshness.HISTORY_LIMIT),
            freshness.FeedAge("roster", feeds.alliance_rosters, "fetched_at", freshness.ROSTER_LIMIT),
        ],
        as_of,
    )


def scheduled_loads(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Make the loads of every logged run that is not made yet; return what each run loaded and brought."""
    feeds = Feeds(spark, root)
    store = store or fresh_store(spark, "scheduled_loads")
    return scheduling.scheduled_loads(store, feeds.run_log, feeds.market_feed, feeds.contract_feed, feeds.wallet_feed)


def run_log_append(spark: SparkSession, root: str, now: _dt.datetime = _dt.datetime(2026, 11, 15, 12)) -> DataFrame:
    """Add a run at ``now`` (UTC) to the kept run log and return the log with the time between runs."""
    store = fresh_store(spark, "run_log")
    store.append("run_log", Feeds(spark, root).run_log.select(*RUN_LOG_SCHEMA.names))
    stored = store.read_appended("run_log", RUN_LOG_SCHEMA)
    store.append("run_log", freshness.next_run(stored, now))
    return freshness.time_between_runs(store.read_appended("run_log", RUN_LOG_SCHEMA))
