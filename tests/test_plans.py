"""Physical plan shapes that keep the jobs cheap on large feeds.

These check what Spark will run, not what it returns: filters reaching the
Parquet scan, the number of shuffles, pre-aggregation before a shuffle and
reductions on whole keys.
"""

import contextlib
import io

from pyspark.sql import functions as F

from tradelane.plans import contracts, discovery, history, orders
from tradelane.sources.tables import Feeds


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_snapshot_reads_only_the_newest_poll(spark, sf001):
    plan = plan_text(orders.order_snapshot(Feeds(spark, sf001).market_feed))
    # The newest poll time is a scalar subquery pushed into the scan.
    assert "EqualTo(polled_at,ScalarSubquery" in plan
    # One shuffle for the dedup, with a partial per-key limit on the map side.
    assert plan.count("WindowGroupLimit") == 2
    assert "row_number(), 1, Partial" in plan


def _lifecycle_state(spark, root):
    polls = spark.createDataFrame([], orders.POLL_SCHEMA)
    return orders.lifecycle_state(Feeds(spark, root).market_feed, polls.union(polls))


def test_order_lifecycle_shuffles_the_feed_once(spark, sf001):
    plan = plan_text(orders.order_lifecycle(_lifecycle_state(spark, sf001)))
    # The few polls may be broadcast; only the feed itself is shuffled.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(order_id" in plan


def test_contract_lines_are_reduced_on_their_whole_key(spark, sf001):
    feeds = Feeds(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(contracts.line_batch(feeds.contract_feed, feeds.contract_lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Broadcast" not in plan and "LeftSemi" in plan
    # The dedup shuffles on the whole line key, not on contract_id alone.
    assert "hashpartitioning(contract_id#" in plan
    line_key_shuffle = [l for l in plan.splitlines() if "Exchange hashpartitioning(contract_id" in l and "item_id" in l]
    assert line_key_shuffle


def test_repeated_keys_are_collapsed_before_anti_joins(spark, sf001):
    feeds = Feeds(spark, sf001)
    for df in (
        contracts.unloaded_contracts(feeds.contract_feed, feeds.contract_lines),
        discovery.unknown_item_types(feeds.type_payloads, market_feed=feeds.market_feed),
    ):
        lines = plan_text(df).splitlines()
        # Every exchange sits above a partial aggregation, window limit or broadcast.
        for i, line in enumerate(lines):
            if "Exchange hashpartitioning" in line:
                below = lines[i + 1] if i + 1 < len(lines) else ""
                assert "HashAggregate" in below or "SortAggregate" in below or "WindowGroupLimit" in below, (
                    line,
                    below,
                )


def test_partitioned_history_write_is_rebalanced(spark, sf001):
    rows, _ = history.decode_history(Feeds(spark, sf001).price_history)
    plan = plan_text(rows.hint("rebalance", "region_id"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_projection_reaches_the_scan(spark, sf001):
    df = Feeds(spark, sf001).market_feed.where(F.col("feed_rank") == 0).select("order_id", "page")
    plan = plan_text(df)
    assert "ReadSchema: struct<order_id:bigint,feed_rank:int,page:int>" in plan
    assert "PushedFilters: [IsNotNull(feed_rank), EqualTo(feed_rank,0)]" in plan


def test_contract_sightings_aggregate_once(spark, sf001):
    from tradelane.streaming import contracts as contract_stream

    plan = plan_text(contract_stream.sightings_batch(Feeds(spark, sf001).contract_feed))
    assert plan.count("Exchange") == 1
    assert "Broadcast" not in plan


def test_jobs_run_without_python_rows_or_pairings(spark, sf001):
    """No Python evaluation and no Cartesian product in the book, reports and loads."""
    from tradelane import jobs
    from tradelane.plans import reports, wallet
    from tradelane.plans.contracts import contract_batch

    feeds = Feeds(spark, sf001)
    snapshot, catalog, directory = jobs.snapshot_of(feeds), jobs.catalog_of(feeds), jobs.directory_of(feeds)
    frames = [
        reports.book_summary(snapshot, catalog, directory),
        reports.export_ask_to_bid(snapshot, catalog, directory),
        reports.export_ask_to_ask(snapshot, catalog, directory),
        reports.import_bid_to_ask(snapshot, catalog, directory),
        reports.import_ask_to_ask(snapshot, catalog, directory),
        reports.type_bid_summary(snapshot, catalog, directory),
        orders.order_lifecycle(_lifecycle_state(spark, sf001)),
        contract_batch(feeds.contract_feed),
        contracts.line_batch(feeds.contract_feed, feeds.contract_lines),
        wallet.ledger_batch(feeds.wallet_feed),
        history.decode_history(feeds.price_history)[0],
    ]
    for df in frames:
        plan = plan_text(df)
        for operator in ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "NestedLoopJoin"):
            assert operator not in plan, (operator, plan)
