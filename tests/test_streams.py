"""The ledger and contract streams over polls landed as separate files.

Polls land in slices, the stream is stopped and restarted between slices, a
poll lands twice, and contract polls land newest first; each time the final
table must equal the batch load of the whole feed.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradelane import jobs
from tradelane.sources.store import TableStore
from tradelane.sources.tables import table_path
from tradelane.streaming import contracts as contract_stream
from tradelane.streaming import ledger as ledger_stream
from tradelane.streaming import replies as reply_stream
from tradelane.streaming.sources import backlog_stream, feed_stream


def _polls(root, table):
    """The table split into one Arrow table per poll, oldest first."""
    t = pq.read_table(table_path(root, table))
    times = sorted(set(t.column("polled_at").to_pylist()))
    mask = lambda ts: pa.compute.equal(t.column("polled_at"), pa.scalar(ts, t.schema.field("polled_at").type))
    return t.schema, [t.filter(mask(ts)) for ts in times]


_ARRIVAL = [1_700_000_000]


def _land(folder, name, table):
    """Write one poll; each landed file gets a later arrival time than the one before."""
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    _ARRIVAL[0] += 60
    os.utime(path, (_ARRIVAL[0], _ARRIVAL[0]))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ledger_stream_survives_restarts_and_replays(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, polls = _polls(root, "wallet_feed")
    work = tempfile.mkdtemp(prefix="ledger-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(work, "tables"))
    checkpoint = os.path.join(work, "checkpoint")
    schema = spark.read.parquet(table_path(root, "wallet_feed")).schema

    def run():
        stream = feed_stream(spark, landing, schema, files_per_trigger=max(1, len(polls) // 5))
        ledger_stream.stream_ledger(stream, store, checkpoint).awaitTermination()

    half = len(polls) // 2
    for i, poll in enumerate(polls[:half]):
        _land(landing, f"poll-{i:03d}", poll)
    run()
    for i, poll in enumerate(polls[half:], start=half):
        _land(landing, f"poll-{i:03d}", poll)
    # The first poll lands a second time under another name.
    _land(landing, "poll-again", polls[0])
    run()

    expected = jobs.wallet_ledger(spark, root)
    _same(ledger_stream.read_ledger(store), expected)
    keys = ledger_stream.read_ledger(store).groupBy("transaction_id", "is_buy").count()
    assert keys.where("count > 1").count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_contract_stream_is_order_free(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, polls = _polls(root, "contract_feed")
    work = tempfile.mkdtemp(prefix="contract-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(work, "tables"))
    checkpoint = os.path.join(work, "checkpoint")
    schema = spark.read.parquet(table_path(root, "contract_feed")).schema

    def run():
        stream = feed_stream(spark, landing, schema, files_per_trigger=max(1, len(polls) // 5))
        contract_stream.stream_contracts(stream, store, checkpoint, fold_every=3).awaitTermination()

    newest_first = list(reversed(polls))
    half = len(newest_first) // 2
    for i, poll in enumerate(newest_first[:half]):
        _land(landing, f"poll-{i:03d}", poll)
    run()
    for i, poll in enumerate(newest_first[half:], start=half):
        _land(landing, f"poll-{i:03d}", poll)
    _land(landing, "poll-again", newest_first[0])
    run()

    _same(contract_stream.read_contracts(store), jobs.public_contracts_upsert(spark, root))
    # What was folded in is no longer read from the appended sightings.
    files = contract_stream.read_contracts(store).inputFiles()
    assert any("bucket=" in f for f in files) and not any("since_0" in f for f in files)


def test_a_backlog_takes_few_micro_batches_and_files(spark, sf001):
    _, polls = _polls(sf001, "wallet_feed")
    work = tempfile.mkdtemp(prefix="backlog-")
    landing = table_path(work, "wallet_feed")
    os.makedirs(landing)
    for i, poll in enumerate(polls[:40]):
        _land(landing, f"poll-{i:03d}", poll)
    store, checkpoint = TableStore(spark, os.path.join(work, "tables")), os.path.join(work, "checkpoint")
    ledger_stream.stream_ledger(backlog_stream(spark, landing), store, checkpoint).awaitTermination()
    batches = [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]
    assert 1 < len(batches) <= 16
    # Less than one file for each of the shuffle's partitions.
    assert len(ledger_stream.read_ledger(store).inputFiles()) <= len(batches)
    _same(ledger_stream.read_ledger(store), jobs.wallet_ledger(spark, work))


def test_stream_pattern_reads_a_single_file(spark, sf001):
    # A landed table that is one file streams the same rows as a batch read.
    assert jobs.wallet_ledger_stream(spark, sf001).count() == jobs.wallet_ledger(spark, sf001).count()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reply_stream_gives_the_tables_of_one_load(spark, request, tables):
    root = request.getfixturevalue(tables)
    replies = pq.read_table(table_path(root, "api_responses"))
    work = tempfile.mkdtemp(prefix="reply-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # A fresh object for each run, as after a stop.
    store = lambda: TableStore(spark, os.path.join(work, "tables"))
    schema = spark.read.parquet(table_path(root, "api_responses")).schema
    third = replies.num_rows // 3
    for name, part in (("late", replies.slice(2 * third)), ("early", replies.slice(0, 2 * third)), ("again", replies.slice(third))):
        _land(landing, name, part)
        reply_stream.stream_replies(feed_stream(spark, landing, schema), store(), os.path.join(work, "checkpoint")).awaitTermination()

    loads = {
        "orders": jobs.order_pages_load, "contracts": jobs.contract_pages_load, "contract_items": jobs.contract_line_pages_load,
        "ledger": jobs.wallet_pages_load, "history": jobs.history_pages_load,
    }
    found = {r["table_name"]: r for r in reply_stream.table_states(store()).collect()}
    rejected = {r["response_id"] for r in jobs.rejected_replies(spark, root).select("response_id").collect()}
    assert {r["response_id"] for r in reply_stream.rejects(store()).collect()} == rejected
    for name, load in loads.items():
        table = load(spark, root)
        resources = [resource for resource, of in reply_stream.TABLES.items() if of == name]
        ids = [r["response_id"] for r in replies.select(["response_id", "resource"]).to_pylist() if r["resource"] in resources]
        state = found[name]
        assert (state["replies"], state["rejected"]) == (len(set(ids)), len(set(ids) & rejected))
        assert (state["row_count"], state["last_update"]) == (table.count(), table.agg({"last_update": "max"}).first()[0])
    _same(store().read("market_orders"), loads["orders"](spark, root))
