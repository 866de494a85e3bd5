"""Reading paged collections and keyed lookups through a caller's fetch function."""

import json
import os
import tempfile

from pyspark.sql import types as T

from tests import fetchers
from tradelane.session import run_folder
from tradelane.sources.fetch import as_replies, read_pages, stream_pages
from tradelane.sources.store import TableStore
from tradelane.streaming.replies import stream_replies, table_states

ORDER = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("price", T.DoubleType())])


def record(folder, scope, page):
    """A made-up page with one contract."""
    with open(os.path.join(folder, f"{scope}-{page}.json"), "w") as file:
        json.dump([{"contract_id": scope * 100 + page, "type": "courier"}], file)


def test_a_stopped_stream_fetches_each_page_once(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    os.mkdir(os.path.join(folder, "calls"))
    with open(fetchers.POINTER, "w") as pointer:
        pointer.write(folder)
    work = run_folder(spark, "polling")
    store = TableStore(spark, f"{work}/tables")

    def run():
        pages = stream_pages(spark, "tests.fetchers:recorded_page", "tests.fetchers:recorded_counts", pages_per_partition=2)
        query = stream_replies(as_replies(pages, "contracts", "/contracts/%s/?page=%d"), store, f"{work}/checkpoint", "1 second")
        query.processAllAvailable()
        query.stop()

    for pages in ([(1, 1), (1, 2), (1, 3), (2, 1)], [(1, 4), (3, 1)], []):
        for scope, page in pages:
            record(folder, scope, page)
        run()
    calls = sorted(tuple(name.split("-")[:2]) for name in os.listdir(os.path.join(folder, "calls")))
    assert calls == [("1", "1"), ("1", "2"), ("1", "3"), ("1", "4"), ("2", "1"), ("3", "1")]
    state = table_states(store).where("table_name = 'contracts'").first()
    assert (state["replies"], state["rejected"], state["row_count"]) == (6, 0, 6)


def test_filters_decide_what_is_fetched(spark):
    pages = read_pages(spark, "tests.fetchers:order_page", {"10": 5, "11": 4, "bad": 3}, pages_per_partition=1)
    chosen = pages.where("scope IN ('10', '11') AND page > 1 AND page <= 3 AND status = 200")
    assert sorted((r["scope"], r["page"]) for r in chosen.collect()) == [("10", 2), ("10", 3), ("11", 2), ("11", 3)]
    # One task per page that is fetched.
    assert chosen.rdd.getNumPartitions() == 4
    assert pages.where("scope = '10' AND page = 9").count() == 0
