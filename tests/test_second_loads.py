"""Jobs that continue from a store: a table loaded in two halves equals one loaded at once."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradelane import jobs
from tradelane.session import run_folder
from tradelane.sources.store import TableStore

# Job, the table that comes in halves, its time column, and whether the later half may come first.
LOADS = [
    (jobs.item_type_sync, "type_payloads", "fetched_at", False),
    (jobs.location_directory, "location_replies", "fetched_at", True),
    (jobs.wallet_ledger, "wallet_feed", "polled_at", False),
    (jobs.public_contracts_upsert, "contract_feed", "polled_at", True),
    (jobs.contract_items_load, "contract_lines", "fetched_at", False),
    (jobs.order_lifecycle, "market_feed", "polled_at", True),
]


@pytest.mark.parametrize("job, table, time, any_order", LOADS, ids=[load[0].__name__ for load in LOADS])
def test_two_halves_equal_the_whole(spark, odd, job, table, time, any_order):
    whole = spark.read.parquet(f"{odd}/{table}.parquet")
    times = sorted(row[0] for row in whole.select(time).distinct().collect() if row[0] is not None)
    early = F.coalesce(F.col(time) < times[len(times) // 2], F.lit(True))
    halves = []
    for rows in (whole.where(early), whole.where(~early)):
        root = tempfile.mkdtemp(prefix="half-")
        for other in os.listdir(odd):
            if other != f"{table}.parquet":
                os.symlink(os.path.join(odd, other), os.path.join(root, other))
        rows.write.parquet(os.path.join(root, f"{table}.parquet"))
        halves.append(root)
    path = run_folder(spark, "halves")
    for root in [*(reversed(halves) if any_order else halves), halves[1]]:
        found = job(spark, root, TableStore(spark, path))
    expected = job(spark, odd)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected.select(*found.columns)).count() == 0
