"""Loads as a schedule of runs makes them: fresh tables are skipped, the others take in what was polled since.

Whether a run loads a table depends on the last run that did, so the runs are
gone through in order.  What each load brought needs no replay: a key is new in
the first load that is made at or after the key's first poll.  All loads of a
batch of runs are therefore one load of each feed, and the polls, not the rows,
are dealt to the runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.operators.merges import new_rows
from tradelane.plans.contracts import keep_contracts, sightings_batch
from tradelane.plans.freshness import CONTRACTS_LIMIT, ORDERS_LIMIT
from tradelane.plans.orders import book_feed_rows, load_lifecycles
from tradelane.plans.wallet import LEDGER_KEYS, ledger_batch
from tradelane.schemas import LEDGER_SCHEMA, flat_schema
from tradelane.sources.store import TableStore

# Seconds for which a loaded table counts as fresh; null for a table that every run loads.
AGE_LIMITS = {"orders": ORDERS_LIMIT, "contracts": CONTRACTS_LIMIT, "ledger": None}

LOADS_SCHEMA = flat_schema(
    "run_id bigint, table_name string, time timestamp_ntz, loaded boolean, new_rows bigint, total_rows bigint"
)


def due(runs: pd.DataFrame) -> pd.DataFrame:
    """One table's runs with ``loaded``: none loaded it before, or the last that did is older than the limit.

    A run whose clock went back finds the table fresh.
    """
    runs = runs.sort_values("run_id")
    last, limit = runs["last_load"].iloc[0], runs["limit_seconds"].iloc[0]
    loaded = []
    for time in runs["time"]:
        loaded.append(bool(pd.isna(limit) or pd.isna(last) or time - last > pd.Timedelta(seconds=limit)))
        last = time if loaded[-1] else last
    return runs.assign(loaded=loaded)[["run_id", "table_name", "time", "loaded"]]


def planned_loads(run_log: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per table and run later than those in ``loads``; says if the run loads the table."""
    spark = run_log.sparkSession
    tables = spark.createDataFrame(list(AGE_LIMITS.items()), "table_name string, limit_seconds long")
    last = loads.where("loaded").groupBy("table_name").agg(F.max_by("time", "run_id").alias("last_load"))
    new = run_log.where(F.col("id") > loads.agg(F.coalesce(F.max("run_id"), F.lit(-(1 << 63)))).scalar())
    runs = new.select(F.col("id").alias("run_id"), F.col("time").cast("timestamp_ntz").alias("time"))
    # Three tables to each run; a group is a table's runs, one row per run of a script.
    pairs = runs.crossJoin(F.broadcast(tables.join(last, "table_name", "left")))
    return pairs.groupBy("table_name").applyInPandas(due, "run_id long, table_name string, time timestamp_ntz, loaded boolean")


def new_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many keys that are not stored yet each poll was the first to bring."""
    firsts = rows.groupBy(*keys).agg(F.min("polled_at").cast("timestamp_ntz").alias("time"))
    return new_rows(stored, firsts, keys, null_safe=False).groupBy("time").agg(F.count("*").alias("n"))


def dealt_to_runs(planned: DataFrame, found: DataFrame, before: DataFrame) -> DataFrame:
    """The planned loads with the rows they brought and the table's size after each.

    ``found`` has the new keys ``n`` per table and first poll ``time``, ``before``
    the size ``n_before`` of each table.  Both windows run over one row per run and poll.
    """
    earlier = Window.partitionBy("table_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("loaded"), F.col("time"))).over(earlier)
    # A load no later than an earlier one finds nothing new.
    useful = planned.withColumn("latest", latest).where("loaded AND (latest IS NULL OR time > latest)")
    events = found.withColumn("run_id", F.lit(None).cast("long")).unionByName(
        useful.select("table_name", "time", "run_id", F.lit(0).cast("long").alias("n"))
    )
    from_here = Window.partitionBy("table_name").orderBy("time", F.col("run_id").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    taken = events.withColumn("run_id", F.first("run_id", ignorenulls=True).over(from_here))
    brought = taken.groupBy("table_name", "run_id").agg(F.sum("n").alias("new_rows"))
    so_far = Window.partitionBy("table_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = planned.join(brought, ["table_name", "run_id"], "left").fillna(0, ["new_rows"]).join(before, "table_name")
    return counted.withColumn("total_rows", F.col("n_before") + F.sum("new_rows").over(so_far)).select(*LOADS_SCHEMA.names)


def scheduled_loads(store: TableStore, run_log: DataFrame, market_feed: DataFrame, contract_feed: DataFrame, wallet_feed: DataFrame) -> DataFrame:
    """Make the loads of all runs not made yet; return one row per run and table, earlier runs included.

    The tables stay in ``store``: order lifecycles, contracts and the ledger.
    """
    done = store.read_appended("loads", LOADS_SCHEMA)
    store.replace("planned", planned_loads(run_log, done))
    planned = store.read("planned")
    until = dict(planned.where("loaded").groupBy("table_name").agg(F.max("time")).collect())
    orders, contracts, ledger = (
        feed.where(F.col("polled_at") <= F.lit(until.get(table)).cast("timestamp_ntz"))
        for table, feed in (("orders", book_feed_rows(market_feed)), ("contracts", contract_feed), ("ledger", wallet_feed))
    )
    kept_ledger = store.read_appended("ledger", LEDGER_SCHEMA)
    key = lambda name: flat_schema(f"{name} bigint")
    sides = [
        ("orders", orders, store.read_parts("order_lifecycle", key("order_id")), ["order_id"]),
        ("contracts", contracts, store.read_parts("contracts", key("contract_id")), ["contract_id"]),
        ("ledger", ledger, kept_ledger, list(LEDGER_KEYS)),
    ]
    found = before = None
    for table, rows, stored, keys in sides:
        name = F.lit(table).alias("table_name")
        new, size = new_keys(rows, stored, keys).select(name, "time", "n"), stored.agg(F.count("*").alias("n_before")).select(name, "n_before")
        found, before = (new, size) if found is None else (found.unionByName(new), before.unionByName(size))
    # Written before the tables change, since both are counted against the stored keys.
    store.replace("found", dealt_to_runs(planned, found, before))
    load_lifecycles(store, orders)
    keep_contracts(store, sightings_batch(contracts))
    store.append("ledger", new_rows(kept_ledger, ledger_batch(ledger), LEDGER_KEYS, null_safe=False))
    store.append("loads", store.read("found", LOADS_SCHEMA))
    return store.read_appended("loads", LOADS_SCHEMA).drop("time")
