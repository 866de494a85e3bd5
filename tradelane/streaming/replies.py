"""All market tables kept current from a stream of API replies.

Replies may come in any order, over several runs of the stream, and again.  A
micro-batch is first reduced to replies not taken in before, by their id.  All
loads give the same tables when a reply is loaded twice, so a micro-batch that
failed half-way is simply run again.

The order book needs each market's newest complete poll, and a late reply can
still complete a poll or show a gap in it.  Order replies are therefore kept;
choosing the poll reads their tags only, and the bodies of that poll alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelane.plans import replies as plans
from tradelane.schemas import flat_schema
from tradelane.sources.store import TableStore
from tradelane.streaming.sources import adaptive

TABLES = {"region_orders": "orders", "structure_orders": "orders", "contracts": "contracts", "contract_items": "contract_items",
          "wallet": "ledger", "history": "history"}

REPLY_SCHEMA = flat_schema(
    "response_id bigint, resource string, scope_id bigint, page int, request_url string, status int, body string, "
    "polled_at timestamp_ntz, fetched_at timestamp_ntz"
)
TAKEN_SCHEMA = flat_schema("response_id bigint, table_name string, reason string")
STATE_SCHEMA = flat_schema("table_name string, row_count bigint, last_update timestamp_ntz")


def take_replies(store: TableStore, batch: DataFrame) -> None:
    """Load the replies of a batch that were not taken in before into all five tables."""
    known = store.read_appended("taken", TAKEN_SCHEMA).select("response_id")
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPLY_SCHEMA])
    # A table of its own, since five loads read it.
    store.replace("arrived", typed.where(F.col("resource").isin(*TABLES)).join(known, "response_id", "left_anti").dropDuplicates(["response_id"]))
    new = store.read("arrived", REPLY_SCHEMA)
    store.append("order_replies", new.where(F.col("resource").isin(*plans.ORDER_RESOURCES)))
    tables = {
        "orders": plans.current_orders(store.read_appended("order_replies", REPLY_SCHEMA).dropDuplicates(["response_id"])),
        "contracts": plans.load_contracts(store, new),
        "contract_items": plans.load_contract_lines(store, new),
        "ledger": plans.load_transactions(store, new),
        "history": plans.load_history(store, new),
    }
    store.replace("market_orders", tables["orders"])
    tables["orders"] = store.read("market_orders")
    states = None
    for name, table in tables.items():
        state = table.agg(F.count("*").alias("row_count"), F.max("last_update").alias("last_update")).select(F.lit(name).alias("table_name"), "*")
        states = state if states is None else states.unionByName(state)
    store.replace("states", states)
    # Last, so that a batch that fails before counts as not taken in.
    resource = F.create_map(*[F.lit(x) for pair in TABLES.items() for x in pair])[F.col("resource")]
    reasons = plans.rejected_replies(new).select("response_id", "reason")
    store.append("taken", new.join(reasons, "response_id", "left").select("response_id", resource.alias("table_name"), "reason"))


def stream_replies(replies: DataFrame, store: TableStore, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of replies; it works through all that landed and stops, or goes on every ``processing_time``."""
    writer = replies.writeStream.queryName("replies_stream").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _batch_id: take_replies(store, adaptive(batch)))
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def rejects(store: TableStore) -> DataFrame:
    """Replies taken in that hold no JSON array, with the reason."""
    return store.read_appended("taken", TAKEN_SCHEMA).dropDuplicates(["response_id"]).where("reason IS NOT NULL")


def table_states(store: TableStore) -> DataFrame:
    """Per table: distinct replies taken in, those rejected, its rows and its greatest ``last_update``."""
    names = store.spark.createDataFrame([(name,) for name in dict.fromkeys(TABLES.values())], "table_name string")
    taken = store.read_appended("taken", TAKEN_SCHEMA).dropDuplicates(["response_id"])
    counted = taken.groupBy("table_name").agg(F.count("*").alias("replies"), F.count("reason").alias("rejected"))
    both = names.join(counted, "table_name", "left").join(store.read("states", STATE_SCHEMA), "table_name", "left")
    return both.fillna(0, ["replies", "rejected", "row_count"]).select("table_name", "replies", "rejected", "row_count", "last_update")
