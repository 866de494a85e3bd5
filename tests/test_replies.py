"""Tables built from replies as fetched.  All replies here are made up for the tests."""

import datetime as dt
import json

from tradelane.plans import replies
from tradelane.session import run_folder
from tradelane.sources.store import TableStore

SCHEMA = (
    "response_id bigint, resource string, scope_id bigint, page int, request_url string, status int, body string, "
    "polled_at timestamp_ntz, fetched_at timestamp_ntz"
)


def reply(number, resource, scope, records, day=1, page=1, status=200, url="https://market.example.net/?type_id=5"):
    body = records if isinstance(records, str) else json.dumps(records)
    time = dt.datetime(2026, 1, day)
    return (number, resource, scope, page, url, status, body, time, time + dt.timedelta(seconds=number))


def test_a_market_keeps_its_newest_complete_poll(spark):
    rows = [
        reply(1, "region_orders", 7, [{"order_id": 1, "price": 5.0}]),
        reply(2, "region_orders", 7, [{"order_id": 2}], page=3),
        reply(3, "region_orders", 7, [{"order_id": 3}], day=2),
        reply(4, "region_orders", 7, "<html>", day=2, page=2),
        reply(5, "region_orders", 7, [{"order_id": 4}], page=3),  # asked again: replaces reply 2
        reply(6, "structure_orders", 9, [{"order_id": 1, "price": 6.0}]),
    ]
    found = replies.current_orders(spark.createDataFrame(rows, SCHEMA)).select("order_id", "price").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(1, 5.0), (4, None)]


def test_loads_in_any_order_and_twice_give_one_table(spark):
    rows = [
        reply(1, "contracts", 7, [{"contract_id": 1, "type": "item_exchange", "price": 1.0}]),
        reply(2, "contracts", 8, [{"contract_id": 1, "type": "item_exchange", "price": 2.0}], day=2),
        reply(3, "contract_items", 1, [{"record_id": 1, "quantity": 2, "type_id": 3}, {"record_id": 1, "quantity": 2, "type_id": 4}]),
        reply(4, "wallet", 5, [{"transaction_id": 1, "is_buy": True, "quantity": 1}]),
        reply(5, "wallet", 5, [{"transaction_id": 1, "is_buy": True, "quantity": 9}, {"transaction_id": 1, "is_buy": False}], day=3),
        reply(6, "history", 7, [{"date": "2026-01-01", "volume": 1}, {"date": "soon"}]),
        reply(7, "history", 7, [{"date": "2026-01-01", "volume": 2}], day=2),
    ]
    loads = (replies.load_contracts, replies.load_contract_lines, replies.load_transactions, replies.load_history)
    for load in loads:
        expected = None
        for batches in ([rows], [rows[::-2], rows[-2::-2], rows[:3]]):
            store = TableStore(spark, run_folder(spark, "replies"))
            for batch in batches:
                table = load(store, spark.createDataFrame(batch, SCHEMA))
            found = sorted(map(str, table.collect()))
            expected = expected or found
            assert found == expected and found, load.__name__
    assert replies.history_days(spark.createDataFrame(rows, SCHEMA))[1].first()["reason"] == "bad_date"
