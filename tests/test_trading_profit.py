"""Profit per sale against a plain first-in, first-out stock.  The trades are made up for the test."""

import datetime as dt
import random

import pytest

from tradelane.plans.trading import trading_profit

SCHEMA = "transaction_id bigint, is_buy boolean, date timestamp_ntz, type_id bigint, unit_price double, quantity bigint, owner_id bigint"


def first_in_first_out(trades):
    stock, found = {}, {}
    for number, is_buy, date, item, price, quantity, owner in sorted(trades, key=lambda t: (t[2], not t[1], t[0])):
        held = stock.setdefault((owner, item), [])
        if is_buy:
            held += [(date, price)] * quantity
            continue
        used = held[:quantity]
        del held[:quantity]
        seconds = sum((date - d).total_seconds() for d, _ in used) / len(used) if used else None
        found[number] = (len(used), len(used) * price, sum(p for _, p in used), seconds)
    return found


def test_sales_use_up_the_oldest_purchases(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    trades = [
        (i // 2, i % 2 == 0, start + dt.timedelta(hours=rng.randrange(60)), rng.randrange(3),
         float(rng.randrange(1, 50)), rng.randrange(1, 9), rng.randrange(2))
        for i in range(400)
    ]
    expected = first_in_first_out(trades)
    found = trading_profit(spark.createDataFrame(trades, SCHEMA)).collect()
    assert len(found) == len(expected)
    assert any(r["matched"] < r["quantity"] for r in found) and any(r["matched"] == 0 for r in found)
    for r in found:
        matched, revenue, cost, seconds = expected[r["transaction_id"]]
        assert (r["matched"], r["revenue"], r["cost"]) == (matched, revenue, cost)
        assert r["held_seconds"] == (None if seconds is None else pytest.approx(seconds))
