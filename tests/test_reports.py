"""Hauling reports on a hand-built book whose answers are worked out below."""

import pytest

from tradelane.plans import reports

HUB, OUTPOST = reports.HUB, reports.OUTPOST


@pytest.fixture(scope="module")
def book(spark):
    snapshot = spark.createDataFrame(
        [
            # type 1: hub asks 100 and 120, hub bids 80 and 90, outpost ask 300
            (HUB, False, 1, 100.0, 5),
            (HUB, False, 1, 120.0, 3),
            (HUB, True, 1, 80.0, 4),
            (HUB, True, 1, 90.0, 1),
            (OUTPOST, False, 1, 300.0, 2),
            # type 2: a loss, kept in the report
            (HUB, False, 2, 50.0, 1),
            (OUTPOST, False, 2, 40.0, 1),
            # type 3: no name in the catalog, left out
            (HUB, False, 3, 10.0, 1),
            (OUTPOST, False, 3, 20.0, 1),
            # type 4: zero cost, so no margin; sorted last
            (HUB, False, 4, 0.0, 1),
            (OUTPOST, False, 4, 10.0, None),
            # type 5: no outpost order, left out
            (HUB, False, 5, 10.0, 1),
            # an order with no side is in neither slice
            (OUTPOST, None, 5, 99.0, 1),
            # another market is ignored
            (60000001, False, 1, 1.0, 1),
        ],
        "location_id long, is_buy_order boolean, type_id long, price double, volume_remain long",
    )
    catalog = spark.createDataFrame(
        [
            (1, "One", "G", "C", 0.1, 0.1, 0, 1, 1),
            (2, "Two", "G", "C", 1.0, 1.0, 0, 1, 1),
            (3, None, "G", "C", 1.0, 1.0, 0, 1, 1),
            (4, "Four", "G", "C", 0.0, 0.0, 0, 1, 1),
            (5, "Five", "G", "C", 1.0, 1.0, 0, 1, 1),
        ],
        "type_id long, type_name string, group_name string, cat_name string, packaged_volume double, "
        "volume double, metalevel int, techlevel int, metagroup int",
    )
    directory = spark.createDataFrame(
        [(HUB, "Hub"), (OUTPOST, "Outpost"), (60000001, "Elsewhere")], "location_id long, name string"
    )
    return snapshot, catalog, directory


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_import_ask_to_ask(book):
    out = reports.import_ask_to_ask(*book)
    got = _rows(out, "type_id", "origin_price_min", "dest_price_min", "raw_profit", "net_profit", "net_margin")
    assert [g[0] for g in got] == [1, 2, 4]
    assert got[0][1:5] == (100.0, 300.0, 200.0, pytest.approx(60.0))
    assert got[0][5] == pytest.approx(0.6)
    assert got[1][4] == pytest.approx(-1410.0) and got[1][5] == pytest.approx(-28.2)
    assert got[2][3] == 10.0 and got[2][5] is None
    first = out.first()
    assert (first["origin_name"], first["dest_name"]) == ("Hub", "Outpost")
    assert (first["origin_volume"], first["origin_order_count"], first["dest_volume"]) == (8, 2, 2)


def test_import_bid_to_ask_divides_by_the_lowest_bid(book):
    row = reports.import_bid_to_ask(*book).where("type_id = 1").first()
    assert row["raw_profit"] == 210.0
    assert row["raw_margin"] == pytest.approx(210.0 / 90.0)
    assert row["net_profit"] == pytest.approx(70.0)
    assert row["net_margin"] == pytest.approx(70.0 / 80.0)
    assert row["net_margin_on_cost"] == pytest.approx(70.0 / 90.0)


def test_exports_pay_no_freight(book):
    to_bid = reports.export_ask_to_bid(*book)
    assert _rows(to_bid, "type_id", "raw_profit") == [(1, -210.0)]
    assert "net_profit" not in to_bid.columns
    to_ask = reports.export_ask_to_ask(*book)
    got = _rows(to_ask, "type_id", "raw_margin")
    # type 2: 50 / 40 - 1; type 1: 100 / 300 - 1; type 4: 0 / 10 - 1
    assert [g[0] for g in got] == [2, 1, 4]
    assert got[0][1] == pytest.approx(0.25)
    assert got[1][1] == pytest.approx(-2.0 / 3.0)
    assert got[2][1] == pytest.approx(-1.0)


def test_profitable_imports(book):
    # type 4 pays no freight (no packaged volume) and gains 10, but has no margin: last.
    got = _rows(reports.profitable_imports(reports.import_ask_to_ask(*book)), "type_id")
    assert got == [(1,), (4,)]


def test_reports_do_not_depend_on_partitioning(book):
    snapshot, catalog, directory = book
    a = reports.import_ask_to_ask(snapshot, catalog, directory).collect()
    b = reports.import_ask_to_ask(snapshot.repartition(7), catalog.repartition(3), directory).collect()
    assert a == b


def test_book_summary_sums_missing_volume_to_zero(book):
    out = reports.book_summary(*book).where("type_id = 4 and location_id = %d" % OUTPOST)
    assert _rows(out, "volume", "order_count") == [(0, 1)]


def test_no_cartesian_product_in_reports(book):
    plan = reports.import_ask_to_ask(*book)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_hauling_reports_share_one_aggregation(spark, request, tables):
    from tradelane import jobs
    from tradelane.sources.tables import Feeds

    root = request.getfixturevalue(tables)
    feeds = Feeds(spark, root)
    snapshot, catalog, directory = jobs.snapshot_of(feeds), jobs.catalog_of(feeds), jobs.directory_of(feeds)
    measures = reports.slice_measures(snapshot, reports.hauling_slices())
    shared = reports.hauling_reports(measures, catalog, directory)
    for name in reports.HAULING_REPORTS:
        alone = getattr(reports, name)(snapshot, catalog, directory)
        assert shared[name].columns == alone.columns
        assert shared[name].collect() == alone.collect()
    summary = {r["report"]: r["rows"] for r in jobs.hauling_reports(spark, root).collect()}
    assert summary == {name: shared[name].count() for name in reports.HAULING_REPORTS}
