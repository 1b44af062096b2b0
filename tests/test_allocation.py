"""Stock is shared out as if requests were judged one by one. All orders and stocks are made up for the tests."""

import random
from decimal import Decimal

import pytest

from tradeflow.operators import allocation, orders
from tradeflow.operators.allocation import fitting_requests
from tradeflow.plans import jobs
from tradeflow.plans.snapshots import commit
from tradeflow.sources.tables import SCHEMAS, Tables


def replay(demand, stock):
    left, fitting = dict(stock), set()
    for request in sorted({r for r, _, _ in demand}):
        wanted = [(p, q) for r, p, q in demand if r == request]
        if all(left.get(p, -1) >= q for p, q in wanted):
            fitting.add(request)
            for p, q in wanted:
                left[p] -= q
    return fitting


@pytest.mark.parametrize("replayed", [0, 40, 10**6])
@pytest.mark.parametrize("seed", [1, 2])
def test_requests_get_what_a_replay_gives_them(spark, seed, replayed):
    """Product 1 takes part in most requests; product 9 has no stock row."""
    rand = random.Random(seed)
    stock = [(1, 150), (2, 20), (3, 0), (4, 35), (5, -3), (6, 10**6)]
    demand = [(r, p, rand.choice((1, 1, 2, 5, 30))) for r in range(200)
              for p in {rand.choice((1, 1, 1, 2, 6)), rand.choice((1, 4, 6, 6, 6)), rand.choice((6, 6, 6, 6, 6, 6, 3, 5, 9))}]
    got = fitting_requests(spark.createDataFrame(demand, "request long, product_id long, quantity int").repartition(5),
                           spark.createDataFrame(stock, "product_id long, stock int"), replayed)
    rows = [r.request for r in got.collect()]
    assert sorted(rows) == sorted(replay(demand, stock))


def test_no_requests(spark):
    none = spark.createDataFrame([], "request long, product_id long, quantity int")
    assert fitting_requests(none, spark.createDataFrame([(1, 5)], "product_id long, stock int")).count() == 0


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture
def shop(spark):
    price = Decimal("5.00")
    return Tables.of(
        spark, product=frame(spark, "product", [(1, "a", price, 5, 1), (2, "b", price, 0, 1), (3, "c", price, 9, 1)]),
        customer_account=frame(spark, "customer_account", [(1, "x", None, None, None, "Active", None)]),
        supplier_firm=frame(spark, "supplier_firm", [(1, "s", None, None, "Active", None)]),
        employee=frame(spark, "employee", [(1, "e", None, None, None, None)]),
        stock_movement=frame(spark, "stock_movement", [(7, 1, "IN", 5, None)]),
        **{name: frame(spark, name, []) for name in ("sales_order", "order_detail", "payment", "supplier_product")})


def asked(spark, *lines):
    """Order requests from (order, customer, product, quantity)."""
    rows = [(k, order, customer, 1, None, product, n, Decimal(2), Decimal(2 * n), "Cash") for k, (order, customer, product, n) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, request_id long, customer_id long, employee_id long, requested_at timestamp_ntz, "
                                       "product_id long, quantity int, price decimal(10,2), amount decimal(10,2), payment_method string")


def test_a_refused_bundle_leaves_its_share_to_later_ones(spark, shop):
    """Order 2 lacks product 2, so the 4 units of product 1 that it wants go to order 3."""
    requests = orders.requested_orders(shop, asked(spark, (1, 1, 1, 1), (2, 1, 1, 4), (2, 1, 2, 1), (3, 1, 1, 4), (4, 1, 1, 1)))
    change = orders.place_orders(shop, *requests)
    assert {r.order_id: r.reason for r in change.report.collect()} == {1: None, 2: "Insufficient stock", 3: None, 4: "Insufficient stock"}
    assert {r.product_id: r.stock_quantity for r in change.tables["product"].collect()} == {1: 0, 2: 0, 3: 9}


DELIVERY = "delivery_id long, supplier_id long, product_id long, quantity int, supply_price decimal(10,2), delivered_at timestamp_ntz"


def test_a_day_sells_what_it_received(spark, shop, tmp_path):
    """Product 2 arrives and is sold on the same day, so its row ends as it was."""
    deliveries = spark.createDataFrame([(1, 1, 2, 6, Decimal(1), None), (2, 9, 1, 6, Decimal(1), None), (3, 1, 3, 0, Decimal(1), None)], DELIVERY)
    change = orders.post_day(shop, deliveries, asked(spark, (1, 1, 2, 6), (2, 1, 2, 1), (3, 1, 1, 2), (3, 1, 3, 1), (4, 8, 1, 1)))
    got = {r.table_name: tuple(r)[1:] for r in change.report.collect()}
    assert got == {"product": (3, 0, 2, 3), "sales_order": (0, 2, 0, 2), "order_detail": (0, 3, 0, 3), "supplier_product": (0, 1, 0, 1),
                   "payment": (0, 2, 0, 2), "stock_movement": (1, 4, 0, 5)}
    after = commit(shop, change, str(tmp_path / "next"))
    assert all(after.get(name).count() == n for name, (*_, n) in got.items())
    assert {r.product_id: r.stock_quantity for r in after.product.collect()} == {1: 3, 2: 0, 3: 8}
    assert sorted(r.stock_txn_id for r in after.stock_movement.collect()) == [7, 8, 9, 10, 11]
    refused = [sorted(r.reason for r in spark.read.parquet(str(tmp_path / "next" / f"refused_{x}.parquet")).collect()) for x in ("receipts", "orders")]
    assert refused == [["Invalid delivery", "Unknown supplier"], ["Insufficient stock", "Unknown customer"]]


def priced(spark, *lines):
    """Order requests of customer 1 from (order, product, quantity, price in millions)."""
    rows = asked(spark, *[(order, 1, product, n) for order, product, n, _ in lines])
    prices = spark.createDataFrame([(k, Decimal(millions * 10**6)) for k, (*_, millions) in enumerate(lines)], "line_id long, price decimal(10,2)")
    return rows.drop("price").join(prices, "line_id")


def test_an_order_too_large_for_its_total_is_refused(spark, shop, tmp_path):
    """The order table holds totals below 100 million. Order 1 is above; what it wants is left to order 2."""
    deliveries = spark.createDataFrame([(1, 1, 3, 1, Decimal(1), None)], DELIVERY)
    change = orders.post_day(shop, deliveries, priced(spark, (1, 3, 2, 60), (1, 1, 1, 1), (2, 3, 10, 9), (3, 1, 5, 1)))
    assert {r.order_id: r.reason for r in change.appended["refused_orders"].collect()} == {1: "Total too large"}
    after = commit(shop, change, str(tmp_path / "next"))
    assert {r.order_id: r.total_amount for r in after.sales_order.collect()} == {2: Decimal(90 * 10**6), 3: Decimal(5 * 10**6)}
    assert {r.product_id: r.stock_quantity for r in after.product.collect()} == {1: 0, 2: 0, 3: 0}


def test_lines_that_make_a_total_too_large_are_dropped(spark, shop):
    """Of order 1, product 2 is out of stock and takes no room in the total; then 50 million do not fit beside 60, but 20 do."""
    headers, lines, _ = orders.requested_orders(shop, priced(spark, (1, 1, 1, 60), (1, 2, 1, 50), (1, 3, 1, 50), (1, 3, 2, 10), (2, 3, 7, 1), (3, 1, 2, 99)))
    report = {r.order_id: tuple(r)[1:] for r in orders.place_orders_partial(shop, headers, lines).report.collect()}
    assert report == {1: (4, 2, Decimal(80 * 10**6)), 2: (1, 1, Decimal(7 * 10**6)), 3: (1, 0, Decimal(0))}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_a_day_of_the_tables_keeps_its_books(spark, request, which):
    folder = request.getfixturevalue(which)
    given = {name: spark.read.parquet(f"{folder}/{name}.parquet").count() for name in ("product", "stock_movement", "payment")}
    report = {r.table_name: r for r in jobs.post_day(spark, folder).collect()}
    assert len(report) == 6 and all(r.rows_after == r.rows_before + r.rows_added for r in report.values())
    assert all(report[name].rows_before == n for name, n in given.items())
    assert report["sales_order"].rows_added == report["payment"].rows_added > 0 and report["product"].rows_changed > 0


def test_many_rounds_settle_a_long_chain(spark):
    """Each order wants the last unit of two products that its neighbours want too, so its fate hangs on all before it."""
    chain = [(r, p, 1) for r in range(28) for p in (r, r + 1)]
    got = fitting_requests(spark.createDataFrame(chain, "request long, product_id long, quantity int"),
                           spark.createDataFrame([(p, 1) for p in range(29)], "product_id long, stock int"), 0)
    assert sorted(r.request for r in got.collect()) == list(range(0, 28, 2))


def test_requests_are_not_gathered_for_joins(spark, monkeypatch, capsys):
    """Sorted requests look small in files; sending them all to every task would go by way of one process."""
    summed = allocation._summed

    def explained(rows, stock):
        summed(rows, stock).explain()
        return summed(rows, stock)
    monkeypatch.setattr(allocation, "_summed", explained)
    wanted = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 1, 1)], "request long, product_id long, quantity int")
    got = fitting_requests(wanted, spark.createDataFrame([(1, 3)], "product_id long, stock int"))
    assert sorted(r.request for r in got.collect()) == [1, 3]
    plan = capsys.readouterr().out
    assert "SortMergeJoin [part" in plan and "BroadcastHashJoin [part" not in plan
