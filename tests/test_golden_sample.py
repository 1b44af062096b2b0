"""Figures worked out by hand on a small furniture shop, seen from 20 June 2026. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tradeflow.operators import insights, kpis, listings, quality
from tradeflow.sources.tables import SCHEMAS, Tables

AS_OF = dt.date(2026, 6, 20)
ROWS = {
    "product_category": [(1, "Rooms"), (2, "Seats")],
    "product": [(1, "Lamp", Decimal(40), 12, 1), (2, "Desk", Decimal(250), 3, 1), (3, "Chair", Decimal(80), 60, 2)],
    "customer_account": [(1, "Ada", None, None, None, "Active", None), (2, "Ben", None, None, None, "Active", None),
                         (3, "Cy", None, None, None, "Blocked", None)],
    "supplier_firm": [(1, "Woodworks", None, None, "Active", None)],
    "employee": [(1, "Dee", "sales", None, None, None)],
    "sales_order": [(101, 1, 1, dt.datetime(2026, 5, 3), Decimal(330), "Completed"),
                    (102, 2, 1, dt.datetime(2026, 6, 10), Decimal(160), "Completed"),
                    (103, 1, 1, dt.datetime(2026, 6, 12), Decimal(40), "Pending"),
                    (104, 2, 1, dt.datetime(2026, 6, 15), Decimal(999), "Cancelled")],
    "order_detail": [(101, 1, 2, Decimal(40)), (101, 2, 1, Decimal(250)), (102, 3, 2, Decimal(80)), (103, 1, 1, Decimal(40))],
    "payment": [(1, 101, Decimal(330), "Card", "Paid", dt.datetime(2026, 5, 4)),
                (2, 102, Decimal(160), "Cash", "Paid", dt.datetime(2026, 6, 10))],
    "supplier_product": [(1, 1, 10, Decimal(30))], "purchase_order": [], "stock_movement": [], "audit_log": [],
}


@pytest.fixture(scope="module")
def shop(spark):
    return Tables.of(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


def test_dashboard(shop):
    got = {r.metric: r.value for r in kpis.dashboard_kpis(shop, as_of=AS_OF).collect()}
    assert got["total_revenue"] == 330 + 160
    assert (got["orders_total"], got["orders_completed"], got["orders_pending"]) == (4, 2, 1)
    assert (got["active_customers"], got["low_stock"], got["active_suppliers"]) == (2, 2, 1)


def test_sales_figures(shop):
    assert {r.month: r.revenue for r in kpis.kpi_monthly_revenue(shop).collect()} == {"May": 330, "Jun": 160}
    top = [(r.product_id, r.units_sold, r.revenue) for r in kpis.kpi_top_products(shop).collect()]
    assert top == [(2, 1, 250), (3, 2, 160), (1, 2, 80)]
    share = {r.payment_method: r.percentage for r in kpis.payment_method_share(shop).collect()}
    assert share == {"Card": 50, "Cash": 50}


def test_lookups_and_mismatches(shop):
    assert [r.customer_id for r in listings.customers_without_orders(shop).collect()] == [3]
    assert [r.product_id for r in listings.above_average_price(shop).collect()] == [2]
    assert [(r.order_id, r.stored_total, r.lines_total) for r in quality.order_total_mismatch(shop).collect()] == [(104, 999, 0)]


def test_later_sales_do_not_hide_dead_stock(shop):
    """On 1 June the chair had never been sold; its sale on 10 June comes later."""
    got = {r.product_id: r.last_sold for r in insights.dead_stock(shop, as_of=dt.date(2026, 6, 1), days=10).collect()}
    assert got == {1: dt.datetime(2026, 5, 3), 2: dt.datetime(2026, 5, 3), 3: None}
