"""Invariants of the change transforms on the odd copy of the tables.

Deletes never leave new orphans behind, and every stock change is matched
by the ledger rows the change writes.
"""

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import changes, orders, quality
from tradeflow.plans.snapshots import new_versions
from tradeflow.sources.tables import Tables


def orphans(t: Tables) -> set:
    return {(r.child_table, r.child_column, r.missing_id) for r in quality.fk_violations(t).collect()}


def after(t: Tables, change) -> Tables:
    return t.replace(**new_versions(t, change))


def stock_total(t: Tables):
    return t.product.agg(F.sum("stock_quantity")).first()[0] or 0


@pytest.fixture(scope="module")
def snap(spark, odd):
    """The odd copy: nulls, repeated rows and repeated keys."""
    return Tables.load(spark, odd)


def test_guarded_deletes_leave_no_new_orphans(spark, snap):
    before = orphans(snap)
    for job, table, key in ((changes.delete_customers_guarded, "customer_account", "customer_id"),
                            (changes.delete_products_guarded, "product", "product_id"),
                            (changes.delete_suppliers_guarded, "supplier_firm", "supplier_id")):
        requests = snap.get(table).select(key)
        new = orphans(after(snap, job(snap, requests))) - before
        assert not new, (table, sorted(new)[:3])


def test_purges_leave_no_new_orphans(snap):
    before = orphans(snap)
    for job in (changes.purge_cancelled_orders, changes.purge_blocked_customers, changes.purge_inactive_suppliers):
        new = orphans(after(snap, job(snap))) - before
        assert not new, sorted(new)[:3]


def test_receiving_moves_stock_by_the_ledger(snap):
    requests = snap.purchase_order.select("po_id")
    ch = changes.receive_purchase_orders(snap, requests)
    known = snap.product.select("product_id")
    ledger_in = ch.appended["stock_movement"].join(known, "product_id", "left_semi").agg(F.sum("quantity")).first()[0] or 0
    assert stock_total(after(snap, ch)) - stock_total(snap) == ledger_in
    added = ch.report.agg(F.sum("quantity_added")).first()[0] or 0
    assert (ch.appended["stock_movement"].agg(F.sum("quantity")).first()[0] or 0) == added


def test_cancelling_stale_orders_moves_stock_by_the_ledger(snap):
    ch = changes.cancel_stale_orders(snap)
    ledger_in = ch.appended["stock_movement"].agg(F.sum("quantity")).first()[0] or 0
    assert stock_total(after(snap, ch)) - stock_total(snap) == ledger_in
    restored = ch.report.agg(F.sum("restored_units")).first()[0] or 0
    assert restored == ledger_in


def test_key_actions_leave_no_new_orphans(spark, snap):
    deletes = (snap.sales_order.filter(F.col("order_status") == "Cancelled")
               .select(F.lit("sales_order").alias("table_name"), F.col("order_id").alias("key"))
               .unionByName(snap.employee.select(F.lit("employee").alias("table_name"),
                                                 F.col("employee_id").alias("key"))))
    renames = snap.product_category.select(F.lit("product_category").alias("table_name"),
                                           F.col("category_id").alias("old_key"),
                                           (F.col("category_id") + 1000).alias("new_key"))
    ch = orders.fk_actions(snap, deletes, renames)
    before = {(c, col) for c, col, _ in orphans(snap)}
    new_orphans = {(c, col) for c, col, _ in orphans(after(snap, ch))}
    assert new_orphans <= before
    deleted = snap.employee.select(F.col("employee_id"))
    assert after(snap, ch).sales_order.join(deleted, "employee_id", "left_semi").count() == 0
