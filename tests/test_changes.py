"""Change transforms: reports against SQL, and their effects on small hand-built snapshots."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import changes, orders
from tradeflow.operators.audit import audit_from_diff
from tradeflow.plans.snapshots import commit, new_versions
from tradeflow.sources.tables import SCHEMAS, Tables
from tests.oracle import assert_matches_sql

PARAM_CASES = {
    "cancel_stale_orders": (lambda t: changes.cancel_stale_orders(t).report, changes.CANCEL_STALE_ORDERS_SQL),
    "purge_inactive_suppliers": (lambda t: changes.purge_inactive_suppliers(t).report,
                                 changes.PURGE_INACTIVE_SUPPLIERS_SQL),
    "purge_blocked_customers": (lambda t: changes.purge_blocked_customers(t).report,
                                changes.PURGE_BLOCKED_CUSTOMERS_SQL),
    "purge_cancelled_orders": (lambda t: changes.purge_cancelled_orders(t).report, changes.PURGE_CANCELLED_ORDERS_SQL),
    "delete_last_movement": (lambda t: changes.delete_last_movement(t).report, changes.DELETE_LAST_MOVEMENT_SQL),
    "bulk_price_update": (lambda t: changes.bulk_price_update(t).report, changes.BULK_PRICE_UPDATE_SQL),
    "recompute_order_totals": (lambda t: changes.recompute_order_totals(t).report, changes.RECOMPUTE_ORDER_TOTALS_SQL),
    "archive_closed_orders": (lambda t: changes.archive_closed_orders(t).report, changes.ARCHIVE_CLOSED_ORDERS_SQL),
    "po_bootstrap": (lambda t: changes.po_bootstrap(t).report, changes.PO_BOOTSTRAP_SQL),
}


@pytest.mark.parametrize("name", sorted(PARAM_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_parameter_jobs_match_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = PARAM_CASES[name]
    assert_matches_sql(job(Tables.load(spark, folder)), sql, folder)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture
def tiny(spark):
    """A five-table snapshot with odd rows: a repeated line, a zero quantity, an unknown product."""
    ts = dt.datetime(2026, 1, 5, 10, 0)
    return Tables.of(
        spark,
        product=frame(spark, "product", [(1, "Mouse", Decimal("10.00"), 5, 1), (2, "Pad ", Decimal("4.00"), 0, 1),
                                         (3, "Cable", Decimal("2.50"), 100, 2)]),
        sales_order=frame(spark, "sales_order", [(10, 1, None, ts, Decimal("30.00"), "Pending"),
                                                 (11, 1, 3, ts, None, "Completed"),
                                                 (12, 2, 3, None, Decimal("5.00"), "Pending")]),
        order_detail=frame(spark, "order_detail", [(10, 1, 2, Decimal("10.00")), (10, 1, 2, Decimal("10.00")),
                                                   (10, 2, 0, Decimal("4.00")), (11, 9, 1, Decimal("1.00"))]),
        stock_movement=frame(spark, "stock_movement", [(100, 1, "IN", 5, ts)]),
        purchase_order=frame(spark, "purchase_order", [(7, 1, 1, 10, Decimal("8.00"), "Pending", ts),
                                                       (8, 1, 3, 5, Decimal("2.00"), "Received", ts),
                                                       (9, 1, 2, 0, Decimal("2.00"), "Cancelled", ts)]),
        payment=frame(spark, "payment", [(500, 11, Decimal("1.00"), "Cash", "Paid", ts)]),
        audit_log=frame(spark, "audit_log", [(41, "users", "LOGIN", None, "admin", None, '{"role": "admin"}', ts)]),
        customer_account=frame(spark, "customer_account", [(1, "Ali", None, None, None, "Active", ts),
                                                           (2, " Sara ", "0300-1234567", "s@x.pk", None, "Active", ts)]),
    )


def test_receive_raises_stock_and_writes_ledger_and_audit(spark, tiny):
    req = spark.createDataFrame([(7,), (8,), (9,), (99,)], "po_id long")
    ch = changes.receive_purchase_orders(tiny, req)
    rep = {r.po_id: r for r in ch.report.collect()}
    assert rep[7].accepted and rep[7].quantity_added == 10
    assert rep[8].error == "Already received"
    assert rep[9].error == "Invalid quantity"
    assert rep[99].error == "Purchase order not found"
    stock = {r.product_id: r.stock_quantity for r in ch.tables["product"].collect()}
    assert stock == {1: 15, 2: 0, 3: 100}
    ledger = ch.appended["stock_movement"].collect()
    assert [(r.stock_txn_id, r.product_id, r.transaction_type, r.quantity) for r in ledger] == [(101, 1, "IN", 10)]
    audit = ch.appended["audit_log"].collect()
    assert audit[0].log_id == 42 and json.loads(audit[0].new_values) == {"po_status": "Received"}
    statuses = {r.po_id: r.po_status for r in ch.tables["purchase_order"].collect()}
    assert statuses == {7: "Received", 8: "Received", 9: "Cancelled"}


def test_cancel_stale_orders_restores_positive_quantities(spark, tiny):
    ch = changes.cancel_stale_orders(tiny, as_of=dt.date(2026, 7, 1))
    rep = {r.product_id: (r.stock_before, r.restored_units, r.stock_after) for r in ch.report.collect()}
    assert rep == {1: (5, 4, 9)}
    status = {r.order_id: r.order_status for r in ch.tables["sales_order"].collect()}
    assert status == {10: "Cancelled", 11: "Completed", 12: "Pending"}
    ledger = ch.appended["stock_movement"].collect()
    assert [(r.product_id, r.quantity, r.transaction_type) for r in ledger] == [(1, 4, "IN")]


def test_recompute_totals_counts_repeated_lines(spark, tiny):
    rep = {r.order_id: (r.old_total, r.new_total, r.changed) for r in changes.recompute_order_totals(tiny).report.collect()}
    assert rep[10] == (Decimal("30.00"), Decimal("40.00"), True)
    assert rep[11] == (None, Decimal("1.00"), True)
    assert 12 not in rep


def test_upsert_trims_and_audits(spark, tiny):
    ts = dt.datetime(2026, 7, 1)
    change_rows = frame(spark, "customer_account", [
        (2, " Sara Khan ", " 0300-7654321 ", None, "   ", "Inactive", ts),
        (3, "New", "12", None, None, "Active", ts),
        (4, "Newer", None, "n@x.pk", " ", "Active", ts)])
    ch = changes.upsert_customers(tiny, change_rows)
    rows = {r.customer_id: r for r in ch.report.collect()}
    assert rows[2].name == "Sara Khan" and rows[2].phone == "0300-7654321" and rows[2].address is None
    assert 3 not in rows and rows[4].address is None
    rejected = ch.appended["customer_account_rejected"].collect()
    assert rejected[0].errors == "Phone: only digits/dashes/spaces."
    ops = sorted((r.record_id, r.operation) for r in ch.appended["audit_log"].collect())
    assert ops == [(2, "UPDATE"), (4, "INSERT")]


def test_guarded_delete_message_and_snapshot(spark, tiny):
    """Product 1 is ordered, product 3 only in a purchase order, product 4 nowhere."""
    t = tiny.replace(product=tiny.product.unionByName(frame(spark, "product", [(4, "Hub", Decimal("9.00"), 1, 1)])),
                     supplier_product=frame(spark, "supplier_product", []))
    req = spark.createDataFrame([(1,), (3,), (4,), (4,)], "product_id long")
    ch = changes.delete_products_guarded(t, req)
    rep = {r.id: (r.deleted, r.error) for r in ch.report.collect()}
    assert rep == {1: (False, "Cannot delete — in 2 order(s)."), 3: (False, "Cannot delete — still referenced."),
                   4: (True, None)}
    assert sorted(r.product_id for r in ch.tables["product"].collect()) == [1, 2, 3]
    assert [r.operation for r in ch.appended["audit_log"].collect()] == ["DELETE"]


def test_partial_placement_drops_lines_that_do_not_fit(spark, tiny):
    headers = spark.createDataFrame([(20, 1, None, None), (21, 1, None, None)],
                                    "order_id long, customer_id long, employee_id long, order_date timestamp_ntz")
    lines = frame(spark, "order_detail", [(20, 1, 4, Decimal("10.00")), (21, 1, 3, Decimal("10.00")),
                                          (21, 3, 1, Decimal("2.50"))])
    ch = orders.place_orders_partial(tiny, headers, lines)
    rep = {r.order_id: (r.lines_requested, r.lines_kept, r.total_amount) for r in ch.report.collect()}
    assert rep == {20: (1, 1, Decimal("40.00")), 21: (2, 1, Decimal("2.50"))}
    stock = {r.product_id: r.stock_quantity for r in ch.tables["product"].collect()}
    assert stock == {1: 1, 2: 0, 3: 99}


def test_whole_bundle_rejection(spark, tiny):
    headers = spark.createDataFrame([(30, 1, None, None), (31, 2, None, None), (32, 5, None, None)],
                                    "order_id long, customer_id long, employee_id long, order_date timestamp_ntz")
    lines = frame(spark, "order_detail", [(30, 1, 3, Decimal("10.00")), (30, 3, 1, Decimal("2.50")),
                                          (31, 1, 3, Decimal("10.00")), (32, 3, 1, Decimal("2.50"))])
    pays = spark.createDataFrame([(30, Decimal("32.50"), "Cash")], "order_id long, amount decimal(10,2), payment_method string")
    ch = orders.place_orders(tiny, headers, lines, pays)
    rep = {r.order_id: (r.accepted, r.reason) for r in ch.report.collect()}
    assert rep == {30: (True, None), 31: (False, "Insufficient stock"), 32: (False, "Unknown customer")}
    versions = new_versions(tiny, ch)
    assert versions["sales_order"].count() == 4
    assert {r.product_id: r.stock_quantity for r in versions["product"].collect()} == {1: 2, 2: 0, 3: 99}


def test_refused_bundles_and_bad_lines_use_no_stock(spark, tiny):
    """Product 1 has five units; the first order comes from an unknown customer."""
    headers = spark.createDataFrame([(40, 5, None, None), (41, 1, None, None)],
                                    "order_id long, customer_id long, employee_id long, order_date timestamp_ntz")
    lines = frame(spark, "order_detail", [(40, 1, 4, Decimal("10.00")), (41, 1, 4, Decimal("10.00"))])
    pays = spark.createDataFrame([], "order_id long, amount decimal(10,2), payment_method string")
    rep = {r.order_id: r.reason for r in orders.place_orders(tiny, headers, lines, pays).report.collect()}
    assert rep == {40: "Unknown customer", 41: None}
    lines = lines.unionByName(frame(spark, "order_detail", [(41, 3, -3, Decimal("2.50"))]))
    ch = orders.place_orders_partial(tiny, headers, lines)
    rep = {r.order_id: (r.lines_requested, r.lines_kept) for r in ch.report.collect()}
    assert rep == {40: (1, 0), 41: (2, 1)}
    assert [r.order_id for r in ch.appended["sales_order"].collect()] == [41]
    assert {r.product_id: r.stock_quantity for r in ch.tables["product"].collect()} == {1: 1, 2: 0, 3: 100}


def test_audit_from_diff(spark, tiny):
    new = tiny.sales_order.withColumn("order_status", F.when(F.col("order_id") == 10, "Completed")
                                      .otherwise(F.col("order_status"))).filter("order_id <> 12")
    rows = audit_from_diff(tiny.sales_order, new, "order_id", "Orders", ["order_status"]).collect()
    got = sorted((r.record_id, r.operation) for r in rows)
    assert got == [(10, "UPDATE"), (12, "DELETE")]


def test_commit_writes_new_version(spark, tiny, tmp_path):
    ch = changes.recompute_order_totals(tiny)
    t2 = commit(tiny, ch, str(tmp_path / "v2"))
    totals = {r.order_id: r.total_amount for r in t2.sales_order.collect()}
    assert totals[10] == Decimal("40.00") and totals[12] == Decimal("5.00")


def test_new_ids_are_dense_ordered_and_after_the_maximum(spark):
    existing = spark.createDataFrame([(5,), (17,)], "po_id long")
    rows = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 3 % 5000).alias("k"))
    got = changes.with_new_ids(rows, "po_id", existing, ["k"]).select("k", "po_id").toPandas()
    got = got.sort_values("k")
    assert list(got["po_id"]) == list(range(18, 18 + 5000))


def test_new_ids_over_many_partitions_lose_no_row(spark):
    wide = spark.range(60_000).select("id", F.repeat(F.lit("x"), 300).alias("filler"), F.xxhash64("id").alias("key"))
    sizes = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(sizes)
    spark.conf.set(sizes, "256k")
    try:
        got = changes.with_new_ids(wide, "log_id", spark.createDataFrame([(41,)], "log_id long"), ["key"])
        found = got.agg(F.count("*"), F.countDistinct("log_id"), F.min("log_id"), F.max("log_id")).first()
    finally:
        spark.conf.set(sizes, before)
    assert tuple(found) == (60_000, 60_000, 42, 60_041)


def test_archived_orders_keep_their_rows(spark, small, tmp_path):
    t = Tables.load(spark, small)
    first = commit(t, changes.archive_closed_orders(t), str(tmp_path / "a"))
    second = commit(first, changes.archive_closed_orders(first), str(tmp_path / "b"))
    for name in ("sales_order", "order_detail", "payment"):
        archived = first.get(f"archived_{name}").count()
        assert archived > 0 and archived + first.get(name).count() == t.get(name).count()
        assert second.get(f"archived_{name}").count() == archived and second.get(name).count() == first.get(name).count()
