"""Older shapes, migrations, schema audit, foreign-key actions and goods receipt on hand-built rows."""

import datetime as dt
import os
from decimal import Decimal

from tradeflow.operators import orders
from tradeflow.sources import drift
from tradeflow.sources.tables import SCHEMAS, TABLE_NAMES, Tables, table_path

TS = dt.datetime(2026, 2, 1, 9, 30)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_migrations_add_columns_once(spark):
    pay = frame(spark, "payment", [(1, 10, Decimal("5.00"), "Cash", "Refunded", TS)])
    older = pay.drop("payment_status")
    once = drift.migrate_payment_status(older)
    assert once.columns[-1] == "payment_status" and once.first()["payment_status"] == "Paid"
    assert drift.migrate_payment_status(once).collect() == once.collect()
    assert drift.migrate_payment_status(pay).collect() == pay.collect()
    ledger = frame(spark, "stock_movement", [(1, 3, "IN", 7, TS)]).drop("transaction_type", "transaction_date")
    moved = drift.migrate_stock_columns(ledger)
    row = moved.first()
    assert (row["transaction_type"], row["transaction_date"]) == ("OUT", dt.datetime(2026, 7, 1))
    assert drift.migrate_stock_columns(moved).collect() == moved.collect()


def test_ledger_read_in_every_known_shape(spark):
    current = frame(spark, "stock_movement", [(1, 3, "IN", 7, TS)])
    renamed = current.withColumnRenamed("transaction_type", "type").withColumnRenamed("transaction_date", "date")
    bare = current.drop("transaction_type", "transaction_date")
    assert drift.ledger_as_current(renamed).collect() == current.collect()
    assert tuple(drift.ledger_as_current(bare).first())[2:] == ("OUT", 7, None)


def test_schema_audit_reports_missing_items(spark, small, tmp_path):
    folder = tmp_path / "snap"
    folder.mkdir()
    for name in TABLE_NAMES:
        if name not in ("payment", "audit_log"):
            os.symlink(table_path(small, name), table_path(str(folder), name))
    spark.read.parquet(table_path(small, "payment")).drop("payment_status").write.parquet(
        table_path(str(folder), "payment"))
    rows = {(r.table_name, r.column_name): r.present for r in drift.schema_audit(spark, str(folder)).collect()}
    assert rows[("payment", None)] and not rows[("payment", "payment_status")]
    assert not rows[("audit_log", None)] and not rows[("audit_log", "log_id")]
    assert rows[("product", "price")]
    assert len(rows) == len(TABLE_NAMES) + sum(len(s.fields) for s in SCHEMAS.values())


def test_fk_actions_restrict_cascade_set_null_and_rename(spark):
    t = Tables.of(
        spark,
        product_category=frame(spark, "product_category", [(1, "Laptops"), (2, "Mice")]),
        employee=frame(spark, "employee", [(7, "Hina", "sales", None, None, None)]),
        product=frame(spark, "product", [(100, "Pad", Decimal("3.00"), 4, 1), (101, "Mouse", Decimal("9.00"), 2, 2)]),
        customer_account=frame(spark, "customer_account", [(1, "Ali", None, None, None, "Active", None),
                                                           (2, "Sara", None, None, None, "Active", None)]),
        supplier_firm=frame(spark, "supplier_firm", []),
        sales_order=frame(spark, "sales_order", [(50, 1, 7, TS, Decimal("9.00"), "Pending"),
                                                 (51, 1, None, TS, Decimal("3.00"), "Completed")]),
        order_detail=frame(spark, "order_detail", [(50, 101, 1, Decimal("9.00")), (51, 100, 1, Decimal("3.00"))]),
        supplier_product=frame(spark, "supplier_product", []),
        payment=frame(spark, "payment", [(9, 50, Decimal("9.00"), "Cash", "Paid", TS)]),
        stock_movement=frame(spark, "stock_movement", []),
        purchase_order=frame(spark, "purchase_order", []),
        audit_log=frame(spark, "audit_log", []),
    )
    deletes = spark.createDataFrame([("customer_account", 1), ("customer_account", 2), ("sales_order", 50),
                                     ("employee", 7), ("product", 100)], "table_name string, key long")
    renames = spark.createDataFrame([("product_category", 2, 1002)], "table_name string, old_key long, new_key long")
    ch = orders.fk_actions(t, deletes, renames)
    rep = {(r.table_name, r.action): r.rows for r in ch.report.collect() if r.rows}
    assert rep[("customer_account", "delete_refused")] == 1 and rep[("customer_account", "deleted")] == 1
    assert rep[("sales_order", "deleted")] == 1
    assert rep[("order_detail", "cascade_deleted")] == 1 and rep[("payment", "cascade_deleted")] == 1
    assert rep[("sales_order", "set_null")] == 1
    assert rep[("product", "delete_refused")] == 1
    assert rep[("product_category", "key_updated")] == 1 and rep[("product", "reference_updated")] == 1
    assert sorted(r.customer_id for r in ch.tables["customer_account"].collect()) == [1]
    assert [(r.order_id, r.employee_id) for r in ch.tables["sales_order"].collect()] == [(51, None)]
    assert {r.product_id: r.category_id for r in ch.tables["product"].collect()} == {100: 1, 101: 1002}


def test_requested_key_changes(spark):
    names = ("employee", "customer_account", "supplier_firm", "sales_order", "product")
    t = Tables.of(spark, product_category=frame(spark, "product_category", [(k, "c") for k in range(1, 6)]), **{n: frame(spark, n, []) for n in names})
    asked = [(1, 1, None), (2, 1, 50), (3, 2, 60), (4, 3, 60), (5, 4, 5), (6, 5, 70)]
    df = spark.createDataFrame([(k, "product_category", row, new) for k, row, new in asked], "change_id long, table_name string, row_id long, new_id long")
    deletes, renames, refused = orders.key_change_sets(t, df)
    assert [r.key for r in deletes.collect()] == [1] and sorted((r.old_key, r.new_key) for r in renames.collect()) == [(2, 60), (5, 70)]
    assert {r.change_id: r.reason for r in refused.collect()} == {2: "Row named before", 4: "Id asked for before", 5: "Id is taken"}


def test_supplier_receipts_raise_stock_and_log(spark):
    t = Tables.of(spark,
                  product=frame(spark, "product", [(1, "Pad", Decimal("3.00"), 4, 1)]),
                  stock_movement=frame(spark, "stock_movement", [(8, 1, "OUT", 1, TS)]),
                  supplier_firm=frame(spark, "supplier_firm", [(k, "S", None, None, "Active", TS) for k in (3, 4)]),
                  supplier_product=frame(spark, "supplier_product", []))
    deliveries = spark.createDataFrame([(3, 1, 10, Decimal("2.00")), (4, 1, 5, Decimal("2.10")), (3, 99, 7, Decimal("1.00")),
                                        (3, 1, -2, Decimal("2.00")), (5, 1, 7, Decimal("2.00")), (3, 1, 7, Decimal("0.00"))],
                                       "supplier_id long, product_id long, quantity int, supply_price decimal(10,2)")
    ch = orders.supplier_receipts(t, deliveries)
    assert [tuple(r) for r in ch.report.collect()] == [(1, 15, 4, 19)]
    assert sorted(r.stock_txn_id for r in ch.appended["stock_movement"].collect()) == [9, 10]
    assert ch.appended["supplier_product"].count() == 2 and ch.appended["refused_receipts"].count() == 4


def test_tables_from_a_loader(spark, small):
    loaded = []

    def loader(name):
        loaded.append(name)
        return spark.read.parquet(table_path(small, name))

    t = Tables.with_loader(spark, loader)
    assert t.product.count() == spark.read.parquet(table_path(small, "product")).count()
    assert loaded == ["product"]
    t2 = t.replace(product=t.product.limit(1))
    assert t2.product.count() == 1 and t2.sales_order.count() > 0 and loaded == ["product", "sales_order"]
