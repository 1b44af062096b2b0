"""CSV downloads: header text, CRLF line ends, minimal quoting, empty nulls, plain decimals."""

import datetime as dt
import glob
import os
from decimal import Decimal

from tradeflow.operators import exports
from tradeflow.plans import jobs
from tradeflow.sources.tables import SCHEMAS, Tables


def test_customer_export_file_format(spark, tmp_path):
    # Made-up customers: a comma, a quote, a line break, padding and nulls in the text fields.
    ts = dt.datetime(2026, 3, 5, 14, 7)
    customers = spark.createDataFrame([
        (2, 'Khan, "Ali"', None, "a@x.pk", "Line 1\nLine 2", "Active", ts),
        (1, " Sara ", "0300-1234567", None, None, "Blocked", None),
    ], SCHEMAS["customer_account"])
    orders = spark.createDataFrame([(10, 2, None, ts, Decimal("1234.50"), "Completed"),
                                    (11, 2, None, ts, None, "Pending")], SCHEMAS["sales_order"])
    t = Tables.of(spark, customer_account=customers, sales_order=orders)
    out = str(tmp_path / "customers")
    exports.export_to_csv(t, "export_customers", out)
    files = glob.glob(os.path.join(out, "part-*.txt"))
    assert len(files) == 1
    body = open(files[0], "rb").read().decode("utf-8")
    assert body.split("\r\n")[0] == "ID,Name,Phone,Email,Address,Status,Join Date,Total Orders,Total Spent (PKR)"
    assert body.endswith("\r\n")
    lines = body.split("\r\n")
    assert lines[1] == "1, Sara ,0300-1234567,,,Blocked,,0,0.00"
    assert lines[2] == '2,"Khan, ""Ali""",,a@x.pk,"Line 1\nLine 2",Active,05 Mar 2026,2,1234.50'


HEADERS = {
    "export_customers": "ID,Name,Phone,Email,Address,Status,Join Date,Total Orders,Total Spent (PKR)",
    "export_products": "ID,Product Name,Category,Price (PKR),Stock Qty,Stock Status",
    "export_orders": "Order ID,Customer,Handled By,Date,Amount (PKR),Status,Payment Method",
    "export_transactions": "TXN ID,Customer,Order ID,Amount (PKR),Payment Method,Date,Order Status",
    "export_suppliers": "ID,Supplier Name,Contact,City,Status,Products Supplied,Total Supply Value (PKR)",
    "export_purchase_orders": "PO ID,Supplier,Product,Quantity,Unit Cost (PKR),Total Cost (PKR),Status,Date",
}


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    # Made-up names with line breaks, a null and a repeated row, so lines of the file are not rows.
    rows = spark.createDataFrame([(2, "a\r\nb"), (1, None), (2, "a\r\nb"), (None, "c")], "id long, name string").repartition(3)
    for single in (True, False):
        assert exports.write_csv(rows, str(tmp_path / f"some-{single}"), ("ID", "Name"), ("id", True), single_file=single) == 4
        assert exports.write_csv(rows.limit(0), str(tmp_path / f"none-{single}"), ("ID", "Name"), ("id", True), single_file=single) == 0


def test_orders_are_joined_once_for_the_file_and_the_result(spark, odd, monkeypatch):
    places = {}
    written = exports.write_csv
    monkeypatch.setattr(exports, "write_csv", lambda df, path, *a, **b: places.update({path: df.inputFiles()}) or written(df, path, *a, **b))
    rows = jobs.export_orders(spark, odd)
    [(path, read)] = places.items()
    assert read == rows.inputFiles() and not any("sales_order" in file for file in read)
    assert sorted(map(str, rows.collect())) == sorted(map(str, exports.export_orders(Tables.load(spark, odd)).collect()))
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1


def test_orders_keep_every_payment_and_lose_only_those_without_a_customer(spark):
    # Made-up orders: paid twice, unpaid without an employee, of an unknown customer, and without a customer.
    at = dt.datetime(2026, 3, 5, 14, 7)
    orders = [(1, 1, 5, at, Decimal("9.50"), "Completed"), (2, 1, None, None, None, "Pending"), (3, 8, 5, at, Decimal("1.00"), "Completed"),
              (4, None, 5, at, Decimal("1.00"), "Completed")]
    payments = [(1, 1, Decimal("4.00"), "Cash", "Partial", at), (2, 1, Decimal("5.50"), "Card", "Paid", at), (3, 3, Decimal("1.00"), "Cash", "Paid", at)]
    t = Tables.of(spark, sales_order=spark.createDataFrame(orders, SCHEMAS["sales_order"]), payment=spark.createDataFrame(payments, SCHEMAS["payment"]),
                  customer_account=spark.createDataFrame([(1, "Sara", None, None, None, "Active", None)], SCHEMAS["customer_account"]),
                  employee=spark.createDataFrame([(5, "Omar", None, None, None, None)], SCHEMAS["employee"]))
    assert sorted(map(tuple, exports.export_orders(t).collect()), key=str) == [
        (1, "Sara", "Omar", "05 Mar 2026 14:07", Decimal("9.50"), "Completed", "Card"),
        (1, "Sara", "Omar", "05 Mar 2026 14:07", Decimal("9.50"), "Completed", "Cash"), (2, "Sara", None, None, None, "Pending", None)]


def test_every_download_on_the_odd_tables(spark, odd, tmp_path):
    t = Tables.load(spark, odd)
    for name, header in HEADERS.items():
        out = str(tmp_path / name)
        exports.export_to_csv(t, name, out)
        files = glob.glob(os.path.join(out, "part-*"))
        assert len(files) == 1, name
        body = open(files[0], "rb").read().decode("utf-8")
        assert body.startswith(header + "\r\n") and body.endswith("\r\n"), name
        build, _, (key, ascending) = exports.EXPORTS[name]
        frame = build(t)
        back = spark.read.options(header="true", multiLine="true", lineSep="\r\n").csv(out)
        assert back.count() == frame.count(), name
        keys = [int(r[0]) for r in back.select(back.columns[0]).collect()]
        assert keys == sorted(keys, reverse=not ascending), name
