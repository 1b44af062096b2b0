"""CSV exports for download: six listings with fixed header lines.

``export_*`` functions build the frame (one column per file column, no
ordering); ``write_csv`` writes it with the download conventions: header
line, CRLF line ends, a field quoted only when it must be (inner quotes
doubled), nulls as empty fields, text exactly as stored, decimals as plain
text with their two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradeflow.functions.columns import as_decimal, day_text, minute_text, stock_band
from tradeflow.operators.listings import (STOCK_BAND_SQL, _orders_per_customer, _supply_per_supplier)
from tradeflow.sources.tables import Tables

# Header lines of the six download files, column by column.
CUSTOMER_HEADER = ("ID", "Name", "Phone", "Email", "Address", "Status", "Join Date", "Total Orders",
                   "Total Spent (PKR)")
PRODUCT_HEADER = ("ID", "Product Name", "Category", "Price (PKR)", "Stock Qty", "Stock Status")
ORDER_HEADER = ("Order ID", "Customer", "Handled By", "Date", "Amount (PKR)", "Status", "Payment Method")
TRANSACTION_HEADER = ("TXN ID", "Customer", "Order ID", "Amount (PKR)", "Payment Method", "Date",
                      "Order Status")
SUPPLIER_HEADER = ("ID", "Supplier Name", "Contact", "City", "Status", "Products Supplied",
                   "Total Supply Value (PKR)")
PURCHASE_ORDER_HEADER = ("PO ID", "Supplier", "Product", "Quantity", "Unit Cost (PKR)", "Total Cost (PKR)",
                         "Status", "Date")


def export_customers(t: Tables) -> DataFrame:
    """All customers with order count and spend (rows go out in ascending id)."""
    agg = _orders_per_customer(t)
    return (t.customer_account.join(agg, "customer_id", "left")
            .select(F.col("customer_id").alias("id"), "name", "phone", "email", "address",
                    F.col("customer_status").alias("status"), day_text(F.col("join_date")).alias("join_date"),
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    as_decimal(F.coalesce("total_spent", F.lit(0))).alias("total_spent")))


EXPORT_CUSTOMERS_SQL = """
SELECT c.customer_id AS id, c.name, c.phone, c.email, c.address, c.customer_status AS status,
       strftime(c.join_date, '%d %b %Y') AS join_date, count(o.order_id) AS total_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS total_spent
FROM customer_account c LEFT JOIN sales_order o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.phone, c.email, c.address, c.customer_status, c.join_date
"""


def export_products(t: Tables) -> DataFrame:
    """Products with a known category, with stock band (ascending id)."""
    return (t.product.join(t.product_category, "category_id")
            .select(F.col("product_id").alias("id"), F.col("name").alias("product_name"),
                    F.col("category_name").alias("category"), "price",
                    F.col("stock_quantity").alias("stock_qty"),
                    stock_band(F.col("stock_quantity")).alias("stock_status")))


EXPORT_PRODUCTS_SQL = f"""
SELECT p.product_id AS id, p.name AS product_name, c.category_name AS category, p.price,
       p.stock_quantity AS stock_qty, {STOCK_BAND_SQL} AS stock_status
FROM product p JOIN product_category c ON p.category_id = c.category_id
"""


def export_orders(t: Tables) -> DataFrame:
    """Orders with customer, handler and payment method (descending order id)."""
    c = t.customer_account.select("customer_id", F.col("name").alias("customer"))
    e = t.employee.select("employee_id", F.col("name").alias("handled_by"))
    pay = t.payment.select("order_id", "payment_method")
    return (t.sales_order.join(c, "customer_id").join(e, "employee_id", "left").join(pay, "order_id", "left")
            .select("order_id", "customer", "handled_by", minute_text(F.col("order_date")).alias("date"),
                    F.col("total_amount").alias("amount"), F.col("order_status").alias("status"),
                    "payment_method"))


EXPORT_ORDERS_SQL = """
SELECT o.order_id, c.name AS customer, e.name AS handled_by, strftime(o.order_date, '%d %b %Y %H:%M') AS date,
       o.total_amount AS amount, o.order_status AS status, t.payment_method
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
LEFT JOIN employee e ON o.employee_id = e.employee_id LEFT JOIN payment t ON t.order_id = o.order_id
"""


def export_transactions(t: Tables) -> DataFrame:
    """Payments with customer and order status (descending id)."""
    o = t.sales_order.select("order_id", "customer_id", "order_status")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer"))
    return (t.payment.join(o, "order_id").join(c, "customer_id")
            .select(F.col("transaction_id").alias("txn_id"), "customer", "order_id", "amount", "payment_method",
                    day_text(F.col("transaction_date")).alias("date"), "order_status"))


EXPORT_TRANSACTIONS_SQL = """
SELECT t.transaction_id AS txn_id, c.name AS customer, t.order_id, t.amount, t.payment_method,
       strftime(t.transaction_date, '%d %b %Y') AS date, o.order_status
FROM payment t JOIN sales_order o ON t.order_id = o.order_id JOIN customer_account c ON o.customer_id = c.customer_id
"""


def export_suppliers(t: Tables) -> DataFrame:
    """Suppliers with supply record count and value (ascending id)."""
    agg = _supply_per_supplier(t)
    return (t.supplier_firm.join(agg, "supplier_id", "left")
            .select(F.col("supplier_id").alias("id"), F.col("name").alias("supplier_name"), "contact", "city",
                    F.col("supplier_status").alias("status"),
                    F.coalesce("products_supplied", F.lit(0)).cast("bigint").alias("products_supplied"),
                    as_decimal(F.coalesce("total_supply_value", F.lit(0))).alias("total_supply_value")))


EXPORT_SUPPLIERS_SQL = """
SELECT s.supplier_id AS id, s.name AS supplier_name, s.contact, s.city, s.supplier_status AS status,
       count(sp.supplier_id) AS products_supplied,
       CAST(coalesce(sum(sp.quantity * sp.supply_price), 0) AS DECIMAL(38,2)) AS total_supply_value
FROM supplier_firm s LEFT JOIN supplier_product sp ON sp.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.name, s.contact, s.city, s.supplier_status
"""


def export_purchase_orders(t: Tables) -> DataFrame:
    """Purchase orders with supplier, product and total cost (descending id)."""
    s = t.supplier_firm.select("supplier_id", F.col("name").alias("supplier"))
    p = t.product.select("product_id", F.col("name").alias("product"))
    return (t.purchase_order.join(s, "supplier_id").join(p, "product_id")
            .select("po_id", "supplier", "product", "quantity", "unit_cost",
                    as_decimal(F.col("quantity") * F.col("unit_cost")).alias("total_cost"),
                    F.col("po_status").alias("status"), day_text(F.col("created_at")).alias("date")))


EXPORT_PURCHASE_ORDERS_SQL = """
SELECT po.po_id, s.name AS supplier, p.name AS product, po.quantity, po.unit_cost,
       CAST(po.quantity * po.unit_cost AS DECIMAL(38,2)) AS total_cost, po.po_status AS status,
       strftime(po.created_at, '%d %b %Y') AS date
FROM purchase_order po JOIN supplier_firm s ON po.supplier_id = s.supplier_id
JOIN product p ON po.product_id = p.product_id
"""

# Export name -> (frame builder, header, (order column, ascending)).
EXPORTS = {
    "export_customers": (export_customers, CUSTOMER_HEADER, ("id", True)),
    "export_products": (export_products, PRODUCT_HEADER, ("id", True)),
    "export_orders": (export_orders, ORDER_HEADER, ("order_id", False)),
    "export_transactions": (export_transactions, TRANSACTION_HEADER, ("txn_id", False)),
    "export_suppliers": (export_suppliers, SUPPLIER_HEADER, ("id", True)),
    "export_purchase_orders": (export_purchase_orders, PURCHASE_ORDER_HEADER, ("po_id", False)),
}

def csv_field(c: Column) -> Column:
    """A value as a CSV field: empty for null, quoted (inner quotes doubled) only when it holds
    a comma, a quote or a line break, otherwise the text as stored."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(values: list[str]) -> str:
    """The same quoting rule for a header line built on the driver."""
    def field(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\r\n') else v
    return ",".join(field(v) for v in values)


def write_csv(df: DataFrame, path: str, header: tuple[str, ...], order: tuple[str, bool], single_file: bool = True) -> int:
    """Write ``df`` as CSV into the new folder ``path``: header line, CRLF line ends, rows in ``order``.

    Each row becomes one text line built by column expressions, so values are
    written exactly as stored (a line break inside a value stays as it is).
    All parts are sorted and written in parallel; in the order of their names they hold the header and then the rows.
    ``single_file`` joins them into one file for download. Returns the number of rows, counted while they are written.
    """
    col, ascending = order
    body = df.select(F.lit(1).alias("_part"), F.col(col).alias("_key"),
                     F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))
    head = df.sparkSession.createDataFrame([(0, None, csv_line(list(header)))], body.schema)
    key = F.col("_key").asc() if ascending else F.col("_key").desc()
    lines = head.unionByName(body).orderBy("_part", key).select("value")
    seen = Observation()
    lines = lines.observe(seen, F.count(F.lit(1)).alias("lines"))
    lines.write.option("lineSep", "\r\n").text(f"{path}/_parts" if single_file else path)
    if single_file:
        _join_parts(df.sparkSession, f"{path}/_parts", f"{path}/part-all.txt")
    return seen.get["lines"] - 1


def _join_parts(spark: SparkSession, parts: str, target: str) -> None:
    """Turns the files in ``parts``, in the order of their names, into the file ``target`` and removes the folder.

    Where the file system can link files together, no data move. Elsewhere they are copied through a small buffer.
    """
    hadoop = spark._jvm.org.apache.hadoop
    where = hadoop.fs.Path(parts)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath() for f in files.listStatus(where) if f.getPath().getName().startswith("part-") and f.getLen()]
    first, *rest = sorted(found, key=lambda path: path.getName())
    if rest and files.getScheme() == "hdfs":
        linked = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(rest))
        for k, path in enumerate(rest):
            linked[k] = path
        files.concat(first, linked)
        rest = []
    if rest:
        out = files.create(hadoop.fs.Path(target), False)
        for path in (first, *rest):
            part = files.open(path)
            hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            part.close()
        out.close()
    else:
        files.rename(first, hadoop.fs.Path(target))
    files.delete(where, True)


def export_to_csv(t: Tables, name: str, path: str, single_file: bool = True, rows_path: str | None = None) -> DataFrame:
    """Build one of the six exports, write it under ``path`` and return its rows.

    With ``rows_path``, a new folder, the rows are stored there first. Sorting them for the file and using the
    result then read the stored rows instead of joining the tables again.
    """
    build, header, order = EXPORTS[name]
    rows = build(t)
    if rows_path:
        rows.write.parquet(rows_path)
        rows = t.spark.read.schema(rows.schema).parquet(rows_path)
    write_csv(rows, path, header, order, single_file=single_file)
    return rows
