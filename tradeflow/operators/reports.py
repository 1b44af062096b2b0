"""Report views: sales, inventory, customer history, suppliers, payments.

Two generations of each report exist.  The current ones aggregate to one
row per entity; the older ``*_v1`` ones keep one row per order line or
supply record and add detail columns.  Reports that summarise a child table
aggregate it before the join (see ``listings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import as_decimal, day_text, stock_band
from tradeflow.operators.listings import STOCK_BAND_SQL, _supply_per_supplier
from tradeflow.sources.tables import Tables


def report_sales(t: Tables) -> DataFrame:
    """Each order with customer, employee (optional) and its payments (one row per payment)."""
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    e = t.employee.select("employee_id", F.col("name").alias("employee_name"))
    pay = t.payment.select("order_id", "payment_method", F.col("amount").alias("paid_amount"),
                           "payment_status")
    return (t.sales_order.join(c, "customer_id").join(e, "employee_id", "left")
            .join(pay, "order_id", "left")
            .select("order_id", "customer_name", "employee_name",
                    day_text(F.col("order_date")).alias("order_date"), "total_amount", "order_status",
                    "payment_method", "paid_amount", "payment_status"))


REPORT_SALES_SQL = """
SELECT o.order_id, c.name AS customer_name, e.name AS employee_name,
       strftime(o.order_date, '%d %b %Y') AS order_date, o.total_amount, o.order_status,
       t.payment_method, t.amount AS paid_amount, t.payment_status
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
LEFT JOIN employee e ON o.employee_id = e.employee_id
LEFT JOIN payment t ON t.order_id = o.order_id
"""


def report_sales_v1(t: Tables) -> DataFrame:
    """Older sales report: only orders with a known employee; email, role and payment date."""
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"),
                                  F.col("email").alias("customer_email"))
    e = t.employee.select("employee_id", F.col("name").alias("handled_by"),
                          F.col("role").alias("employee_role"))
    pay = t.payment.select("order_id", "payment_method", F.col("transaction_date").alias("paid_on"))
    return (t.sales_order.join(c, "customer_id").join(e, "employee_id").join(pay, "order_id", "left")
            .select("order_id", "customer_name", "customer_email", "handled_by", "employee_role",
                    "order_date", "total_amount", "order_status", "payment_method", "paid_on"))


REPORT_SALES_V1_SQL = """
SELECT o.order_id, c.name AS customer_name, c.email AS customer_email, e.name AS handled_by,
       e.role AS employee_role, o.order_date, o.total_amount, o.order_status, t.payment_method,
       t.transaction_date AS paid_on
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
JOIN employee e ON o.employee_id = e.employee_id
LEFT JOIN payment t ON t.order_id = o.order_id
"""


def report_inventory(t: Tables) -> DataFrame:
    """Each product with category, price, stock and stock band."""
    return (t.product.join(t.product_category, "category_id")
            .select("product_id", F.col("name").alias("product_name"), "category_name", "price",
                    "stock_quantity", stock_band(F.col("stock_quantity")).alias("stock_status")))


REPORT_INVENTORY_SQL = f"""
SELECT p.product_id, p.name AS product_name, c.category_name, p.price, p.stock_quantity,
       {STOCK_BAND_SQL} AS stock_status
FROM product p JOIN product_category c ON p.category_id = c.category_id
"""


def report_inventory_v1(t: Tables) -> DataFrame:
    """Older inventory report: adds stock value = price * stock."""
    return (report_inventory(t)
            .withColumn("stock_value", F.col("price") * F.col("stock_quantity")))


REPORT_INVENTORY_V1_SQL = f"""
SELECT p.product_id, p.name AS product_name, c.category_name, p.price, p.stock_quantity,
       {STOCK_BAND_SQL} AS stock_status, p.price * p.stock_quantity AS stock_value
FROM product p JOIN product_category c ON p.category_id = c.category_id
"""


def report_customer_history(t: Tables) -> DataFrame:
    """One row per customer: orders, spend, last order date, completed and pending counts.

    Conditional counts run in the same map-side aggregation as the totals.
    """
    o = t.sales_order
    agg = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.when(F.col("order_status") == "Completed", 1)).alias("completed_orders"),
        F.count(F.when(F.col("order_status") == "Pending", 1)).alias("pending_orders"))
    return (t.customer_account.join(agg, "customer_id", "left")
            .select("customer_id", F.col("name").alias("customer_name"), "customer_status",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    as_decimal(F.coalesce("total_spent", F.lit(0))).alias("total_spent"),
                    "last_order_date",
                    F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
                    F.coalesce("pending_orders", F.lit(0)).cast("bigint").alias("pending_orders")))


REPORT_CUSTOMER_HISTORY_SQL = """
SELECT c.customer_id, c.name AS customer_name, c.customer_status,
       count(o.order_id) AS total_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS total_spent,
       max(o.order_date) AS last_order_date,
       count(CASE WHEN o.order_status = 'Completed' THEN 1 END) AS completed_orders,
       count(CASE WHEN o.order_status = 'Pending' THEN 1 END) AS pending_orders
FROM customer_account c LEFT JOIN sales_order o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.customer_status
"""


def report_customer_history_v1(t: Tables) -> DataFrame:
    """Older customer history: one row per order line (and payment) with product and category.

    The two fact-to-fact joins (lines to orders, then payments) both key on
    order_id, which is not skewed (a few lines per order), and share one
    hash partitioning; customers, products and categories are dimension
    joins after that.
    """
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"), "email",
                                  "customer_status")
    o = t.sales_order.select("order_id", "customer_id", "order_date", "order_status")
    p = t.product.select("product_id", F.col("name").alias("product_name"), "category_id")
    cat = t.product_category.select("category_id", "category_name")
    pay = t.payment.select("order_id", "payment_method")
    lines = t.order_detail.select("order_id", "product_id", "quantity", F.col("price").alias("unit_price"))
    return (lines.join(o, "order_id").join(pay, "order_id", "left")
            .join(c, "customer_id").join(p, "product_id").join(cat, "category_id")
            .select("customer_id", "customer_name", "email", "customer_status", "order_id", "order_date",
                    "order_status", "product_name", "category_name", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("line_total"), "payment_method"))


REPORT_CUSTOMER_HISTORY_V1_SQL = """
SELECT c.customer_id, c.name AS customer_name, c.email, c.customer_status, o.order_id, o.order_date,
       o.order_status, p.name AS product_name, cat.category_name, d.quantity, d.price AS unit_price,
       d.quantity * d.price AS line_total, t.payment_method
FROM customer_account c JOIN sales_order o ON o.customer_id = c.customer_id
JOIN order_detail d ON d.order_id = o.order_id
JOIN product p ON p.product_id = d.product_id
JOIN product_category cat ON cat.category_id = p.category_id
LEFT JOIN payment t ON t.order_id = o.order_id
"""


def report_suppliers(t: Tables) -> DataFrame:
    """One row per supplier: supply records, units and value (0 when none)."""
    agg = _supply_per_supplier(t)
    return (t.supplier_firm.join(agg, "supplier_id", "left")
            .select("supplier_id", F.col("name").alias("supplier_name"), "city", "supplier_status",
                    F.coalesce("products_supplied", F.lit(0)).cast("bigint").alias("products_supplied"),
                    F.coalesce("total_units_supplied", F.lit(0)).cast("bigint").alias("total_units_supplied"),
                    as_decimal(F.coalesce("total_supply_value", F.lit(0))).alias("total_supply_value")))


REPORT_SUPPLIERS_SQL = """
SELECT s.supplier_id, s.name AS supplier_name, s.city, s.supplier_status,
       count(sp.supplier_id) AS products_supplied,
       CAST(coalesce(sum(sp.quantity), 0) AS BIGINT) AS total_units_supplied,
       CAST(coalesce(sum(sp.quantity * sp.supply_price), 0) AS DECIMAL(38,2)) AS total_supply_value
FROM supplier_firm s LEFT JOIN supplier_product sp ON sp.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.name, s.city, s.supplier_status
"""


def report_suppliers_v1(t: Tables) -> DataFrame:
    """Older supplier report: one row per supply record with product, category and value."""
    s = t.supplier_firm.select("supplier_id", F.col("name").alias("supplier_name"), "city",
                               "supplier_status")
    p = t.product.select("product_id", F.col("name").alias("product_name"), "category_id")
    cat = t.product_category.select("category_id", "category_name")
    return (t.supplier_product.join(s, "supplier_id").join(p, "product_id").join(cat, "category_id")
            .select("supplier_id", "supplier_name", "city", "supplier_status", "product_name",
                    "category_name", F.col("quantity").alias("units_supplied"), "supply_price",
                    (F.col("quantity") * F.col("supply_price")).alias("total_supply_value")))


REPORT_SUPPLIERS_V1_SQL = """
SELECT s.supplier_id, s.name AS supplier_name, s.city, s.supplier_status, p.name AS product_name,
       cat.category_name, sp.quantity AS units_supplied, sp.supply_price,
       sp.quantity * sp.supply_price AS total_supply_value
FROM supplier_product sp JOIN supplier_firm s ON sp.supplier_id = s.supplier_id
JOIN product p ON sp.product_id = p.product_id
JOIN product_category cat ON cat.category_id = p.category_id
"""


def report_transactions(t: Tables) -> DataFrame:
    """Payments with customer, order and status columns."""
    o = t.sales_order.select("order_id", "customer_id", "order_status")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    return (t.payment.join(o, "order_id").join(c, "customer_id")
            .select("transaction_id", "customer_name", "order_id", "amount", "payment_method",
                    "payment_status", day_text(F.col("transaction_date")).alias("transaction_date"),
                    "order_status"))


REPORT_TRANSACTIONS_SQL = """
SELECT t.transaction_id, c.name AS customer_name, t.order_id, t.amount, t.payment_method, t.payment_status,
       strftime(t.transaction_date, '%d %b %Y') AS transaction_date, o.order_status
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
"""


def report_transactions_v1(t: Tables) -> DataFrame:
    """Older payment report: order value, balance and a status derived per payment."""
    o = t.sales_order.select("order_id", "customer_id", "order_date",
                             F.col("total_amount").alias("order_value"))
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    paid, value = F.col("amount_paid"), F.col("order_value")
    return (t.payment.withColumnRenamed("amount", "amount_paid").join(o, "order_id").join(c, "customer_id")
            .select("transaction_id", "customer_name", "order_id", "order_date", "order_value",
                    "amount_paid", (value - paid).alias("balance"), "payment_method", "transaction_date",
                    F.when(F.coalesce(paid >= value, F.lit(False)), "Fully Paid")
                    .when(paid > 0, "Partially Paid").otherwise("Unpaid").alias("payment_status")))


REPORT_TRANSACTIONS_V1_SQL = """
SELECT t.transaction_id, c.name AS customer_name, t.order_id, o.order_date, o.total_amount AS order_value,
       t.amount AS amount_paid, o.total_amount - t.amount AS balance, t.payment_method, t.transaction_date,
       CASE WHEN coalesce(t.amount >= o.total_amount, false) THEN 'Fully Paid'
            WHEN t.amount > 0 THEN 'Partially Paid' ELSE 'Unpaid' END AS payment_status
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
"""


def payment_status(t: Tables) -> DataFrame:
    """Per order: amount paid, balance due and Fully Paid / Partial / Unpaid.

    Payments are summed per order before the join, so an order with two
    payments stays one row.
    """
    paid = t.payment.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    paid_amount = as_decimal(F.coalesce(F.col("_paid"), F.lit(0)))
    balance = as_decimal(F.col("total_amount") - paid_amount)
    return (t.sales_order.join(c, "customer_id").join(paid, "order_id", "left")
            .select("order_id", "customer_name", "total_amount", paid_amount.alias("paid_amount"),
                    balance.alias("balance_due"), "order_status")
            .withColumn("payment_status",
                        F.when(F.coalesce(F.col("balance_due") <= 0, F.lit(False)), "Fully Paid")
                        .when(F.col("paid_amount") > 0, "Partial").otherwise("Unpaid")))


PAYMENT_STATUS_SQL = """
WITH paid AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY order_id)
SELECT o.order_id, c.name AS customer_name, o.total_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(o.total_amount - coalesce(p.paid, 0) AS DECIMAL(38,2)) AS balance_due, o.order_status,
       CASE WHEN coalesce(o.total_amount - coalesce(p.paid, 0) <= 0, false) THEN 'Fully Paid'
            WHEN coalesce(p.paid, 0) > 0 THEN 'Partial' ELSE 'Unpaid' END AS payment_status
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
LEFT JOIN paid p ON p.order_id = o.order_id
"""


def report_filters(t: Tables, customer_id: int = 1, supplier_id: int = 1,
                   product_names: tuple[str, ...] = ("Flux USB-C Cable 1m",)) -> DataFrame:
    """Filtered reads over the older reports, as one labelled list.

    ``view`` names the filter: recent completed sales (newest first), low
    stock (stock below 20), one customer's history, one supplier's records,
    inventory in the Critical and Low Stock bands, and products by name.
    Each filter sits on top of its report, so Catalyst pushes it into the
    scans.  ``ref_id`` is the row's order, product or supplier id.
    """
    sales = (report_sales_v1(t).filter(F.col("order_status") == "Completed")
             .select(F.lit("completed_sales").alias("view"), F.col("order_id").alias("ref_id"),
                     F.col("customer_name").alias("label"), F.col("order_date").alias("at")))
    inv = report_inventory_v1(t)
    low = (inv.filter(F.col("stock_quantity") < 20)
           .select(F.lit("low_stock").alias("view"), F.col("product_id").alias("ref_id"),
                   F.col("product_name").alias("label"), F.lit(None).cast("timestamp_ntz").alias("at")))
    hist = (report_customer_history_v1(t).filter(F.col("customer_id") == customer_id)
            .select(F.lit("customer_history").alias("view"), F.col("order_id").alias("ref_id"),
                    F.col("product_name").alias("label"), F.col("order_date").alias("at")))
    sup = (report_suppliers_v1(t).filter(F.col("supplier_id") == supplier_id)
           .select(F.lit("supplier_records").alias("view"), F.col("supplier_id").alias("ref_id"),
                   F.col("product_name").alias("label"), F.lit(None).cast("timestamp_ntz").alias("at")))
    bands = (inv.filter(F.col("stock_status").isin("Critical", "Low Stock"))
             .select(F.lit("inventory_by_band").alias("view"), F.col("product_id").alias("ref_id"),
                     F.col("stock_status").alias("label"), F.lit(None).cast("timestamp_ntz").alias("at")))
    named = (t.product.filter(F.col("name").isin(*product_names))
             .select(F.lit("products_by_name").alias("view"), F.col("product_id").alias("ref_id"),
                     F.col("name").alias("label"), F.lit(None).cast("timestamp_ntz").alias("at")))
    return sales.unionByName(low).unionByName(hist).unionByName(sup).unionByName(bands).unionByName(named)


REPORT_FILTERS_SQL = """
SELECT 'completed_sales' AS view, o.order_id AS ref_id, c.name AS label, o.order_date AS at FROM sales_order o
JOIN customer_account c ON c.customer_id = o.customer_id JOIN employee e ON e.employee_id = o.employee_id
LEFT JOIN payment p ON p.order_id = o.order_id WHERE o.order_status = 'Completed'
UNION ALL SELECT 'low_stock', product_id, p.name, NULL FROM product p JOIN product_category k ON k.category_id = p.category_id WHERE stock_quantity < 20
UNION ALL SELECT 'customer_history', o.order_id, p.name, o.order_date FROM sales_order o JOIN order_detail d ON d.order_id = o.order_id
JOIN customer_account c ON c.customer_id = o.customer_id JOIN product p ON p.product_id = d.product_id
JOIN product_category k ON k.category_id = p.category_id LEFT JOIN payment y ON y.order_id = o.order_id WHERE o.customer_id = 1
UNION ALL SELECT 'supplier_records', s.supplier_id, p.name, NULL FROM supplier_product s JOIN supplier_firm f ON f.supplier_id = s.supplier_id
JOIN product p ON p.product_id = s.product_id JOIN product_category k ON k.category_id = p.category_id WHERE s.supplier_id = 1
UNION ALL SELECT 'inventory_by_band', product_id, CASE WHEN stock_quantity < 10 THEN 'Critical' ELSE 'Low Stock' END, NULL FROM product p
JOIN product_category k ON k.category_id = p.category_id WHERE stock_quantity < 20 AND stock_quantity <> 0
UNION ALL SELECT 'products_by_name', product_id, name, NULL FROM product WHERE name = 'Flux USB-C Cable 1m'
"""
