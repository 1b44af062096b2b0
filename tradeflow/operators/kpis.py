"""Dashboard figures and summary aggregates.

Figures that come from the same table are computed in one pass with
conditional aggregates (``count(when(...))``), and child tables are
aggregated per key before any join.  Small grouped results (a handful of
payment methods, twelve months) are the only inputs of a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import (as_decimal, month_abbrev, month_year_text, ntz,
                                         padded_month_year_text)
from tradeflow.functions.top_rows import first_joined
from tradeflow.operators import reports
from tradeflow.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _period_days(period) -> int:
    """A whole number of days; anything else means 30, as the dashboard does."""
    if isinstance(period, bool):
        return 30
    if isinstance(period, int):
        return period
    try:
        return int(str(period).strip())
    except ValueError:
        return 30


def _long(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named figures into (metric, value) rows."""
    items = [F.struct(F.lit(n).alias("metric"), as_decimal(F.col(n)).alias("value")) for n in names]
    return one_row.select(F.explode(F.array(*items)).alias("m")).select("m.metric", "m.value")


def dashboard_kpis(t: Tables, as_of: dt.date = DEFAULT_AS_OF, period=30) -> DataFrame:
    """Headline figures of the operations dashboard, one row per metric.

    Payments are summed per order once and full-outer-joined to the orders
    (payments of unknown orders still count toward total revenue); one
    aggregate over that join, with the customer keys attached, gives every
    order and payment figure.  Each table is scanned once.
    """
    days = _period_days(period)
    since = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=days)
    paid = t.payment.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    known = t.customer_account.select("customer_id").distinct().withColumn("_known", F.lit(True))
    orders = t.sales_order.withColumn("_order", F.lit(True))
    o = orders.join(paid, "order_id", "full_outer").join(known, "customer_id", "left")
    is_order = F.coalesce(F.col("_order"), F.lit(False))
    status = F.col("order_status")
    balance = F.col("total_amount") - F.coalesce(F.col("_paid"), F.lit(0))
    due = is_order & F.coalesce(F.col("_known") & (balance > 0), F.lit(False))
    recent = is_order & (status == "Completed") & (F.col("order_date") >= ntz(since))
    figures = o.agg(F.coalesce(F.sum("_paid"), F.lit(0)).alias("total_revenue"),
                    F.coalesce(F.sum(F.when(recent, F.col("_paid"))), F.lit(0)).alias("period_revenue"),
                    F.count(F.when(is_order, 1)).alias("orders_total"),
                    F.count(F.when(is_order & (status == "Completed"), 1)).alias("orders_completed"),
                    F.count(F.when(is_order & (status == "Pending"), 1)).alias("orders_pending"),
                    F.count(F.when(due, 1)).alias("pending_payments_count"),
                    F.coalesce(F.sum(F.when(due, balance)), F.lit(0)).alias("pending_payments_total"))
    customers = t.customer_account.agg(
        F.count(F.when(F.col("customer_status") == "Active", 1)).alias("active_customers"))
    suppliers = t.supplier_firm.agg(
        F.count(F.when(F.col("supplier_status") == "Active", 1)).alias("active_suppliers"))
    low = t.product.agg(F.count(F.when(F.col("stock_quantity") < 20, 1)).alias("low_stock"))
    return (_long(figures, ["total_revenue", "period_revenue", "orders_total", "orders_completed", "orders_pending",
                            "pending_payments_count", "pending_payments_total"])
            .unionByName(_long(customers, ["active_customers"]))
            .unionByName(_long(suppliers, ["active_suppliers"]))
            .unionByName(_long(low, ["low_stock"])))


def dashboard_kpis_sql(as_of: dt.date = DEFAULT_AS_OF, period: int = 30) -> str:
    since = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=period)
    return f"""
WITH paid AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY order_id),
ps AS (SELECT o.total_amount - coalesce(p.paid, 0) AS balance_due
       FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
       LEFT JOIN paid p ON p.order_id = o.order_id)
SELECT 'total_revenue' AS metric, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS value FROM payment
UNION ALL SELECT 'period_revenue', CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM payment
  WHERE order_id IN (SELECT order_id FROM sales_order WHERE order_status = 'Completed'
                     AND order_date >= TIMESTAMP '{since:%Y-%m-%d %H:%M:%S}')
UNION ALL SELECT 'orders_total', CAST(count(*) AS DECIMAL(38,2)) FROM sales_order
UNION ALL SELECT 'orders_completed', CAST(count(*) AS DECIMAL(38,2)) FROM sales_order WHERE order_status = 'Completed'
UNION ALL SELECT 'orders_pending', CAST(count(*) AS DECIMAL(38,2)) FROM sales_order WHERE order_status = 'Pending'
UNION ALL SELECT 'active_customers', CAST(count(*) AS DECIMAL(38,2)) FROM customer_account WHERE customer_status = 'Active'
UNION ALL SELECT 'active_suppliers', CAST(count(*) AS DECIMAL(38,2)) FROM supplier_firm WHERE supplier_status = 'Active'
UNION ALL SELECT 'low_stock', CAST(count(*) AS DECIMAL(38,2)) FROM product WHERE stock_quantity < 20
UNION ALL SELECT 'pending_payments_count', CAST(count(*) AS DECIMAL(38,2)) FROM ps WHERE balance_due > 0
UNION ALL SELECT 'pending_payments_total', CAST(coalesce(sum(balance_due), 0) AS DECIMAL(38,2)) FROM ps WHERE balance_due > 0
"""


DASHBOARD_KPIS_SQL = dashboard_kpis_sql()


def _month_name(month_num) -> F.Column:
    return month_abbrev(F.make_date(F.lit(2000), month_num, F.lit(1)))


def kpi_monthly_revenue(t: Tables) -> DataFrame:
    """Revenue of completed orders per calendar month, years merged (the dashboard chart).

    Payments are summed per order first; the join then meets one row per order.
    """
    done = (t.sales_order.filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull())
            .select("order_id", F.month("order_date").alias("month_num")).distinct())
    paid = t.payment.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    return (done.join(paid, "order_id", "left").groupBy("month_num")
            .agg(as_decimal(F.coalesce(F.sum("_paid"), F.lit(0))).alias("revenue"))
            .select(_month_name(F.col("month_num")).alias("month"), "month_num", "revenue"))


KPI_MONTHLY_REVENUE_SQL = """
WITH m AS (SELECT DISTINCT order_id, CAST(month(order_date) AS INTEGER) AS month_num FROM sales_order
           WHERE order_status = 'Completed' AND order_date IS NOT NULL),
p AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY order_id)
SELECT strftime(make_date(2000, month_num, 1), '%b') AS month, month_num,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS revenue
FROM m LEFT JOIN p ON p.order_id = m.order_id GROUP BY month_num
"""


def kpi_top_products(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue from completed orders (ties: lower id).

    Lines are filtered by a semi join to completed orders and aggregated per
    product before the name lookup; the top-k keeps only k rows per partition.
    """
    done = t.sales_order.filter(F.col("order_status") == "Completed").select("order_id")
    per_product = (t.order_detail.join(done, "order_id", "left_semi").groupBy("product_id")
                   .agg(F.sum("quantity").alias("units_sold"),
                        as_decimal(F.sum(F.col("quantity") * F.col("price"))).alias("revenue")))
    return (per_product.join(t.product.select("product_id", "name"), "product_id")
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", "name", F.col("units_sold").cast("bigint").alias("units_sold"), "revenue"))


KPI_TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.name, CAST(sum(d.quantity) AS BIGINT) AS units_sold,
       CAST(sum(d.quantity * d.price) AS DECIMAL(38,2)) AS revenue
FROM order_detail d JOIN product p ON p.product_id = d.product_id
WHERE d.order_id IN (SELECT order_id FROM sales_order WHERE order_status = 'Completed')
GROUP BY p.product_id, p.name ORDER BY revenue DESC, p.product_id LIMIT 5
"""


def kpi_recent_orders(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` newest orders with their customer; a null date sorts as the newest."""
    c = t.customer_account.select("customer_id", F.col("name").alias("customer"))
    newest = [F.col("order_date").desc_nulls_first(), F.col("order_id").desc()]
    return (first_joined(t.sales_order, newest, k, c, "customer_id")
            .select("order_id", "customer", "total_amount", "order_status",
                    F.date_format("order_date", "dd MMM yyyy").alias("order_date")))


KPI_RECENT_ORDERS_SQL = """
SELECT o.order_id, c.name AS customer, o.total_amount, o.order_status,
       strftime(o.order_date, '%d %b %Y') AS order_date
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
ORDER BY o.order_date DESC NULLS FIRST, o.order_id DESC LIMIT 5
"""


def monthly_sales_summary_v1(t: Tables) -> DataFrame:
    """Older monthly summary over the older sales report: orders and revenue per month and year."""
    rows = (reports.report_sales_v1(t)
            .filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull()))
    return (rows.groupBy(F.year("order_date").alias("_y"), F.month("order_date").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 as_decimal(F.sum("total_amount")).alias("total_revenue"),
                 F.min("order_date").alias("_d"))
            .select(padded_month_year_text(F.col("_d")).alias("month"), "month_num", "total_orders",
                    "total_revenue"))


MONTHLY_SALES_SUMMARY_V1_SQL = """
SELECT rpad(strftime(o.order_date, '%B'), 9, ' ') || ' ' || strftime(o.order_date, '%Y') AS month,
       CAST(month(o.order_date) AS INTEGER) AS month_num, count(*) AS total_orders,
       CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
JOIN employee e ON o.employee_id = e.employee_id
LEFT JOIN payment t ON t.order_id = o.order_id
WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""


def monthly_revenue_report(t: Tables) -> DataFrame:
    """Completed orders joined to their payments, per month and year ('Mar 2026')."""
    done = (t.sales_order.filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull())
            .select("order_id", "order_date"))
    rows = done.join(t.payment.select("order_id", "amount"), "order_id")
    return (rows.groupBy(F.year("order_date").alias("_y"), F.month("order_date").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("total_orders"), as_decimal(F.sum("amount")).alias("revenue"),
                 F.min("order_date").alias("_d"))
            .select(month_year_text(F.col("_d")).alias("month"), "month_num", "total_orders", "revenue"))


MONTHLY_REVENUE_REPORT_SQL = """
SELECT strftime(o.order_date, '%b %Y') AS month, CAST(month(o.order_date) AS INTEGER) AS month_num,
       count(*) AS total_orders, CAST(sum(t.amount) AS DECIMAL(38,2)) AS revenue
FROM sales_order o JOIN payment t ON t.order_id = o.order_id
WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""


def category_stock_value(t: Tables) -> DataFrame:
    """Per category name: products, units in stock and stock value."""
    return (reports.report_inventory_v1(t).groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.sum("stock_quantity").cast("bigint").alias("total_units"),
                 as_decimal(F.sum("stock_value")).alias("total_stock_value")))


CATEGORY_STOCK_VALUE_SQL = """
SELECT c.category_name, count(*) AS total_products, CAST(sum(p.stock_quantity) AS BIGINT) AS total_units,
       CAST(sum(p.price * p.stock_quantity) AS DECIMAL(38,2)) AS total_stock_value
FROM product p JOIN product_category c ON p.category_id = c.category_id
GROUP BY c.category_name
"""


def top_customers_by_lines(t: Tables) -> DataFrame:
    """Customers by spend on completed orders, from order lines (older customer history).

    Same result as aggregating the line-level history, without building it:
    lines with a known product and category are summed per order, each
    order's sum counts once per payment row (at least once), and only then
    are orders joined to customers.
    """
    valid = (t.product.select("product_id", "category_id")
             .join(t.product_category.select("category_id"), "category_id", "left_semi")
             .select("product_id"))
    per_order = (t.order_detail.join(valid, "product_id", "left_semi").groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("price")).alias("_lines")))
    pay_rows = t.payment.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    done = t.sales_order.filter(F.col("order_status") == "Completed").select("order_id", "customer_id")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    return (per_order.join(done, "order_id").join(pay_rows, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 as_decimal(F.sum(F.col("_lines") * F.greatest(F.coalesce("_n", F.lit(0)), F.lit(1))))
                 .alias("total_spent"))
            .join(c, "customer_id")
            .select("customer_id", "customer_name", "total_orders", "total_spent"))


TOP_CUSTOMERS_BY_LINES_SQL = """
SELECT c.customer_id, c.name AS customer_name, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(d.quantity * d.price) AS DECIMAL(38,2)) AS total_spent
FROM customer_account c JOIN sales_order o ON o.customer_id = c.customer_id
JOIN order_detail d ON d.order_id = o.order_id
JOIN product p ON p.product_id = d.product_id
JOIN product_category cat ON cat.category_id = p.category_id
LEFT JOIN payment t ON t.order_id = o.order_id
WHERE o.order_status = 'Completed'
GROUP BY c.customer_id, c.name
"""


def supplier_totals(t: Tables) -> DataFrame:
    """Per supplier: supply records, units and value over records with a known product and category."""
    valid = (t.product.select("product_id", "category_id")
             .join(t.product_category.select("category_id"), "category_id", "left_semi")
             .select("product_id"))
    agg = (t.supplier_product.join(valid, "product_id", "left_semi").groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("products_supplied"),
                F.sum("quantity").cast("bigint").alias("total_units"),
                as_decimal(F.sum(F.col("quantity") * F.col("supply_price"))).alias("total_value")))
    s = t.supplier_firm.select("supplier_id", F.col("name").alias("supplier_name"), "city")
    return agg.join(s, "supplier_id").select("supplier_id", "supplier_name", "city", "products_supplied",
                                             "total_units", "total_value")


SUPPLIER_TOTALS_SQL = """
SELECT s.supplier_id, s.name AS supplier_name, s.city, count(*) AS products_supplied,
       CAST(sum(sp.quantity) AS BIGINT) AS total_units,
       CAST(sum(sp.quantity * sp.supply_price) AS DECIMAL(38,2)) AS total_value
FROM supplier_product sp JOIN supplier_firm s ON sp.supplier_id = s.supplier_id
JOIN product p ON sp.product_id = p.product_id
JOIN product_category cat ON cat.category_id = p.category_id
GROUP BY s.supplier_id, s.name, s.city
"""


def _paid_rows(t: Tables) -> DataFrame:
    """Payments whose order and customer exist (the rows of the older payment report)."""
    o = t.sales_order.select("order_id", "customer_id")
    c = t.customer_account.select("customer_id")
    return t.payment.select("order_id", "amount", "payment_method").join(o, "order_id").join(c, "customer_id")


def payment_method_breakdown(t: Tables) -> DataFrame:
    """Per payment method as stored: number of payments and amount collected."""
    return (_paid_rows(t).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 as_decimal(F.sum("amount")).alias("total_collected")))


PAYMENT_METHOD_BREAKDOWN_SQL = """
SELECT t.payment_method, count(*) AS total_transactions, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_collected
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
GROUP BY t.payment_method
"""


def payment_totals(t: Tables) -> DataFrame:
    """Total, number and average of payments (average as a double; null with no rows)."""
    return (_paid_rows(t)
            .agg(as_decimal(F.sum("amount")).alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_transactions"))
            .withColumn("avg_transaction",
                        F.col("total_revenue").cast("double") / F.col("total_transactions").cast("double")))


PAYMENT_TOTALS_SQL = """
SELECT CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_revenue, count(*) AS total_transactions,
       CAST(sum(t.amount) AS DOUBLE) / count(*) AS avg_transaction
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
"""


def payment_method_share(t: Tables) -> DataFrame:
    """Payments per method as stored and the method's share of all payments, in percent.

    The percentage is rounded half away from zero in exact integer
    arithmetic.  The grand total comes from the grouped result, so the
    payment table is scanned once.
    """
    per = t.payment.groupBy("payment_method").agg(F.count(F.lit(1)).alias("payment_count"))
    total = per.agg(F.sum("payment_count").alias("_total"))
    hundredths = F.expr("(payment_count * 20000 + _total) div (2 * _total)")
    return (per.crossJoin(F.broadcast(total))
            .select("payment_method", "payment_count",
                    (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)").alias("percentage")))


PAYMENT_METHOD_SHARE_SQL = """
WITH per AS (SELECT payment_method, count(*) AS payment_count FROM payment GROUP BY payment_method),
tot AS (SELECT sum(payment_count) AS total FROM per)
SELECT payment_method, payment_count,
       CAST(CAST((payment_count * 20000 + total) // (2 * total) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS percentage
FROM per, tot
"""


def access_matrix(grants: DataFrame) -> DataFrame:
    """Per role and table, the sorted comma-joined list of granted privileges.

    ``grants`` is any (role, table_name, privilege) frame.  The list per
    group is the distinct privileges, a handful at most.
    """
    return (grants.groupBy("role", "table_name")
            .agg(F.array_join(F.array_sort(F.collect_set("privilege")), ", ").alias("privileges")))


ACCESS_MATRIX_SQL = """
SELECT role, table_name, string_agg(DISTINCT privilege, ', ' ORDER BY privilege) AS privileges FROM role_grant GROUP BY role, table_name
"""
