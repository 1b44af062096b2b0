"""Listings: the list pages and simple lookups of the operations system.

Every function maps a snapshot (``Tables``) to a DataFrame.  Aggregates over
child tables are computed before they are joined to the parent (eager
aggregation): the child is combined map-side per key, so a hot key (a
counter customer holding a large share of the orders) costs one partial row
per partition instead of a skewed join.  Dimension joins are left to
adaptive execution, which broadcasts a side only after measuring its size
and otherwise keeps the sort-merge join.

Each ``*_SQL`` constant states the same result in plain SQL over tables of
the same names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import (as_decimal, day_text, minute_text, second_text,
                                         stock_band)
from tradeflow.functions.top_rows import first_joined
from tradeflow.sources.tables import TABLE_NAMES, Tables


def category_list(t: Tables) -> DataFrame:
    """All product categories, names as stored."""
    return t.product_category.select("category_id", "category_name")


CATEGORY_LIST_SQL = "SELECT category_id, category_name FROM product_category"


def employee_list(t: Tables) -> DataFrame:
    """All employees with their contact details."""
    return t.employee.select("employee_id", "name", "role", "phone", "email", "hire_date")


EMPLOYEE_LIST_SQL = "SELECT employee_id, name, role, phone, email, hire_date FROM employee"


def table_row_counts(t: Tables) -> DataFrame:
    """Rows per table, repeated rows included (a tiny union of global counts)."""
    parts = [t.get(name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in TABLE_NAMES)


def _orders_per_customer(t: Tables) -> DataFrame:
    return (t.sales_order.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_spent")))


def customer_listing(t: Tables) -> DataFrame:
    """Customers with order count and spend over all their orders, any status."""
    agg = _orders_per_customer(t)
    return (t.customer_account.join(agg, "customer_id", "left")
            .select("customer_id", "name", "phone", "email", "address", "customer_status",
                    day_text(F.col("join_date")).alias("join_date"),
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    as_decimal(F.coalesce("total_spent", F.lit(0))).alias("total_spent")))


CUSTOMER_LISTING_SQL = """
SELECT c.customer_id, c.name, c.phone, c.email, c.address, c.customer_status,
       strftime(c.join_date, '%d %b %Y') AS join_date,
       count(o.order_id) AS total_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS total_spent
FROM customer_account c LEFT JOIN sales_order o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.phone, c.email, c.address, c.customer_status, c.join_date
"""


def product_listing(t: Tables) -> DataFrame:
    """Products with their category and stock band; products of a missing category are left out."""
    p, c = t.product, t.product_category
    return (p.join(c, "category_id")
            .select("product_id", "name", "price", "stock_quantity", "category_name", "category_id",
                    stock_band(F.col("stock_quantity")).alias("stock_status")))


STOCK_BAND_SQL = ("CASE WHEN stock_quantity = 0 THEN 'Out of Stock' WHEN stock_quantity < 10 THEN 'Critical' "
                  "WHEN stock_quantity < 20 THEN 'Low Stock' ELSE 'In Stock' END")

PRODUCT_LISTING_SQL = f"""
SELECT p.product_id, p.name, p.price, p.stock_quantity, c.category_name, p.category_id,
       {STOCK_BAND_SQL} AS stock_status
FROM product p JOIN product_category c ON p.category_id = c.category_id
"""


def order_listing(t: Tables) -> DataFrame:
    """Orders with customer, handling employee and payment (one row per payment)."""
    o = t.sales_order
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    e = t.employee.select("employee_id", F.col("name").alias("employee_name"))
    pay = t.payment.select("order_id", "payment_method", F.col("amount").alias("paid_amount"))
    return (o.join(c, "customer_id").join(e, "employee_id", "left").join(pay, "order_id", "left")
            .select("order_id", "customer_name", "employee_name",
                    minute_text(F.col("order_date")).alias("order_date"),
                    "total_amount", "order_status", "payment_method", "paid_amount"))


ORDER_LISTING_SQL = """
SELECT o.order_id, c.name AS customer_name, e.name AS employee_name,
       strftime(o.order_date, '%d %b %Y %H:%M') AS order_date, o.total_amount, o.order_status,
       t.payment_method, t.amount AS paid_amount
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
LEFT JOIN employee e ON o.employee_id = e.employee_id
LEFT JOIN payment t ON t.order_id = o.order_id
"""


def order_line_items(t: Tables, order_id: int | None = None) -> DataFrame:
    """Order lines with product name and line total; optionally of one order."""
    od = t.order_detail
    if order_id is not None:
        od = od.filter(F.col("order_id") == order_id)
    p = t.product.select("product_id", F.col("name").alias("product_name"))
    return (od.join(p, "product_id")
            .select("order_id", "product_name", "quantity", "price",
                    (F.col("quantity") * F.col("price")).alias("line_total")))


ORDER_LINE_ITEMS_SQL = """
SELECT d.order_id, p.name AS product_name, d.quantity, d.price, d.quantity * d.price AS line_total
FROM order_detail d JOIN product p ON d.product_id = p.product_id
"""


def _supply_per_supplier(t: Tables) -> DataFrame:
    sp = t.supplier_product
    return (sp.groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("products_supplied"),
                 F.sum("quantity").alias("total_units_supplied"),
                 F.sum(F.col("quantity") * F.col("supply_price")).alias("total_supply_value")))


def supplier_listing(t: Tables) -> DataFrame:
    """Suppliers with number of supply records and supply value."""
    agg = _supply_per_supplier(t)
    return (t.supplier_firm.join(agg, "supplier_id", "left")
            .select("supplier_id", "name", "contact", "city", "supplier_status",
                    day_text(F.col("join_date")).alias("join_date"),
                    F.coalesce("products_supplied", F.lit(0)).cast("bigint").alias("products_supplied"),
                    as_decimal(F.coalesce("total_supply_value", F.lit(0))).alias("total_supply_value")))


SUPPLIER_LISTING_SQL = """
SELECT s.supplier_id, s.name, s.contact, s.city, s.supplier_status,
       strftime(s.join_date, '%d %b %Y') AS join_date,
       count(sp.supplier_id) AS products_supplied,
       CAST(coalesce(sum(sp.quantity * sp.supply_price), 0) AS DECIMAL(38,2)) AS total_supply_value
FROM supplier_firm s LEFT JOIN supplier_product sp ON sp.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.name, s.contact, s.city, s.supplier_status, s.join_date
"""


def _payments_with_order_customer(t: Tables) -> DataFrame:
    """Payments joined (inner) to their order and the order's customer."""
    o = t.sales_order.select("order_id", "customer_id", "order_status", "order_date", "total_amount")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    return t.payment.join(o, "order_id").join(c, "customer_id")


def transaction_listing(t: Tables) -> DataFrame:
    """Payments with customer name and order status."""
    return (_payments_with_order_customer(t)
            .select("transaction_id", "customer_name", "order_id", "amount", "payment_method",
                    "payment_status", day_text(F.col("transaction_date")).alias("transaction_date"),
                    "order_status"))


TRANSACTION_LISTING_SQL = """
SELECT t.transaction_id, c.name AS customer_name, t.order_id, t.amount, t.payment_method,
       t.payment_status, strftime(t.transaction_date, '%d %b %Y') AS transaction_date, o.order_status
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
"""


def stock_movements_recent(t: Tables, limit: int = 100) -> DataFrame:
    """The latest ledger movements (highest id) with product name and current stock.

    Only rows from the top of the ledger are looked up in the product table.
    """
    p = t.product.select("product_id", F.col("name").alias("product_name"),
                         F.col("stock_quantity").alias("current_stock"))
    return (first_joined(t.stock_movement, [F.col("stock_txn_id").desc()], limit, p, "product_id")
            .select("stock_txn_id", "product_name", "transaction_type", "quantity",
                    minute_text(F.col("transaction_date")).alias("transaction_date"), "current_stock"))


STOCK_MOVEMENTS_RECENT_SQL = """
SELECT m.stock_txn_id, p.name AS product_name, m.transaction_type, m.quantity,
       strftime(m.transaction_date, '%d %b %Y %H:%M') AS transaction_date, p.stock_quantity AS current_stock
FROM stock_movement m JOIN product p ON m.product_id = p.product_id
ORDER BY m.stock_txn_id DESC LIMIT 100
"""


def purchase_order_listing(t: Tables) -> DataFrame:
    """Purchase orders with supplier, product and total cost."""
    s = t.supplier_firm.select("supplier_id", F.col("name").alias("supplier_name"))
    p = t.product.select("product_id", F.col("name").alias("product_name"))
    return (t.purchase_order.join(s, "supplier_id").join(p, "product_id")
            .select("po_id", "supplier_name", "product_name", "quantity", "unit_cost",
                    (F.col("quantity") * F.col("unit_cost")).alias("total_cost"), "po_status",
                    day_text(F.col("created_at")).alias("created_date")))


PURCHASE_ORDER_LISTING_SQL = """
SELECT po.po_id, s.name AS supplier_name, p.name AS product_name, po.quantity, po.unit_cost,
       po.quantity * po.unit_cost AS total_cost, po.po_status,
       strftime(po.created_at, '%d %b %Y') AS created_date
FROM purchase_order po JOIN supplier_firm s ON po.supplier_id = s.supplier_id
JOIN product p ON po.product_id = p.product_id
"""


def audit_log_recent(t: Tables, limit: int = 200) -> DataFrame:
    """The latest audit entries by arrival order (log_id), time as text to the second."""
    return (t.audit_log.orderBy(F.col("log_id").desc()).limit(limit)
            .select("log_id", "table_name", "operation", "record_id", "changed_by", "old_values",
                    "new_values", second_text(F.col("changed_at")).alias("changed_at")))


AUDIT_LOG_RECENT_SQL = """
SELECT log_id, table_name, operation, record_id, changed_by, old_values, new_values,
       strftime(changed_at, '%d %b %Y %H:%M:%S') AS changed_at
FROM audit_log ORDER BY log_id DESC LIMIT 200
"""


def orders_with_handler(t: Tables) -> DataFrame:
    """Orders with customer and handling employee; unassigned or unknown handlers drop the order."""
    c = t.customer_account.select("customer_id", F.col("name").alias("customer"))
    e = t.employee.select("employee_id", F.col("name").alias("handled_by"))
    return (t.sales_order.join(c, "customer_id").join(e, "employee_id")
            .select("order_id", "customer", "handled_by", "order_date", "total_amount", "order_status"))


ORDERS_WITH_HANDLER_SQL = """
SELECT o.order_id, c.name AS customer, e.name AS handled_by, o.order_date, o.total_amount, o.order_status
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
JOIN employee e ON o.employee_id = e.employee_id
"""


def supply_listing(t: Tables) -> DataFrame:
    """Supply records with supplier and product names."""
    s = t.supplier_firm.select("supplier_id", F.col("name").alias("supplier"))
    p = t.product.select("product_id", F.col("name").alias("product"))
    return (t.supplier_product.join(s, "supplier_id").join(p, "product_id")
            .select("supplier_id", "product_id", "supplier", "product", "supply_price", "quantity"))


SUPPLY_LISTING_SQL = """
SELECT sp.supplier_id, sp.product_id, s.name AS supplier, p.name AS product, sp.supply_price, sp.quantity
FROM supplier_product sp JOIN supplier_firm s ON sp.supplier_id = s.supplier_id
JOIN product p ON sp.product_id = p.product_id
"""


def order_lines_full(t: Tables) -> DataFrame:
    """Every order line with customer and product names and line total."""
    o = t.sales_order.select("order_id", "customer_id")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer"))
    p = t.product.select("product_id", F.col("name").alias("product"))
    return (t.order_detail.join(o, "order_id").join(c, "customer_id").join(p, "product_id")
            .select("order_id", "customer", "product", "quantity", "price",
                    (F.col("quantity") * F.col("price")).alias("line_total")))


ORDER_LINES_FULL_SQL = """
SELECT d.order_id, c.name AS customer, p.name AS product, d.quantity, d.price, d.quantity * d.price AS line_total
FROM order_detail d JOIN sales_order o ON d.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
JOIN product p ON d.product_id = p.product_id
"""


def payments_by_customer(t: Tables) -> DataFrame:
    """Payments with the paying customer's name."""
    return (_payments_with_order_customer(t)
            .select("transaction_id", F.col("customer_name").alias("customer"), "amount",
                    "payment_method", "transaction_date"))


PAYMENTS_BY_CUSTOMER_SQL = """
SELECT t.transaction_id, c.name AS customer, t.amount, t.payment_method, t.transaction_date
FROM payment t JOIN sales_order o ON t.order_id = o.order_id
JOIN customer_account c ON o.customer_id = c.customer_id
"""


def stock_ledger_chrono(t: Tables) -> DataFrame:
    """The stock ledger with product names (read it ordered by transaction_date)."""
    p = t.product.select("product_id", F.col("name").alias("product"))
    return (t.stock_movement.join(p, "product_id")
            .select("stock_txn_id", "product", "transaction_type", "quantity", "transaction_date"))


STOCK_LEDGER_CHRONO_SQL = """
SELECT m.stock_txn_id, p.name AS product, m.transaction_type, m.quantity, m.transaction_date
FROM stock_movement m JOIN product p ON m.product_id = p.product_id
"""


def pending_orders(t: Tables) -> DataFrame:
    """Orders with status exactly 'Pending', with customer name."""
    c = t.customer_account.select("customer_id", "name")
    return (t.sales_order.filter(F.col("order_status") == "Pending").join(c, "customer_id")
            .select("order_id", "name", "order_status"))


PENDING_ORDERS_SQL = """
SELECT o.order_id, c.name, o.order_status
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
WHERE o.order_status = 'Pending'
"""


def products_in_category(t: Tables, category_name: str = "Laptops") -> DataFrame:
    """Products of the category with exactly this name (case and blanks matter)."""
    cats = t.product_category.filter(F.col("category_name") == category_name).select("category_id")
    return t.product.join(cats, "category_id", "left_semi").select("product_id", "name", "price")


PRODUCTS_IN_CATEGORY_SQL = """
SELECT p.product_id, p.name, p.price
FROM product p WHERE p.category_id IN
  (SELECT category_id FROM product_category WHERE category_name = 'Laptops')
"""


def customers_by_status(t: Tables, status: str = "Blocked") -> DataFrame:
    """Customers whose status is exactly ``status``."""
    return (t.customer_account.filter(F.col("customer_status") == status)
            .select("customer_id", "name", "phone", "email", "customer_status"))


CUSTOMERS_BY_STATUS_SQL = """
SELECT customer_id, name, phone, email, customer_status FROM customer_account
WHERE customer_status = 'Blocked'
"""


def above_average_price(t: Tables) -> DataFrame:
    """Products priced above the exact mean price of all products.

    The comparison ``price * n > sum`` stays in exact decimals; the one-row
    aggregate is the only broadcast side.
    """
    p = t.product
    stats = p.agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return (p.crossJoin(F.broadcast(stats))
            .filter(F.col("price") * F.col("_n") > F.col("_s"))
            .select("product_id", "name", "price"))


ABOVE_AVERAGE_PRICE_SQL = """
SELECT product_id, name, price FROM product
WHERE price * (SELECT count(*) FROM product) > (SELECT sum(price) FROM product)
"""


def customers_without_orders(t: Tables) -> DataFrame:
    """Customers whose id appears in no order, whatever its status."""
    return (t.customer_account.join(t.sales_order.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "name"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.customer_id, c.name FROM customer_account c
WHERE NOT EXISTS (SELECT 1 FROM sales_order o WHERE o.customer_id = c.customer_id)
"""


def high_spenders(t: Tables, threshold: float = 500000) -> DataFrame:
    """Customer names (as stored) whose orders add up to more than ``threshold``.

    Orders are summed per customer first, then per name, so the join sees one
    row per customer.
    """
    per_customer = t.sales_order.groupBy("customer_id").agg(F.sum("total_amount").alias("_s"))
    c = t.customer_account.select("customer_id", "name")
    return (per_customer.join(c, "customer_id").groupBy("name")
            .agg(as_decimal(F.sum("_s")).alias("total_spent"))
            .filter(F.col("total_spent") > F.lit(threshold).cast("decimal(38,2)")))


HIGH_SPENDERS_SQL = """
SELECT c.name, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS total_spent
FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
GROUP BY c.name HAVING sum(o.total_amount) > 500000
"""


def product_category_flat(t: Tables) -> DataFrame:
    """Products with their category name, without stock band."""
    return (t.product.join(t.product_category, "category_id")
            .select("product_id", "name", "price", "stock_quantity", "category_id", "category_name"))


PRODUCT_CATEGORY_FLAT_SQL = """
SELECT p.product_id, p.name, p.price, p.stock_quantity, p.category_id, c.category_name
FROM product p JOIN product_category c ON p.category_id = c.category_id
"""

# Name and status columns of the tables that have them, for the generic lookups.
NAME_COLUMNS = {"customer_account": "name", "product": "name", "employee": "name", "supplier_firm": "name"}
STATUS_COLUMNS = {"customer_account": "customer_status", "supplier_firm": "supplier_status",
                  "sales_order": "order_status", "payment": "payment_status", "purchase_order": "po_status"}


def entity_lookup(t: Tables, names: tuple[str, ...] = ("Walk-in Customer", "Admin Account", "Flux USB-C Cable 1m"),
                  statuses: tuple[str, ...] = ("Inactive", "Cancelled", "Refunded")) -> DataFrame:
    """Rows of all tables with a name or status whose name or status is one of those given, exactly as stored.

    Both filters reach the scans.
    """
    def found(table: str) -> DataFrame:
        rows, text = t.get(table), F.lit(None).cast("string")
        name = F.col(NAME_COLUMNS[table]) if table in NAME_COLUMNS else None
        status = F.col(STATUS_COLUMNS[table]) if table in STATUS_COLUMNS else None
        wanted = [c.isin(*values) for c, values in ((name, names), (status, statuses)) if c is not None]
        return rows.filter(functools.reduce(Column.__or__, wanted)).select(
            F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("id"), (text if name is None else name).alias("name"),
            (text if status is None else status).alias("status"))
    return functools.reduce(DataFrame.unionByName, map(found, sorted({*NAME_COLUMNS, *STATUS_COLUMNS})))


ENTITY_LOOKUP_SQL = """
WITH everything AS (
  SELECT 'customer_account' AS table_name, customer_id AS id, name, customer_status AS status FROM customer_account
  UNION ALL SELECT 'supplier_firm', supplier_id, name, supplier_status FROM supplier_firm
  UNION ALL SELECT 'employee', employee_id, name, NULL FROM employee
  UNION ALL SELECT 'product', product_id, name, NULL FROM product
  UNION ALL SELECT 'sales_order', order_id, NULL, order_status FROM sales_order
  UNION ALL SELECT 'purchase_order', po_id, NULL, po_status FROM purchase_order
  UNION ALL SELECT 'payment', transaction_id, NULL, payment_status FROM payment)
SELECT * FROM everything WHERE name IN ('Walk-in Customer', 'Admin Account', 'Flux USB-C Cable 1m')
                            OR status IN ('Inactive', 'Cancelled', 'Refunded')
"""
