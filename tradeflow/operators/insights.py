"""Further analyses over the operational tables: receivables aging, category sales, dead stock,
month-end stock value, customer statements, products bought together and profit at purchase cost.

They follow the same plan shapes as the reports: children aggregated per
key before joins, dimension lookups left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.columns import as_decimal, month_year_text, ntz
from tradeflow.functions.dealing import dealt
from tradeflow.session import shared_folder
from tradeflow.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Aging buckets of unpaid balances by order age in days: (label, first day, last day).
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def receivables_aging(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid balances by order age: orders and balance due per age bucket.

    Orders of known customers with a balance due above 0 (as in
    ``payment_status``: total minus all its payments); age = days from the
    order date to ``as_of``.
    Orders without a date, or dated after ``as_of``, fall in 'unknown'.
    """
    age = F.datediff(ntz(as_of), F.col("order_date"))
    bucket = F.lit("unknown")
    for label, first, last in reversed(AGING_BUCKETS):
        cond = age >= first if last is None else (age >= first) & (age <= last)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    paid = t.payment.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    known = t.customer_account.select("customer_id").distinct()
    balance = F.col("total_amount") - F.coalesce(F.col("_paid"), F.lit(0))
    due = (t.sales_order.join(known, "customer_id", "left_semi").join(paid, "order_id", "left")
           .withColumn("balance_due", balance).filter(F.col("balance_due") > 0))
    return (due.groupBy(bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("orders"), as_decimal(F.sum("balance_due")).alias("balance_due")))


def receivables_aging_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    cases = " ".join(
        f"WHEN age >= {first}" + (f" AND age <= {last}" if last is not None else "") + f" THEN '{label}'"
        for label, first, last in AGING_BUCKETS)
    return f"""
WITH paid AS (SELECT order_id, sum(amount) AS paid FROM payment GROUP BY order_id),
due AS (SELECT o.order_id, o.total_amount - coalesce(p.paid, 0) AS balance_due,
               date_diff('day', CAST(o.order_date AS DATE), DATE '{as_of:%Y-%m-%d}') AS age
        FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
        LEFT JOIN paid p ON p.order_id = o.order_id
        WHERE o.total_amount - coalesce(p.paid, 0) > 0)
SELECT CASE {cases} ELSE 'unknown' END AS age_bucket, count(*) AS orders,
       CAST(sum(balance_due) AS DECIMAL(38,2)) AS balance_due
FROM due GROUP BY 1
"""


RECEIVABLES_AGING_SQL = receivables_aging_sql()


def category_sales_monthly(t: Tables) -> DataFrame:
    """Completed sales per category and month ('Mar 2026'): orders, units and revenue from the lines.

    The distinct order count is planned as a two-level aggregate over
    (group, order) pairs, so no group's order ids are ever gathered.
    """
    done = (t.sales_order.filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull())
            .select("order_id", F.year("order_date").alias("_y"), F.month("order_date").alias("_m")))
    cat = t.product.select("product_id", "category_id").join(t.product_category, "category_id")
    return (t.order_detail.join(done, "order_id").join(cat, "product_id")
            .groupBy("_y", "_m", "category_name")
            .agg(F.countDistinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
                 as_decimal(F.sum(F.col("quantity") * F.col("price"))).alias("revenue"))
            .select(month_year_text(F.make_date("_y", "_m", F.lit(1))).alias("month"),
                    F.col("_m").alias("month_num"), "category_name", "orders", "units", "revenue"))


CATEGORY_SALES_MONTHLY_SQL = """
SELECT strftime(o.order_date, '%b %Y') AS month, CAST(month(o.order_date) AS INTEGER) AS month_num,
       c.category_name, count(DISTINCT o.order_id) AS orders, CAST(sum(d.quantity) AS BIGINT) AS units,
       CAST(sum(d.quantity * d.price) AS DECIMAL(38,2)) AS revenue
FROM order_detail d JOIN sales_order o ON o.order_id = d.order_id
JOIN product p ON p.product_id = d.product_id JOIN product_category c ON c.category_id = p.category_id
WHERE o.order_status = 'Completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def dead_stock(t: Tables, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Products holding stock that sold nothing on completed orders in the ``days`` before ``as_of``.

    ``last_sold`` is the product's latest completed order date before ``as_of`` (null if
    never sold by then); stock value is price times stock.
    """
    until = dt.datetime.combine(as_of, dt.time())
    since = until - dt.timedelta(days=days)
    done = (t.sales_order.filter((F.col("order_status") == "Completed") & (F.col("order_date") < ntz(until)))
            .select("order_id", "order_date"))
    last = (t.order_detail.select("order_id", "product_id").join(done, "order_id")
            .groupBy("product_id").agg(F.max("order_date").alias("last_sold")))
    return (t.product.filter(F.col("stock_quantity") > 0).join(last, "product_id", "left")
            .filter(F.col("last_sold").isNull() | (F.col("last_sold") < ntz(since)))
            .select("product_id", "name", "stock_quantity",
                    (F.col("price") * F.col("stock_quantity")).alias("stock_value"), "last_sold"))


def dead_stock_sql(as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> str:
    since = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=days)
    return f"""
WITH last AS (SELECT d.product_id, max(o.order_date) AS last_sold FROM order_detail d
              JOIN sales_order o ON o.order_id = d.order_id WHERE o.order_status = 'Completed'
              AND o.order_date < TIMESTAMP '{as_of} 00:00:00' GROUP BY d.product_id)
SELECT p.product_id, p.name, p.stock_quantity, p.price * p.stock_quantity AS stock_value, l.last_sold
FROM product p LEFT JOIN last l ON l.product_id = p.product_id
WHERE p.stock_quantity > 0 AND (l.last_sold IS NULL OR l.last_sold < TIMESTAMP '{since:%Y-%m-%d %H:%M:%S}')
"""


DEAD_STOCK_SQL = dead_stock_sql()


def stock_value_by_month(t: Tables) -> DataFrame:
    """Stock value of each category at the end of every month its stock moved, at current prices.

    Replayed backwards from the current stock: the value at the end of month
    m is today's value minus the price-weighted net movements (IN minus OUT,
    exact types, dated) after m.  Movements are aggregated per product and month, then per category and
    month, so the running sums run over a few dozen rows per category
    however hot a product is.
    """
    products = (t.product.join(t.product_category, "category_id")
                .select("product_id", "category_name", "price", "stock_quantity"))
    now = products.groupBy("category_name").agg(F.sum(F.col("price") * F.col("stock_quantity")).alias("_now"))
    kind = F.col("transaction_type")
    signed = F.when(kind == "IN", F.col("quantity")).when(kind == "OUT", -F.col("quantity"))
    per_product = (t.stock_movement.filter(kind.isin("IN", "OUT") & F.col("transaction_date").isNotNull())
                   .groupBy("product_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month_num"))
                   .agg(F.sum(signed).alias("_units")))
    moves = (per_product.join(products.select("product_id", "category_name", "price"), "product_id")
             .groupBy("category_name", "year", "month_num")
             .agg(F.sum("_units").cast("bigint").alias("net_units"), F.sum(F.col("_units") * F.col("price")).alias("_net")))
    ordered = Window.partitionBy("category_name").orderBy("year", "month_num")
    everything = Window.partitionBy("category_name")
    after = F.sum("_net").over(everything) - F.sum("_net").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (moves.join(now, "category_name")
            .select("category_name", month_year_text(F.make_date("year", "month_num", F.lit(1))).alias("month"),
                    "year", "month_num", "net_units",
                    as_decimal(F.col("_now") - after).alias("closing_value")))


STOCK_VALUE_BY_MONTH_SQL = """
WITH p AS (SELECT p.product_id, c.category_name, p.price, p.stock_quantity
           FROM product p JOIN product_category c ON c.category_id = p.category_id),
now AS (SELECT category_name, sum(price * stock_quantity) AS v FROM p GROUP BY category_name),
m AS (SELECT p.category_name, CAST(year(s.transaction_date) AS INTEGER) AS year,
             CAST(month(s.transaction_date) AS INTEGER) AS month_num,
             CAST(sum(CASE WHEN s.transaction_type = 'IN' THEN s.quantity ELSE -s.quantity END) AS BIGINT) AS net_units,
             sum((CASE WHEN s.transaction_type = 'IN' THEN s.quantity ELSE -s.quantity END) * p.price) AS net
      FROM stock_movement s JOIN p ON p.product_id = s.product_id
      WHERE s.transaction_type IN ('IN', 'OUT') AND s.transaction_date IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT m.category_name, strftime(make_date(m.year, m.month_num, 1), '%b %Y') AS month, m.year, m.month_num,
       m.net_units,
       CAST(now.v - (sum(net) OVER (PARTITION BY m.category_name)
                     - sum(net) OVER (PARTITION BY m.category_name ORDER BY m.year, m.month_num
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS DECIMAL(38,2))
         AS closing_value
FROM m JOIN now ON now.category_name = m.category_name
"""


def _month(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def _through(*keys: str):
    """The rows of a key up to the present month; those without a date come first."""
    return Window.partitionBy(*keys).orderBy(F.expr("month != 'undated'"), "month").rowsBetween(Window.unboundedPreceding, 0)


def customer_statements(t: Tables) -> DataFrame:
    """Account of every customer by month: balance before, orders charged, payments received, balance after.

    All orders but Cancelled ones are charged, and payments for them credited, each in the month of its own date.
    """
    orders = (t.sales_order.filter(F.col("order_status") != "Cancelled")
              .join(t.customer_account.select("customer_id"), "customer_id", "left_semi"))
    charged = orders.select("customer_id", _month(F.col("order_date")).alias("month"), F.coalesce("total_amount", F.lit(0)).alias("charged"),
                            F.lit(0).alias("paid"))
    paid = (t.payment.join(orders.select("order_id", "customer_id").distinct(), "order_id")
            .select("customer_id", _month(F.col("transaction_date")).alias("month"), F.lit(0).alias("charged"), F.col("amount").alias("paid")))
    months = charged.unionByName(paid).groupBy("customer_id", "month").agg(*[as_decimal(F.sum(c)).alias(c) for c in ("charged", "paid")])
    closing = as_decimal(F.sum(F.col("charged") - F.col("paid")).over(_through("customer_id")))
    return (months.withColumn("closing_balance", closing)
            .select("customer_id", "month", as_decimal(F.col("closing_balance") - F.col("charged") + F.col("paid")).alias("opening_balance"),
                    "charged", "paid", "closing_balance"))


CUSTOMER_STATEMENTS_SQL = """
WITH o AS (SELECT * FROM sales_order WHERE order_status <> 'Cancelled' AND customer_id IN (SELECT customer_id FROM customer_account)),
e AS (SELECT customer_id, coalesce(strftime(order_date, '%Y-%m'), 'undated') AS month, coalesce(total_amount, 0) AS charged, 0 AS paid FROM o
      UNION ALL
      SELECT o.customer_id, coalesce(strftime(p.transaction_date, '%Y-%m'), 'undated'), 0, p.amount
      FROM payment p JOIN (SELECT DISTINCT order_id, customer_id FROM o) o ON o.order_id = p.order_id),
m AS (SELECT customer_id, month, sum(charged) AS charged, sum(paid) AS paid FROM e GROUP BY 1, 2),
b AS (SELECT *, sum(charged - paid) OVER (PARTITION BY customer_id ORDER BY month <> 'undated', month) AS closing FROM m)
SELECT customer_id, month, CAST(closing - charged + paid AS DECIMAL(38,2)) AS opening_balance, CAST(charged AS DECIMAL(38,2)) AS charged,
       CAST(paid AS DECIMAL(38,2)) AS paid, CAST(closing AS DECIMAL(38,2)) AS closing_balance FROM b
"""


def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products in the same completed order, and how much more often than by chance (``lift``).

    Lines and pairs are dealt to as many tasks as their number needs, so the memory of a task does not grow with the tables.
    Lines are dealt by order, so repeated ones are dropped and the products of an order counted where they are; orders of
    one product make no pairs and are left out of the pairing.
    """
    shared_folder(t.spark)
    done = t.sales_order.filter(F.col("order_status") == "Completed").select("order_id")
    lines = t.order_detail.filter("quantity > 0").select("order_id", "product_id")
    # An inner join, as Spark would move a semi join below the dealing and shuffle the lines twice.
    of_done = dealt(lines, ["order_id"], lines.count()).join(done, "order_id")
    copy = F.row_number().over(Window.partitionBy("order_id", "product_id").orderBy("product_id"))
    bought = (of_done.withColumn("_copy", copy).filter("_copy = 1").drop("_copy")
              .withColumn("n", F.count("*").over(Window.partitionBy("order_id"))).checkpoint())
    orders = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    sizes = bought.groupBy("n").agg(F.expr("count(*) div n").alias("_orders"))
    used = sizes.agg(*[F.coalesce(F.sum(F.expr(x)), F.lit(0)).alias(name)
                       for x, name in (("_orders", "_orders"), ("_orders * (n * (n - 1) div 2)", "_pairs"))]).first()
    a, b = (bought.filter("n > 1").select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (dealt(a.join(b, "order_id").filter("product_a < product_b").select("product_a", "product_b"), ["product_a", "product_b"], used._pairs)
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.lit(used._orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_detail WHERE quantity > 0
           AND order_id IN (SELECT order_id FROM sales_order WHERE order_status = 'Completed')),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, i.n AS orders_a, j.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(i.n AS DOUBLE) * j.n) AS lift
FROM p JOIN n i ON i.product_id = product_a JOIN n j ON j.product_id = product_b
"""


def profit_at_purchase_cost(t: Tables) -> DataFrame:
    """Monthly profit of each product when the units bought first are sold first.

    Units are numbered per product in the order they were bought and in the order of the months they were sold in. A
    month costs what the units with its numbers cost, so only months and purchases that overlap are joined.
    """
    before = Window.partitionBy("product_id").orderBy("po_id", "unit_cost", "quantity").rowsBetween(Window.unboundedPreceding, -1)
    bought = (t.purchase_order.filter((F.col("po_status") == "Received") & (F.col("quantity") > 0))
              .withColumn("_from", F.coalesce(F.sum("quantity").over(before), F.lit(0)))
              .select(F.col("product_id").alias("_product"), "unit_cost", "_from", (F.col("_from") + F.col("quantity")).alias("_to")))
    done = t.sales_order.filter(F.col("order_status") == "Completed").select("order_id", _month(F.col("order_date")).alias("month"))
    sold = (t.order_detail.filter("quantity > 0").join(done, "order_id").groupBy("product_id", "month")
            .agg(F.sum("quantity").alias("units_sold"), F.sum(F.col("quantity") * F.col("price")).alias("_revenue"))
            .withColumn("_end", F.sum("units_sold").over(_through("product_id"))).withColumn("_start", F.col("_end") - F.col("units_sold")))
    common = F.when(F.col("_from").isNotNull(), F.least("_end", "_to") - F.greatest("_start", "_from"))
    costed = sold.join(bought, (F.col("product_id") == F.col("_product")) & (F.col("_from") < F.col("_end")) & (F.col("_to") > F.col("_start")), "left")
    cost = as_decimal(F.coalesce("_cost", F.lit(0)))
    return (costed.groupBy("product_id", "month", "units_sold", "_revenue")
            .agg(F.coalesce(F.sum(common), F.lit(0)).alias("costed_units"), F.sum(common * F.col("unit_cost")).alias("_cost"))
            .select("product_id", "month", "units_sold", as_decimal(F.col("_revenue")).alias("revenue"), "costed_units", cost.alias("cost"),
                    F.when(F.col("costed_units") == F.col("units_sold"), as_decimal(F.col("_revenue") - cost)).alias("profit")))


PROFIT_AT_PURCHASE_COST_SQL = """
WITH b AS (SELECT product_id, unit_cost, sum(quantity) OVER w - quantity AS f, sum(quantity) OVER w AS t FROM purchase_order
           WHERE po_status = 'Received' AND quantity > 0
           WINDOW w AS (PARTITION BY product_id ORDER BY po_id, unit_cost, quantity ROWS UNBOUNDED PRECEDING)),
m AS (SELECT d.product_id, coalesce(strftime(o.order_date, '%Y-%m'), 'undated') AS month, sum(d.quantity) AS units, sum(d.quantity * d.price) AS revenue
      FROM order_detail d JOIN sales_order o ON o.order_id = d.order_id WHERE o.order_status = 'Completed' AND d.quantity > 0 GROUP BY 1, 2),
s AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY month <> 'undated', month) AS e FROM m),
c AS (SELECT s.product_id, s.month, sum(least(e, t) - greatest(e - units, f)) AS n, sum((least(e, t) - greatest(e - units, f)) * unit_cost) AS cost
      FROM s JOIN b ON b.product_id = s.product_id AND f < e AND t > e - units GROUP BY 1, 2)
SELECT s.product_id, s.month, CAST(s.units AS BIGINT) AS units_sold, CAST(s.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(n, 0) AS BIGINT) AS costed_units, CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS cost,
       CASE WHEN n = s.units THEN CAST(s.revenue - cost AS DECIMAL(38,2)) END AS profit
FROM s LEFT JOIN c ON c.product_id = s.product_id AND c.month = s.month
"""
