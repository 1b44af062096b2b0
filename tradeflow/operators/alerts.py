"""The alert feed: low stock, oldest pending orders, pending purchase orders.

Each part is a top-k (a per-partition top-k followed by one small merge) or a single count, then formatted into a
common (type, level, message, ref_id) shape and unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import day_month_text
from tradeflow.functions.top_rows import first_joined
from tradeflow.sources.tables import Tables


def stock_alerts(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` lowest-stock products below 20 units (ties: lower id)."""
    stock = F.col("stock_quantity")
    status = F.when(stock == 0, "Out of Stock").when(stock < 10, "Critical").otherwise("Low Stock")
    return (t.product.filter(stock < 20).orderBy(stock.asc(), F.col("product_id").asc()).limit(k)
            .select(F.lit("stock").alias("type"),
                    F.when(stock < 10, "danger").otherwise("warning").alias("level"),
                    F.concat(F.col("name"), F.lit(" — "), status, F.lit(" ("), stock.cast("string"),
                             F.lit(" units)")).alias("message"),
                    F.col("product_id").alias("ref_id")))


def pending_order_alerts(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` oldest pending orders of known customers (null dates last, ties: lower id).

    A missing date prints as 'None', as on the alert page.
    """
    c = t.customer_account.select("customer_id", F.col("name").alias("_customer"))
    oldest = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()]
    return (first_joined(t.sales_order.filter(F.col("order_status") == "Pending"), oldest, k, c, "customer_id")
            .select(F.lit("order").alias("type"), F.lit("info").alias("level"),
                    F.concat(F.lit("Pending Order #"), F.col("order_id").cast("string"), F.lit(" — "),
                             F.col("_customer"), F.lit(" ("),
                             F.coalesce(day_month_text(F.col("order_date")), F.lit("None")),
                             F.lit(")")).alias("message"),
                    F.col("order_id").alias("ref_id")))


def purchase_order_alert(t: Tables) -> DataFrame:
    """One row with the number of pending purchase orders, or none when there are none."""
    return (t.purchase_order.filter(F.col("po_status") == "Pending").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 0)
            .select(F.lit("po").alias("type"), F.lit("info").alias("level"),
                    F.concat(F.col("n").cast("string"), F.lit(" Purchase Order(s) pending approval"))
                    .alias("message"),
                    F.lit(None).cast("bigint").alias("ref_id")))


def notifications(t: Tables) -> DataFrame:
    """Stock, order and purchase-order alerts in one list."""
    return stock_alerts(t).unionByName(pending_order_alerts(t)).unionByName(purchase_order_alert(t))


NOTIFICATIONS_SQL = """
(SELECT 'stock' AS type, CASE WHEN stock_quantity < 10 THEN 'danger' ELSE 'warning' END AS level,
        name || ' — ' || CASE WHEN stock_quantity = 0 THEN 'Out of Stock' WHEN stock_quantity < 10 THEN 'Critical'
                              ELSE 'Low Stock' END || ' (' || CAST(stock_quantity AS VARCHAR) || ' units)' AS message,
        product_id AS ref_id
 FROM product WHERE stock_quantity < 20 ORDER BY stock_quantity, product_id LIMIT 10)
UNION ALL
(SELECT 'order', 'info', 'Pending Order #' || CAST(o.order_id AS VARCHAR) || ' — ' || c.name || ' ('
        || coalesce(strftime(o.order_date, '%d %b'), 'None') || ')', o.order_id
 FROM sales_order o JOIN customer_account c ON o.customer_id = c.customer_id
 WHERE o.order_status = 'Pending' ORDER BY o.order_date ASC NULLS LAST, o.order_id LIMIT 5)
UNION ALL
(SELECT 'po', 'info', CAST(count(*) AS VARCHAR) || ' Purchase Order(s) pending approval', CAST(NULL AS BIGINT)
 FROM purchase_order WHERE po_status = 'Pending' HAVING count(*) > 0)
"""
