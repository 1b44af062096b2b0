"""Rule-based restocking advice.

Per product: recent sales rate, days of stock left, urgency, quantity to
order and a preferred supplier.  The two inputs (a preferred active supplier
and units sold in the last 30 days) are aggregated per product and
left-joined to the product list; the advice itself is column arithmetic.

The arithmetic follows the advice page exactly: the daily rate is a double,
days are rounded half to even (``bround``), the order quantity truncates
``daily * 45``.  999 days means "not selling"; such products, and any with
999 days or more, show no day count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import ntz
from tradeflow.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 7, 1)
NO_SALES_DAYS = 999
WINDOW_DAYS = 30


def reorder_suggestions(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Restocking advice for every product with a known category."""
    since = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=WINDOW_DAYS)
    active = t.supplier_firm.filter(F.col("supplier_status") == "Active").select("supplier_id", "name")
    preferred = (t.supplier_product.select("supplier_id", "product_id").join(active, "supplier_id")
                 .groupBy("product_id").agg(F.min("name").alias("_supplier")))
    recent_done = (t.sales_order
                   .filter((F.col("order_status") == "Completed") & (F.col("order_date") >= ntz(since)))
                   .select("order_id"))
    sold = (t.order_detail.join(recent_done, "order_id", "left_semi").groupBy("product_id")
            .agg(F.sum("quantity").alias("_sold")))
    base = (t.product.join(t.product_category, "category_id")
            .select("product_id", F.col("name").alias("product_name"), "category_name",
                    F.col("stock_quantity").alias("current_stock"), F.col("price").alias("sale_price")))
    df = (base.join(preferred, "product_id", "left").join(sold, "product_id", "left")
          .withColumn("supplier_name", F.coalesce("_supplier", F.lit("N/A")))
          .withColumn("sold_last_30_days", F.coalesce("_sold", F.lit(0)).cast("bigint"))
          .withColumn("daily_avg_sales", F.col("sold_last_30_days").cast("double") / F.lit(float(WINDOW_DAYS))))
    daily, stock = F.col("daily_avg_sales"), F.col("current_stock")
    days = F.when(daily > 0, F.bround(stock.cast("double") / daily, 0)).otherwise(F.lit(float(NO_SALES_DAYS)))
    df = df.withColumn("_days", days.cast("bigint"))
    selling = daily > 0
    urgency = (F.when((stock == 0) | (selling & (F.col("_days") < 7)), "Critical")
               .when((stock < 20) | (selling & (F.col("_days") < 20)), "Warning")
               .otherwise("OK"))
    qty = F.when(selling, F.greatest((daily * F.lit(45.0)).cast("bigint"), F.lit(10).cast("bigint"))) \
        .otherwise(F.lit(20).cast("bigint"))
    remaining = F.when(F.col("_days") < NO_SALES_DAYS, F.col("_days"))
    return (df.withColumn("days_remaining", remaining.cast("bigint"))
            .select("product_id", "product_name", "category_name", "current_stock", "sale_price",
                    "supplier_name", "sold_last_30_days", "daily_avg_sales", "days_remaining",
                    urgency.alias("urgency"), qty.alias("recommended_order_qty"),
                    F.concat(F.lit("Stock covers "),
                             F.coalesce(F.col("days_remaining").cast("string"), F.lit("unknown")),
                             F.lit(" days at current rate")).alias("reason")))


def reorder_suggestions_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    since = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=WINDOW_DAYS)
    return f"""
WITH sup AS (SELECT sp.product_id, min(s.name) AS supplier FROM supplier_product sp
             JOIN supplier_firm s ON s.supplier_id = sp.supplier_id WHERE s.supplier_status = 'Active'
             GROUP BY sp.product_id),
sold AS (SELECT product_id, sum(quantity) AS q FROM order_detail WHERE order_id IN
           (SELECT order_id FROM sales_order WHERE order_status = 'Completed'
            AND order_date >= TIMESTAMP '{since:%Y-%m-%d %H:%M:%S}') GROUP BY product_id),
b AS (SELECT p.product_id, p.name AS product_name, c.category_name, p.stock_quantity AS current_stock,
             p.price AS sale_price, coalesce(sup.supplier, 'N/A') AS supplier_name,
             CAST(coalesce(sold.q, 0) AS BIGINT) AS sold_last_30_days,
             CAST(coalesce(sold.q, 0) AS DOUBLE) / 30.0 AS daily_avg_sales
      FROM product p JOIN product_category c ON p.category_id = c.category_id
      LEFT JOIN sup ON sup.product_id = p.product_id LEFT JOIN sold ON sold.product_id = p.product_id),
d AS (SELECT *, CAST(CASE WHEN daily_avg_sales > 0 THEN round_even(current_stock / daily_avg_sales, 0)
                     ELSE 999 END AS BIGINT) AS days FROM b)
SELECT product_id, product_name, category_name, current_stock, sale_price, supplier_name, sold_last_30_days,
       daily_avg_sales, CASE WHEN days < 999 THEN days END AS days_remaining,
       CASE WHEN current_stock = 0 OR (daily_avg_sales > 0 AND days < 7) THEN 'Critical'
            WHEN current_stock < 20 OR (daily_avg_sales > 0 AND days < 20) THEN 'Warning' ELSE 'OK' END AS urgency,
       CASE WHEN daily_avg_sales > 0 THEN greatest(CAST(trunc(daily_avg_sales * 45.0) AS BIGINT), 10)
            ELSE 20 END AS recommended_order_qty,
       'Stock covers ' || coalesce(CAST(CASE WHEN days < 999 THEN days END AS VARCHAR), 'unknown')
         || ' days at current rate' AS reason
FROM d
"""


REORDER_SUGGESTIONS_SQL = reorder_suggestions_sql()


def reorder_audit_row(suggestions: DataFrame, as_of: dt.date = DEFAULT_AS_OF, changed_by: str = "system",
                      audit_log: DataFrame | None = None) -> DataFrame:
    """The audit entry of one advice run: AI_Reorder INSERT with the number of products analysed.

    ``ai_powered`` is false: the advice is rule based.  ``log_id`` follows the last one of ``audit_log``,
    or is null without it.
    """
    at = dt.datetime.combine(as_of, dt.time())
    counted = suggestions.agg(F.count(F.lit(1)).alias("n"))
    if audit_log is None:
        counted = counted.withColumn("log_id", F.lit(None).cast("bigint"))
    else:
        counted = counted.crossJoin(audit_log.agg((F.coalesce(F.max("log_id"), F.lit(0)) + 1).alias("log_id")))
    return counted.select(
        "log_id", F.lit("AI_Reorder").alias("table_name"),
        F.lit("INSERT").alias("operation"), F.lit(None).cast("bigint").alias("record_id"),
        F.lit(changed_by).alias("changed_by"), F.lit(None).cast("string").alias("old_values"),
        F.to_json(F.struct(F.col("n").alias("products_analysed"),
                           F.lit(False).alias("ai_powered"))).alias("new_values"),
        ntz(at).alias("changed_at"))
