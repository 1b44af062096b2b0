"""Per-product profit margins and their summary.

The margin report joins each product to its supply records and its order
lines.  Joined naively, every supply row multiplies every order line of the
product (a product with 6 suppliers and 10,000 lines yields 60,000 rows).
Here both children are aggregated per product first and the per-product
figures are joined; the report's multiplied unit count is then reproduced
exactly as ``units * max(supplier_rows, 1)``.

The margin percent is rounded half away from zero in exact integer
arithmetic on cents, so that it does not depend on decimal scale rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.tables import Tables


def _supply_cost(t: Tables) -> DataFrame:
    return (t.supplier_product.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("supply_price").alias("_s")))


def _base(t: Tables) -> DataFrame:
    return (t.product.join(t.product_category, "category_id")
            .select("product_id", F.col("name").alias("product_name"), "category_name",
                    F.col("price").alias("sale_price"), "stock_quantity"))


def _margin_hundredths() -> Column:
    """Margin in hundredths of a percent, rounded half away from zero.

    With price ``pc`` and summed supply price ``sc`` in cents over ``m``
    supply rows: margin = (pc*m - sc) / (pc*m) * 100.
    """
    return F.expr("""
        CASE WHEN sale_price > 0 THEN
          (CASE WHEN _d < 0 THEN -1 ELSE 1 END) * ((2 * abs(_d) * 10000 + _den) div (2 * _den))
        ELSE 0 END""")


def _health(margin: Column) -> Column:
    return (F.when(margin >= 25, "Excellent").when(margin >= 15, "Good")
            .when(margin >= 5, "Low").otherwise("Critical"))


def _report(t: Tables, units: DataFrame, multiply_by_suppliers: bool) -> DataFrame:
    df = (_base(t).join(_supply_cost(t), "product_id", "left").join(units, "product_id", "left")
          .withColumn("_n", F.coalesce("_n", F.lit(0)))
          .withColumn("_m", F.greatest(F.col("_n"), F.lit(1)))
          .withColumn("_pc", (F.col("sale_price") * 100).cast("bigint"))
          .withColumn("_sc", (F.coalesce(F.col("_s"), F.lit(0)) * 100).cast("bigint"))
          .withColumn("_den", F.col("_pc") * F.col("_m"))
          .withColumn("_d", F.col("_den") - F.col("_sc")))
    cost = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).otherwise(F.lit(0.0))
    units_col = F.coalesce(F.col("_q"), F.lit(0)).cast("bigint")
    if multiply_by_suppliers:
        units_col = units_col * F.col("_m")
    df = (df.withColumn("avg_supply_cost", cost)
          .withColumn("profit_per_unit", F.col("sale_price").cast("double") - F.col("avg_supply_cost"))
          .withColumn("margin_percent", (_margin_hundredths().cast("decimal(20,0)") / 100).cast("decimal(12,2)"))
          .withColumn("total_units_sold", units_col.cast("bigint")))
    return df.select(
        "product_id", "product_name", "category_name", "sale_price", "avg_supply_cost", "profit_per_unit",
        "margin_percent", "total_units_sold",
        (F.col("total_units_sold") * F.col("profit_per_unit")).alias("total_profit_earned"),
        "stock_quantity",
        (F.col("stock_quantity") * F.col("profit_per_unit")).alias("stock_profit_value"),
        _health(F.col("margin_percent")).alias("health"))


def profit_margins(t: Tables) -> DataFrame:
    """Margin report as the operations page computes it.

    Units are the product's order-line quantity over all lines, whatever
    the order's status or existence, multiplied by its number of supply rows
    (at least 1) -- the fan-out of the page's join, kept on purpose.
    """
    units = t.order_detail.groupBy("product_id").agg(F.sum("quantity").alias("_q"))
    return _report(t, units, multiply_by_suppliers=True)


def profit_margins_corrected(t: Tables) -> DataFrame:
    """Margin report with units counted once and only from completed orders."""
    done = t.sales_order.filter(F.col("order_status") == "Completed").select("order_id")
    units = (t.order_detail.join(done, "order_id", "left_semi").groupBy("product_id")
             .agg(F.sum("quantity").alias("_q")))
    return _report(t, units, multiply_by_suppliers=False)


def _margin_sql(units_cte: str, multiply: bool) -> str:
    units = "coalesce(u.q, 0) * greatest(coalesce(s.n, 0), 1)" if multiply else "coalesce(u.q, 0)"
    return f"""
WITH s AS (SELECT product_id, count(*) AS n, sum(supply_price) AS sp FROM supplier_product GROUP BY product_id),
u AS ({units_cte}),
b AS (
  SELECT p.product_id, p.name AS product_name, c.category_name, p.price AS sale_price, p.stock_quantity,
         coalesce(s.n, 0) AS n, greatest(coalesce(s.n, 0), 1) AS m,
         CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(s.sp AS DOUBLE) / s.n ELSE 0.0 END AS cost,
         CAST({units} AS BIGINT) AS units,
         CAST(p.price * 100 AS BIGINT) * greatest(coalesce(s.n, 0), 1) AS den,
         CAST(p.price * 100 AS BIGINT) * greatest(coalesce(s.n, 0), 1)
           - CAST(coalesce(s.sp, 0) * 100 AS BIGINT) AS d
  FROM product p JOIN product_category c ON p.category_id = c.category_id
  LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN u ON u.product_id = p.product_id),
r AS (
  SELECT *, CAST(CAST(CASE WHEN sale_price > 0 THEN (CASE WHEN d < 0 THEN -1 ELSE 1 END) * ((2 * abs(d) * 10000 + den) // (2 * den)) ELSE 0 END
                 AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS margin_percent
  FROM b)
SELECT product_id, product_name, category_name, sale_price, cost AS avg_supply_cost,
       CAST(sale_price AS DOUBLE) - cost AS profit_per_unit, margin_percent, units AS total_units_sold,
       units * (CAST(sale_price AS DOUBLE) - cost) AS total_profit_earned, stock_quantity,
       stock_quantity * (CAST(sale_price AS DOUBLE) - cost) AS stock_profit_value,
       CASE WHEN margin_percent >= 25 THEN 'Excellent' WHEN margin_percent >= 15 THEN 'Good'
            WHEN margin_percent >= 5 THEN 'Low' ELSE 'Critical' END AS health
FROM r
"""


PROFIT_MARGINS_SQL = _margin_sql(
    "SELECT product_id, sum(quantity) AS q FROM order_detail GROUP BY product_id", multiply=True)

PROFIT_MARGINS_CORRECTED_SQL = _margin_sql(
    "SELECT product_id, sum(quantity) AS q FROM order_detail WHERE order_id IN "
    "(SELECT order_id FROM sales_order WHERE order_status = 'Completed') GROUP BY product_id",
    multiply=False)


def profit_summary(t: Tables) -> DataFrame:
    """Totals over the margin report: revenue, cost, profit, overall margin, best and worst product.

    One global aggregate; best and worst come from ``max_by``/``min_by`` on
    (margin, id) so ties go to the lower product id.
    """
    m = profit_margins(t)
    units = F.col("total_units_sold")
    agg = m.agg(
        F.sum(F.col("sale_price") * units).cast("double").alias("total_revenue"),
        F.sum(F.col("avg_supply_cost") * units).alias("total_cost"),
        F.sum("total_profit_earned").alias("total_profit"),
        F.max_by("product_name", F.struct(F.col("margin_percent"), -F.col("product_id"))).alias("best_product"),
        F.min_by("product_name", F.struct(F.col("margin_percent"), F.col("product_id"))).alias("worst_product"),
        F.count(F.lit(1)).alias("_rows"))
    rev = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    return agg.select(
        rev.alias("total_revenue"),
        F.coalesce(F.col("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.col("total_profit"), F.lit(0.0)).alias("total_profit"),
        F.when(rev > 0, F.round(F.col("total_profit") / rev * 100, 2)).otherwise(F.lit(0.0)).alias("overall_margin"),
        F.coalesce(F.col("best_product"), F.lit("—")).alias("best_product"),
        F.coalesce(F.col("worst_product"), F.lit("—")).alias("worst_product"))


PROFIT_SUMMARY_SQL = f"""
WITH m AS ({PROFIT_MARGINS_SQL}),
a AS (SELECT coalesce(CAST(sum(sale_price * total_units_sold) AS DOUBLE), 0.0) AS total_revenue,
             coalesce(sum(avg_supply_cost * total_units_sold), 0.0) AS total_cost,
             coalesce(sum(total_profit_earned), 0.0) AS total_profit FROM m)
SELECT total_revenue, total_cost, total_profit,
       CASE WHEN total_revenue > 0 THEN round(total_profit / total_revenue * 100, 2) ELSE 0.0 END AS overall_margin,
       coalesce((SELECT product_name FROM m ORDER BY margin_percent DESC, product_id LIMIT 1), '—') AS best_product,
       coalesce((SELECT product_name FROM m ORDER BY margin_percent, product_id LIMIT 1), '—') AS worst_product
FROM a
"""
