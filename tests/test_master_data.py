"""Merging customers, recovery from the audit log and the demand forecast. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tradeflow.operators import forecast
from tradeflow.sources.tables import Tables

DAY = dt.datetime(2026, 1, 5)


def test_forecast_learns_from_earlier_orders_only(spark, data_root):
    t = Tables.load(spark, f"{data_root}/sf0.01")
    tested = forecast.tested_forecast(t)
    start = forecast.DEFAULT_AS_OF - dt.timedelta(days=forecast.DAYS)
    before = (forecast.demand(t).filter((F.col("order_date") < F.lit(start)) & (F.col("order_date") >= F.lit(start - dt.timedelta(days=28))))
              .groupBy("product_id").agg(F.sum("quantity").alias("last")))
    error = tested.join(before, "product_id", "left").agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))),
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual_units")))).first()
    assert error[0] <= 0.9 * error[1]
    earlier = t.replace(sales_order=t.sales_order.filter(F.col("order_date") < F.lit(start)))
    assert (sorted(map(tuple, forecast.tested_forecast(earlier).select("product_id", "forecast_units").collect()))
            == sorted(map(tuple, tested.select("product_id", "forecast_units").collect())))
