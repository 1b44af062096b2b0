"""Demand per product for the coming four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.columns import ntz
from tradeflow.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
#: Days that are forecast, and the number of such periods that the forecast learns from.
DAYS, PERIODS = 28, 12
#: Demand is skewed: most periods stay below the mean, so a forecast somewhat below it errs less.
DAMPING = 0.8


def demand(t: Tables) -> DataFrame:
    """Ordered units with their date, without cancelled orders."""
    dated = t.sales_order.filter("order_date is not null and not order_status <=> 'Cancelled'").select("order_id", "order_date")
    return t.order_detail.filter("quantity > 0").select("order_id", "product_id", "quantity").join(dated, "order_id")


def demand_forecast(t: Tables, start: dt.datetime) -> DataFrame:
    """Expected demand of the 28 days from ``start`` for each product ordered before, learned from earlier orders only."""
    recent = F.col("order_date") >= ntz(start - dt.timedelta(days=DAYS * PERIODS))
    return (demand(t).filter(F.col("order_date") < ntz(start)).groupBy("product_id")
            .agg((F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)) * DAMPING / PERIODS).alias("forecast_units")))


def tested_forecast(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The forecast for the 28 days before ``as_of``, beside the demand that they had."""
    start = as_of - dt.timedelta(days=DAYS)
    actual = (demand(t).filter((F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(as_of)))
              .groupBy("product_id").agg(F.sum("quantity").alias("actual_units")))
    return (demand_forecast(t, start).join(actual, "product_id", "left")
            .select("product_id", "forecast_units", F.coalesce("actual_units", F.lit(0)).alias("actual_units")))
