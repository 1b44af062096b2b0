"""Column expressions shared by the jobs: date texts, stock bands, money.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Date patterns follow the report formats of the operations pages
('05 Mar 2026', '05 Mar 2026 14:07', 'Mar 2026', 'May       2026').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_text(c: Column) -> Column:
    """'DD Mon YYYY', e.g. '05 Mar 2026' (null stays null)."""
    return F.date_format(c, "dd MMM yyyy")


def minute_text(c: Column) -> Column:
    """'DD Mon YYYY HH24:MI', e.g. '05 Mar 2026 14:07'."""
    return F.date_format(c, "dd MMM yyyy HH:mm")


def second_text(c: Column) -> Column:
    """'DD Mon YYYY HH24:MI:SS'."""
    return F.date_format(c, "dd MMM yyyy HH:mm:ss")


def day_month_text(c: Column) -> Column:
    """'DD Mon', e.g. '05 Mar'."""
    return F.date_format(c, "dd MMM")


def month_abbrev(c: Column) -> Column:
    """Three-letter English month name, e.g. 'Mar'."""
    return F.date_format(c, "MMM")


def month_year_text(c: Column) -> Column:
    """'Mon YYYY', e.g. 'Mar 2026'."""
    return F.date_format(c, "MMM yyyy")


def padded_month_year_text(c: Column) -> Column:
    """Full month name blank-padded to 9 characters, a space, the year: 'May       2026'."""
    return F.concat(F.rpad(F.date_format(c, "MMMM"), 9, " "), F.lit(" "), F.date_format(c, "yyyy"))


def stock_band(stock: Column) -> Column:
    """Four stock bands of the product pages ('Critical' also covers negative stock)."""
    return (F.when(stock == 0, "Out of Stock")
            .when(stock < 10, "Critical")
            .when(stock < 20, "Low Stock")
            .otherwise("In Stock"))


def round_money(c: Column) -> Column:
    """Round a decimal half away from zero to cents, as decimal(10,2)."""
    return F.round(c, 2).cast("decimal(10,2)")


def as_decimal(c: Column, precision: int = 38, scale: int = 2) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def ntz(value) -> Column:
    """A date or date-time as a zone-free timestamp literal.

    ``lit(datetime)`` would make a zoned timestamp in the local zone of the
    Python process; the tables hold zone-free times, so literals must too.
    """
    if not hasattr(value, "hour"):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'")
