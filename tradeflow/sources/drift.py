"""Older table shapes: reading them as the current shape, and migrating them.

Two older shapes are in use: a payment table without ``payment_status``
and a ledger whose type and date columns are called ``type`` and ``date``
(or are missing).  The readers probe ``df.columns`` (schema only, no data)
and fill what is missing with the documented defaults; the migrations add
the columns so that a second run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradeflow.functions.columns import day_text, minute_text, ntz
from tradeflow.functions.top_rows import first_joined
from tradeflow.sources.tables import SCHEMAS, TABLE_NAMES, Tables, table_path

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def migrate_payment_status(payment: DataFrame) -> DataFrame:
    """Add ``payment_status`` backfilled as 'Paid' when absent; otherwise return the table as is."""
    if "payment_status" in payment.columns:
        return payment
    return payment.withColumn("payment_status", F.lit("Paid"))


def migrate_stock_columns(ledger: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add ``transaction_type`` ('OUT') and ``transaction_date`` (``as_of``) when absent."""
    out = ledger
    if "transaction_type" not in out.columns:
        out = out.withColumn("transaction_type", F.lit("OUT"))
    if "transaction_date" not in out.columns:
        out = out.withColumn("transaction_date", ntz(as_of))
    return out


#: Older names of renamed columns, and values of columns that older tables lack.
OLDER_NAMES = {("employee", "phone"): "contact", ("employee", "hire_date"): "join_date",
               ("stock_movement", "transaction_type"): "type", ("stock_movement", "transaction_date"): "date"}
MISSING_VALUES = {("payment", "payment_status"): "Paid"}


def to_current_shape(older: DataFrame, name: str) -> DataFrame:
    """An older table with exactly the current columns; a current table stays as it is."""
    def column(field):
        found = next((c for c in (field.name, OLDER_NAMES.get((name, field.name))) if c in older.columns), None)
        value = F.lit(MISSING_VALUES.get((name, field.name))) if found is None else F.col(found)
        return value.cast(field.dataType).alias(field.name)
    return older.select(*map(column, SCHEMAS[name].fields))


def column_contents(name: str, table: DataFrame) -> DataFrame:
    """Per column of a table: its rows, those with a value, and the number of different values."""
    def contents(c: str) -> DataFrame:
        values = table.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
        filled = F.when(F.col("value").isNotNull(), F.col("n"))
        return values.agg(*(F.coalesce(x, F.lit(0)).alias(k) for k, x in (("row_count", F.sum("n")), ("filled", F.sum(filled)),
                                                                          ("distinct_values", F.count("value")))))
    # One column at a time: counting the different values of all at once would hold every row once per column.
    return functools.reduce(DataFrame.unionByName, (contents(c).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
                                                    for c in table.columns))


def payment_status_or_paid(payment: DataFrame):
    """The stored payment status, or the literal 'Paid' on the older table without it."""
    if "payment_status" in payment.columns:
        return F.col("payment_status")
    return F.lit("Paid")


def transactions_drift(t: Tables) -> DataFrame:
    """Payment listing with customer that also works on the older payment table."""
    pay = t.payment
    o = t.sales_order.select("order_id", "customer_id", "order_status")
    c = t.customer_account.select("customer_id", F.col("name").alias("customer_name"))
    return (pay.withColumn("_status", payment_status_or_paid(pay)).join(o, "order_id").join(c, "customer_id")
            .select("transaction_id", "order_id", "customer_name", "amount", "payment_method",
                    F.col("_status").alias("payment_status"),
                    day_text(F.col("transaction_date")).alias("transaction_date"), "order_status"))


TRANSACTIONS_DRIFT_SQL = """
SELECT t.transaction_id, t.order_id, c.name AS customer_name, t.amount, t.payment_method,
       'Paid' AS payment_status, strftime(t.transaction_date, '%d %b %Y') AS transaction_date, o.order_status
FROM payment t JOIN sales_order o ON t.order_id = o.order_id JOIN customer_account c ON o.customer_id = c.customer_id
"""


def ledger_as_current(ledger: DataFrame) -> DataFrame:
    """Read a ledger of any known shape with the current column names.

    ``type``/``date`` are read as ``transaction_type``/``transaction_date``;
    only when neither name exists is the type the literal 'OUT' and the date null.
    """
    cols = ledger.columns
    if "transaction_type" in cols:
        kind = F.col("transaction_type")
    elif "type" in cols:
        kind = F.col("type")
    else:
        kind = F.lit("OUT")
    if "transaction_date" in cols:
        when = F.col("transaction_date")
    elif "date" in cols:
        when = F.col("date")
    else:
        when = F.lit(None).cast("timestamp_ntz")
    return ledger.select("stock_txn_id", "product_id", kind.alias("transaction_type"), "quantity",
                         when.alias("transaction_date"))


def stock_movements_drift(t: Tables, limit: int = 100) -> DataFrame:
    """The latest ledger rows with product name and stock, from a ledger of any known shape."""
    p = t.product.select("product_id", F.col("name").alias("product_name"),
                         F.col("stock_quantity").alias("current_stock"))
    return (first_joined(ledger_as_current(t.stock_movement), [F.col("stock_txn_id").desc()], limit, p, "product_id")
            .select("stock_txn_id", "product_name", "transaction_type", "quantity",
                    minute_text(F.col("transaction_date")).alias("transaction_date"), "current_stock"))


STOCK_MOVEMENTS_DRIFT_SQL = """
SELECT m.stock_txn_id, p.name AS product_name, m.type AS transaction_type, m.quantity,
       strftime(m.date, '%d %b %Y %H:%M') AS transaction_date, p.stock_quantity AS current_stock
FROM stock_movement m JOIN product p ON m.product_id = p.product_id
ORDER BY m.stock_txn_id DESC LIMIT 100
"""


def stored_columns(spark: SparkSession, folder: str, name: str) -> list[str] | None:
    """Column names stored in a table's files (read from the file footers), or None if absent."""
    try:
        return spark.read.parquet(table_path(folder, name)).columns
    except AnalysisException:
        return None


def schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which expected tables and columns are present in ``folder``.

    One row per table (column_name null) and per expected column.  Only
    file footers are read.
    """
    rows = []
    for name in TABLE_NAMES:
        cols = stored_columns(spark, folder, name)
        rows.append((name, None, cols is not None))
        for f in SCHEMAS[name].fields:
            rows.append((name, f.name, cols is not None and f.name in cols))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")
