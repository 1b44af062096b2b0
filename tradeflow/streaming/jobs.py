"""Streaming jobs that keep stock levels, order totals and the audit views current.

Each job has a ``start_*`` function that runs it over what has arrived since the last call (source, checkpoint and
result folder given by the caller). Results are keyed tables (``streaming.keyed``), which are also the memory of the jobs: what a
batch needs to know of earlier ones is read from there.  The ``stream_*`` functions run
a job over everything available in a folder and return the final state;
they are what the scheduler and the tests call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.admission import ADMITTED, LEVEL, OPENING, REFUSED, fold, insufficient_message
from tradeflow.functions.dealing import ROWS_PER_TASK
from tradeflow.sources.tables import SCHEMAS, read_table
from tradeflow.streaming.keyed import KeyedTable
from tradeflow.streaming.runner import fresh_location, run_to_end, table_stream


LONG, INT, TEXT = T.LongType(), T.IntegerType(), T.StringType()


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


# Stock levels.

LEVEL_SCHEMA = _schema(product_id=LONG, opening_stock=INT, in_units=LONG, out_units=LONG, ignored_rows=LONG, stock_level=LONG)


def stock_levels(folder: str) -> KeyedTable:
    """Units in and out and the level of each product."""
    def merged(rows: DataFrame) -> DataFrame:
        level = F.col("opening_stock") + F.col("in_units") - F.col("out_units")
        return (rows.groupBy("product_id").agg(F.max("opening_stock").alias("opening_stock"),
                                               *[F.sum(c).alias(c) for c in ("in_units", "out_units", "ignored_rows")])
                .withColumn("stock_level", level))
    return KeyedTable(folder, LEVEL_SCHEMA, ["product_id"], merged)


def start_stock_levels(ledger: DataFrame, products: DataFrame, checkpoint: str, folder: str):
    """Adds up movements per product; every batch also emits the products it changed as ``updates``."""
    table = stock_levels(folder)
    opening = products.groupBy("product_id").agg(F.first("stock_quantity").alias("opening_stock"))
    kind = F.col("transaction_type")
    other = ~F.coalesce(kind.isin("IN", "OUT"), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        units = batch.groupBy("product_id").agg(
            *[F.coalesce(F.sum(F.when(kind == k, F.col("quantity"))), F.lit(0)).cast("long").alias(c) for k, c in (("IN", "in_units"), ("OUT", "out_units"))],
            F.count_if(other).alias("ignored_rows")).join(opening, "product_id", "left").checkpoint()
        known = table.current(batch.sparkSession).join(units.select("product_id"), "product_id", "left_semi")
        rows = units.withColumn("stock_level", F.lit(None).cast("long"))
        table.add(rows, batch_id, updates=table.merged(known.unionByName(rows)))
    return run_to_end(ledger, checkpoint, write, "append")


def current_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return stock_levels(folder).current(spark)


def stream_stock_levels(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stock level per product from the ledger stream of ``folder`` over the product snapshot."""
    run = fresh_location(spark, "stock_levels")
    start_stock_levels(table_stream(spark, folder, "stock_movement", max_files), read_table(spark, folder, "product"),
                       f"{run}/checkpoint", f"{run}/levels")
    return current_stock_levels(spark, f"{run}/levels")


# Order totals.

TOTAL_SCHEMA = _schema(order_id=LONG, line_rows=LONG, total=T.DecimalType(38, 2), stored_total=T.DecimalType(10, 2))


def order_totals(folder: str) -> KeyedTable:
    """Lines and total of each order, beside the total stored with it."""
    return KeyedTable(folder, TOTAL_SCHEMA, ["order_id"], lambda rows: rows.groupBy("order_id").agg(
        F.sum("line_rows").alias("line_rows"), F.sum("total").cast("decimal(38,2)").alias("total"), F.max("stored_total").alias("stored_total")))


def start_order_totals(lines: DataFrame, orders: DataFrame, checkpoint: str, folder: str):
    stored = orders.groupBy("order_id").agg(F.first("total_amount").alias("stored_total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("order_id").agg(F.count("*").alias("line_rows"),
                                               F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("total"))
        order_totals(folder).add(totals.join(stored, "order_id", "left"), batch_id)
    return run_to_end(lines, checkpoint, write, "append")


def current_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(folder).current(spark)


def stream_order_totals(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Total and line count per order from the order-line stream of ``folder``."""
    run = fresh_location(spark, "order_totals")
    start_order_totals(table_stream(spark, folder, "order_detail", max_files), read_table(spark, folder, "sales_order"),
                       f"{run}/checkpoint", f"{run}/totals")
    return current_order_totals(spark, f"{run}/totals")


# Stock admission: each withdrawal depends on the level that those before it left.

ADMISSION_SCHEMA = _schema(product_id=LONG, opening_stock=INT, admitted_out=LONG, rejected_out=LONG, closing_stock=LONG)
REJECTED_SCHEMA = _schema(stock_txn_id=LONG, product_id=LONG, message=TEXT)
_DECIDED = T.StructType([*ADMISSION_SCHEMA.fields, *_schema(stock_txn_id=LONG, message=TEXT).fields])
_RUNS = _schema(product_id=LONG, first=LONG, last=LONG, stock_txn_id=T.ArrayType(LONG), kind=T.ArrayType(T.ByteType()), quantity=T.ArrayType(INT))

#: Movement types that change a level, by their number in a run; others have number 0.
_KINDS = ("", "IN", "OUT")
#: Runs that are unpacked at once.
_UNPACKED = 50


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows of the same product, which come in the order of product and arrival."""
    for rows in batches:
        if rows.num_rows:
            ends = np.append(np.flatnonzero(np.diff(rows["product_id"].to_numpy())) + 1, rows.num_rows)
            starts = np.append(0, ends[:-1])
            lists = [pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), rows[c]) for c in ("stock_txn_id", "kind", "quantity")]
            edges = [rows["product_id"].take(pa.array(starts)), *[rows["stock_txn_id"].take(pa.array(i)) for i in (starts, ends - 1)]]
            yield pa.RecordBatch.from_arrays([*edges, *lists], _RUNS.names)


def movement_runs(ledger: DataFrame) -> DataFrame:
    """The ledger as runs of movements that follow each other in a product, to be sorted by product_id, first and last.

    Sorting the rows themselves is dealt by product and arrival, so a popular product is spread over many tasks. The task that decides
    on all of its withdrawals then sorts a few runs instead of many rows.
    """
    kind = F.coalesce(F.array_position(F.lit(list(_KINDS[1:])), F.col("transaction_type")), F.lit(0)).cast("byte")
    rows = ledger.filter("product_id is not null").select("product_id", "stock_txn_id", kind.alias("kind"), "quantity")
    return (rows.repartitionByRange(ledger.count() // ROWS_PER_TASK + 1, "product_id", "stock_txn_id")
            .sortWithinPartitions("product_id", "stock_txn_id").mapInArrow(_pack, _RUNS))


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of the runs, a few runs at a time."""
    for runs in batches:
        for start in range(0, len(runs), _UNPACKED):
            part = runs.iloc[start:start + _UNPACKED]
            rows = {c: np.concatenate(part[c].tolist()) for c in ("stock_txn_id", "kind", "quantity")}
            of = np.repeat(np.arange(len(part)), part["stock_txn_id"].map(len))
            yield part[["product_id", "opening_stock"]].iloc[of].reset_index(drop=True).assign(
                stock_txn_id=rows["stock_txn_id"], transaction_type=np.array(_KINDS, dtype=object)[rows["kind"]], quantity=rows["quantity"])


def _decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Refused withdrawals and one result per product, from runs in the order of product and arrival.

    Only the level of the product at hand is kept, so a product with any number of rows takes no more memory.
    """
    def results(entries: dict) -> pd.DataFrame:
        columns = {"opening_stock": OPENING, "admitted_out": ADMITTED, "rejected_out": REFUSED, "closing_stock": LEVEL}
        numbers = {c: pd.array([e[k] for e in entries.values()], dtype="Int64") for c, k in columns.items()}
        empty = pd.Series([None] * len(entries), dtype=object)
        return pd.DataFrame({"product_id": pd.Series(list(entries), dtype="int64"), **numbers, "stock_txn_id": empty.astype("Int64"), "message": empty})
    book: dict = {}
    for rows in _unpack(batches):
        rows, touched = fold(book, rows)
        refused = rows[(rows["transaction_type"] == "OUT") & ~rows["admitted"]]
        texts = [insufficient_message(*x) for x in zip(refused["product_id"], refused["available"], refused["quantity"], strict=True)]
        yield refused[["product_id", "stock_txn_id"]].assign(message=pd.Series(texts, refused.index, dtype=object)).reindex(columns=_DECIDED.names)
        last = touched[-1]
        yield results({k: e for k, e in book.items() if k != last})
        book = {last: book[last]}
    yield results(book)


def stock_admission(folder: str) -> KeyedTable:
    """Withdrawals admitted and refused per product, and the level after them."""
    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("product_id").agg(F.min_by("opening_stock", "turn").alias("opening_stock"), F.sum("admitted_out").alias("admitted_out"),
                                              F.sum("rejected_out").alias("rejected_out"), F.max_by("closing_stock", "turn").alias("closing_stock"),
                                              F.max("turn").alias("turn"))
    return KeyedTable(folder, T.StructType([*ADMISSION_SCHEMA.fields, T.StructField("turn", T.LongType())]), ["product_id"], merged)


def start_stock_admission(ledger: DataFrame, products: DataFrame, checkpoint: str, folder: str):
    """Admit or refuse each withdrawal in arrival order; every batch emits the refused ones with their message as ``rejected``."""
    table = stock_admission(folder)
    opening = products.groupBy("product_id").agg(F.first("stock_quantity").alias("_stock"))

    def write(batch: DataFrame, batch_id: int) -> None:
        level = table.current(batch.sparkSession).select("product_id", F.col("closing_stock").alias("_level"))
        runs = (movement_runs(batch).join(opening.join(level, "product_id", "left"), "product_id", "left")
                .select(*_RUNS.names, F.coalesce("_level", "_stock").alias("opening_stock")))
        decided = (runs.repartition("product_id").sortWithinPartitions("product_id", "first", "last")
                   .mapInPandas(_decide, _DECIDED).checkpoint())
        results = decided.filter("stock_txn_id is null").select(*ADMISSION_SCHEMA.names, F.lit(batch_id).cast("long").alias("turn"))
        table.add(results, batch_id, rejected=decided.filter("stock_txn_id is not null").select(*REJECTED_SCHEMA.names))
    return run_to_end(ledger, checkpoint, write, "append")


def current_stock_admission(spark: SparkSession, folder: str) -> DataFrame:
    return stock_admission(folder).current(spark).drop("turn")


def rejected_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return stock_admission(folder).emitted(spark, "rejected", REJECTED_SCHEMA)


def stream_stock_admission(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Per product: withdrawals admitted and refused in arrival order, final level."""
    run = fresh_location(spark, "stock_admission")
    start_stock_admission(table_stream(spark, folder, "stock_movement", max_files),
                          read_table(spark, folder, "product"), f"{run}/checkpoint", f"{run}/out")
    return current_stock_admission(spark, f"{run}/out")


# Order status changes from the audit stream.

STATUS_SCHEMA = _schema(order_id=LONG, log_id=LONG, status=TEXT)
CHANGE_SCHEMA = _schema(log_id=LONG, order_id=LONG, old_status=TEXT, new_status=TEXT)


def status_events(audit: DataFrame) -> DataFrame:
    """Order UPDATE entries whose new values hold a string order status."""
    new = F.get_json_object("new_values", "$.order_status")
    return (audit.filter((F.col("table_name") == "Orders") & (F.col("operation") == "UPDATE")
                         & F.col("record_id").isNotNull() & new.isNotNull()
                         & F.col("new_values").rlike(r'"order_status"\s*:\s*"'))
            .select("log_id", F.col("record_id").alias("order_id"),
                    F.get_json_object("old_values", "$.order_status").alias("_old"), new.alias("_new")))


def last_statuses(folder: str) -> KeyedTable:
    """The status last seen of each order."""
    return KeyedTable(folder, STATUS_SCHEMA, ["order_id"], lambda rows: rows.groupBy("order_id").agg(
        F.max("log_id").alias("log_id"), F.max_by("status", "log_id").alias("status")))


def start_status_changes(audit: DataFrame, checkpoint: str, folder: str):
    """Compares each entry with the one before it, the first of a batch with the status last seen; emits ``changes``."""
    table = last_statuses(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        events = status_events(batch).checkpoint()
        seen = (table.current(batch.sparkSession).join(events.select("order_id"), "order_id", "left_semi")
                .select(F.lit(None).cast("long").alias("log_id"), "order_id", F.lit(None).cast("string").alias("_old"), F.col("status").alias("_new")))
        in_order = Window.partitionBy("order_id").orderBy(F.col("log_id").asc_nulls_first())
        before = F.when(F.row_number().over(in_order) == 1, F.col("_old")).otherwise(F.lag("_new").over(in_order))
        changes = (seen.unionByName(events).withColumn("old_status", before).filter("log_id is not null and old_status != _new")
                   .select("log_id", "order_id", "old_status", F.col("_new").alias("new_status")))
        table.add(events.select("order_id", "log_id", F.col("_new").alias("status")), batch_id, changes=changes)
    return run_to_end(audit, checkpoint, write, "append")


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return last_statuses(folder).emitted(spark, "changes", CHANGE_SCHEMA)


def stream_status_changes(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Every logged status change that differs from the last status seen for the order."""
    run = fresh_location(spark, "status_changes")
    start_status_changes(table_stream(spark, folder, "audit_log", max_files), f"{run}/checkpoint", f"{run}/statuses")
    return status_changes(spark, f"{run}/statuses")


# Audit counts per hour, late events included.

COUNT_SCHEMA = _schema(window_start=T.TimestampNTZType(), table_name=TEXT, operation=TEXT, events=LONG)
LATENESS_DAYS = 15


def _hour_of(col: str):
    """The stored time cut to its hour, still without a zone."""
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def audit_counts(folder: str) -> KeyedTable:
    keys = ["window_start", "table_name", "operation"]
    return KeyedTable(folder, COUNT_SCHEMA, keys, lambda rows: rows.groupBy(*keys).agg(F.sum("events").alias("events")))


def start_audit_counts(audit: DataFrame, checkpoint: str, folder: str):
    """Events per (hour, table, operation); an event counts however late it arrives."""
    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.filter("changed_at is not null").withColumn("window_start", _hour_of("changed_at"))
        audit_counts(folder).add(hours.groupBy("window_start", "table_name", "operation").agg(F.count("*").alias("events")), batch_id)
    return run_to_end(audit, checkpoint, write, "append")


def closed_windows(spark: SparkSession, folder: str, days: int = LATENESS_DAYS) -> DataFrame:
    """Windows that ended at least ``days`` before the newest hour with an event, when late events are no longer expected.

    Should one arrive all the same, the window has the new count when it is read next.
    """
    counts = audit_counts(folder).current(spark)
    newest = F.broadcast(counts.agg(F.max("window_start").alias("_newest")))
    return (counts.join(newest, F.col("window_start") + F.expr(f"INTERVAL {24 * days + 1} HOURS") <= F.col("_newest")).drop("_newest"))


def stream_audit_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Events per hour, table and operation; closed windows are written beside them."""
    run = fresh_location(spark, "audit_counts")
    start_audit_counts(table_stream(spark, folder, "audit_log", max_files), f"{run}/checkpoint", f"{run}/counts")
    closed_windows(spark, f"{run}/counts").write.parquet(f"{run}/closed")
    return audit_counts(f"{run}/counts").current(spark)


# Audit de-duplication.

DEDUP_KEY = ["table_name", "operation", "record_id", "changed_by", "old_values", "new_values", "changed_at"]
DEDUP_SCHEMA = T.StructType([*SCHEMAS["audit_log"].fields, T.StructField("copies", T.LongType())])


def clean_audit(folder: str) -> KeyedTable:
    """The first delivery of each audit row and its number of copies; rows are equal if all but their log id is."""
    return KeyedTable(folder, DEDUP_SCHEMA, DEDUP_KEY, lambda rows: rows.groupBy(*DEDUP_KEY).agg(
        F.min("log_id").alias("log_id"), F.sum("copies").alias("copies")))


def start_audit_dedup(audit: DataFrame, checkpoint: str, folder: str):
    return run_to_end(audit, checkpoint, lambda batch, batch_id: clean_audit(folder).add(
        batch.withColumn("copies", F.lit(1).cast("long")), batch_id), "append")


def clean_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return clean_audit(folder).current(spark)


def stream_audit_dedup(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    run = fresh_location(spark, "audit_dedup")
    start_audit_dedup(table_stream(spark, folder, "audit_log", max_files), f"{run}/checkpoint", f"{run}/clean")
    return clean_audit_log(spark, f"{run}/clean").select("log_id", "copies")


# Final states stated in SQL over the whole tables.

STREAM_STOCK_LEVELS_SQL = """
WITH l AS (SELECT product_id,
                  CAST(coalesce(sum(CASE WHEN transaction_type = 'IN' THEN quantity END), 0) AS BIGINT) AS in_units,
                  CAST(coalesce(sum(CASE WHEN transaction_type = 'OUT' THEN quantity END), 0) AS BIGINT) AS out_units,
                  count(CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('IN', 'OUT') THEN 1 END)
                    AS ignored_rows
           FROM stock_movement WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.product_id, p.stock_quantity AS opening_stock, in_units, out_units, ignored_rows,
       p.stock_quantity + in_units - out_units AS stock_level
FROM l LEFT JOIN product p ON p.product_id = l.product_id
"""

STREAM_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, count(*) AS line_rows, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS total
           FROM order_detail GROUP BY order_id)
SELECT l.order_id, line_rows, total, (SELECT o.total_amount FROM sales_order o WHERE o.order_id = l.order_id LIMIT 1)
       AS stored_total
FROM l
"""

STREAM_AUDIT_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, table_name, operation, count(*) AS events
FROM audit_log WHERE changed_at IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_AUDIT_DEDUP_SQL = """
SELECT min(log_id) AS log_id, count(*) AS copies FROM audit_log
GROUP BY table_name, operation, record_id, changed_by, old_values, new_values, changed_at
"""
