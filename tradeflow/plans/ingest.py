"""Ingest the raw tables: declared schemas, clean and quarantined rows, counts.

A row is quarantined when it breaks a declared rule (the rules of
``check_violations``) or holds a reference to a missing parent (the rules
of ``fk_violations``).  Clean rows are written once each: exact copies are
dropped with a distributed ``distinct`` over partitions of bounded size, so
the memory of a task does not grow with the table.

Reference checks work on the distinct missing values only: the child column
is aggregated per value, anti-joined to the parent keys, and the (usually
short) list of missing values is joined back to mark the rows.  The ingest job
stores that list: clean and quarantined rows then use the same one, and as its size
is known, a short list is joined without a shuffle of the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import dealing
from tradeflow.functions.dealing import dealt
from tradeflow.operators.quality import table_rules
from tradeflow.plans.runs import publish, run_folder
from tradeflow.sources.tables import (ALLOWED_VALUES, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, NUMERIC_CHECKS, SCHEMAS,
                                      TABLE_NAMES, ForeignKey, Tables, table_path)


# The time column of each fact table that jobs filter on; clean files are sorted by it.
DATE_COLUMNS = {"sales_order": "order_date", "payment": "transaction_date", "stock_movement": "transaction_date",
                "purchase_order": "created_at", "audit_log": "changed_at"}


class SchemaMismatch(ValueError):
    """A raw table's stored columns or types differ from its declared schema."""


def schema_problems(spark: SparkSession, folder: str) -> list[str]:
    """Differences between stored and declared schemas (only file footers are read)."""
    problems = []
    for name in TABLE_NAMES:
        try:
            stored = spark.read.parquet(table_path(folder, name)).schema
        except AnalysisException as exc:
            problems.append(f"{name}: cannot read ({type(exc).__name__})")
            continue
        got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        want = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
        if got != want:
            problems.append(f"{name}: stored {got} but declared {want}")
    return problems


def check_schemas(spark: SparkSession, folder: str) -> None:
    problems = schema_problems(spark, folder)
    if problems:
        raise SchemaMismatch("; ".join(problems))


def missing_values(t: Tables, fk: ForeignKey) -> DataFrame:
    """Values of a reference that no parent has.

    References to a large table have many different values, so they are dealt to as many tasks as their number needs.
    """
    values = t.get(fk.child).filter(F.col(fk.column).isNotNull()).select(fk.column)
    parents = t.get(fk.parent).select(F.col(fk.parent_column).alias(fk.column))
    if t.rows(fk.parent) > dealing.ROWS_PER_TASK:
        rows = t.rows(fk.child) + t.rows(fk.parent)
        values, parents = (dealt(df, [fk.column], rows) for df in (values, parents))
    return values.distinct().join(parents, fk.column, "left_anti")


def marked(t: Tables, name: str, missing_folder: str | None = None) -> DataFrame:
    """The table with ``broken_rules``: names ('column:rule') of every rule the row breaks.

    The list is built only for rows that break something (a plain OR of the
    rules decides); clean rows get an empty list.  With ``missing_folder``, the missing values of
    each reference are written there once, instead of being found again whenever the result is used.
    """
    df = t.get(name)
    conds = [(f"{col}:{rule}", cond) for col, rule, cond in table_rules(name)]
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child == name):
        flag = f"_orphan{i}"
        missing = missing_values(t, fk)
        if missing_folder:
            path = f"{missing_folder}/{name}.{fk.column}"
            missing.write.mode("overwrite").parquet(path)
            missing = t.spark.read.schema(missing.schema).parquet(path)
        df = df.join(missing.withColumn(flag, F.lit(True)), fk.column, "left")
        conds.append((f"{fk.column}:fk", F.coalesce(F.col(flag), F.lit(False))))
    any_broken = F.lit(False)
    for _, cond in conds:
        any_broken = any_broken | cond
    listed = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in conds]), lambda x: x.isNotNull())
    cols = [f.name for f in SCHEMAS[name].fields]
    return df.select(*cols, F.when(any_broken, listed).otherwise(F.array().cast("array<string>")).alias("broken_rules"))


def split(t: Tables, name: str, missing_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows written once, quarantined rows with their rule names)."""
    m = marked(t, name, missing_folder)
    cols = [f.name for f in SCHEMAS[name].fields]
    clean = dealt(m.filter(F.size("broken_rules") == 0).select(*cols), cols, t.rows(name)).distinct()
    quarantined = m.filter(F.size("broken_rules") > 0)
    return clean, quarantined


def counts(t: Tables, name: str) -> DataFrame:
    """One row: rows read, quarantined, clean (distinct) and repeated."""
    m = marked(t, name)
    cols = [f.name for f in SCHEMAS[name].fields]
    totals = m.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.count(F.when(F.size("broken_rules") > 0, 1)).alias("rows_quarantined"))
    distinct_clean = (m.filter(F.size("broken_rules") == 0).select(*cols).distinct()
                      .agg(F.count(F.lit(1)).alias("rows_clean")))
    return (totals.crossJoin(distinct_clean)
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined", "rows_clean",
                    (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_clean")).alias("rows_repeated")))


def ingest_counts(t: Tables) -> DataFrame:
    """Counts for all twelve tables (the figures the ingest job reports), without writing."""
    out = None
    for name in TABLE_NAMES:
        c = counts(t, name)
        out = c if out is None else out.unionByName(c)
    return out


def _broken_sql(name: str) -> str:
    """SQL condition: the row breaks a declared rule or holds a missing reference."""
    conds = []
    for col in NOT_NULL.get(name, ()):
        conds.append(f"{col} IS NULL")
    for (tbl, col), limit in MAX_LENGTH.items():
        if tbl == name:
            conds.append(f"coalesce(length({col}) > {limit}, false)")
    for (tbl, col), op in NUMERIC_CHECKS.items():
        if tbl == name:
            conds.append(f"coalesce({col} {'<=' if op == '> 0' else '<'} 0, false)")
    for (tbl, col), values in ALLOWED_VALUES.items():
        if tbl == name:
            conds.append(f"coalesce({col} NOT IN ({', '.join(repr(v) for v in values)}), false)")
    for fk in FOREIGN_KEYS:
        if fk.child == name:
            conds.append(f"({fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
                         f"WHERE p.{fk.parent_column} = t.{fk.column}))")
    return " OR ".join(conds) if conds else "false"


def _counts_sql(name: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[name].fields)
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE bad) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM m_{name} WHERE NOT bad)) AS rows_clean,
       count(*) - count(*) FILTER (WHERE bad)
         - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM m_{name} WHERE NOT bad)) AS rows_repeated
FROM m_{name}"""


INGEST_COUNTS_SQL = ("WITH " + ",\n".join(f"m_{n} AS (SELECT t.*, ({_broken_sql(n)}) AS bad FROM {n} t)"
                                          for n in TABLE_NAMES)
                     + "\n" + "\nUNION ALL\n".join(_counts_sql(n) for n in TABLE_NAMES))


def write_ingest(spark: SparkSession, in_folder: str, target: str) -> DataFrame:
    """Write ``clean/<table>.parquet``, ``quarantine/<table>.parquet`` and the counts under ``target``.

    ``missing/<table>.<column>`` holds the values of each reference that no parent has.

    Fails before writing anything if a stored schema differs.  Each clean
    fact file is sorted by its time column (a local sort, no shuffle), so
    the min/max statistics of its row groups let date filters skip them.  Returns the
    counts, those of clean and quarantined rows as read back from what was written.
    """
    check_schemas(spark, in_folder)
    t = Tables.load(spark, in_folder)
    for name in TABLE_NAMES:
        clean, quarantined = split(t, name, f"{target}/missing")
        if name in DATE_COLUMNS:
            clean = clean.sortWithinPartitions(DATE_COLUMNS[name])
        clean.write.mode("overwrite").parquet(table_path(f"{target}/clean", name))
        quarantined.write.mode("overwrite").parquet(table_path(f"{target}/quarantine", name))
    written = None
    for name in TABLE_NAMES:
        q = spark.read.parquet(table_path(f"{target}/quarantine", name)).agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        c = spark.read.parquet(table_path(f"{target}/clean", name)).agg(F.count(F.lit(1)).alias("rows_clean"))
        part = (q.crossJoin(c).withColumn("rows_read", F.lit(t.rows(name)).cast("bigint"))
                .select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined", "rows_clean",
                        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_clean")).alias("rows_repeated")))
        written = part if written is None else written.unionByName(part)
    written.write.mode("overwrite").parquet(f"{target}/ingest_counts")
    return spark.read.parquet(f"{target}/ingest_counts")


def ingest_snapshot(spark: SparkSession, in_folder: str, out_folder: str, run_id: str | None = None) -> DataFrame:
    """Ingest into a new run folder under ``out_folder`` and publish it as a whole.

    Readers find the newest complete ingest with ``runs.latest_run``; the
    previous one stays in place until this one has its manifest.
    """
    run = run_folder(out_folder, run_id)
    counts = write_ingest(spark, in_folder, run)
    return publish(counts, run)
