"""Writing the result of a change as a new snapshot version.

A version is a folder with the new tables, the appended rows and a manifest, which is written last:

* ``<name>.parquet``: tables that the change rewrites, and side outputs such as refused rows;
* ``appended/<name>.parquet``: rows added to a table, as new files beside the old ones;
* ``manifest.parquet``: the paths that make up each table of the version, archived rows included.

Tables that the change does not touch are never copied. A version without a manifest is incomplete and is
ignored, so either all tables of a change are published or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.changes import Change
from tradeflow.sources.tables import ARCHIVED, SCHEMAS, TABLE_NAMES, Tables, table_path
from tradeflow.streaming.runner import fresh_location


def new_versions(t: Tables, change: Change) -> dict[str, DataFrame]:
    """Full new contents of every table the change touches."""
    out: dict[str, DataFrame] = dict(change.tables)
    for name, paths in change.kept.items():
        if paths:
            out[name] = out[name].unionByName(t.spark.read.schema(SCHEMAS[name]).parquet(*paths))
    for name, rows in change.appended.items():
        if name in SCHEMAS:
            out[name] = out.get(name, t.get(name)).unionByName(rows.select(*SCHEMAS[name].names))
    return out


def commit(t: Tables, change: Change, folder: str) -> Tables:
    """Write the change as a version in the new folder ``folder`` and return its tables."""
    files = {**t.sources, **{name: t.files(name) for name in TABLE_NAMES}}
    for name in TABLE_NAMES:
        paths = files[name]
        rewritten = change.tables.get(name)
        if rewritten is None and paths is None and name in t.frames:
            rewritten = t.frames[name]
        if rewritten is not None:
            rewritten.write.parquet(table_path(folder, name))
            files[name] = (*change.kept.get(name, ()), table_path(folder, name))
    for name, rows in change.appended.items():
        if name in SCHEMAS:
            path = table_path(f"{folder}/appended", name)
            rows.select(*SCHEMAS[name].names).write.parquet(path)
            files[name] = (*(files[name] or ()), path)
        else:
            rows.write.parquet(table_path(folder, name))
            if name.startswith(ARCHIVED):
                files[name] = (*files.get(name, ()), table_path(folder, name))
    manifest = [(name, path) for name, paths in files.items() for path in paths or ()]
    t.spark.createDataFrame(manifest, "table_name string, path string").coalesce(1).write.parquet(table_path(folder, "manifest"))
    return read_version(t.spark, folder)


def read_version(spark: SparkSession, folder: str) -> Tables:
    """The tables of a complete version."""
    paths: dict[str, tuple[str, ...]] = {}
    for row in spark.read.parquet(table_path(folder, "manifest")).collect():
        paths[row.table_name] = (*paths.get(row.table_name, ()), row.path)
    return Tables(spark, sources=paths)


def carry_out(t: Tables, change: Change, job: str) -> DataFrame:
    """Commit the change to a new folder of ``job`` below the shared folder and return its report as written."""
    folder = fresh_location(t.spark, job)
    report = next((name for name, df in change.tables.items() if df is change.report), None)
    if report is None:
        change.report.write.parquet(table_path(folder, "report"))
    version = commit(t, change, folder)
    return version.get(report) if report else t.spark.read.parquet(table_path(folder, "report"))


def written(df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written as ``name`` to a new folder of ``job`` below the shared folder, and read back."""
    path = f"{fresh_location(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
