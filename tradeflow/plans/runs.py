"""Run folders published by a manifest.

A job that replaces a set of outputs writes them into a new folder
``<out>/runs/<run_id>/`` and writes ``_manifest`` there last.  Readers take the
newest run that has a manifest: the previous outputs stay readable until a
new run is complete, and an interrupted run is ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent starts."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def run_folder(out_folder: str, run_id: str | None = None) -> str:
    return f"{out_folder.rstrip('/')}/runs/{run_id or new_run_id()}"


def publish(manifest: DataFrame, run: str) -> DataFrame:
    """Write the manifest of a finished run (the last write of the run) and return it read back."""
    manifest.write.mode("overwrite").parquet(f"{run}/_manifest")
    return manifest.sparkSession.read.parquet(f"{run}/_manifest")


def latest_run(spark: SparkSession, out_folder: str) -> str | None:
    """The newest complete run folder (one with a manifest), or None."""
    try:
        paths = (spark.read.parquet(f"{out_folder.rstrip('/')}/runs/*/_manifest")
                 .select(F.col("_metadata.file_path").alias("f")))
    except AnalysisException:
        return None
    newest = paths.select(F.max(F.regexp_extract("f", r"/runs/([^/]+)/_manifest", 1)).alias("r")).first()
    return None if newest is None or not newest["r"] else f"{out_folder.rstrip('/')}/runs/{newest['r']}"
