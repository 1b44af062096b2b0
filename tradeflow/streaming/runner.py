"""Plumbing shared by the streaming jobs: sources and runs.

Sources are file streams of Parquet tables with a declared schema; a
production deployment points them at the landing folder of the table (or
swaps in a Kafka source with the same columns).  ``max_files`` bounds each
micro-batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeflow.session import shared_folder
from tradeflow.sources.tables import SCHEMAS


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the file or folder ``<name>.parquet``, or all files that match ``glob``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may be a single file as well as a folder.
    return reader.option("pathGlobFilter", glob).parquet(folder) if glob else reader.parquet(f"{folder}/{name}.parque[t]")


def run_to_end(df: DataFrame, checkpoint: str, write, output_mode: str = "update") -> StreamingQuery:
    """Run a streaming query over everything available now, then stop."""
    q = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
