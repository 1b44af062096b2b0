"""Tables with one row per key that micro-batches of a stream are merged into.

Rows are dealt to buckets by their key. A batch rewrites only the buckets that it touches, in a folder of its own, and then
adds a manifest that lists the files of all buckets. Readers take the newest manifest, so they see every batch as a whole or not at
all. A batch that is repeated after a failure finds its manifest and is left out, or finds none and starts from the manifest
before it; either way its rows count once. As the table itself is the memory of the stream, no row can come too late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.session import shared_folder

#: Buckets of a new table; about one per 100 MB that it will hold. An existing table keeps its number.
BUCKETS = 16
_MANIFEST = "name string, bucket int, buckets int, path string, batch_id long"


class KeyedTable:
    """The table in ``folder`` with the columns of ``schema``, unique by ``keys``.

    ``merged`` turns rows of one or several batches into one row per key; it must give the same result for rows that it has merged before.
    """

    def __init__(self, folder: str, schema: T.StructType, keys: list[str], merged: Callable[[DataFrame], DataFrame],
                 buckets: int = BUCKETS) -> None:
        self.folder, self.schema, self.keys, self.merged, self.buckets = folder, schema, keys, merged, buckets

    def _manifests(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(_MANIFEST).parquet(f"{self.folder}/manifests")
        except AnalysisException:
            return None

    def _parts(self, spark: SparkSession) -> tuple[int, list[Row]]:
        """The newest batch and the files of all buckets after it."""
        manifests = self._manifests(spark)
        newest = manifests.agg(F.max("batch_id")).first()[0] if manifests else None
        return (-1, []) if newest is None else (newest, manifests.filter((F.col("batch_id") == newest) & (F.col("name") == "")).collect())

    def _read(self, spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest complete batch; no rows if there is none."""
        return self._read(spark, [p.path for p in self._parts(spark)[1]], self.schema)

    def emitted(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """What all batches added under ``name``."""
        manifests = self._manifests(spark)
        return self._read(spark, [r.path for r in manifests.filter(F.col("name") == name).collect()] if manifests else [], schema)

    def add(self, rows: DataFrame, batch_id: int, **outputs: DataFrame) -> None:
        """Merges the rows of a batch and publishes them together with ``outputs``, rows that the batch emits."""
        spark = rows.sparkSession
        shared_folder(spark)
        newest, parts = self._parts(spark)
        if newest >= batch_id:
            return
        buckets = parts[0].buckets if parts else self.buckets
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        names = self.schema.names
        new = self.merged(rows).select(*names, bucket.alias("bucket")).checkpoint()
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        old = self._read(spark, [p.path for p in parts if p.bucket in touched], self.schema)
        path = f"{self.folder}/batches/{batch_id}-{uuid.uuid4().hex}"
        (self.merged(old.unionByName(new.drop("bucket"))).select(*names, bucket.alias("bucket"))
         .repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/table"))
        listed = [("", b, buckets, f"{path}/table/bucket={b}") for b in sorted(touched)]
        listed += [("", p.bucket, buckets, p.path) for p in parts if p.bucket not in touched]
        for name, df in outputs.items():
            df.write.parquet(f"{path}/{name}")
            listed.append((name, None, buckets, f"{path}/{name}"))
        (spark.createDataFrame([(*x, batch_id) for x in listed], _MANIFEST).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/manifests"))
