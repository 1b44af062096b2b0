"""Reading the operational tables straight from the source database over JDBC.

Each table is read in parallel slices of its key column (``partitionColumn``
with bounds from one MIN/MAX query), then cast to the declared schema, so
the jobs see the same columns and types as from Parquet.  The JDBC driver
of the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.tables import SCHEMAS, Tables


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """MIN and MAX of a key column, read by the database (one row)."""
    row = (spark.read.format("jdbc").options(**(properties or {})).option("url", url)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first())
    values = {k.lower(): v for k, v in row.asDict().items()}
    return values["lo"], values["hi"]


def read_jdbc_table(spark: SparkSession, url: str, name: str, db_table: str | None = None,
                    properties: dict[str, str] | None = None, num_partitions: int = 64,
                    fetch_size: int = 10000) -> DataFrame:
    """One table over JDBC, sliced on its key column, cast to the declared schema."""
    schema = SCHEMAS[name]
    key = schema.fields[0].name
    source = db_table or name
    reader = (spark.read.format("jdbc").options(**(properties or {})).option("url", url)
              .option("dbtable", source).option("fetchsize", fetch_size))
    lo, hi = key_bounds(spark, url, source, key, properties)
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", key).option("lowerBound", lo).option("upperBound", hi)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) if f.name in by_lower
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                table_names: dict[str, str] | None = None, num_partitions: int = 64) -> Tables:
    """A snapshot whose tables are read from the database when first used.

    ``table_names`` maps table names to the database's names (for a schema
    prefix or different spelling).
    """
    names = table_names or {}
    return Tables.with_loader(spark, lambda name: read_jdbc_table(
        spark, url, name, names.get(name), properties, num_partitions))
