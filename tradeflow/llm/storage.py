"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.session import shared_folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run below the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither repeat its
    work nor depend on the executor that did it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def drawn_texts(rows: DataFrame, label: str, n: int) -> DataFrame:
    """At most ``n`` distinct whole texts of each label, with their hash ``draw``; the same at every run.

    Texts are chosen by their hashes, and a label with few texts keeps all. Where ``rows`` come from a join, let them
    bring ``draw``, the xxhash64 of the text, from before it: then no text moves that is not drawn.
    """
    rows = rows.select(label, "text", F.col("draw") if "draw" in rows.columns else F.xxhash64("text").alias("draw"))
    hashes = materialised(rows.select(label, "draw").distinct())
    share = 2.0 * n / F.col("_all")
    near = hashes.join(F.broadcast(hashes.groupBy(label).agg(F.count("*").alias("_all"))), label).filter(
        F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20) + 1)
    order = Window.partitionBy(label).orderBy(F.pmod("draw", F.lit(1 << 20)), "draw")
    chosen = materialised(near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).select(label, "draw"))
    rows = rows.join(F.broadcast(chosen.select("draw")), "draw", "left_semi")
    return rows.join(F.broadcast(chosen), [label, "draw"]).dropDuplicates([label, "draw"])


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over all rows with the same ``key``; nulls are one group.

    Keys that hold more than a thousandth of all rows are fewer than a thousand, so their sums are broadcast. The rows of
    all others are joined by key, where none is large.
    """
    rows = materialised(rows)
    sums = materialised(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count("*").alias("_n")))
    large = F.col("_n") * 1000 > rows.count()
    known = F.broadcast(sums.filter(large).drop("_n").withColumn("_large", F.lit(True)))
    same = F.col(key).eqNullSafe(F.col("_key"))
    columns = [*rows.columns, name]
    marked = rows.join(known, same, "left")
    rest = marked.filter("_large is null").select(*rows.columns)
    return marked.filter("_large").select(*columns).unionByName(rest.join(sums.filter(~large), same).select(*columns))
