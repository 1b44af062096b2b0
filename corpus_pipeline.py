"""Cleaning a corpus step by step: from raw documents to a training mix.

Every stage takes the documents that the one before it kept and returns the documents that it keeps, with the same
columns; the last one returns the mix.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import decontamination, language, mixing, near_duplicates, secret_scan, spans
from tradeflow.llm.storage import materialised, run_folder

#: A text is rejected if no language reaches this mean probability.
LEAST_CERTAIN = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are written in a known language; those without a letter go."""
    scored = language.identify(docs, docs.select("text", "lang"))
    return scored.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one of rows that share an id."""
    groups = near_duplicates.near_duplicates(docs, percent=80)
    gone = groups.filter("not kept").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialised(kept.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
        .agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that contain no benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps all documents and puts ``[secret]`` in place of the secrets in them."""
    found = (secret_scan.secrets(docs).select("row", F.concat("base", "found").alias("found")).filter("size(found) > 0")
             .dropDuplicates(["row"]))
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(found, F.col("_row") == F.col("row"), "left")
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(spans.replaced(F.col("text"), F.col("found"), "[secret]"))
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How often each document goes into the mix."""
    return mixing.mix(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is written as Parquet and read again."""
    out = run_folder(spark, "corpus")

    def stage(docs: DataFrame, named: tuple) -> DataFrame:
        path = f"{out}/{named[0].replace(' ', '-')}.parquet"
        named[1](spark, docs, folder).write.parquet(path)
        return spark.read.parquet(path)
    return functools.reduce(stage, STAGES, spark.read.parquet(f"{folder}/documents.parquet"))
