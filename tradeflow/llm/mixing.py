"""Mixing sources to target weights: how often each document goes into the training mix.

Every source gets a target number of words. Each of its documents then has the same expected number
of copies, target / source size. The whole part is taken for certain; the fractions are rounded by
pivotal sampling: two documents meet, mass moves from one to the other at random until one fraction
is 0 or 1, and the other document goes on to the next meeting. Fractions keep their sum, so a source's
words stay near its target, and because documents of similar size meet first, little is lost when a
short document wins against a longer one. Small blocks of documents are settled in parallel, and what
is left of each block meets in the next level of a tree until one document per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import materialised

BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, divided by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in order of their name, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; the excess goes to the others by weight. The
    level L with sum(min(most * size, L * weight)) = total is the largest that any source gives when
    all sources that reach their limit earlier are held at it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.withColumn("_weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
            .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                        / F.sum("_weight").over(onward))
            .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
            .select("source", "source_size", "target"))


def _meet(level: int, seed: int):
    """One meeting of the document held so far with the next one of its block."""
    def merge(held: Column, other: Column) -> Column:
        both = held.p + other.p
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), held.row, other.row, F.size(held.done)),
                      F.lit(1 << 40)) / F.lit(float(1 << 40))
        one_wins = both >= 1
        held_settles = F.when(one_wins, draw < (1 - other.p) / (2 - both)).otherwise(
            (both > 0) & (draw >= held.p / F.greatest(both, F.lit(1e-300))))
        settled = F.struct(F.when(held_settles, held.row).otherwise(other.row).alias("row"),
                           one_wins.cast("int").alias("won"))
        return F.struct(F.when(held_settles, other.row).otherwise(held.row).alias("row"),
                        F.when(one_wins, both - 1).otherwise(both).alias("p"),
                        F.concat(held.done, F.array(settled)).alias("done"))
    return merge


def _settle(rows: DataFrame, keys: list[str], level: int, seed: int) -> DataFrame:
    """Settles all but one document of each group; the last one keeps ``p`` and has no ``won``."""
    kind = rows.schema["row"].dataType.simpleString()
    first = F.struct(F.col("members")[0].row.alias("row"), F.col("members")[0].p.alias("p"),
                     F.expr(f"cast(array() as array<struct<row:{kind},won:int>>)").alias("done"))
    groups = (rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("row", "p"))).alias("members"))
              .withColumn("end", F.aggregate(F.expr("slice(members, 2, greatest(size(members) - 1, 0))"), first,
                                             _meet(level, seed))))
    left = F.struct(F.col("end.row").alias("row"), F.col("end.p").alias("p"), F.lit(None).cast("int").alias("won"))
    done = F.transform("end.done", lambda x: F.struct(x.row.alias("row"), F.lit(0.0).alias("p"), x.won.alias("won")))
    return groups.select(*keys, F.explode(F.concat(done, F.array(left))).alias("x")).select(*keys, "x.*")


def draw_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Rounds the expected copies of each document to whole ones.

    ``docs`` has doc_id, source, size and ``rate`` (expected copies, null: none). Returns doc_id,
    source, size and ``copies`` (the rate rounded up or down), one row for each row. The draw depends on
    the rows and the seed only. Rows that are equal in all columns are drawn apart.
    """
    whole = F.floor(F.coalesce("rate", F.lit(0.0)))
    docs = (docs.withColumn("_whole", whole.cast("int"))
            .withColumn("p", F.coalesce("rate", F.lit(0.0)) - F.col("_whole"))
            .withColumn("class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")))
    settled = [docs.filter("p = 0").select("doc_id", "source", "size", F.col("_whole").alias("copies"))]
    rows = docs.filter("p > 0").select("source", "class", "p", F.struct("size", "doc_id", "_whole").alias("row"))
    blocks = rows.groupBy("source", "class").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    blocks = materialised(blocks.withColumnsRenamed({"source": "_source", "class": "_class"}))
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    rows = (rows.join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class")))
            .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
            .select("source", "class", "block", "row", "p"))
    level, keys = 0, ["source", "class", "block"]
    while most:
        out = materialised(_settle(rows, keys, level, seed))
        settled.append(out.filter("won is not null").select("row.doc_id", "source", "row.size",
                                                            (F.col("row._whole") + F.col("won")).alias("copies")))
        rows = out.filter("won is null").drop("won")
        if "block" not in keys:
            break
        level += 1
        if most > 1:
            most = -(-most // BLOCK)
            rows = rows.withColumn("block", F.floor(F.col("block") / BLOCK))
        else:
            keys = ["source"]
    if most:
        draw = F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1 << 40)) / F.lit(float(1 << 40))
        settled.append(rows.select("row.doc_id", "source", "row.size",
                                   (F.col("row._whole") + (draw < F.col("p")).cast("int")).alias("copies")))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source; other columns are ignored).

    Returns one row for each row: doc_id, source, size (words), source_size, target (words wanted of
    its source), copies and taken (size * copies). A null text has no words; a null source is a source
    of its own; an empty table gives an empty result.
    """
    sized = materialised(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialised(source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    rated = (sized.join(targets, same)
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")))
             .select("doc_id", "source", "size", "rate"))
    return (draw_copies(rated, seed).join(targets, same)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents of a folder: weights 3, 1, 2 in turn, one and a half times all words."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
