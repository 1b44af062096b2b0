"""Sharing out limited stock among requests that are judged one by one.

A request takes all that it asks for, of every product, or nothing; what an earlier one took is gone for those after
it. Whether a request fits thus depends on the fate of earlier ones. All requests are judged at once in rounds: a
request surely fits if stock would last even if all undecided ones before it got theirs, and surely fails if accepted ones
alone leave too little. Each round settles at least every request whose earlier rivals are settled. A small remainder is replayed in order.

Running sums are built from the parts of one sorted copy, so a product that most requests ask for is spread over
many tasks. What a round leaves is written and read back: Spark then knows its size, whereas its estimate for a checkpoint
multiplies at every join, until after some twenty rounds the number itself no longer fits in memory. Sorted rows take so little room
in files that Spark would send millions of them to every executor by way of the driver, so their joins ask to be merges.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.streaming.runner import fresh_location

#: Undecided rows that one task replays in order; more are settled in rounds first.
REPLAYED = 200_000


def _summed(rows: DataFrame, stock: DataFrame) -> DataFrame:
    """Adds for each row what accepted requests (``least``) and all requests (``most``) before it take, and the stock."""
    taken = F.when(F.col("accepted"), F.col("quantity")).otherwise(0)
    sums = {"least": taken, "most": F.col("quantity")}
    parts = rows.groupBy("part", "product_id").agg(*[F.sum(c).alias(f"_{k}") for k, c in sums.items()])
    earlier = Window.partitionBy("product_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "product_id", *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in sums])
    inside = Window.partitionBy("part", "product_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(parts.join(stock, "product_id"), ["part", "product_id"])
    return joined.select(*rows.columns, "stock", *[(F.col(f"_{k}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(k) for k, c in sums.items()])


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """Requests that fit, judged in order on top of what ``least`` says is taken."""
    taken: dict[int, int] = {}
    fitting = []
    for request, its in rows.sort_values(["request", "product_id"]).groupby("request", sort=False):
        wanted = list(zip(its["product_id"].tolist(), its["quantity"].tolist(), (its["stock"] - its["least"]).tolist(), strict=True))
        if all(taken.get(p, 0) + q <= left for p, q, left in wanted):
            fitting.append(request)
            for p, q, _ in wanted:
                taken[p] = taken.get(p, 0) + q
    return pd.DataFrame({"request": pd.Series(fitting, dtype="int64")})


def fitting_requests(demand: DataFrame, stock: DataFrame, replayed: int = REPLAYED) -> DataFrame:
    """The requests (column ``request``) that get all they ask for, judged in the order of their numbers.

    ``demand`` has one row per request and product: request, product_id and quantity, above 0. ``stock`` has one row per
    product: product_id and stock. A request for a product without stock row fails.
    """
    spark = demand.sparkSession
    folder = fresh_location(spark, "allocation")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").hint("merge")
    unknown = demand.join(stock, "product_id", "left_anti").select("request")
    place = F.monotonically_increasing_id()
    rows = stored(demand.select("request", "product_id", F.col("quantity").cast("long").alias("quantity")).join(unknown, "request", "left_anti")
                  .orderBy("product_id", "request").withColumn("place", place).withColumn("part", F.shiftright("place", 33))
                  .withColumn("accepted", F.lit(False)), "rows")
    stock = stored(stock.select("product_id", F.col("stock").cast("long").alias("stock")).join(rows, "product_id", "left_semi"), "stock")
    found, left, turn = [rows.select("request").limit(0)], rows.count(), 0
    while left > replayed:
        turn += 1
        summed = _summed(rows, stock)
        needed = F.col("quantity")
        verdicts = stored(summed.filter("not accepted").groupBy("request")
                          .agg(F.every(F.col("most") + needed <= F.col("stock")).alias("_fits"),
                               F.some(F.col("least") + needed > F.col("stock")).alias("_fails")).filter("_fits or _fails"), f"verdicts-{turn}")
        found.append(verdicts.filter("_fits").select("request"))
        rows = (rows.join(verdicts, "request", "left").filter("_fails is null or not _fails")
                .withColumn("accepted", F.col("accepted") | F.coalesce("_fits", F.lit(False))).drop("_fits", "_fails"))
        contested = rows.filter("not accepted").select("product_id").distinct()
        rows = stored(rows.join(contested, "product_id", "left_semi"), f"rows-{turn}")
        left = rows.filter("not accepted").count()
    if left:
        last = _summed(rows, stock).filter("not accepted").select("request", "product_id", "quantity", "stock", "least")
        found.append(last.groupBy().applyInPandas(_replay, "request long"))
    return functools.reduce(DataFrame.unionByName, found).checkpoint()
