"""Rows are dealt to as many tasks as their number needs, equal keys together."""

from pyspark.sql import functions as F

from tradeflow.functions import dealing
from tradeflow.functions.dealing import ROWS_PER_TASK, dealt
from tradeflow.operators import insights
from tradeflow.plans import ingest
from tradeflow.sources.tables import FOREIGN_KEYS, Tables


def test_partitions_grow_with_the_rows_and_keep_keys_together(spark):
    rows = spark.range(1000).select((F.col("id") % 500).alias("key"))
    spread = dealt(rows, ["key"], 4 * ROWS_PER_TASK).withColumn("part", F.spark_partition_id())
    assert spread.select("part").distinct().count() == 5
    assert spread.groupBy("key").agg(F.count_distinct("part").alias("n")).filter("n > 1").count() == 0
    assert dealt(rows, ["key"], 1000).select(F.spark_partition_id()).distinct().count() == 1


def test_pairs_are_dealt_by_their_number(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(insights, "dealt", lambda df, keys, rows: calls.append((keys, rows)) or dealt(df, keys, rows))
    t = Tables.of(spark, sales_order=spark.sql("select 1L as order_id, 'Completed' as order_status"),
                  order_detail=spark.sql("select 1L as order_id, id as product_id, 1 as quantity from range(20)"))
    pairs = insights.products_bought_together(t)
    assert pairs.count() == 190 and pairs.filter("orders_together = 1 and lift = 1").count() == 190
    assert (["product_a", "product_b"], 190) in calls


def test_references_to_a_large_table_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 50)
    fk = next(fk for fk in FOREIGN_KEYS if (fk.child, fk.parent) == ("order_detail", "sales_order"))
    t = Tables.of(spark, sales_order=spark.range(0, 1000, 2).toDF("order_id"), order_detail=spark.range(1000).toDF("order_id"))
    missing = ingest.missing_values(t, fk).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r.order_id for r in missing) == list(range(1, 1000, 2))
    assert len({r.part for r in missing}) > 20
