"""Hand-worked cases for the further analyses."""

import datetime as dt
from decimal import Decimal

from tradeflow.operators import insights
from tradeflow.sources.tables import SCHEMAS, Tables


def test_products_bought_together_counts_each_product_once_per_order(spark):
    # Made-up rows: order 1 comes twice and repeats a line, order 2 holds one product, order 3 is pending, order 4 has a line
    # without a product, order 5 returns a product, and one order and one line have no id.
    orders = [(1, "Completed"), (1, "Completed"), (2, "Completed"), (3, "Pending"), (4, "Completed"), (5, "Completed"), (None, "Completed")]
    lines = [(1, 7, 1), (1, 7, 2), (1, 8, 1), (1, 9, 1), (2, 7, 1), (3, 7, 1), (3, 8, 1), (4, 8, 1), (4, 9, 1), (4, None, 1), (5, 7, 1),
             (5, 8, -1), (None, 7, 1), (None, 8, 1)]
    t = Tables.of(spark, sales_order=spark.createDataFrame(orders, "order_id long, order_status string"),
                  order_detail=spark.createDataFrame(lines, "order_id long, product_id long, quantity int"))
    assert sorted(map(tuple, insights.products_bought_together(t).collect())) == [
        (7, 8, 1, 3, 2, 4 / 6), (7, 9, 1, 3, 2, 4 / 6), (8, 9, 2, 2, 2, 8 / 4)]
    none = Tables.of(spark, sales_order=t.sales_order.limit(0), order_detail=t.order_detail)
    assert insights.products_bought_together(none).count() == 0


def test_lines_are_shuffled_once_to_find_those_of_completed_orders(spark, monkeypatch):
    frame, plans = type(spark.range(0)), []
    keep = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    t = Tables.of(spark, sales_order=spark.sql("select id as order_id, 'Completed' as order_status from range(1000)"),
                  order_detail=spark.sql("select id % 1000 as order_id, id as product_id, 1 as quantity from range(3000)"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert insights.products_bought_together(t).count() == 3000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans[0].count("REPARTITION_BY_NUM") == 1 and plans[0].count("Exchange") == 2


def test_month_end_stock_value_replays_backwards(spark):
    # Made-up rows: product 1 now holds 5 units at 10.00; it received 10 in January and shipped 3 in
    # February, so it held 8 at the end of January; an odd type and an undated row are ignored.
    t = Tables.of(
        spark,
        product_category=spark.createDataFrame([(1, "Mice")], SCHEMAS["product_category"]),
        product=spark.createDataFrame([(1, "Mouse", Decimal("10.00"), 5, 1), (2, "Pad", Decimal("2.00"), 7, 1)],
                                      SCHEMAS["product"]),
        stock_movement=spark.createDataFrame([
            (1, 1, "IN", 10, dt.datetime(2026, 1, 3)), (2, 1, "OUT", 3, dt.datetime(2026, 2, 9)),
            (3, 1, "RETURN", 4, dt.datetime(2026, 2, 10)), (4, 1, "OUT", 2, None)], SCHEMAS["stock_movement"]),
    )
    rows = {r.month: (r.net_units, r.closing_value) for r in insights.stock_value_by_month(t).collect()}
    assert rows == {"Jan 2026": (10, Decimal("94.00")), "Feb 2026": (-3, Decimal("64.00"))}
