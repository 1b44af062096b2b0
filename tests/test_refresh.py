"""Ingest and the nightly batch: counts, schema guard, manifest, idempotent reruns."""

import os

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import exports
from tradeflow.plans import ingest, refresh, runs
from tradeflow.sources.tables import FOREIGN_KEYS, SCHEMAS, TABLE_NAMES, Tables, table_path
from tests.oracle import assert_matches_sql


def test_ingest_counts_match_sql_and_law(spark, odd, tmp_path):
    counts = ingest.ingest_snapshot(spark, odd, str(tmp_path / "out"), run_id="a")
    assert_matches_sql(counts, ingest.INGEST_COUNTS_SQL, odd)
    for r in counts.collect():
        assert r.rows_read == r.rows_quarantined + r.rows_clean + r.rows_repeated
    run = runs.latest_run(spark, str(tmp_path / "out"))
    assert run.endswith("/runs/a")
    clean = spark.read.parquet(table_path(f"{run}/clean", "order_detail"))
    assert clean.count() == clean.distinct().count()
    quarantined = spark.read.parquet(table_path(f"{run}/quarantine", "order_detail"))
    assert quarantined.filter(F.size("broken_rules") == 0).count() == 0


def test_ingest_counts_without_writing_equal_written(spark, small, tmp_path):
    assert_matches_sql(ingest.ingest_counts(Tables.load(spark, small)), ingest.INGEST_COUNTS_SQL, small)


def test_schema_change_fails_before_writing(spark, small, tmp_path):
    src = tmp_path / "raw"
    src.mkdir()
    for name in TABLE_NAMES:
        if name != "payment":
            os.symlink(table_path(small, name), table_path(str(src), name))
    spark.read.parquet(table_path(small, "payment")).drop("payment_status").write.parquet(
        table_path(str(src), "payment"))
    with pytest.raises(ingest.SchemaMismatch):
        ingest.ingest_snapshot(spark, str(src), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ingest_counts_each_table_once(spark, small, tmp_path, monkeypatch):
    frame, counted = type(spark.range(0)), []
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: counted.append(df.columns) or count(df))
    written = ingest.write_ingest(spark, small, str(tmp_path)).collect()
    assert sorted(counted) == sorted(SCHEMAS[name].names for name in TABLE_NAMES)
    assert {r.table_name: r.rows_read for r in written} == {name: count(spark.read.parquet(table_path(small, name))) for name in TABLE_NAMES}


def test_daily_refresh_rerun_replaces_outputs(spark, small, tmp_path):
    out = str(tmp_path / "nightly")
    first = {r.output_name: r.rows for r in refresh.daily_refresh(spark, small, out, run_id="r1").collect()}
    assert len(first) == 15 and first["ingest_snapshot"] == 12
    clean = Tables.load(spark, f"{out}/runs/r1/ingest/clean")
    assert {name: first[name] for name in exports.EXPORTS} == {name: build(clean).count() for name, (build, _, _) in exports.EXPORTS.items()}
    second = {r.output_name: r.rows for r in refresh.daily_refresh(spark, small, out, run_id="r2").collect()}
    assert first == second
    logs = [spark.read.parquet(f"{out}/runs/{run}/{log}") for run, log in (("r2", "audit_log.parquet"), ("r2", "ingest/clean/audit_log.parquet"))]
    assert logs[0].count() == logs[1].count() + 1 and logs[0].filter("log_id is null").count() == 0
    assert sorted(os.listdir(out)) == ["runs"]
    assert runs.latest_run(spark, out).endswith("/runs/r2")
    dash = spark.read.parquet(f"{out}/runs/r2/reports/dashboard_kpis")
    assert dash.count() == 10


def test_ingest_joins_its_stored_lists_of_missing_references(spark, odd, tmp_path):
    t = Tables.load(spark, odd)
    clean, quarantined = ingest.split(t, "order_detail", str(tmp_path))
    lists = {name: spark.read.parquet(str(tmp_path / name)) for name in ("order_detail.order_id", "order_detail.product_id")}
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == "order_detail"):
        found = lists[f"order_detail.{fk.column}"]
        assert sorted(found.collect()) == sorted(ingest.missing_values(t, fk).collect()), fk
    for part in (clean, quarantined):
        read = {os.path.basename(os.path.dirname(path)) for path in part.inputFiles()}
        assert set(lists) <= read and "sales_order.parquet" not in str(part.inputFiles())
    assert [sorted(map(str, part.collect())) for part in (clean, quarantined)] == \
        [sorted(map(str, part.collect())) for part in ingest.split(t, "order_detail")]


def test_rows_with_empty_and_unknown_references_are_told_apart(spark, tmp_path):
    # Made-up rows: a category that exists, one that does not (twice), and none.
    rows = [(1, "Mouse", 1, 1), (2, "Pad", 1, 9), (2, "Pad", 1, 9), (3, "Hub", 1, None), (1, "Mouse", 1, 1)]
    t = Tables.of(spark, product_category=spark.createDataFrame([(1, "Mice")], "category_id long, category_name string"),
                  product=spark.createDataFrame(rows, "product_id long, name string, stock_quantity int, category_id long")
                  .selectExpr("product_id", "name", "cast(1 as decimal(10,2)) as price", "stock_quantity", "category_id"))
    clean, quarantined = ingest.split(t, "product", str(tmp_path))
    assert [r.product_id for r in clean.collect()] == [1]
    assert sorted((r.product_id, *r.broken_rules) for r in quarantined.collect()) == [
        (2, "category_id:fk"), (2, "category_id:fk"), (3, "category_id:not_null")]
