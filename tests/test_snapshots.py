"""Changes written as versions and read back."""

import pytest

from pyspark.errors import AnalysisException

from tradeflow.operators import changes
from tradeflow.plans import jobs
from tradeflow.plans.snapshots import commit, new_versions, read_version
from tradeflow.sources.tables import TABLE_NAMES, Tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_version_holds_every_table(spark, odd, tmp_path):
    t = Tables.load(spark, odd)
    change = changes.receive_purchase_orders(t, t.purchase_order.select("po_id").distinct())
    expected = new_versions(t, change)
    commit(t, change, str(tmp_path / "next"))
    version = read_version(spark, str(tmp_path / "next"))
    for name in TABLE_NAMES:
        assert rows(version.get(name)) == rows(expected.get(name, t.get(name))), name
    assert version.files("customer_account") == t.files("customer_account")
    assert len(version.files("stock_movement")) == 2

    again = changes.cancel_stale_orders(version)
    after = commit(version, again, str(tmp_path / "after"))
    assert after.stock_movement.count() == version.stock_movement.count() + again.appended["stock_movement"].count()


def test_starter_purchase_order_is_appended(spark, small, tmp_path):
    t = Tables.load(spark, small)
    t = t.replace(purchase_order=t.purchase_order.limit(0))
    new = commit(t, changes.po_bootstrap(t), str(tmp_path / "next")).purchase_order.collect()
    assert [(r.po_id, r.quantity, r.po_status) for r in new] == [(1, 20, "Pending")] and new[0].created_at


def test_version_without_manifest_is_refused(spark, small, tmp_path):
    Tables.load(spark, small).product.write.parquet(str(tmp_path / "broken" / "product.parquet"))
    with pytest.raises(AnalysisException):
        read_version(spark, str(tmp_path / "broken"))


def test_jobs_return_what_they_wrote(spark, small):
    t = Tables.load(spark, small)
    assert rows(jobs.bulk_price_update(spark, small)) == rows(changes.bulk_price_update(t).report)
    assert jobs.reorder_suggestions(spark, small).count() > 0


def test_deleting_a_row_rewrites_its_file_only(spark, small, tmp_path):
    Tables.load(spark, small).stock_movement.repartition(4).write.parquet(str(tmp_path / "in put" / "stock_movement.parquet"))
    t = Tables(spark, small, sources={"stock_movement": (str(tmp_path / "in put" / "stock_movement.parquet"),)})
    change = changes.delete_last_movement(t)
    gone = change.report.collect()
    after = commit(t, change, str(tmp_path / "next"))
    assert len(gone) == 1 and len(set(after.stock_movement.inputFiles()) & set(t.stock_movement.inputFiles())) == 3
    assert rows(after.stock_movement) == rows(t.stock_movement.filter(f"stock_txn_id != {gone[0].stock_txn_id}"))
