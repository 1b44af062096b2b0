"""Plan properties that matter at scale: JVM-only batch jobs, pushed filters, pruned scans, single scans."""

import contextlib
import inspect
import io
import re

import pytest

from tradeflow.operators import kpis, reorder
from tradeflow.plans import jobs
from tradeflow.sources.tables import Tables

STREAMING_OR_WRITING = {"stream_stock_levels", "stream_order_totals", "stream_stock_admission",
                        "stream_status_changes", "stream_audit_counts", "stream_audit_dedup",
                        "ingest_snapshot", "daily_refresh"}
BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in STREAMING_OR_WRITING)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_without_python(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def scans(plan: str) -> list[str]:
    """The formatted description of each Parquet scan."""
    return [block for block in plan.split("\n\n") if block.lstrip().startswith("(") and "Scan parquet" in block]


def test_status_filter_reaches_the_order_scan(spark, small):
    plan = plan_text(jobs.kpi_top_products(spark, small))
    order_scans = [s for s in scans(plan) if "sales_order.parquet" in s]
    assert order_scans and all("EqualTo(order_status,Completed)" in s for s in order_scans)


def test_margin_report_reads_only_needed_columns(spark, small):
    plan = plan_text(jobs.profit_margins(spark, small))
    lines_scan = [s for s in scans(plan) if "order_detail.parquet" in s]
    assert lines_scan and all("ReadSchema: struct<product_id:bigint,quantity:int>" in s for s in lines_scan)
    # Both child tables are aggregated before they meet the product rows.
    assert plan.count("HashAggregate") >= 4


def test_dashboard_scans_each_table_once(spark, small):
    plan = plan_text(kpis.dashboard_kpis(Tables.load(spark, small)))
    for table in ("payment", "sales_order", "product", "supplier_firm"):
        assert len([s for s in scans(plan) if f"/{table}.parquet" in s]) == 1, table


def test_date_filter_reaches_the_order_scan(spark, small):
    plan = plan_text(reorder.reorder_suggestions(Tables.load(spark, small)))
    order_scans = [s for s in scans(plan) if "sales_order.parquet" in s]
    assert order_scans and any(re.search(r"GreaterThanOrEqual\(order_date,", s) for s in order_scans)
