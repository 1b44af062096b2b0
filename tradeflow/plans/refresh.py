"""The nightly batch: ingest the raw tables, then rebuild every published output.

Each run writes into its own folder ``<out>/runs/<run_id>/`` and publishes it
by writing ``_manifest`` last; readers take the newest run that has a
manifest, so the previous outputs stay readable until the new run is
complete, and a failed run is simply ignored.  The clean audit log with the entry of the
reorder advice is an output of the run like all others, so a rerun adds no second entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import alerts, exports, kpis, margins, reorder, reports
from tradeflow.plans.ingest import check_schemas, write_ingest
from tradeflow.plans.runs import publish, run_folder
from tradeflow.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Outputs rebuilt from the clean tables, in the order they are written.
REPORTS = {
    "dashboard_kpis": lambda t, as_of: kpis.dashboard_kpis(t, as_of=as_of),
    "notifications": lambda t, as_of: alerts.notifications(t),
    "reorder_suggestions": lambda t, as_of: reorder.reorder_suggestions(t, as_of=as_of),
    "profit_margins": lambda t, as_of: margins.profit_margins(t),
    "payment_status": lambda t, as_of: reports.payment_status(t),
    "report_customer_history": lambda t, as_of: reports.report_customer_history(t),
    "report_inventory": lambda t, as_of: reports.report_inventory(t),
    "report_suppliers": lambda t, as_of: reports.report_suppliers(t),
}


def daily_refresh(spark: SparkSession, in_folder: str, out_folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  run_id: str | None = None) -> DataFrame:
    """Run the nightly batch and return its manifest: (output_name, rows)."""
    check_schemas(spark, in_folder)
    run = run_folder(out_folder, run_id)
    counts = write_ingest(spark, in_folder, f"{run}/ingest")
    clean = Tables.load(spark, f"{run}/ingest/clean")
    parts = [counts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ingest_snapshot").alias("output_name"), "rows")]
    for name, build in REPORTS.items():
        df = build(clean, as_of)
        df.write.mode("overwrite").parquet(f"{run}/reports/{name}")
        written = spark.read.parquet(f"{run}/reports/{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output_name"), "rows"))
        if name == "reorder_suggestions":
            entry = reorder.reorder_audit_row(written, as_of, audit_log=clean.audit_log)
            clean.audit_log.unionByName(entry).write.mode("overwrite").parquet(f"{run}/audit_log.parquet")
    for name in exports.EXPORTS:
        build, header, order = exports.EXPORTS[name]
        rows = exports.write_csv(build(clean), f"{run}/exports/{name}", header, order)
        parts.append(spark.range(1).select(F.lit(name).alias("output_name"), F.lit(rows).cast("bigint").alias("rows")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return publish(manifest, run)
