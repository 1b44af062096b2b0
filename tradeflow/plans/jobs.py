"""Ready-to-run jobs: each takes a SparkSession and the folder of a snapshot.

These are the entry points a scheduler or a notebook calls.  Each loads the
tables lazily and returns the job's DataFrame. Jobs that change tables or export files also write
them, to a new folder below the shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import (alerts, changes, exports, forecast, insights, kpis, listings, margins, master_data,
                                 orders, quality, reorder, reports)
from tradeflow.plans import ingest, refresh
from tradeflow.plans.snapshots import carry_out, commit, written
from tradeflow.sources import drift
from tradeflow.sources.tables import Tables
from tradeflow.streaming import jobs as streaming_jobs
from tradeflow.streaming.runner import fresh_location


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.load(spark, folder)


# Listings
def category_list(spark: SparkSession, folder: str) -> DataFrame:
    return listings.category_list(_t(spark, folder))


def employee_list(spark: SparkSession, folder: str) -> DataFrame:
    return listings.employee_list(_t(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.table_row_counts(_t(spark, folder))


def customer_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.customer_listing(_t(spark, folder))


def product_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.product_listing(_t(spark, folder))


def order_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.order_listing(_t(spark, folder))


def order_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return listings.order_line_items(_t(spark, folder))


def supplier_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.supplier_listing(_t(spark, folder))


def transaction_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.transaction_listing(_t(spark, folder))


def stock_movements_recent(spark: SparkSession, folder: str) -> DataFrame:
    return listings.stock_movements_recent(_t(spark, folder))


def purchase_order_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.purchase_order_listing(_t(spark, folder))


def audit_log_recent(spark: SparkSession, folder: str) -> DataFrame:
    return listings.audit_log_recent(_t(spark, folder))


def orders_with_handler(spark: SparkSession, folder: str) -> DataFrame:
    return listings.orders_with_handler(_t(spark, folder))


def supply_listing(spark: SparkSession, folder: str) -> DataFrame:
    return listings.supply_listing(_t(spark, folder))


def order_lines_full(spark: SparkSession, folder: str) -> DataFrame:
    return listings.order_lines_full(_t(spark, folder))


def payments_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return listings.payments_by_customer(_t(spark, folder))


def stock_ledger_chrono(spark: SparkSession, folder: str) -> DataFrame:
    return listings.stock_ledger_chrono(_t(spark, folder))


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return listings.pending_orders(_t(spark, folder))


def products_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return listings.products_in_category(_t(spark, folder))


def customers_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return listings.customers_by_status(_t(spark, folder))


def above_average_price(spark: SparkSession, folder: str) -> DataFrame:
    return listings.above_average_price(_t(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    return listings.customers_without_orders(_t(spark, folder))


def high_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return listings.high_spenders(_t(spark, folder))


# Reports
def report_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_sales(_t(spark, folder))


def report_sales_v1(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_sales_v1(_t(spark, folder))


def report_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_inventory(_t(spark, folder))


def report_inventory_v1(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_inventory_v1(_t(spark, folder))


def report_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_customer_history(_t(spark, folder))


def report_customer_history_v1(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_customer_history_v1(_t(spark, folder))


def report_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_suppliers(_t(spark, folder))


def report_suppliers_v1(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_suppliers_v1(_t(spark, folder))


def report_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_transactions(_t(spark, folder))


def report_transactions_v1(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_transactions_v1(_t(spark, folder))


def payment_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_status(_t(spark, folder))


def report_filters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_filters(_t(spark, folder))


# KPIs and summaries
def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return written(kpis.dashboard_kpis(_t(spark, folder)), "dashboard_kpis", f"as_of={kpis.DEFAULT_AS_OF:%Y-%m-%d}")


def kpi_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_monthly_revenue(_t(spark, folder))


def kpi_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_top_products(_t(spark, folder))


def kpi_recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_recent_orders(_t(spark, folder))


def monthly_sales_summary_v1(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_sales_summary_v1(_t(spark, folder))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_revenue_report(_t(spark, folder))


def category_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.category_stock_value(_t(spark, folder))


def top_customers_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_customers_by_lines(_t(spark, folder))


def supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.supplier_totals(_t(spark, folder))


def payment_method_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_method_breakdown(_t(spark, folder))


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_totals(_t(spark, folder))


def payment_method_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_method_share(_t(spark, folder))


def access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.access_matrix(spark.read.parquet(f"{folder}/role_grant.parquet"))


# Analytics
def profit_margins(spark: SparkSession, folder: str) -> DataFrame:
    return margins.profit_margins(_t(spark, folder))


def profit_margins_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return margins.profit_margins_corrected(_t(spark, folder))


def profit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return margins.profit_summary(_t(spark, folder))


def reorder_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    advice = written(reorder.reorder_suggestions(t), "reorder_suggestions", "advice.parquet")
    entry = reorder.reorder_audit_row(advice, audit_log=t.audit_log)
    commit(t, changes.Change(advice, {}, {"audit_log": entry}), fresh_location(spark, "reorder_suggestions"))
    return advice


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.notifications(_t(spark, folder))


# Data quality
def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_customers(_t(spark, folder))


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_products(_t(spark, folder))


def validate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_suppliers(_t(spark, folder))


def validate_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_purchase_orders(_t(spark, folder))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_violations(_t(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(_t(spark, folder))


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fk_violations(_t(spark, folder))


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_total_mismatch(_t(spark, folder))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stock_reconciliation(_t(spark, folder))


def duplicate_movements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_movements(_t(spark, folder))


def schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    return drift.schema_audit(spark, folder)


# Exports (each writes its CSV file and returns the rows)
def export_customers(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_customers", fresh_location(spark, "export_customers"))


def export_products(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_products", fresh_location(spark, "export_products"))


def export_orders(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_orders", fresh_location(spark, "export_orders"),
                                 rows_path=fresh_location(spark, "export_orders_rows"))


def export_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_transactions", fresh_location(spark, "export_transactions"))


def export_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_suppliers", fresh_location(spark, "export_suppliers"))


def export_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_to_csv(_t(spark, folder), "export_purchase_orders", fresh_location(spark, "export_purchase_orders"))


# Maintenance changes driven by parameters (written as a new version; they return the report)
def cancel_stale_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.cancel_stale_orders(t), "cancel_stale_orders")


def purge_inactive_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.purge_inactive_suppliers(t), "purge_inactive_suppliers")


def purge_blocked_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.purge_blocked_customers(t), "purge_blocked_customers")


def purge_cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.purge_cancelled_orders(t), "purge_cancelled_orders")


def delete_last_movement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.delete_last_movement(t), "delete_last_movement")


def bulk_price_update(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.bulk_price_update(t), "bulk_price_update")


def recompute_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.recompute_order_totals(t), "recompute_order_totals")


def po_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.po_bootstrap(t), "po_bootstrap")


def supplier_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Books the goods that arrived (``supply_delivery``)."""
    t = _t(spark, folder)
    return carry_out(t, orders.supplier_receipts(t, spark.read.parquet(f"{folder}/supply_delivery.parquet")), "supplier_receipts")


def place_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Places the orders asked for (``order_request``), each whole or not at all."""
    t = _t(spark, folder)
    requests = orders.requested_orders(t, spark.read.parquet(f"{folder}/order_request.parquet"))
    return carry_out(t, orders.place_orders(t, *requests), "place_orders")


def place_orders_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Places the orders asked for (``order_request``), without the lines that cannot be delivered."""
    t = _t(spark, folder)
    headers, lines, _ = orders.requested_orders(t, spark.read.parquet(f"{folder}/order_request.parquet"))
    return carry_out(t, orders.place_orders_partial(t, headers, lines), "place_orders_partial")


def post_day(spark: SparkSession, folder: str) -> DataFrame:
    """Books the deliveries of the day (``supply_delivery``), places its orders (``order_request``) and publishes both at once."""
    t = _t(spark, folder)
    deliveries, requests = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("supply_delivery", "order_request"))
    return carry_out(t, orders.post_day(t, deliveries, requests), "post_day")


def fk_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes rows and changes ids as asked for (``key_change``), with all that refers to them."""
    t = _t(spark, folder)
    deletes, renames, refused = orders.key_change_sets(t, spark.read.parquet(f"{folder}/key_change.parquet"))
    change = orders.fk_actions(t, deletes, renames)
    change.appended["refused_key_changes"] = refused
    return carry_out(t, change, "fk_actions")


def archive_closed_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, changes.archive_closed_orders(t), "archive_closed_orders")


def set_fields_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the field updates in the audit log to the recorded tables."""
    t = _t(spark, folder)
    return carry_out(t, master_data.set_fields_by_key(t, master_data.logged_updates(t.audit_log)), "set_fields_by_key")


def entity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return listings.entity_lookup(_t(spark, folder))


def product_category_flat(spark: SparkSession, folder: str) -> DataFrame:
    return listings.product_category_flat(_t(spark, folder))


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_statements(_t(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return insights.products_bought_together(_t(spark, folder))


def profit_at_purchase_cost(spark: SparkSession, folder: str) -> DataFrame:
    return insights.profit_at_purchase_cost(_t(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return carry_out(t, master_data.merge_duplicate_customers(t), "merge_duplicate_customers")


def recover_from_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one folder per recorded table."""
    path = fresh_location(spark, "recover_from_audit_log")
    fields = master_data.recovered_fields(_t(spark, folder).audit_log)
    fields.write.partitionBy("table_name").parquet(path)
    return spark.read.schema(fields.schema).parquet(path).select(*fields.columns)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the forecast for the coming 28 days and returns the test on the last 28."""
    t = _t(spark, folder)
    written(forecast.demand_forecast(t, forecast.DEFAULT_AS_OF), "demand_forecast", f"from={forecast.DEFAULT_AS_OF:%Y-%m-%d}")
    return forecast.tested_forecast(t)


# Streaming jobs run over everything available, returning their final state
def stream_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_stock_levels(spark, folder)


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_order_totals(spark, folder)


def stream_stock_admission(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_stock_admission(spark, folder)


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_status_changes(spark, folder)


def stream_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_audit_counts(spark, folder)


def stream_audit_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return streaming_jobs.stream_audit_dedup(spark, folder)


# Nightly batch
def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_snapshot(spark, folder, fresh_location(spark, "ingest_snapshot"))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.daily_refresh(spark, folder, fresh_location(spark, "daily_refresh"))


# Further analyses
def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    return insights.receivables_aging(_t(spark, folder))


def category_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_sales_monthly(_t(spark, folder))


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    return insights.dead_stock(_t(spark, folder))


def stock_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.stock_value_by_month(_t(spark, folder))
