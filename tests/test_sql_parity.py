"""Each read-only job against its SQL statement, on the small tables and on the odd copy."""

import pytest

from tradeflow.operators import alerts, exports, insights, kpis, listings, margins, quality, reorder, reports
from tradeflow.plans import jobs
from tradeflow.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = {
    "category_list": (listings.category_list, listings.CATEGORY_LIST_SQL),
    "employee_list": (listings.employee_list, listings.EMPLOYEE_LIST_SQL),
    "table_row_counts": (listings.table_row_counts, listings.TABLE_ROW_COUNTS_SQL),
    "customer_listing": (listings.customer_listing, listings.CUSTOMER_LISTING_SQL),
    "product_listing": (listings.product_listing, listings.PRODUCT_LISTING_SQL),
    "order_listing": (listings.order_listing, listings.ORDER_LISTING_SQL),
    "order_line_items": (listings.order_line_items, listings.ORDER_LINE_ITEMS_SQL),
    "supplier_listing": (listings.supplier_listing, listings.SUPPLIER_LISTING_SQL),
    "transaction_listing": (listings.transaction_listing, listings.TRANSACTION_LISTING_SQL),
    "stock_movements_recent": (listings.stock_movements_recent, listings.STOCK_MOVEMENTS_RECENT_SQL),
    "purchase_order_listing": (listings.purchase_order_listing, listings.PURCHASE_ORDER_LISTING_SQL),
    "audit_log_recent": (listings.audit_log_recent, listings.AUDIT_LOG_RECENT_SQL),
    "orders_with_handler": (listings.orders_with_handler, listings.ORDERS_WITH_HANDLER_SQL),
    "supply_listing": (listings.supply_listing, listings.SUPPLY_LISTING_SQL),
    "order_lines_full": (listings.order_lines_full, listings.ORDER_LINES_FULL_SQL),
    "payments_by_customer": (listings.payments_by_customer, listings.PAYMENTS_BY_CUSTOMER_SQL),
    "stock_ledger_chrono": (listings.stock_ledger_chrono, listings.STOCK_LEDGER_CHRONO_SQL),
    "pending_orders": (listings.pending_orders, listings.PENDING_ORDERS_SQL),
    "products_in_category": (listings.products_in_category, listings.PRODUCTS_IN_CATEGORY_SQL),
    "customers_by_status": (listings.customers_by_status, listings.CUSTOMERS_BY_STATUS_SQL),
    "above_average_price": (listings.above_average_price, listings.ABOVE_AVERAGE_PRICE_SQL),
    "customers_without_orders": (listings.customers_without_orders, listings.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "high_spenders": (listings.high_spenders, listings.HIGH_SPENDERS_SQL),
    "product_category_flat": (listings.product_category_flat, listings.PRODUCT_CATEGORY_FLAT_SQL),
    "entity_lookup": (listings.entity_lookup, listings.ENTITY_LOOKUP_SQL),
    "customer_statements": (insights.customer_statements, insights.CUSTOMER_STATEMENTS_SQL),
    "products_bought_together": (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "profit_at_purchase_cost": (insights.profit_at_purchase_cost, insights.PROFIT_AT_PURCHASE_COST_SQL),
    "report_sales": (reports.report_sales, reports.REPORT_SALES_SQL),
    "report_sales_v1": (reports.report_sales_v1, reports.REPORT_SALES_V1_SQL),
    "report_inventory": (reports.report_inventory, reports.REPORT_INVENTORY_SQL),
    "report_inventory_v1": (reports.report_inventory_v1, reports.REPORT_INVENTORY_V1_SQL),
    "report_customer_history": (reports.report_customer_history, reports.REPORT_CUSTOMER_HISTORY_SQL),
    "report_customer_history_v1": (reports.report_customer_history_v1, reports.REPORT_CUSTOMER_HISTORY_V1_SQL),
    "report_suppliers": (reports.report_suppliers, reports.REPORT_SUPPLIERS_SQL),
    "report_suppliers_v1": (reports.report_suppliers_v1, reports.REPORT_SUPPLIERS_V1_SQL),
    "report_filters": (reports.report_filters, reports.REPORT_FILTERS_SQL),
    "report_transactions": (reports.report_transactions, reports.REPORT_TRANSACTIONS_SQL),
    "report_transactions_v1": (reports.report_transactions_v1, reports.REPORT_TRANSACTIONS_V1_SQL),
    "payment_status": (reports.payment_status, reports.PAYMENT_STATUS_SQL),
    "dashboard_kpis": (kpis.dashboard_kpis, kpis.DASHBOARD_KPIS_SQL),
    "kpi_monthly_revenue": (kpis.kpi_monthly_revenue, kpis.KPI_MONTHLY_REVENUE_SQL),
    "kpi_top_products": (kpis.kpi_top_products, kpis.KPI_TOP_PRODUCTS_SQL),
    "kpi_recent_orders": (kpis.kpi_recent_orders, kpis.KPI_RECENT_ORDERS_SQL),
    "monthly_sales_summary_v1": (kpis.monthly_sales_summary_v1, kpis.MONTHLY_SALES_SUMMARY_V1_SQL),
    "monthly_revenue_report": (kpis.monthly_revenue_report, kpis.MONTHLY_REVENUE_REPORT_SQL),
    "category_stock_value": (kpis.category_stock_value, kpis.CATEGORY_STOCK_VALUE_SQL),
    "top_customers_by_lines": (kpis.top_customers_by_lines, kpis.TOP_CUSTOMERS_BY_LINES_SQL),
    "supplier_totals": (kpis.supplier_totals, kpis.SUPPLIER_TOTALS_SQL),
    "payment_method_breakdown": (kpis.payment_method_breakdown, kpis.PAYMENT_METHOD_BREAKDOWN_SQL),
    "payment_totals": (kpis.payment_totals, kpis.PAYMENT_TOTALS_SQL),
    "payment_method_share": (kpis.payment_method_share, kpis.PAYMENT_METHOD_SHARE_SQL),
    "profit_margins": (margins.profit_margins, margins.PROFIT_MARGINS_SQL),
    "profit_margins_corrected": (margins.profit_margins_corrected, margins.PROFIT_MARGINS_CORRECTED_SQL),
    "profit_summary": (margins.profit_summary, margins.PROFIT_SUMMARY_SQL),
    "reorder_suggestions": (reorder.reorder_suggestions, reorder.REORDER_SUGGESTIONS_SQL),
    "notifications": (alerts.notifications, alerts.NOTIFICATIONS_SQL),
    "validate_customers": (quality.validate_customers, quality.VALIDATE_CUSTOMERS_SQL),
    "validate_products": (quality.validate_products, quality.VALIDATE_PRODUCTS_SQL),
    "validate_suppliers": (quality.validate_suppliers, quality.VALIDATE_SUPPLIERS_SQL),
    "validate_purchase_orders": (quality.validate_purchase_orders, quality.VALIDATE_PURCHASE_ORDERS_SQL),
    "check_violations": (quality.check_violations, quality.CHECK_VIOLATIONS_SQL),
    "unique_violations": (quality.unique_violations, quality.UNIQUE_VIOLATIONS_SQL),
    "fk_violations": (quality.fk_violations, quality.FK_VIOLATIONS_SQL),
    "order_total_mismatch": (quality.order_total_mismatch, quality.ORDER_TOTAL_MISMATCH_SQL),
    "stock_reconciliation": (quality.stock_reconciliation, quality.STOCK_RECONCILIATION_SQL),
    "duplicate_movements": (quality.duplicate_movements, quality.DUPLICATE_MOVEMENTS_SQL),
    "export_customers": (exports.export_customers, exports.EXPORT_CUSTOMERS_SQL),
    "export_products": (exports.export_products, exports.EXPORT_PRODUCTS_SQL),
    "export_orders": (exports.export_orders, exports.EXPORT_ORDERS_SQL),
    "export_transactions": (exports.export_transactions, exports.EXPORT_TRANSACTIONS_SQL),
    "export_suppliers": (exports.export_suppliers, exports.EXPORT_SUPPLIERS_SQL),
    "export_purchase_orders": (exports.export_purchase_orders, exports.EXPORT_PURCHASE_ORDERS_SQL),
    "receivables_aging": (insights.receivables_aging, insights.RECEIVABLES_AGING_SQL),
    "category_sales_monthly": (insights.category_sales_monthly, insights.CATEGORY_SALES_MONTHLY_SQL),
    "dead_stock": (insights.dead_stock, insights.DEAD_STOCK_SQL),
    "stock_value_by_month": (insights.stock_value_by_month, insights.STOCK_VALUE_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(Tables.load(spark, folder)), sql, folder)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_access_matrix_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.access_matrix(spark, folder), kpis.ACCESS_MATRIX_SQL, folder)
