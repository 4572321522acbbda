"""Every folder query equals its expected DuckDB statement, on clean and on odd data."""

import os

import pytest

from rfmlens.operators import expected_sql as sql
from rfmlens.plans import folder_queries as q
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_root

CASES = {
    "clean_customers": (q.clean_customers, sql.CLEAN_CUSTOMERS),
    "parse_order_timestamps": (q.parse_order_timestamps, sql.PARSE_ORDER_TIMESTAMPS),
    "clean_orders": (q.clean_orders, sql.CLEAN_ORDERS),
    "delivered_orders": (q.delivered_orders, sql.DELIVERED_ORDERS),
    "fulfilment_orders": (q.fulfilment_orders, sql.FULFILMENT_ORDERS),
    "payment_totals": (q.payment_totals, sql.PAYMENT_TOTALS),
    "item_totals": (q.item_totals, sql.ITEM_TOTALS),
    "item_totals_without_freight": (q.item_totals_without_freight, sql.ITEM_TOTALS_NO_FREIGHT),
    "quarantine_bad_rows": (q.quarantine_bad_rows, sql.QUARANTINE_BAD_ROWS),
    "order_facts": (q.order_facts, sql.ORDER_FACTS),
    "rfm_segments": (q.rfm_segments, sql.RFM_SEGMENTS),
    "full_refresh": (q.full_refresh, sql.FULL_REFRESH),
    "stage_row_counts": (q.stage_row_counts, sql.STAGE_ROW_COUNTS),
    "snapshot": (q.snapshot, sql.SNAPSHOT),
    "rfm_metrics": (q.rfm_metrics, sql.RFM_METRICS),
    "rfm_quartiles": (q.rfm_quartiles, sql.RFM_QUARTILES),
    "rfm_as_of": (q.rfm_as_of, sql.RFM_AS_OF),
    "segment_migration": (q.segment_migration, sql.SEGMENT_MIGRATION),
    "segment_transition_matrix": (q.segment_transition_matrix, sql.SEGMENT_TRANSITION_MATRIX),
    "filter_segments": (q.filter_segments, sql.FILTER_SEGMENTS),
    "filter_states": (q.filter_states, sql.FILTER_STATES),
    "filter_dates": (q.filter_dates, sql.FILTER_DATES),
    "filter_orders": (q.filter_orders, sql.FILTER_ORDERS),
    "cohort": (q.cohort, sql.COHORT),
    "filter_options": (q.filter_options, sql.FILTER_OPTIONS),
    "purchase_date_bounds": (q.purchase_date_bounds, sql.PURCHASE_DATE_BOUNDS),
    "kpis": (q.kpis, sql.KPIS),
    "kpis_by_state": (q.kpis_by_state, sql.KPIS_BY_STATE),
    "segment_summary": (q.segment_summary, sql.SEGMENT_SUMMARY),
    "segment_revenue_share": (q.segment_revenue_share, sql.SEGMENT_REVENUE_SHARE),
    "rfm_scatter": (q.rfm_scatter, sql.RFM_SCATTER),
    "histogram_recency": (q.histogram_recency, sql.HISTOGRAM_RECENCY),
    "histogram_frequency": (q.histogram_frequency, sql.HISTOGRAM_FREQUENCY),
    "histogram_monetary": (q.histogram_monetary, sql.HISTOGRAM_MONETARY),
    "top_customers": (q.top_customers, sql.TOP_CUSTOMERS),
    "top_customers_per_segment": (q.top_customers_per_segment, sql.TOP_CUSTOMERS_PER_SEGMENT),
    "daily_trend": (q.daily_trend, sql.DAILY_TREND),
    "daily_trend_by_state": (q.daily_trend_by_state, sql.DAILY_TREND_BY_STATE),
    "monthly_trend": (q.monthly_trend, sql.MONTHLY_TREND),
    "payment_mix": (q.payment_mix, sql.PAYMENT_MIX),
    "payment_mix_by_segment": (q.payment_mix_by_segment, sql.PAYMENT_MIX_BY_SEGMENT),
    "state_segment_matrix": (q.state_segment_matrix, sql.STATE_SEGMENT_MATRIX),
    "cohort_csv_export": (q.cohort_csv_export, sql.COHORT_CSV_EXPORT),
    "orders_csv_export": (q.orders_csv_export, sql.ORDERS_CSV_EXPORT),
    "order_status_values": (q.order_status_values, sql.ORDER_STATUS_VALUES),
    "duplicate_count": (q.duplicate_count, sql.DUPLICATE_COUNT),
    "preview": (q.preview, sql.PREVIEW),
    "orphan_orders": (q.orphan_orders, sql.ORPHAN_ORDERS),
    "unpaid_delivered_orders": (q.unpaid_delivered_orders, sql.UNPAID_DELIVERED_ORDERS),
    "payment_item_mismatch": (q.payment_item_mismatch, sql.PAYMENT_ITEM_MISMATCH),
    "conflicting_customer_records": (q.conflicting_customer_records, sql.CONFLICTING_CUSTOMER_RECORDS),
    "multi_state_persons": (q.multi_state_persons, sql.MULTI_STATE_PERSONS),
    "repeated_order_rows": (q.repeated_order_rows, sql.REPEATED_ORDER_ROWS),
    "null_counts": (q.null_counts, sql.NULL_COUNTS),
    "input_schema_validation": (q.input_schema_validation, sql.INPUT_SCHEMA_VALIDATION),
    "customer_lifetime_gaps": (q.customer_lifetime_gaps, sql.CUSTOMER_LIFETIME_GAPS),
    "purchase_retention": (q.purchase_retention, sql.PURCHASE_RETENTION),
    "state_trend_share": (q.state_trend_share, sql.STATE_TREND_SHARE),
    "delivery_performance": (q.delivery_performance, sql.DELIVERY_PERFORMANCE),
    "seller_concentration": (q.seller_concentration, sql.SELLER_CONCENTRATION),
    "late_arrival_profile": (q.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE),
    "revenue_reconciliation": (q.revenue_reconciliation, sql.REVENUE_RECONCILIATION),
    "products_bought_together": (q.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    "linked_persons": (q.linked_persons, sql.LINKED_PERSONS),
    "report_cube": (q.report_cube, sql.REPORT_CUBE),
}

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, folder):
    func, statement = CASES[name]
    path = os.path.join(data_root(), folder)
    assert_same_rows(func(spark, path), duckdb_over(path), statement)
