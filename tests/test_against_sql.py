"""Each job against the plain SQL of what it computes, on two samples."""

from __future__ import annotations

import os

import pytest

from strata.plans import baskets, checks, duckdb_sql as q, history, incremental, ingest, marts, reports, revenue
from tests.sql_compare import same_rows

CASES = {
    "customer_cohort_retention": (baskets.customer_cohort_retention, baskets.COHORT_RETENTION_SQL),
    "products_bought_together": (baskets.products_bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "revenue_reconciliation": (revenue.revenue_reconciliation, revenue.REVENUE_RECONCILIATION_SQL),
    "revenue_restatement": (revenue.revenue_restatement, revenue.REVENUE_RESTATEMENT_SQL),
    "sales_as_sold": (revenue.sales_as_sold, revenue.SALES_AS_SOLD_SQL),
    "sales_performance": (marts.mart_sales_performance, q.SALES_PERFORMANCE_SQL),
    "delivery_logistics": (marts.mart_delivery_logistics, q.DELIVERY_LOGISTICS_SQL),
    "customer_segmentation": (marts.mart_customer_segmentation, q.CUSTOMER_SEGMENTATION_SQL),
    "build_all_marts": (marts.build_all_marts, q.BUILD_ALL_MARTS_SQL),
    "customer_spend_rank": (marts.customer_spend_rank, q.CUSTOMER_SPEND_RANK_SQL),
    "sales_by_category": (marts.sales_by_category_query, q.SALES_BY_CATEGORY_SQL),
    "delivery_by_order": (marts.delivery_by_order_query, q.DELIVERY_BY_ORDER_SQL),
    "segment_profile": (marts.segment_profile_query, q.SEGMENT_PROFILE_SQL),
    "sales_performance_as_of": (
        marts.mart_sales_performance_as_of,
        q.SALES_PERFORMANCE_BEFORE_NEWEST_SQL,
    ),
    "late_delivery_lines": (reports.late_delivery_lines, q.LATE_DELIVERY_LINES_SQL),
    "undelivered_lines": (reports.undelivered_lines, q.UNDELIVERED_LINES_SQL),
    "inactive_customers": (reports.inactive_customers, q.INACTIVE_CUSTOMERS_SQL),
    "orphan_sales_lines": (reports.orphan_sales_lines, q.ORPHAN_SALES_LINES_SQL),
    "sales_rate_check": (reports.sales_rate_check, q.SALES_RATE_CHECK_SQL),
    "exchange_rate_gaps": (reports.exchange_rate_gaps, q.EXCHANGE_RATE_GAPS_SQL),
    "late_posted_lines": (reports.late_posted_lines, q.LATE_POSTED_LINES_SQL),
    "cancelled_lines": (reports.cancelled_lines, q.CANCELLED_LINES_SQL),
    "sales_surrogate_keys": (reports.sales_surrogate_keys, q.SALES_SURROGATE_KEYS_SQL),
    "orders_sales_reconciliation": (
        reports.orders_sales_reconciliation,
        q.ORDERS_SALES_RECONCILIATION_SQL,
    ),
    "order_header_mismatches": (reports.order_header_mismatches, q.ORDER_HEADER_MISMATCHES_SQL),
    "segment_movement": (reports.segment_movement, q.SEGMENT_MOVEMENT_SQL),
    "source_quality_checks": (checks.source_quality_checks, q.SOURCE_QUALITY_CHECKS_SQL),
    "check_not_null_rows": (checks.check_not_null_rows, q.CHECK_NOT_NULL_ROWS_SQL),
    "check_unique_violations": (checks.check_unique_violations, q.CHECK_UNIQUE_VIOLATIONS_SQL),
    "check_accepted_values": (
        checks.check_accepted_values_violations,
        q.CHECK_ACCEPTED_VALUES_SQL,
    ),
    "extract_key_quarantine": (history.extract_key_quarantine, q.EXTRACT_KEY_QUARANTINE_SQL),
    "extract_change_classes": (history.extract_change_classes, q.EXTRACT_CHANGE_CLASSES_SQL),
    "history_as_of": (history.history_as_of, q.HISTORY_AS_OF_SQL),
    "discover_source_tables": (ingest.discover_source_tables, q.DISCOVER_SOURCE_TABLES_SQL),
    "read_source_extract": (ingest.read_source_extract, q.NEWEST_SALES_EXTRACT_SQL),
    "conform_extract_types": (ingest.conform_extract_types, q.NEWEST_SALES_EXTRACT_SQL),
    "land_dated_extract": (ingest.land_dated_extract, q.NEWEST_SALES_EXTRACT_SQL),
    "ingest_source_extracts": (ingest.ingest_source_extracts, q.INGEST_SOURCE_EXTRACTS_SQL),
    "register_bronze_tables": (ingest.register_bronze_tables, q.REGISTER_BRONZE_TABLES_SQL),
    "staging_views": (ingest.staging_views, q.STAGING_VIEWS_SQL),
    "delivery_by_weekday": (reports.delivery_by_weekday, q.DELIVERY_BY_WEEKDAY_SQL),
    "stale_customer_attributes": (
        reports.stale_customer_attributes,
        q.STALE_CUSTOMER_ATTRIBUTES_SQL,
    ),
    **{
        f"snapshot_{t}": (getattr(history, f"snapshot_{t}"), q.SNAPSHOT_SQL[t])
        for t in ("sales", "orders", "order_rows", "customer", "product", "store", "date", "currency_exchange")
    },
    "history_replay_all_loads": (history.history_replay_all_loads, q.HISTORY_REPLAY_ALL_LOADS_SQL),
    "snapshot_all_tables": (history.snapshot_all_tables, q.SNAPSHOT_ALL_TABLES_SQL),
    "incremental_sales_performance": (
        incremental.incremental_sales_performance,
        q.INCREMENTAL_SALES_PERFORMANCE_SQL,
    ),
}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sample, name):
    fn, sql = CASES[name]
    source = os.path.join(data_dir, sample)
    ok, why = same_rows(fn(spark, source), source, sql)
    assert ok, why
