"""Each table job against its DuckDB reference SQL, as bags of rows, on regular and odd data."""

from __future__ import annotations

import pytest

from ordertide.plans import arrivals, facts, rollups
from tests.bags import describe_difference, duckdb_bag, duckdb_views, spark_bag

TABLES = ["raw_sales", "raw_files", "upload_events", "sales_facts", "region_rollup", "country_item_rollup"]

CASES = {
    "conform_sales": (facts.conform_sales, facts.CONFORM_SALES_SQL),
    "project_rename": (facts.project_rename_sales, facts.PROJECT_RENAME_SQL),
    "cast_integers": (facts.cast_integers, facts.CAST_INTEGERS_SQL),
    "cast_decimals": (facts.cast_decimals, facts.CAST_DECIMALS_SQL),
    "require_non_empty": (facts.require_non_empty, facts.REQUIRE_NON_EMPTY_SQL),
    "skip_if_empty": (facts.skip_if_empty, facts.SKIP_IF_EMPTY_SQL),
    "quarantine_bad_rows": (facts.quarantine_bad_rows, facts.QUARANTINE_BAD_ROWS_SQL),
    "declared_width_violations": (facts.declared_width_violations, facts.DECLARED_WIDTH_VIOLATIONS_SQL),
    "totals_mismatch_report": (facts.totals_mismatch_report, facts.TOTALS_MISMATCH_REPORT_SQL),
    "delete_by_key": (facts.delete_by_key, facts.DELETE_BY_KEY_SQL),
    "append_stage": (facts.append_stage, facts.APPEND_STAGE_SQL),
    "upsert_sales": (facts.upsert_sales, facts.UPSERT_SALES_SQL),
    "upsert_change_summary": (facts.upsert_change_summary, facts.UPSERT_CHANGE_SUMMARY_SQL),
    "duplicate_uuid_report": (facts.duplicate_uuid_report, facts.DUPLICATE_UUID_REPORT_SQL),
    "null_key_report": (facts.null_key_report, facts.NULL_KEY_REPORT_SQL),
    "column_profile": (facts.column_profile, facts.COLUMN_PROFILE_SQL),
    "country_text_variants": (facts.country_text_variants, facts.COUNTRY_TEXT_VARIANTS_SQL),
    "row_counts": (facts.row_counts, facts.ROW_COUNTS_SQL),
    "sales_by_region": (rollups.sales_by_region, rollups.SALES_BY_REGION_SQL),
    "sales_by_country_item": (rollups.sales_by_country_item, rollups.SALES_BY_COUNTRY_ITEM_SQL),
    "sales_by_item_type": (rollups.sales_by_item_type, rollups.SALES_BY_ITEM_TYPE_SQL),
    "sales_by_country": (rollups.sales_by_country, rollups.SALES_BY_COUNTRY_SQL),
    "sales_by_channel_priority": (rollups.sales_by_channel_priority, rollups.SALES_BY_CHANNEL_PRIORITY_SQL),
    "sales_by_order_year": (rollups.sales_by_order_year, rollups.SALES_BY_ORDER_YEAR_SQL),
    "shipping_days_by_priority": (rollups.shipping_days_by_priority, rollups.SHIPPING_DAYS_BY_PRIORITY_SQL),
    "delete_by_composite_key": (rollups.delete_by_composite_key, rollups.DELETE_BY_COMPOSITE_KEY_SQL),
    "upsert_region": (rollups.upsert_region, rollups.UPSERT_REGION_SQL),
    "upsert_country_item": (rollups.upsert_country_item, rollups.UPSERT_COUNTRY_ITEM_SQL),
    "rollup_drift": (rollups.rollup_drift, rollups.ROLLUP_DRIFT_SQL),
    "rollup_totals_reconcile": (rollups.rollup_totals_reconcile, rollups.ROLLUP_TOTALS_RECONCILE_SQL),
    "dedupe_notifications": (arrivals.dedupe_notifications, arrivals.DEDUPE_NOTIFICATIONS_SQL),
    "arrival_reconcile": (arrivals.arrival_reconcile, arrivals.ARRIVAL_RECONCILE_SQL),
    "arrival_lag_by_day": (arrivals.arrival_lag_by_day, arrivals.ARRIVAL_LAG_BY_DAY_SQL),
    "arrival_requests": (arrivals.arrival_requests, arrivals.ARRIVAL_REQUESTS_SQL),
    "file_row_counts": (arrivals.file_row_counts, arrivals.FILE_ROW_COUNTS_SQL),
    "cross_file_uuid_conflicts": (arrivals.cross_file_uuid_conflicts, arrivals.CROSS_FILE_UUID_CONFLICTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    con = duckdb_views(tables_dir, TABLES)
    got, want = spark_bag(job(spark, tables_dir)), duckdb_bag(con, sql)
    assert got == want, describe_difference(got, want)
