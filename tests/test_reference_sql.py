"""Batch reports against independently written DuckDB SQL on the small tables."""

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir
from tillroll.plans import jobs
from tillroll.plans import reference_sql as R

CASES = [
    ("sales_decode", R.SALES_DECODE_SQL),
    ("sales_layout_decode", R.SALES_DECODE_SQL),
    ("sales_decode_quarantine", R.SALES_DECODE_QUARANTINE_SQL),
    ("register_csv_scan", R.REGISTER_CSV_SCAN_SQL),
    ("register_rejects", R.REGISTER_REJECTS_SQL),
    ("register_duplicate_ids", R.REGISTER_DUPLICATE_IDS_SQL),
    ("register_current", R.REGISTER_CURRENT_SQL),
    ("register_name_history", R.REGISTER_NAME_HISTORY_SQL),
    ("sales_enriched", R.SALES_ENRICHED_SQL),
    ("sales_enriched_code_labels", R.SALES_ENRICHED_CODE_LABELS_SQL),
    ("customer_daily_summary", R.CUSTOMER_DAILY_SUMMARY_SQL),
    ("customer_daily_summary_code_labels", R.CUSTOMER_DAILY_SUMMARY_CODE_LABELS_SQL),
    ("customer_daily_summary_current", R.CUSTOMER_DAILY_SUMMARY_CURRENT_SQL),
    ("customer_daily_summary_asof", R.CUSTOMER_DAILY_SUMMARY_ASOF_SQL),
    ("product_daily_balance", R.PRODUCT_DAILY_BALANCE_SQL),
    ("daily_totals", R.DAILY_TOTALS_SQL),
    ("customer_month_summary", R.CUSTOMER_MONTH_SUMMARY_SQL),
    ("product_month_balance", R.PRODUCT_MONTH_BALANCE_SQL),
    ("customer_lifetime_totals", R.CUSTOMER_LIFETIME_TOTALS_SQL),
    ("product_lifetime_totals", R.PRODUCT_LIFETIME_TOTALS_SQL),
    ("product_cumulative_balance", R.PRODUCT_CUMULATIVE_BALANCE_SQL),
    ("top_customers_per_day", R.TOP_CUSTOMERS_PER_DAY_SQL),
    ("top_products_per_month", R.TOP_PRODUCTS_PER_MONTH_SQL),
    ("late_sales", R.LATE_SALES_SQL),
    ("feed_duplicate_lines", R.FEED_DUPLICATE_LINES_SQL),
    ("feed_error_summary", R.FEED_ERROR_SUMMARY_SQL),
    ("unregistered_customer_sales", R.UNREGISTERED_CUSTOMER_SALES_SQL),
    ("registered_without_sales", R.REGISTERED_WITHOUT_SALES_SQL),
    ("product_amount_quantiles", R.PRODUCT_AMOUNT_QUANTILES_SQL),
    ("report_reconciliation", R.REPORT_RECONCILIATION_SQL),
    ("feed_file_profile", R.FEED_FILE_PROFILE_SQL),
    ("feed_resent_files", R.FEED_RESENT_FILES_SQL),
    ("product_daily_balance_dedup", R.PRODUCT_DAILY_BALANCE_DEDUP_SQL),
    ("customer_daily_summary_dedup", R.CUSTOMER_DAILY_SUMMARY_DEDUP_SQL),
    ("store_daily_totals", R.STORE_DAILY_TOTALS_SQL),
    ("product_weekday_profile", R.PRODUCT_WEEKDAY_PROFILE_SQL),
    ("sales_typed_landing", R.SALES_TYPED_LANDING_SQL),
    ("customer_first_purchase_cohorts", R.CUSTOMER_FIRST_PURCHASE_COHORTS_SQL),
    ("store_delivery_delays", R.STORE_DELIVERY_DELAYS_SQL),
    ("report_change_delivery", R.REPORT_CHANGE_DELIVERY_SQL),
    ("sale_number_gaps", R.SALE_NUMBER_GAPS_SQL),
    ("sales_month_close", R.SALES_MONTH_CLOSE_SQL),
    ("sales_day_completeness", R.SALES_DAY_COMPLETENESS_SQL),
    ("related_products", R.RELATED_PRODUCTS_SQL),
    ("summary_full_overwrite", R.SUMMARY_FULL_OVERWRITE_SQL),
    ("summary_partition_overwrite", R.SUMMARY_PARTITION_OVERWRITE_SQL),
    ("summary_date_range_read", R.SUMMARY_DATE_RANGE_READ_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, sf):
    tables = data_dir(sf)
    got_df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert [f.name for f in got_df.schema.fields] == cols
    got = spark_rows(got_df)
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in (
    "sales_decode_quarantine", "customer_daily_summary", "feed_file_profile", "late_sales",
    "customer_daily_summary_asof", "feed_resent_files")], ids=lambda c: c if isinstance(c, str) else "")
def test_independent_of_session_settings(spark, name, sql):
    """Same results with ANSI off and a session time zone other than UTC."""
    tables = data_dir("sf0.001")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = spark_rows(getattr(jobs, name)(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")
    _, expected = duckdb_rows(tables, sql)
    assert got == expected, diff(got, expected)
