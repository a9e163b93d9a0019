"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from rowhouse.plans import crawl, crawl_sql, feeds, feeds_sql, landing, landing_sql, snapshot, store, store_sql, trends, trends_sql
from tests.compare import assert_same
from tests.conftest import duck

PAIRS = {
    "clean_listings": (store.clean_listings, store_sql.CLEAN_LISTINGS_SQL),
    "property_table": (store.property_table, store_sql.PROPERTY_TABLE_SQL),
    "location_table": (store.location_table, store_sql.LOCATION_TABLE_SQL),
    "listing_table": (store.listing_table, store_sql.LISTING_TABLE_SQL),
    "surrogate_keys": (store.surrogate_keys, store_sql.SURROGATE_KEYS_SQL),
    "drop_and_rename": (store.drop_and_rename, store_sql.DROP_AND_RENAME_SQL),
    "parse_price": (store.parse_price, store_sql.PARSE_PRICE_SQL),
    "decimal_price_parse": (store.decimal_price_parse, store_sql.DECIMAL_PRICE_PARSE_SQL),
    "decimal_area_parse": (store.decimal_area_parse, store_sql.DECIMAL_AREA_PARSE_SQL),
    "legal_status_prefix": (store.legal_status_prefix, store_sql.LEGAL_STATUS_PREFIX_SQL),
    "trimmed_legal_status": (store.trimmed_legal_status, store_sql.TRIMMED_LEGAL_STATUS_SQL),
    "fill_unknown": (store.fill_unknown, store_sql.FILL_UNKNOWN_SQL),
    "strip_emoji": (store.strip_emoji, store_sql.STRIP_EMOJI_SQL),
    "keep_allowed_chars": (store.keep_allowed_chars, store_sql.KEEP_ALLOWED_CHARS_SQL),
    "contains_emoji": (store.contains_emoji, store_sql.CONTAINS_EMOJI_SQL),
    "digits_only": (store.digits_only, store_sql.DIGITS_ONLY_SQL),
    "parse_posted_date": (store.parse_posted_date, store_sql.PARSE_POSTED_DATE_SQL),
    "collapse_whitespace": (store.collapse_whitespace, store_sql.COLLAPSE_WHITESPACE_SQL),
    "cast_numeric": (store.cast_numeric, store_sql.CAST_NUMERIC_SQL),
    "fill_zero": (store.fill_zero, store_sql.FILL_ZERO_SQL),
    "exact_median_area": (store.exact_median_area, store_sql.EXACT_MEDIAN_AREA_SQL),
    "impute_median": (store.impute_median, store_sql.IMPUTE_MEDIAN_SQL),
    "filter_priced": (store.filter_priced, store_sql.FILTER_PRICED_SQL),
    "record_validation_flags": (store.record_validation_flags, store_sql.RECORD_VALIDATION_FLAGS_SQL),
    "filter_emoji_rows": (store.filter_emoji_rows, store_sql.FILTER_EMOJI_ROWS_SQL),
    "emoji_row_count": (store.emoji_row_count, store_sql.EMOJI_ROW_COUNT_SQL),
    "filter_non_numeric": (store.filter_non_numeric, store_sql.FILTER_NON_NUMERIC_SQL),
    "non_numeric_counts": (store.non_numeric_counts, store_sql.NON_NUMERIC_COUNTS_SQL),
    "null_counts": (store.null_counts, store_sql.NULL_COUNTS_SQL),
    "zero_price_count": (store.zero_price_count, store_sql.ZERO_PRICE_COUNT_SQL),
    "distinct_values": (store.distinct_values, store_sql.DISTINCT_VALUES_SQL),
    "table_shape": (store.table_shape, store_sql.TABLE_SHAPE_SQL),
    "preview_rows": (store.preview_rows, store_sql.PREVIEW_ROWS_SQL),
    "describe_schema": (store.describe_schema, store_sql.DESCRIBE_SCHEMA_SQL),
    "quality_report": (store.quality_report, store_sql.QUALITY_REPORT_SQL),
    "district_price_stats": (store.district_price_stats, store_sql.DISTRICT_PRICE_STATS_SQL),
    "legal_status_mix": (store.legal_status_mix, store_sql.LEGAL_STATUS_MIX_SQL),
    "dedupe_store_records": (store.dedupe_store_records, store_sql.DEDUPE_STORE_RECORDS_SQL),
    "listing_presence": (store.listing_presence, store_sql.LISTING_PRESENCE_SQL),
    "price_change_history": (store.price_change_history, store_sql.PRICE_CHANGE_HISTORY_SQL),
    "new_and_delisted_per_run": (store.new_and_delisted_per_run, store_sql.NEW_AND_DELISTED_PER_RUN_SQL),
    "crawl_run_yield": (store.crawl_run_yield, store_sql.CRAWL_RUN_YIELD_SQL),
    "scan_pages": (crawl.scan_pages, crawl_sql.SCAN_PAGES_SQL),
    "seed_urls": (crawl.seed_urls, crawl_sql.SEED_URLS_SQL),
    "page_fetch_health": (crawl.page_fetch_health, crawl_sql.PAGE_FETCH_HEALTH_SQL),
    "route_rejects": (landing.route_rejects, landing_sql.ROUTE_REJECTS_SQL),
    "landing_late_files": (landing.landing_late_files, landing_sql.LANDING_LATE_FILES_SQL),
    "store_landing_reconcile": (landing.store_landing_reconcile, landing_sql.STORE_LANDING_RECONCILE_SQL),
    "stream_ingest_listings": (landing.stream_ingest_listings, landing_sql.STREAM_INGEST_LISTINGS_SQL),
    "stream_clean_listings": (landing.stream_clean_listings, landing_sql.STREAM_CLEAN_LISTINGS_SQL),
    "stream_run_counts": (landing.stream_run_counts, landing_sql.STREAM_RUN_COUNTS_SQL),
    "sink_documents": (feeds.sink_documents, feeds_sql.SINK_DOCUMENTS_SQL),
    "export_feeds": (feeds.export_feeds, feeds_sql.EXPORT_FEEDS_SQL),
    "publish_relational_tables": (feeds.publish_relational_tables, feeds_sql.PUBLISH_RELATIONAL_TABLES_SQL),
    "wide_table": (feeds.wide_table, store_sql.WIDE_TABLE_SQL),
    "latest_listing_snapshot": (snapshot.latest_listing_snapshot, feeds_sql.LATEST_LISTING_SNAPSHOT_SQL),
    "price_trend_by_city": (trends.price_trend_by_city, trends_sql.PRICE_TREND_BY_CITY_SQL),
    "listing_lifetime": (trends.listing_lifetime, trends_sql.LISTING_LIFETIME_SQL),
    "price_per_m2_outliers": (trends.price_per_m2_outliers, trends_sql.PRICE_PER_M2_OUTLIERS_SQL),
    "reposted_listings": (trends.reposted_listings, trends_sql.REPOSTED_LISTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize(
    "name",
    [
        "clean_listings",
        "listing_table",
        "parse_price",
        "quality_report",
        "route_rejects",
        "stream_ingest_listings",
        "stream_run_counts",
        "dedupe_store_records",
        "price_change_history",
        "new_and_delisted_per_run",
        "store_landing_reconcile",
        "latest_listing_snapshot",
        "district_price_stats",
        "price_trend_by_city",
        "listing_lifetime",
        "price_per_m2_outliers",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
