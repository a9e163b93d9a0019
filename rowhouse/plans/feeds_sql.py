"""Reference SQL (DuckDB dialect) for the feed, sink and publishing jobs: what the
targets hold after the writes."""

from rowhouse.plans.store_sql import (
    LISTING_TABLE_SQL,
    LOCATION_TABLE_SQL,
    PROPERTY_TABLE_SQL,
    filled_sql,
)

SINK_DOCUMENTS_SQL = "SELECT doc_id, CAST(count(*) * 2 AS BIGINT) AS n_copies FROM listing_docs GROUP BY doc_id"

EXPORT_FEEDS_SQL = """
SELECT 'csv' AS feed, CAST(count(*) AS BIGINT) AS rows_written FROM listing_docs
UNION ALL SELECT 'json', CAST(count(*) AS BIGINT) FROM listing_docs
"""

PUBLISH_RELATIONAL_TABLES_SQL = f"""
SELECT 'property' AS table_name, true AS ok, CAST(count(*) AS BIGINT) AS rows_written, CAST(NULL AS VARCHAR) AS error FROM ({PROPERTY_TABLE_SQL})
UNION ALL SELECT 'location', true, CAST(count(*) AS BIGINT), NULL FROM ({LOCATION_TABLE_SQL})
UNION ALL SELECT 'listing', true, CAST(count(*) AS BIGINT), NULL FROM ({LISTING_TABLE_SQL})
"""

SCAN_DOCUMENTS_SQL = """
SELECT doc_id, run_id, timezone('UTC', inserted_at) AS inserted_at, listing_code, title, street, district, city, area_text, price_text,
       legal_text, bedrooms_text, bathrooms_text, posted_text, description, detail_url
FROM listing_docs
"""

UPSERT_LOCATION_DIMENSION_SQL = LOCATION_TABLE_SQL

_KEPT = """(SELECT * FROM listing_docs WHERE listing_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_code ORDER BY inserted_at DESC, doc_id DESC) = 1)"""

LATEST_LISTING_SNAPSHOT_SQL = f"""
SELECT Property_ID, run_id, timezone('UTC', inserted_at) AS inserted_at, Title, Street_Name, District, City, Area, Price, Legal_Status,
       Bedrooms, Bathrooms, Posted_Date, Description
FROM ({filled_sql(_KEPT, keep="run_id, inserted_at, ")})
"""
