"""Reference SQL (DuckDB dialect) for the landing jobs."""

from rowhouse.plans.store_sql import WS, clean_sql, strip
from rowhouse.schema import FEED_KEYS, RAW_FIELDS

_RUN = "TRY_CAST(regexp_extract(file_name, 'run=([0-9]+)', 1) AS BIGINT)"
_VALID = "coalesce(json_valid(payload), false)"
_OBJECT = f"(CASE WHEN {_VALID} THEN json_type(payload) END = 'OBJECT')"
_CODE = f"(CASE WHEN {_VALID} THEN json_extract_string(payload, '$.\"Mã_tin\"') END)"
_CODE_TYPE = f"(CASE WHEN {_VALID} THEN json_type(payload, '$.\"Mã_tin\"') END)"

ROUTE_REJECTS_SQL = f"""
SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, reason IS NULL AS accepted, reason FROM (
  SELECT file_name, line_no, arrived_at,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '{WS}*') THEN 'empty'
         WHEN NOT coalesce({_OBJECT}, false) THEN 'not_json_object'
         WHEN {_CODE} IS NULL OR {strip(_CODE)} = '' THEN 'missing_listing_code' END AS reason
  FROM landing_records)
"""

LANDING_LATE_FILES_SQL = f"""
SELECT f.file_name, f.run_id, timezone('UTC', r.ended_at) AS ended_at, timezone('UTC', f.first_arrived_at) AS first_arrived_at,
       (epoch_us(f.first_arrived_at) - epoch_us(r.ended_at)) / 3600000000.0 AS hours_late
FROM (SELECT file_name, min(arrived_at) AS first_arrived_at, {_RUN} AS run_id FROM landing_records GROUP BY file_name) f
JOIN crawl_runs r ON r.run_id = f.run_id
WHERE r.ended_at IS NOT NULL AND epoch_us(f.first_arrived_at) - epoch_us(r.ended_at) > 86400000000::BIGINT
"""

STORE_LANDING_RECONCILE_SQL = f"""
WITH land AS (
  SELECT DISTINCT {_RUN} AS run_id, {_CODE} AS code FROM landing_records
  WHERE coalesce({_OBJECT}, false) AND {_CODE_TYPE} = 'VARCHAR' AND {_CODE} <> ''),
store AS (SELECT DISTINCT run_id, listing_code AS code FROM listing_docs WHERE listing_code IS NOT NULL),
runs AS (SELECT DISTINCT run_id FROM listing_docs INTERSECT SELECT DISTINCT {_RUN} FROM landing_records)
SELECT r.run_id,
  (SELECT CAST(count(*) AS BIGINT) FROM store s WHERE s.run_id = r.run_id) AS n_store,
  (SELECT CAST(count(*) AS BIGINT) FROM land l WHERE l.run_id = r.run_id) AS n_landing,
  (SELECT CAST(count(*) AS BIGINT) FROM store s JOIN land l USING (run_id, code) WHERE s.run_id = r.run_id) AS n_both,
  (SELECT CAST(count(*) AS BIGINT) FROM store s WHERE s.run_id = r.run_id
     AND NOT EXISTS (SELECT 1 FROM land l WHERE l.run_id = s.run_id AND l.code = s.code)) AS n_store_only,
  (SELECT CAST(count(*) AS BIGINT) FROM land l WHERE l.run_id = r.run_id
     AND NOT EXISTS (SELECT 1 FROM store s WHERE s.run_id = l.run_id AND s.code = l.code)) AS n_landing_only
FROM runs r
"""


def _field(key: str) -> str:
    return f"json_extract_string(payload, '$.\"{key}\"')"


STREAM_INGEST_LISTINGS_SQL = f"""
SELECT file_name, line_no, timezone('UTC', first_arrived_at) AS first_arrived_at,
       {", ".join(f"{_field(k)} AS {raw}" for k, raw in zip(FEED_KEYS, RAW_FIELDS))}
FROM (SELECT file_name, line_no, min(arrived_at) AS first_arrived_at, arg_min(payload, arrived_at) AS payload
      FROM landing_records
      WHERE NOT (payload IS NULL OR regexp_full_match(payload, '{WS}*')) AND coalesce({_OBJECT}, false)
      GROUP BY file_name, line_no)
"""

STREAM_CLEAN_LISTINGS_SQL = clean_sql(f"({STREAM_INGEST_LISTINGS_SQL})")

STREAM_RUN_COUNTS_SQL = f"""
WITH first AS (
  SELECT file_name, line_no, arg_min(reason, arrived_at) AS reason
  FROM ({ROUTE_REJECTS_SQL}) GROUP BY file_name, line_no),
counts AS (
  SELECT {_RUN} AS run_id, CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_accepted,
         CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected
  FROM first GROUP BY ALL),
arrivals AS (SELECT {_RUN} AS run_id, max(arrived_at) AS last_arrived_at FROM landing_records GROUP BY ALL)
SELECT c.run_id, n_lines, n_accepted, n_rejected, timezone('UTC', last_arrived_at) AS last_arrived_at FROM counts c JOIN arrivals a USING (run_id)
"""
