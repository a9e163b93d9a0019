"""Reference SQL (DuckDB dialect) for the trend jobs."""

from rowhouse.plans.store_sql import typed_sql

PRICE_TREND_BY_CITY_SQL = f"""
WITH t AS (SELECT * FROM ({typed_sql(keep="run_id, ")}) WHERE Price <> 0)
SELECT run_id, City, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT Property_ID) AS BIGINT) AS n_listings,
       quantile_disc(Price, 0.5) AS median_price,
       quantile_disc(CASE WHEN Area > 0 THEN CAST(Price AS DOUBLE) / CAST(Area AS DOUBLE) END, 0.5) AS median_price_per_m2
FROM t GROUP BY run_id, City
"""

LISTING_LIFETIME_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS pos FROM (SELECT DISTINCT run_id FROM listing_docs)),
pairs AS (SELECT listing_code, run_id, min(inserted_at) AS f, max(inserted_at) AS l
          FROM listing_docs WHERE listing_code IS NOT NULL GROUP BY ALL)
SELECT listing_code, min(p.run_id) AS first_run_id, max(p.run_id) AS last_run_id, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(max(pos) - min(pos) + 1 - count(*) AS BIGINT) AS n_missed_runs,
       max(p.run_id) = (SELECT max(run_id) FROM listing_docs) AS still_listed,
       (epoch_us(max(l)) - epoch_us(min(f))) / 86400000000.0 AS days_listed
FROM pairs p JOIN runs USING (run_id) GROUP BY listing_code
"""

PRICE_PER_M2_OUTLIERS_SQL = f"""
WITH p AS (
  SELECT run_id, City, Property_ID, Price, Area, CAST(Price AS DOUBLE) / CAST(Area AS DOUBLE) AS price_per_m2
  FROM ({typed_sql(keep="run_id, ")}) WHERE Price <> 0 AND Area > 0),
m AS (SELECT run_id, City, quantile_disc(price_per_m2, 0.5) AS median_price_per_m2 FROM p GROUP BY ALL),
d AS (SELECT p.*, m.median_price_per_m2 FROM p JOIN m ON p.run_id = m.run_id AND p.City IS NOT DISTINCT FROM m.City),
mad AS (SELECT run_id, City, quantile_disc(abs(price_per_m2 - median_price_per_m2), 0.5) AS mad FROM d GROUP BY ALL)
SELECT d.run_id, d.City, Property_ID, Price, Area, price_per_m2, median_price_per_m2, mad,
       abs(price_per_m2 - median_price_per_m2) / mad AS score
FROM d JOIN mad ON d.run_id = mad.run_id AND d.City IS NOT DISTINCT FROM mad.City
WHERE mad > 0 AND abs(price_per_m2 - median_price_per_m2) > 5.0 * mad
"""

REPOSTED_LISTINGS_SQL = f"""
WITH t AS (SELECT * FROM ({typed_sql(keep="run_id, ")}) WHERE Property_ID IS NOT NULL),
c AS (SELECT run_id, Title, Street_Name, District, City, Area, Property_ID, CAST(count(*) AS BIGINT) AS n_records
      FROM t GROUP BY ALL),
g AS (SELECT run_id, Title, Street_Name, District, City, Area, CAST(count(*) AS BIGINT) AS n_codes
      FROM c GROUP BY ALL HAVING count(*) > 1)
SELECT c.run_id, c.Title, c.Street_Name, c.District, c.City, c.Area, c.Property_ID, c.n_records, g.n_codes
FROM c JOIN g ON c.run_id = g.run_id AND c.Title IS NOT DISTINCT FROM g.Title
  AND c.Street_Name IS NOT DISTINCT FROM g.Street_Name AND c.District IS NOT DISTINCT FROM g.District
  AND c.City IS NOT DISTINCT FROM g.City AND c.Area IS NOT DISTINCT FROM g.Area
"""
