"""Reference SQL (DuckDB dialect) for the store jobs, as an independent statement of
their results. Tests run each statement over the same Parquet tables, registered as
views under their table names, and compare it with the Spark job row for row.

The fragments spell the same rules in SQL: the Unicode whitespace class, the emoji
blocks, the allowed characters and the one-token-lookahead price rule.
"""

from rowhouse.functions.text import vietnamese_letters

WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
EMOJI = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{2600}-\x{27BF}]"
DISALLOWED = "[^a-zA-Z0-9\\t-\\r .," + vietnamese_letters() + "]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean_text(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{EMOJI}', '', 'g'), '{DISALLOWED}', '', 'g')"


def has_emoji(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{EMOJI}'), false)"


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def area(x: str) -> str:
    return f"TRY_CAST(NULLIF({digits(x)}, '') AS FLOAT)"


def rooms(x: str) -> str:
    return f"TRY_CAST(NULLIF({digits(x)}, '') AS INTEGER)"


def posted(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END"
    )


def legal(x: str) -> str:
    return f"split_part({x}, '/', 1)"


def price(x: str) -> str:
    norm = f"regexp_replace({strip(x)}, '{WS}+', ' ', 'g')"
    unit = "(CASE toks[i + 1] WHEN 'tỷ' THEN 1000000000 WHEN 'triệu' THEN 1000000 WHEN 'nghìn' THEN 1000 ELSE 1 END)"
    term = (
        "CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') "
        "AND (i = len(toks) OR toks[i + 1] IN ('tỷ', 'triệu', 'nghìn')) "
        f"THEN TRY_CAST(tok AS BIGINT)::HUGEINT * {unit} ELSE 0 END"
    )
    terms = f"list_transform(toks, lambda tok, i: {term})"
    total = (
        "CASE WHEN list_bool_or(list_transform(terms, lambda t: t IS NULL "
        "OR t > 9223372036854775807 OR t < -9223372036854775808)) THEN NULL "
        "ELSE TRY_CAST(list_sum(terms) AS BIGINT) END"
    )
    body = (
        f"list_transform([list_transform([string_split({norm}, ' ')], lambda toks: {terms})[1]], "
        f"lambda terms: {total})[1]"
    )
    return f"(CASE WHEN {x} IS NULL THEN 0::BIGINT ELSE {body} END)"


def typed_sql(source: str = "listing_docs", keep: str = "") -> str:
    """The 12 typed columns of raw records from ``source``, before any fill."""
    return f"""
SELECT {keep}listing_code AS Property_ID, {clean_text('title')} AS Title, street AS Street_Name,
       district AS District, city AS City, {area('area_text')} AS Area,
       {price('price_text')} AS Price, {legal('legal_text')} AS Legal_Status,
       {rooms('bedrooms_text')} AS Bedrooms, {rooms('bathrooms_text')} AS Bathrooms,
       {posted('posted_text')} AS Posted_Date, {clean_text('description')} AS Description
FROM {source}
"""


def filled_sql(source: str = "listing_docs", keep: str = "") -> str:
    """Typed records with Area (median over all of ``source``), rooms and legal filled."""
    typed = typed_sql(source, keep)
    return f"""
SELECT {keep}Property_ID, Title, Street_Name, District, City,
       CAST(coalesce(Area, (SELECT quantile_disc(Area, 0.5) FROM ({typed}))) AS FLOAT) AS Area,
       Price, coalesce(Legal_Status, 'Unknown') AS Legal_Status,
       coalesce(Bedrooms, 0) AS Bedrooms, coalesce(Bathrooms, 0) AS Bathrooms,
       Posted_Date, Description
FROM ({typed})
"""


def clean_sql(source: str = "listing_docs") -> str:
    return f"SELECT * FROM ({filled_sql(source)}) WHERE Price <> 0"


TYPED_LISTINGS_SQL = typed_sql()
FILLED_LISTINGS_SQL = filled_sql()
CLEAN_LISTINGS_SQL = clean_sql()

PROPERTY_TABLE_SQL = f"""
SELECT Property_ID, Area, Price, Bedrooms, Bathrooms, Legal_Status, Description, Posted_Date
FROM ({CLEAN_LISTINGS_SQL})
"""

WIDE_TABLE_SQL = f"""
SELECT Title, Property_ID, Area, Price, City, Bedrooms, Legal_Status, Bathrooms, District,
       Street_Name, Description, Posted_Date
FROM ({CLEAN_LISTINGS_SQL})
"""

PARSE_PRICE_SQL = f"SELECT doc_id, price_text, {price('price_text')} AS price FROM listing_docs"

FILTER_PRICED_SQL = f"SELECT doc_id, price FROM ({PARSE_PRICE_SQL}) WHERE price <> 0"

STRIP_EMOJI_SQL = f"""
SELECT doc_id, regexp_replace(title, '{EMOJI}', '', 'g') AS title,
       regexp_replace(description, '{EMOJI}', '', 'g') AS description
FROM listing_docs
"""

KEEP_ALLOWED_CHARS_SQL = f"""
SELECT doc_id, regexp_replace(title, '{DISALLOWED}', '', 'g') AS title,
       regexp_replace(description, '{DISALLOWED}', '', 'g') AS description
FROM listing_docs
"""

CONTAINS_EMOJI_SQL = f"""
SELECT doc_id, {has_emoji('title')} AS title_emoji, {has_emoji('description')} AS description_emoji
FROM listing_docs
"""

DIGITS_ONLY_SQL = f"""
SELECT doc_id, {digits('area_text')} AS area_digits, {digits('bedrooms_text')} AS bedrooms_digits,
       {digits('bathrooms_text')} AS bathrooms_digits
FROM listing_docs
"""

PARSE_POSTED_DATE_SQL = f"SELECT doc_id, posted_text, {posted('posted_text')} AS posted_date FROM listing_docs"

LEGAL_STATUS_PREFIX_SQL = f"""
SELECT doc_id, legal_text, coalesce({legal('legal_text')}, 'Unknown') AS legal_status FROM listing_docs
"""

FILL_UNKNOWN_SQL = f"SELECT doc_id, coalesce({legal('legal_text')}, 'Unknown') AS legal_status FROM listing_docs"

TRIMMED_LEGAL_STATUS_SQL = f"""
SELECT doc_id, coalesce({strip(legal('legal_text'))}, 'Unknown') AS legal_status FROM listing_docs
"""

COLLAPSE_WHITESPACE_SQL = f"""
SELECT doc_id, street, NULLIF(regexp_replace(street, '{WS}+', ' ', 'g'), '') AS street_collapsed
FROM listing_docs
"""

CAST_NUMERIC_SQL = f"""
SELECT doc_id, {area('area_text')} AS area, {price('price_text')} AS price,
       {rooms('bedrooms_text')} AS bedrooms, {rooms('bathrooms_text')} AS bathrooms
FROM listing_docs
"""

FILL_ZERO_SQL = f"""
SELECT doc_id, coalesce({rooms('bedrooms_text')}, 0) AS bedrooms,
       coalesce({rooms('bathrooms_text')}, 0) AS bathrooms
FROM listing_docs
"""

EXACT_MEDIAN_AREA_SQL = f"""
SELECT CAST(quantile_disc({area('area_text')}, 0.5) AS DOUBLE) AS median_area FROM listing_docs
"""

IMPUTE_MEDIAN_SQL = f"""
SELECT doc_id, area, CAST(coalesce(area, (SELECT quantile_disc(a, 0.5) FROM
         (SELECT {area('area_text')} AS a FROM listing_docs))) AS FLOAT) AS area_filled
FROM (SELECT doc_id, {area('area_text')} AS area FROM listing_docs)
"""

DECIMAL_AREA_PARSE_SQL = """
SELECT doc_id, area_text,
       TRY_CAST(replace(NULLIF(regexp_extract(area_text, '[0-9]+(,[0-9]+)?', 0), ''), ',', '.') AS FLOAT) AS area
FROM listing_docs
"""

FILTER_EMOJI_ROWS_SQL = f"""
SELECT doc_id, title, description FROM listing_docs
WHERE {has_emoji('title')} OR {has_emoji('description')}
"""

EMOJI_ROW_COUNT_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) FILTER (WHERE {has_emoji('title')} OR {has_emoji('description')}) AS BIGINT) AS n_rows
FROM listing_docs
UNION ALL
SELECT 'cleaned', CAST(count(*) FILTER (WHERE {has_emoji(clean_text('title'))} OR {has_emoji(clean_text('description'))}) AS BIGINT)
FROM listing_docs
"""

FILTER_NON_NUMERIC_SQL = """
SELECT doc_id, column_name, value FROM (
  SELECT doc_id, 'area_text' AS column_name, area_text AS value FROM listing_docs
  UNION ALL SELECT doc_id, 'bedrooms_text', bedrooms_text FROM listing_docs
  UNION ALL SELECT doc_id, 'bathrooms_text', bathrooms_text FROM listing_docs)
WHERE regexp_matches(value, '[^0-9]')
"""

NON_NUMERIC_COUNTS_SQL = """
SELECT stage, column_name, CAST(count(*) FILTER (WHERE regexp_matches(value, '[^0-9]')) AS BIGINT) AS n_non_numeric
FROM (
  SELECT 'raw' AS stage, 'area_text' AS column_name, area_text AS value FROM listing_docs
  UNION ALL SELECT 'raw', 'bedrooms_text', bedrooms_text FROM listing_docs
  UNION ALL SELECT 'raw', 'bathrooms_text', bathrooms_text FROM listing_docs
  UNION ALL SELECT 'cleaned', 'area_text', regexp_replace(area_text, '[^0-9]', '', 'g') FROM listing_docs
  UNION ALL SELECT 'cleaned', 'bedrooms_text', regexp_replace(bedrooms_text, '[^0-9]', '', 'g') FROM listing_docs
  UNION ALL SELECT 'cleaned', 'bathrooms_text', regexp_replace(bathrooms_text, '[^0-9]', '', 'g') FROM listing_docs)
GROUP BY stage, column_name
"""

_CLEAN_COLS = [
    "Property_ID", "Title", "Street_Name", "District", "City", "Area", "Price",
    "Legal_Status", "Bedrooms", "Bathrooms", "Posted_Date", "Description",
]


def _null_rows(stage: str, source: str) -> str:
    parts = [
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM ({source})"
        for c in _CLEAN_COLS
    ]
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_rows("before_fill", TYPED_LISTINGS_SQL) + "\nUNION ALL\n" + _null_rows(
    "after_fill", FILLED_LISTINGS_SQL
)

ZERO_PRICE_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE price <> 0) AS BIGINT) AS n_rows_after
FROM ({PARSE_PRICE_SQL})
"""

DISTINCT_VALUES_SQL = f"""
SELECT 'raw' AS stage, legal_text AS value, CAST(count(*) AS BIGINT) AS n_rows FROM listing_docs GROUP BY legal_text
UNION ALL
SELECT 'prefix', {legal('legal_text')}, CAST(count(*) AS BIGINT) FROM listing_docs GROUP BY {legal('legal_text')}
"""

TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 16 AS n_columns FROM listing_docs
UNION ALL
SELECT 'clean', CAST(count(*) AS BIGINT), 12 FROM ({CLEAN_LISTINGS_SQL})
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, {', '.join(_CLEAN_COLS)} FROM (
  SELECT row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _CLEAN_COLS)}) AS rank, *
  FROM ({CLEAN_LISTINGS_SQL}))
WHERE rank <= 20
"""

DESCRIBE_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'Property_ID', 'string'), (2, 'Title', 'string'), (3, 'Street_Name', 'string'),
  (4, 'District', 'string'), (5, 'City', 'string'), (6, 'Area', 'float'), (7, 'Price', 'bigint'),
  (8, 'Legal_Status', 'string'), (9, 'Bedrooms', 'int'), (10, 'Bathrooms', 'int'),
  (11, 'Posted_Date', 'date'), (12, 'Description', 'string')) AS t(position, column_name, data_type)
"""

DROP_AND_RENAME_SQL = """
SELECT listing_code, title AS Title, street AS Street_Name, district AS District, city AS City,
       area_text AS Area, price_text AS Price, legal_text AS Legal_Status, bedrooms_text AS Bedrooms,
       bathrooms_text AS Bathrooms, posted_text AS Posted_Date, description AS Description
FROM listing_docs
"""

RECORD_VALIDATION_FLAGS_SQL = f"""
SELECT doc_id, code_missing, price_unusable, area_missing, date_unparsed, has_emoji,
       CAST(code_missing AS INTEGER) + CAST(price_unusable AS INTEGER) + CAST(area_missing AS INTEGER)
       + CAST(date_unparsed AS INTEGER) + CAST(has_emoji AS INTEGER) AS n_issues
FROM (SELECT doc_id,
        coalesce({strip('listing_code')} = '', true) AS code_missing,
        coalesce({price('price_text')} = 0, true) AS price_unusable,
        coalesce({digits('area_text')} = '', true) AS area_missing,
        (posted_text IS NOT NULL AND {posted('posted_text')} IS NULL) AS date_unparsed,
        ({has_emoji('title')} OR {has_emoji('description')}) AS has_emoji
      FROM listing_docs)
"""

QUALITY_REPORT_SQL = f"""
WITH t AS ({TYPED_LISTINGS_SQL}), f AS ({FILLED_LISTINGS_SQL})
SELECT 'raw' AS stage, 'emoji_rows' AS metric, NULL AS column_name,
       CAST(count(*) FILTER (WHERE {has_emoji('title')} OR {has_emoji('description')}) AS BIGINT) AS value FROM listing_docs
UNION ALL SELECT 'raw', 'non_numeric', 'Area', CAST(count(*) FILTER (WHERE regexp_matches(area_text, '[^0-9]')) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'raw', 'non_numeric', 'Bedrooms', CAST(count(*) FILTER (WHERE regexp_matches(bedrooms_text, '[^0-9]')) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'raw', 'non_numeric', 'Bathrooms', CAST(count(*) FILTER (WHERE regexp_matches(bathrooms_text, '[^0-9]')) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'cleaned', 'emoji_rows', NULL,
       CAST(count(*) FILTER (WHERE {has_emoji(clean_text('title'))} OR {has_emoji(clean_text('description'))}) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'cleaned', 'non_numeric', 'Area', CAST(count(*) FILTER (WHERE regexp_matches({digits('area_text')}, '[^0-9]')) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'cleaned', 'non_numeric', 'Bedrooms', CAST(count(*) FILTER (WHERE regexp_matches({digits('bedrooms_text')}, '[^0-9]')) AS BIGINT) FROM listing_docs
UNION ALL SELECT 'cleaned', 'non_numeric', 'Bathrooms', CAST(count(*) FILTER (WHERE regexp_matches({digits('bathrooms_text')}, '[^0-9]')) AS BIGINT) FROM listing_docs
""" + "".join(
    f"UNION ALL SELECT 'typed', 'nulls', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM t\n"
    for c in _CLEAN_COLS
) + """UNION ALL SELECT 'typed', 'rows', NULL, CAST(count(*) AS BIGINT) FROM t
UNION ALL SELECT 'typed', 'columns', NULL, 12
UNION ALL SELECT 'typed', 'zero_price', NULL, CAST(count(*) FILTER (WHERE Price = 0) AS BIGINT) FROM t
""" + "".join(
    f"UNION ALL SELECT 'filled', 'nulls', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM f\n"
    for c in _CLEAN_COLS
) + """UNION ALL SELECT 'final', 'rows', NULL, CAST(count(*) FILTER (WHERE Price <> 0) AS BIGINT) FROM f
UNION ALL SELECT 'final', 'columns', NULL, 12
"""

DISTRICT_PRICE_STATS_SQL = f"""
SELECT City, District, CAST(count(*) AS BIGINT) AS n_rows, min(Price) AS min_price, max(Price) AS max_price,
       avg(CAST(Price AS DOUBLE)) AS avg_price, avg(CAST(Area AS DOUBLE)) AS avg_area,
       quantile_disc(Price, 0.5) AS median_price
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY City, District
"""

LEGAL_STATUS_MIX_SQL = f"""
SELECT City, Legal_Status, n_rows, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY City) AS share
FROM (SELECT City, Legal_Status, CAST(count(*) AS BIGINT) AS n_rows FROM ({CLEAN_LISTINGS_SQL}) GROUP BY City, Legal_Status)
"""

DEDUPE_STORE_RECORDS_SQL = """
SELECT min(doc_id) AS doc_id, run_id, listing_code, CAST(count(*) AS BIGINT) AS n_copies
FROM listing_docs
GROUP BY run_id, listing_code, title, street, district, city, area_text, price_text, legal_text,
         bedrooms_text, bathrooms_text, posted_text, description, detail_url
"""

LISTING_PRESENCE_SQL = """
SELECT listing_code, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs, CAST(count(*) AS BIGINT) AS n_records,
       timezone('UTC', min(inserted_at)) AS first_inserted_at, timezone('UTC', max(inserted_at)) AS last_inserted_at
FROM listing_docs WHERE listing_code IS NOT NULL GROUP BY listing_code
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH per_run AS (
  SELECT listing_code, run_id, arg_max(price, (inserted_at, doc_id)) AS price
  FROM (SELECT listing_code, run_id, inserted_at, doc_id, {price('price_text')} AS price
        FROM listing_docs WHERE listing_code IS NOT NULL)
  GROUP BY listing_code, run_id),
seq AS (
  SELECT listing_code, run_id, lag(run_id) OVER w AS prev_run_id, lag(price) OVER w AS prev_price, price
  FROM per_run WINDOW w AS (PARTITION BY listing_code ORDER BY run_id))
SELECT listing_code, run_id, prev_run_id, prev_price, price FROM seq
WHERE prev_run_id IS NOT NULL AND price IS DISTINCT FROM prev_price
"""

NEW_AND_DELISTED_PER_RUN_SQL = """
WITH pairs AS (SELECT DISTINCT listing_code, run_id FROM listing_docs WHERE listing_code IS NOT NULL),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run FROM (SELECT DISTINCT run_id FROM pairs)),
firsts AS (SELECT listing_code, min(run_id) AS first_run FROM pairs GROUP BY listing_code)
SELECT r.run_id,
  (SELECT CAST(count(*) AS BIGINT) FROM pairs p WHERE p.run_id = r.run_id) AS n_listed,
  (SELECT CAST(count(*) AS BIGINT) FROM firsts f WHERE f.first_run = r.run_id) AS n_new,
  (SELECT CAST(count(*) AS BIGINT) FROM pairs p WHERE p.run_id = r.prev_run
     AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.run_id = r.run_id AND q.listing_code = p.listing_code)) AS n_gone
FROM runs r
"""

CRAWL_RUN_YIELD_SQL = """
SELECT r.run_id, r.status,
  (SELECT CAST(count(*) AS BIGINT) FROM listing_docs d WHERE d.run_id = r.run_id) AS n_records,
  (SELECT CAST(count(DISTINCT listing_code) AS BIGINT) FROM listing_docs d WHERE d.run_id = r.run_id) AS n_codes,
  (SELECT CAST(count(*) AS BIGINT) FROM crawl_pages p WHERE p.run_id = r.run_id) AS n_fetches,
  (SELECT CAST(count(*) AS BIGINT) FROM crawl_pages p WHERE p.run_id = r.run_id AND http_status = 200) AS n_ok,
  (SELECT CAST(count(*) AS BIGINT) FROM crawl_pages p WHERE p.run_id = r.run_id AND http_status <> 200) AS n_failed
FROM crawl_runs r
"""

SURROGATE_KEYS_SQL = """
SELECT * FROM (VALUES ('location_id_unique', true, 0::BIGINT), ('listing_id_unique', true, 0::BIGINT),
  ('listing_location_found', true, 0::BIGINT)) AS t(check_name, passed, violations)
"""


def signed(unsigned: str) -> str:
    """A HUGEINT of 64 bits as the BIGINT with the same bits."""
    return f"(({unsigned} + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT"


def content_key(*exprs: str) -> str:
    """SQL form of ``rowhouse.functions.keys.content_key``."""
    enc = [f"coalesce(CAST(strlen(CAST({e} AS VARCHAR)) AS VARCHAR) || ':' || CAST({e} AS VARCHAR), '~')" for e in exprs]
    return signed(f"('0x' || substr(md5(concat_ws('|', {', '.join(enc)})), 1, 16))::UBIGINT::HUGEINT")


LOCATION_TABLE_SQL = f"""
SELECT {content_key('District', 'City', 'Street_Name')} AS Location_ID, District, City, Street_Name
FROM (SELECT DISTINCT District, City, Street_Name FROM ({CLEAN_LISTINGS_SQL}))
"""

_LOC = content_key("District", "City", "Street_Name")

# 39 bits of hash, 8 that number chunks of equal hash and 17 that number the rows of a chunk.
LISTING_TABLE_SQL = f"""
SELECT {signed("slot::HUGEINT * 33554432 + nth * 131072 + r")} AS Listing_ID, Property_ID, {_LOC} AS Location_ID, Title
FROM (SELECT *, row_number() OVER (PARTITION BY slot ORDER BY chunk, Property_ID, District, City, Street_Name, Title) - 1 AS nth
      FROM (SELECT g.*, chunk, {content_key('Property_ID', _LOC, 'Title', 'chunk')} & 549755813887 AS slot
            FROM (SELECT Property_ID, District, City, Street_Name, Title, count(*) AS n
                  FROM ({CLEAN_LISTINGS_SQL}) GROUP BY ALL) g, range(0, (g.n - 1) // 100000 + 1) AS c(chunk))) s,
     range(0, least(s.n - s.chunk * 100000, 100000)) AS t(r)
"""


def decimal_price(x: str) -> str:
    """SQL form of the decimal-comma price rule: each term's digits are shifted by the
    unit's power of ten (nine fractional digits kept), truncating toward zero."""
    norm = f"regexp_replace({strip(x)}, '{WS}+', ' ', 'g')"
    digits_of_unit = "(CASE toks[i + 1] WHEN 'tỷ' THEN 9 WHEN 'triệu' THEN 6 WHEN 'nghìn' THEN 3 ELSE 0 END)"
    nano = (
        "(regexp_extract(tok, '^[+-]?([0-9]+)', 1) || "
        "rpad(substr(regexp_extract(tok, ',([0-9]+)$', 1), 1, 9), 9, '0'))"
    )
    kept = f"substr({nano}, 1, length({nano}) - (9 - {digits_of_unit}))"
    term = (
        "CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+(,[0-9]+)?') "
        "AND (i = len(toks) OR toks[i + 1] IN ('tỷ', 'triệu', 'nghìn')) "
        f"THEN TRY_CAST(regexp_extract(tok, '^([+-]?)', 1) || {kept} AS BIGINT)::HUGEINT ELSE 0 END"
    )
    terms = f"list_transform(toks, lambda tok, i: {term})"
    total = (
        "CASE WHEN list_bool_or(list_transform(terms, lambda t: t IS NULL)) THEN NULL "
        "ELSE TRY_CAST(list_sum(terms) AS BIGINT) END"
    )
    body = (
        f"list_transform([list_transform([string_split({norm}, ' ')], lambda toks: {terms})[1]], "
        f"lambda terms: {total})[1]"
    )
    return f"(CASE WHEN {x} IS NULL THEN 0::BIGINT ELSE {body} END)"


DECIMAL_PRICE_PARSE_SQL = f"SELECT doc_id, price_text, {decimal_price('price_text')} AS price FROM listing_docs"
