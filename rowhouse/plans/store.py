"""Jobs over the listing document store (``listing_docs``).

Each job reads the store from ``data_dir`` and returns a DataFrame; row-level jobs are
one projection over the scan, so Spark reads only the columns they use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.functions import text, values
from rowhouse.operators import cleaning, history, medians, model, quality, stats
from rowhouse.schema import CLEAN_COLUMNS
from rowhouse.session import staged
from rowhouse.sources.documents import read_stored_names
from rowhouse.sources.tables import crawl_pages, crawl_runs, listing_docs


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_docs(spark, data_dir)


# --- cleaning and the relational model -------------------------------------------


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned, imputed listings; rows without a usable price are dropped."""
    return cleaning.clean_listings(_docs(spark, data_dir))


def clean_collection(spark: SparkSession, path: str) -> DataFrame:
    """The clean listing table of a JSON-lines collection under the crawler's own field names.

    Cleaning reads its input more than once, so the documents are parsed into a table first."""
    return cleaning.clean_listings(staged(read_stored_names(spark, path), "collection"))


def property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property table: one row per clean listing (no deduplication, so Property_ID may be
    null or repeated) with area, price, rooms, legal status, description and posting
    date."""
    return model.property_table(clean_listings(spark, data_dir))


def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: one row per distinct (District, City, Street_Name) of the clean
    listings, with a content-derived 64-bit Location_ID."""
    return model.location_table(clean_listings(spark, data_dir))


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing fact table: one row per clean listing linking its Property_ID to its
    Location_ID, with the title and a content-derived Listing_ID."""
    return model.listing_table(clean_listings(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness and consistency checks of the generated keys."""
    groups = model.listing_groups(clean_listings(spark, data_dir))
    return model.key_checks(model.location_table_from_groups(groups), model.listing_table_from_groups(groups))


def drop_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without store columns, under their published English names."""
    docs = _docs(spark, data_dir)
    return cleaning.rename_columns(cleaning.drop_columns(docs))


# --- row-level steps --------------------------------------------------------------


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worded price of every stored record in whole đồng ('3 tỷ 500 triệu' is
    3,500,000,000); 0 when missing or unreadable, null on 64-bit overflow."""
    return _docs(spark, data_dir).select(
        "doc_id", "price_text", values.parse_price(F.col("price_text")).alias("price")
    )


def decimal_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in price reading that accepts a decimal comma ('2,5 tỷ' is 2,500,000,000)
    instead of discarding such prices."""
    return _docs(spark, data_dir).select(
        "doc_id", "price_text", values.parse_price_decimal(F.col("price_text")).alias("price")
    )


def decimal_area_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in area reading: the first number with an optional decimal comma ('52,5 m²' is
    52.5) instead of all digits run together."""
    return _docs(spark, data_dir).select(
        "doc_id", "area_text", values.area_decimal(F.col("area_text")).alias("area")
    )


def legal_status_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal status reduced to its first alternative (text before the first '/',
    untrimmed), 'Unknown' when missing."""
    return _docs(spark, data_dir).select(
        "doc_id",
        "legal_text",
        F.coalesce(text.legal_status_prefix(F.col("legal_text")), F.lit("Unknown")).alias(
            "legal_status"
        ),
    )


def trimmed_legal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in legal status: the first alternative with surrounding whitespace removed, so
    variants that differ only by spaces merge."""
    return _docs(spark, data_dir).select(
        "doc_id",
        F.coalesce(text.legal_status_prefix(F.col("legal_text"), trim=True), F.lit("Unknown")).alias(
            "legal_status"
        ),
    )


def fill_unknown(
    spark: SparkSession, data_dir: str, columns=("legal_status",), label: str = "Unknown"
) -> DataFrame:
    """Legal status prefix with missing values labelled (default 'Unknown'); empty text
    stays empty. ``columns`` names the columns to fill."""
    typed = _docs(spark, data_dir).select(
        "doc_id", text.legal_status_prefix(F.col("legal_text")).alias("legal_status")
    )
    return typed.fillna(label, list(columns))


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and descriptions with the emoji blocks removed and nothing else changed."""
    return _docs(spark, data_dir).select(
        "doc_id",
        text.strip_emoji(F.col("title")).alias("title"),
        text.strip_emoji(F.col("description")).alias("description"),
    )


def keep_allowed_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and descriptions reduced to Vietnamese and ASCII letters, digits, whitespace,
    '.' and ','."""
    return _docs(spark, data_dir).select(
        "doc_id",
        text.keep_allowed_chars(F.col("title")).alias("title"),
        text.keep_allowed_chars(F.col("description")).alias("description"),
    )


def contains_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, whether the raw title and description contain an emoji (false for
    missing text)."""
    return _docs(spark, data_dir).select(
        "doc_id",
        text.contains_emoji(F.col("title")).alias("title_emoji"),
        text.contains_emoji(F.col("description")).alias("description_emoji"),
    )


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ASCII digits of the area and room-count text of every record (decimal separators
    dropped)."""
    return _docs(spark, data_dir).select(
        "doc_id",
        text.digits_only(F.col("area_text")).alias("area_digits"),
        text.digits_only(F.col("bedrooms_text")).alias("bedrooms_digits"),
        text.digits_only(F.col("bathrooms_text")).alias("bathrooms_digits"),
    )


def parse_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date of every record when the text is exactly dd/MM/yyyy and a real date;
    null otherwise."""
    return _docs(spark, data_dir).select(
        "doc_id", "posted_text", values.parse_posted_date(F.col("posted_text")).alias("posted_date")
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street text with each whitespace run turned into one space; empty text becomes null."""
    return _docs(spark, data_dir).select(
        "doc_id", "street", text.collapse_whitespace(F.col("street")).alias("street_collapsed")
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area (float), price (bigint) and room counts (int) typed from the cleaned text, null
    when empty or out of range; nothing filled."""
    return _docs(spark, data_dir).select(
        "doc_id",
        values.area_from_digits(F.col("area_text")).alias("area"),
        values.parse_price(F.col("price_text")).alias("price"),
        values.rooms_from_digits(F.col("bedrooms_text")).alias("bedrooms"),
        values.rooms_from_digits(F.col("bathrooms_text")).alias("bathrooms"),
    )


def fill_zero(spark: SparkSession, data_dir: str, columns=("bedrooms", "bathrooms")) -> DataFrame:
    """Room counts with missing values set to 0 (``columns`` names the columns to fill)."""
    typed = _docs(spark, data_dir).select(
        "doc_id",
        values.rooms_from_digits(F.col("bedrooms_text")).alias("bedrooms"),
        values.rooms_from_digits(F.col("bathrooms_text")).alias("bathrooms"),
    )
    return typed.fillna(0, list(columns))


def exact_median_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact lower median of the stored areas (the value used to fill missing areas),
    over all records."""
    areas = _docs(spark, data_dir).select(values.area_from_digits(F.col("area_text")).alias("area"))
    med = medians.global_lower_median(areas, "area", "median_area")
    return med.select(F.col("median_area").cast("double"))


def approx_median_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median area for large stores, within 1% of the rank."""
    areas = _docs(spark, data_dir).select(values.area_from_digits(F.col("area_text")).alias("area"))
    med = medians.approx_median(areas, "area", rank_error=0.01, name="median_area")
    return med.select(F.col("median_area").cast("double"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area with nulls filled by the exact lower median of all records' areas."""
    areas = _docs(spark, data_dir).select(
        "doc_id", values.area_from_digits(F.col("area_text")).alias("area")
    )
    med = medians.global_lower_median(areas, "area", "m").select(F.col("m").cast("float")).scalar()
    return areas.select("doc_id", "area", F.coalesce(F.col("area"), med).alias("area_filled"))


def filter_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose parsed price is neither 0 nor null (negative prices stay), with the
    price."""
    priced = _docs(spark, data_dir).select(
        "doc_id", values.parse_price(F.col("price_text")).alias("price")
    )
    return cleaning.filter_priced(priced, "price")


def record_validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, one flag per data problem the cleaning handles, and their count."""
    docs = _docs(spark, data_dir)
    price = values.parse_price(F.col("price_text"))
    area_digits = text.digits_only(F.col("area_text"))
    flags = {
        "code_missing": F.coalesce(text.strip_ws(F.col("listing_code")) == "", F.lit(True)),
        "price_unusable": F.coalesce(price == 0, F.lit(True)),
        "area_missing": F.coalesce(area_digits == "", F.lit(True)),
        "date_unparsed": F.col("posted_text").isNotNull()
        & values.parse_posted_date(F.col("posted_text")).isNull(),
        "has_emoji": quality.any_emoji(),
    }
    n_issues = sum((F.col(k).cast("int") for k in flags), F.lit(0))
    return docs.select("doc_id", *[v.alias(k) for k, v in flags.items()]).withColumn(
        "n_issues", n_issues.cast("int")
    )


# --- quality profile ----------------------------------------------------------------


def filter_emoji_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose title or description contains an emoji."""
    return quality.filter_emoji_rows(_docs(spark, data_dir)).select("doc_id", "title", "description")


def emoji_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with an emoji in title or description, before and after text cleaning
    (expected 0 after)."""
    docs = _docs(spark, data_dir)
    cleaned = F.col("title"), F.col("description")
    counts = docs.agg(
        F.count_if(quality.any_emoji()).alias("raw"),
        F.count_if(
            text.contains_emoji(text.clean_text(cleaned[0]))
            | text.contains_emoji(text.clean_text(cleaned[1]))
        ).alias("cleaned"),
    )
    return counts.unpivot([], ["raw", "cleaned"], "stage", "n_rows").select(
        "stage", F.col("n_rows").cast("bigint")
    )


def filter_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and column whose area or room-count text holds a non-digit."""
    return quality.filter_non_numeric(_docs(spark, data_dir))


def non_numeric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, records whose area or room-count text holds a non-digit, raw and after
    digit keeping (expected 0 after)."""
    docs = _docs(spark, data_dir)
    cols = list(quality.NUMERIC_TEXT)
    raw = quality.non_numeric_counts(docs, cols).withColumn("stage", F.lit("raw"))
    cleaned_view = docs.select(*[text.digits_only(F.col(c)).alias(c) for c in cols])
    cleaned = quality.non_numeric_counts(cleaned_view, cols).withColumn("stage", F.lit("cleaned"))
    return raw.unionByName(cleaned).select("stage", "column_name", "n_non_numeric")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Text cleaning maps null to null and text to text, so it is skipped for counting.
    """Nulls per column of the typed listing table before and after the fills (one
    aggregation pass)."""
    typed = cleaning.typed_listings(_docs(spark, data_dir), clean_text=False)
    return quality.null_profile(typed)


def zero_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose parsed price is 0 or null (the rows the price filter removes) and the
    rows that remain."""
    price = values.parse_price(F.col("price_text"))
    return _docs(spark, data_dir).agg(
        F.count_if(price == 0).alias("n_zero"),
        F.count_if(price.isNull()).alias("n_null"),
        F.count_if(price != 0).alias("n_rows_after"),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct legal statuses with their record counts, raw and after reducing to the
    first alternative."""
    docs = _docs(spark, data_dir)
    raw = quality.distinct_values(docs, "legal_text").withColumn("stage", F.lit("raw"))
    prefix_view = docs.select(text.legal_status_prefix(F.col("legal_text")).alias("legal_text"))
    prefix = quality.distinct_values(prefix_view, "legal_text").withColumn("stage", F.lit("prefix"))
    return raw.unionByName(prefix).select("stage", "value", "n_rows")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the store and of the clean table, in one pass: the clean
    table keeps exactly the records whose parsed price is neither 0 nor null."""
    docs = _docs(spark, data_dir)
    counts = docs.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(values.parse_price(F.col("price_text")) != 0).alias("clean"),
    )
    shapes = counts.unpivot([], ["raw", "clean"], "table_name", "n_rows")
    widths = F.when(F.col("table_name") == "raw", F.lit(len(docs.columns))).otherwise(F.lit(len(CLEAN_COLUMNS)))
    return shapes.select("table_name", F.col("n_rows").cast("bigint"), widths.cast("int").alias("n_columns"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first n clean listings in a stated order, with their rank."""
    return quality.preview_rows(clean_listings(spark, data_dir), n, CLEAN_COLUMNS)


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the clean listing table, to check the published schema."""
    return quality.describe_schema(clean_listings(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the store at each cleaning stage (emoji rows, non-numeric
    values, nulls, zero prices, shape)."""
    return quality.quality_report(_docs(spark, data_dir))


# --- grouped statistics -------------------------------------------------------------


def district_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and district: listings, min/max/mean price, mean area and exact lower
    median price."""
    return stats.district_price_stats(clean_listings(spark, data_dir))


def legal_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, how clean listings split across legal statuses (counts and shares)."""
    return stats.legal_status_mix(clean_listings(spark, data_dir))


def approx_price_per_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the approximate median price per square metre of clean listings with a
    positive area."""
    return stats.approx_price_per_m2_by_city(clean_listings(spark, data_dir))


# --- crawl history ------------------------------------------------------------------


def approx_distinct_codes_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run, an approximate count (within 5%) of distinct listing codes, for large
    stores."""
    return history.approx_distinct_codes_per_run(_docs(spark, data_dir))


def dedupe_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored twice within a run collapsed to the earliest stored copy, with the
    number of copies."""
    return history.dedupe_store_records(_docs(spark, data_dir))


def listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing code: first and last run, runs present, records and first/last insert
    time."""
    return history.listing_presence(_docs(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the runs whose price differs from the previous stored run's price."""
    return history.price_change_history(_docs(spark, data_dir))


def new_and_delisted_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run: listings present, listings seen for the first time, listings gone
    since the previous run."""
    return history.new_and_delisted_per_run(_docs(spark, data_dir))


def crawl_run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: stored records and codes, page fetches, successes and failures."""
    return history.crawl_run_yield(
        crawl_runs(spark, data_dir), _docs(spark, data_dir), crawl_pages(spark, data_dir)
    )


