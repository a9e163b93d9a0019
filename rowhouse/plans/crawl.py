"""Jobs over the page archive (``crawl_pages``): page choice, card and detail
extraction, link handling and the card/detail join that yields raw listing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.operators import pages as P
from rowhouse.schema import RAW_FIELDS, STORE_COLUMNS
from rowhouse.session import job_dir
from rowhouse.sinks.files import append_documents
from rowhouse.sources.tables import crawl_pages, crawl_runs

CARD_FIELDS = ["title", "district", "city", "area_text", "price_text"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_pages(spark, data_dir)


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.card_fields(P.card_rows(P.parsed_index_pages(_pages(spark, data_dir))))


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.detail_fields(P.parsed_detail_pages(_pages(spark, data_dir)))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored body per requested URL and run (the latest successful fetch), with its
    page kind."""
    return P.scan_pages(_pages(spark, data_dir)).select("run_id", "url", "page_id", "kind", "html")


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing card on each chosen index page, in document order, with its raw
    link."""
    cards = P.card_rows(P.parsed_index_pages(_pages(spark, data_dir)))
    return cards.select("run_id", "page_url", "page_no", "card_pos", "href")


def extract_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, district, city, area and price text of each card, cleaned of layout
    whitespace."""
    return _cards(spark, data_dir).select("run_id", "page_url", "card_pos", *CARD_FIELDS)


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's link resolved against its page (or the page's base URL) into an absolute
    URL."""
    return _cards(spark, data_dir).select("run_id", "page_url", "card_pos", "detail_url")


def filter_allowed_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose resolved link points to the crawled site or one of its subdomains."""
    kept = P.kept_cards(_cards(spark, data_dir))
    return kept.select("run_id", "page_url", "card_pos", "detail_url")


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per run and canonical detail URL: the first card that links to it."""
    return P.dedupe_links(P.kept_cards(_cards(spark, data_dir)))


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal status and room counts read from the labelled lines of each detail page."""
    return _details(spark, data_dir).select(
        "run_id", "url", "legal_text", "bedrooms_text", "bathrooms_text"
    )


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date and listing code read from the label/value blocks of each detail page."""
    return _details(spark, data_dir).select("run_id", "url", "posted_text", "listing_code")


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street name read from the address line of each detail page."""
    return _details(spark, data_dir).select("run_id", "url", "street")


def extract_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description body of each detail page (up to the first child tag)."""
    return _details(spark, data_dir).select("run_id", "url", "description")


def rebuilt_records(pages: DataFrame, with_fetch_time: bool = False) -> DataFrame:
    """Raw listing records from fetched pages: every card with its detail page."""
    cards = P.card_fields(P.card_rows(P.parsed_index_pages(pages)))
    details = P.detail_fields(P.parsed_detail_pages(pages))
    return P.join_card_detail(P.dedupe_links(P.kept_cards(cards), carry=CARD_FIELDS), details, with_fetch_time)


def join_card_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing records rebuilt from the page archive."""
    return rebuilt_records(_pages(spark, data_dir))


def unmatched_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated cards whose detail page is missing, with whether it failed or was never
    fetched."""
    pages = _pages(spark, data_dir)
    deduped = P.dedupe_links(P.kept_cards(P.card_fields(P.card_rows(P.parsed_index_pages(pages)))))
    return P.unmatched_cards(deduped, pages)


def seed_urls(spark: SparkSession, data_dir: str, first: int = 1, last: int = 44) -> DataFrame:
    """Each run's index-page URLs over a page range, flagged when fetched successfully."""
    return P.seed_urls(crawl_runs(spark, data_dir), _pages(spark, data_dir), first, last)


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and page kind: fetches, distinct URLs, outcomes and re-fetched URLs."""
    return P.page_fetch_health(_pages(spark, data_dir))


def store_ids(records: DataFrame) -> DataFrame:
    """Store bookkeeping for rebuilt records: inserted_at is the detail page's fetch time,
    and doc_id is 24 hex digits like a document-store id, the insert second followed by
    16 hex digits of a hash of (run, detail URL), so re-storing a run gives the same ids.
    """
    second = F.lpad(F.lower(F.hex(F.unix_seconds("fetched_at"))), 8, "0")
    suffix = F.substring(F.md5(F.concat_ws("|", F.col("run_id").cast("string"), F.col("detail_url"))), 1, 16)
    return records.select(
        F.concat(second, suffix).alias("doc_id"),
        "run_id",
        F.col("fetched_at").alias("inserted_at"),
        *RAW_FIELDS,
    )


def store_crawled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw records of the archived crawl runs from their pages and append them
    to a document store (no key, as the crawler stores them); returns what the store holds."""
    records = rebuilt_records(_pages(spark, data_dir), with_fetch_time=True)
    store = f"{job_dir(spark, 'crawled-records')}/store"
    append_documents(store_ids(records), store)
    return spark.read.parquet(store).select(*STORE_COLUMNS)
