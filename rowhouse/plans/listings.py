"""Jobs that follow properties across sources and runs: relisted properties, the complete history
of records, checks of the store against its pages, and price estimates."""

from pyspark.sql import DataFrame, SparkSession

from rowhouse.operators import gathering, price_model, relisting
from rowhouse.operators.history import latest_records
from rowhouse.plans.crawl import rebuilt_records
from rowhouse.sources import landing
from rowhouse.sources.feeds import parse_feed_files
from rowhouse.sources.tables import crawl_pages, feed_files, landing_records, listing_docs, read_table


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing codes grouped by property, from stored records and late landing files."""
    needed = ["listing_code", "run_id", *relisting.PLACE, "description"]
    late = landing.distinct_lines(read_table(spark, data_dir, "late_records"))
    return relisting.relisted(listing_docs(spark, data_dir).select(needed).unionByName(late.select(needed)))


def complete_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per crawl run and detail page, from the store if it has one, else from landing
    lines, feeds or archived pages, in this order."""
    lines = landing_records(spark, data_dir).unionByName(read_table(spark, data_dir, "late_records"))
    files = feed_files(spark, data_dir)
    exported = files.select("file_name", "exported_at", landing.run_id_of(files.file_name).alias("run_id"))
    pages = crawl_pages(spark, data_dir).unionByName(read_table(spark, data_dir, "store_pages"))
    return gathering.complete_history(
        {
            "store": (listing_docs(spark, data_dir), ["inserted_at", "doc_id"]),
            "landing": (landing.distinct_lines(lines), ["first_arrived_at", "file_name", "line_no"]),
            "feed": (parse_feed_files(files).join(exported, "file_name"), ["exported_at", "file_name", "record_no"]),
            "pages": (rebuilt_records(pages), []),
        }
    )


def verify_store_against_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of stored runs rebuilt from their archived pages, compared with what the store holds."""
    pages = read_table(spark, data_dir, "store_pages")
    runs = pages.select("run_id").distinct()
    return gathering.compare_with_pages(
        rebuilt_records(pages), listing_docs(spark, data_dir).join(runs, "run_id", "left_semi")
    )


def estimate_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated prices of current listings that state none, with held-out listings to show the error."""
    return price_model.estimate_prices(latest_records(listing_docs(spark, data_dir)))
