"""Market and listing trends across crawl runs."""

from pyspark.sql import DataFrame, SparkSession

from rowhouse.operators import cleaning, history, stats
from rowhouse.sources.tables import listing_docs


def price_trend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and city: priced records, distinct listings, median price and median price
    per m² (stored areas only), to follow the market from run to run."""
    typed = cleaning.typed_listings(listing_docs(spark, data_dir), keep=["run_id"], clean_text=False)
    return stats.price_trend_by_city(typed)


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing code: how long and how continuously it has been listed."""
    return history.listing_lifetime(listing_docs(spark, data_dir))


def price_per_m2_outliers(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Listings whose price per m² lies more than ``k`` median absolute deviations from
    the median of their run and city, for review before publishing."""
    typed = cleaning.typed_listings(listing_docs(spark, data_dir), keep=["run_id"], clean_text=False)
    return stats.price_per_m2_outliers(typed, k)


def reposted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings (same cleaned title, street, district, city and stored area in one run)
    that appear under more than one listing code, one row per posting and code."""
    typed = cleaning.typed_listings(listing_docs(spark, data_dir), keep=["run_id"])
    return history.reposted_listings(typed)
