"""Jobs that follow the market: versions of listings, comparable listings and a matched price index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.operators import comparables, price_index, versions
from rowhouse.operators.history import latest_records
from rowhouse.plans.snapshot import VersionedTable
from rowhouse.session import job_dir
from rowhouse.sources.tables import listing_docs


def listing_versions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every listing's history as versions with the runs they were valid in.

    The table is kept at ``target`` (default: a new, empty one). Runs that it lacks are merged: first
    the earlier ones together, then the latest on its own, as after each crawl.
    """
    table = VersionedTable(spark, target or job_dir(spark, "listing-versions"))
    docs = listing_docs(spark, data_dir)
    latest = docs.agg(F.max("run_id")).scalar()
    for batch in (docs.where(F.col("run_id") < latest), docs.where(F.col("run_id") == latest)):
        table.publish(versions.merge_versions(table.current(), batch))
    return table.current()


def comparable_listings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most comparable priced listings in the district of each current listing."""
    return comparables.comparable_listings(latest_records(listing_docs(spark, data_dir)), k)


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices of each city from run to run, on the same listings."""
    records = latest_records(listing_docs(spark, data_dir), ["listing_code", "run_id"])
    return price_index.matched_price_index(records)
