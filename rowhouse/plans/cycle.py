"""The whole crawl cycle as one repeatable job.

For every crawl in the page archive: rebuild its records, append them to the document store,
replace the feeds with them, clean the whole store and replace the published tables.

Each crawl is appended as a part of the store of its own, and its feeds and tables are published as
one release. A cycle counts as finished once its release is complete. A job that stopped goes on with
the first unfinished cycle; what that one had written is replaced, so nothing is stored twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.operators import cleaning, model
from rowhouse.plans.crawl import rebuilt_records, store_ids
from rowhouse.schema import STORE_COLUMNS, STORE_SCHEMA
from rowhouse.session import job_dir, list_folder, staged
from rowhouse.sinks.files import write_csv_feed, write_json_feed, write_table
from rowhouse.sinks.release import Releases
from rowhouse.sources.feeds import read_feed, read_json_feed
from rowhouse.sources.tables import crawl_pages, listing_docs

FEEDS = {"csv_feed": (write_csv_feed, read_feed), "json_feed": (write_json_feed, read_json_feed)}


class CrawlCycle:
    """Document store, feeds and published tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.releases = Releases(spark, f"{self.root}/published", FEEDS)

    def start_store(self, docs: DataFrame) -> None:
        """Fill the store with the records held so far, unless that has been done."""
        part = f"{self.root}/store/part=start"
        if "_SUCCESS" not in (list_folder(self.spark, part) or []):
            write_table(docs.select(*STORE_COLUMNS), part)

    def append(self, name: str, records: DataFrame) -> None:
        """Append ``records`` as the part ``name``; repeating it replaces only this part."""
        write_table(records.select(*STORE_COLUMNS), f"{self.root}/store/part={name}")

    def store(self) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.root}/store").select(*STORE_COLUMNS)

    def refresh(self, run_id: int, pages: DataFrame) -> None:
        """One cycle with the pages of the crawl ``run_id``."""
        records = staged(store_ids(rebuilt_records(pages, with_fetch_time=True)), "crawl-records")
        self.append(str(run_id), records)
        clean = staged(cleaning.clean_listings(self.store()), "clean")
        tables = {
            "csv_feed": records,
            "json_feed": records,
            "property": model.property_table(clean),
            "location": model.location_table(clean),
            "listing": model.listing_table(clean),
            "table_test": model.wide_table(clean),
        }
        self.releases.publish(tables, label=str(run_id), also={"store": self.store()})

    def finished(self) -> DataFrame:
        """Rows that each target held at the end of every finished cycle."""
        return self.releases.manifests().select(
            F.col("label").cast("long").alias("run_id"), F.col("table_name").alias("target"), "rows_held"
        )


def crawl_cycle_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the cycle for every archived crawl on the targets under ``target``; report their rows.

    Crawls that already had their cycle there are not repeated.
    """
    cycle = CrawlCycle(spark, target or job_dir(spark, "crawl-cycle"))
    cycle.start_store(listing_docs(spark, data_dir))
    pages = crawl_pages(spark, data_dir)
    done = {row.run_id for row in cycle.finished().select("run_id").distinct().collect()}
    for run_id in sorted(row.run_id for row in pages.select("run_id").distinct().collect()):
        if run_id not in done:
            cycle.refresh(run_id, pages.where(F.col("run_id") == run_id))
    return cycle.finished()
