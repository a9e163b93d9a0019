"""Read the crawl's stored tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from rowhouse.schema import STORE_COLUMNS

TABLES = ("crawl_runs", "listing_docs", "crawl_pages", "landing_records", "feed_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def listing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document store of raw listing records (16 columns)."""
    return read_table(spark, data_dir, "listing_docs").select(*STORE_COLUMNS)


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_runs")


def landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_records")


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_files")


def stream_glob(path: str) -> str:
    """A glob that names exactly ``path``.

    Structured Streaming's file source lists a folder or a glob; wrapping the last
    character in a class lets a single stored file be read as a stream.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"
