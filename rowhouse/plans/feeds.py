"""Jobs over feeds and sinks: CSV feed files, feed export and round trip, the
append-only document store, and publishing the relational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowhouse.operators import cleaning, model
from rowhouse.schema import RAW_FIELDS, STORE_COLUMNS
from rowhouse.session import job_dir
from rowhouse.sinks.files import append_documents, write_csv_feed, write_json_feed, write_table
from rowhouse.sinks.publish import publish_tables
from rowhouse.sources.feeds import parse_feed_files, read_feed, read_json_feed
from rowhouse.sources.tables import feed_files, listing_docs

KEYED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
)


def scan_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files parsed into raw listing rows (file_name, record_no, 13 fields)."""
    return parse_feed_files(feed_files(spark, data_dir))


def sink_feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed feed rows as CSV and JSON-lines feeds, read both back with the
    same explicit schema and compare every field (null-safe) with the originals."""
    rows = scan_feed_csv(spark, data_dir)
    root = job_dir(spark, "feed-round-trip")
    keys = ("file_name", "record_no")
    write_csv_feed(rows, f"{root}/csv", keys)
    write_json_feed(rows, f"{root}/json", keys)
    back = {
        "csv": read_feed(spark, f"{root}/csv", KEYED_SCHEMA),
        "json": read_json_feed(spark, f"{root}/json", KEYED_SCHEMA),
    }
    out = None
    for feed, df in back.items():
        joined = df.alias("b").join(rows.alias("o"), list(keys), "full")
        same = F.lit(True)
        for c in RAW_FIELDS:
            same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"o.{c}"))
        part = joined.select(
            F.lit(feed).alias("feed"),
            "file_name",
            "record_no",
            (same & F.col("b.file_name").isNotNull() & F.col("o.file_name").isNotNull()).alias("same_values"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def export_feeds(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the CSV and JSON feeds in the folder ``target`` with the store's raw fields; report the records
    each feed holds afterwards."""
    docs = listing_docs(spark, data_dir).select(*RAW_FIELDS)
    root = target or job_dir(spark, "feeds")
    write_csv_feed(docs, f"{root}/csv")
    write_json_feed(docs, f"{root}/json")
    csv_rows = read_feed(spark, f"{root}/csv").select(F.lit("csv").alias("feed"))
    json_rows = read_json_feed(spark, f"{root}/json").select(F.lit("json").alias("feed"))
    return csv_rows.unionByName(json_rows).groupBy("feed").agg(F.count(F.lit(1)).alias("rows_written"))


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the store's records to an empty document store twice; report copies per
    doc_id (2 for every record, since appends have no key)."""
    docs = listing_docs(spark, data_dir).select(*STORE_COLUMNS)
    store = f"{job_dir(spark, 'documents')}/store"
    append_documents(docs, store)
    append_documents(docs, store)
    stored = spark.read.parquet(store)
    return stored.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_copies"))


def _staged_clean(
    spark: SparkSession, data_dir: str, root: str, reading: cleaning.Reading = cleaning.DEFAULT_READING
) -> DataFrame:
    """Clean listings computed once and written to the job folder; the three tables
    are built from that copy, which also cuts the lineage before the writes."""
    write_table(cleaning.clean_listings(listing_docs(spark, data_dir), reading), f"{root}/_clean")
    return spark.read.parquet(f"{root}/_clean")


def publish_relational_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the property, location and listing tables in the folder ``target``; report each
    outcome."""
    clean = _staged_clean(spark, data_dir, job_dir(spark, "clean"))
    return _publish(spark, clean, target or job_dir(spark, "tables"))


def publish_recovered_listings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the store with decimal prices and areas, trimmed legal status and undamaged texts,
    replace the three relational tables in the folder ``target`` from these rows and return them."""
    clean = _staged_clean(spark, data_dir, job_dir(spark, "clean"), cleaning.RECOVERING)
    report = _publish(spark, clean, target or job_dir(spark, "recovered-tables"))
    failed = report.where("NOT ok").collect()
    if failed:
        raise RuntimeError(f"tables not published: {failed}")
    return clean


def _publish(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Write the three tables, unless two locations have the same key (listings never do)."""
    clashes = model.shared_location_keys(model.location_table(clean)).collect()
    if clashes:
        raise RuntimeError(f"nothing published, as several locations share these keys: {clashes}")
    tables = {
        "property": model.property_table(clean),
        "location": model.location_table(clean),
        "listing": model.listing_table(clean),
    }
    return publish_tables(
        spark,
        tables,
        write=lambda name, df: write_table(df, f"{root}/{name}"),
        count_target=lambda name: spark.read.parquet(f"{root}/{name}").count(),
    )


def wide_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The denormalised table: replaces ``table_test`` in the folder ``target`` and is read back."""
    root = target or job_dir(spark, "tables")
    clean = cleaning.clean_listings(listing_docs(spark, data_dir))
    write_table(model.wide_table(clean), f"{root}/table_test")
    return spark.read.parquet(f"{root}/table_test")
