"""Jobs over landing lines (``landing_records``): routing, streaming ingest, streaming
counts, late files and reconciliation with the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.operators import cleaning
from rowhouse.plans.snapshot import VersionedTable
from rowhouse.schema import RAW_FIELDS
from rowhouse.session import job_dir, staged
from rowhouse.sinks.files import write_table
from rowhouse.sources import inference, landing
from rowhouse.sources.tables import crawl_runs, landing_records, listing_docs, read_table, stream_glob, table_path
from rowhouse.streaming import corrections, counts, ingest


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every landing line and write it once, partitioned by outcome: the
    ``accepted=false`` folder is the quarantine (with reason and payload), the
    ``accepted=true`` folder continues to the raw store (with the 13 raw fields).
    Returns the routing of each line, read back from what was written."""
    routed = landing.route(landing_records(spark, data_dir))
    out = f"{job_dir(spark, 'route-rejects')}/routed"
    routed.select(
        "file_name",
        "line_no",
        "arrived_at",
        "run_id",
        "reason",
        "payload",
        *landing.raw_fields(F.col("payload")),
        "accepted",
    ).write.mode("overwrite").partitionBy("accepted").parquet(out)
    back = spark.read.parquet(out)
    return back.select("file_name", "line_no", "arrived_at", F.col("accepted").cast("boolean"), "reason")


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.landing_stream(spark, stream_glob(table_path(data_dir, "landing_records")))


def run_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> ingest.IngestPaths:
    """Drain what is new in the landing stream into the store kept under ``target``; returns the
    pipeline's folders. A later call with the same ``target`` resumes from the checkpoint; without
    one, everything is ingested into a new folder."""
    paths = ingest.IngestPaths.under(target or job_dir(spark, "ingest"))
    query = ingest.start_ingest(_landing_stream(spark, data_dir), paths)
    query.awaitTermination()
    return paths


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store built by the streaming ingest: one row per landing line that is a
    JSON object, with its first arrival."""
    return ingest.read_store(spark, run_ingest(spark, data_dir))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings of the streamed store; the Area median is taken over the whole
    ingested table once the stream has drained, not per batch."""
    store = ingest.read_store(spark, run_ingest(spark, data_dir))
    return cleaning.clean_listings(store.select(*RAW_FIELDS))


def stream_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct landing lines, accepted, rejected and latest arrival, counted by a
    checkpointed stream."""
    root = job_dir(spark, "run-counts")
    counts.start_run_counts(_landing_stream(spark, data_dir), root).awaitTermination()
    return counts.run_counts(spark, root)


def stream_late_corrections(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current listings after late landing files were merged into the store's state, as a stream
    that a later call with the same ``target`` resumes."""
    root = target or job_dir(spark, "late-corrections")
    late = ingest.landing_stream(spark, stream_glob(table_path(data_dir, "late_records")))
    corrections.start_corrections(late, listing_docs(spark, data_dir), root).awaitTermination()
    return corrections.clean_state(VersionedTable(spark, f"{root}/state").current())


def landing_late_files(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Landing files whose first arrival is more than ``hours`` after their run ended."""
    files = landing_records(spark, data_dir).groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrived_at")
    ).withColumn("run_id", landing.run_id_of(F.col("file_name")))
    runs = crawl_runs(spark, data_dir).where(F.col("ended_at").isNotNull()).select("run_id", "ended_at")
    micros = F.unix_micros("first_arrived_at") - F.unix_micros("ended_at")
    late = files.join(runs, "run_id").where(micros > hours * 3600 * 1_000_000)
    return late.select(
        "file_name", "run_id", "ended_at", "first_arrived_at", (micros / 3.6e9).alias("hours_late")
    )


def store_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run present in both the store and the landing lines: distinct listing codes
    in each, in both, and in only one of them."""
    lines = landing_records(spark, data_dir).select(
        landing.run_id_of(F.col("file_name")).alias("run_id"), "payload"
    )
    docs = listing_docs(spark, data_dir)
    land_codes = lines.select(
        "run_id", landing.string_code(F.col("payload")).alias("code"), F.lit(0).alias("_s"), F.lit(1).alias("_l")
    )
    store_codes = docs.select(
        "run_id", F.col("listing_code").alias("code"), F.lit(1).alias("_s"), F.lit(0).alias("_l")
    )
    both = land_codes.unionByName(store_codes)
    # One row per (run, code) with the sources holding it; runs present in both sources.
    per_code = both.groupBy("run_id", "code").agg(F.max("_s").alias("s"), F.max("_l").alias("l"))
    per_run = per_code.groupBy("run_id").agg(
        F.max("s").alias("_in_store"),
        F.max("l").alias("_in_landing"),
        F.count_if(F.col("code").isNotNull() & (F.col("s") == 1)).alias("n_store"),
        F.count_if(F.col("code").isNotNull() & (F.col("l") == 1)).alias("n_landing"),
        F.count_if(F.col("code").isNotNull() & (F.col("s") == 1) & (F.col("l") == 1)).alias("n_both"),
        F.count_if(F.col("code").isNotNull() & (F.col("s") == 1) & (F.col("l") == 0)).alias("n_store_only"),
        F.count_if(F.col("code").isNotNull() & (F.col("s") == 0) & (F.col("l") == 1)).alias("n_landing_only"),
    )
    return per_run.where((F.col("_in_store") == 1) & (F.col("_in_landing") == 1)).select(
        "run_id",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_store", "n_landing", "n_both", "n_store_only", "n_landing_only"]],
    )


def infer_collection_schema(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every field of the landed documents with its types, learned from all of them.

    The documents are then loaded with that schema and stored as the table ``documents`` in the folder
    ``target`` (default: a new one).
    """
    lines = landing_records(spark, data_dir).unionByName(read_table(spark, data_dir, "late_records"))
    documents = lines.select("file_name", "line_no", "payload").distinct()
    found = staged(inference.infer_fields(documents), "collection-fields")
    schema = inference.collection_schema(found.collect())  # one row for each field
    write_table(inference.load_documents(documents, schema), f"{target or job_dir(spark, 'collection')}/documents")
    return found.drop("places")
