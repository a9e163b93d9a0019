"""Exactly-once ingest of landing lines into the raw listing store.

The stream reads landing rows (file_name, line_no, arrived_at, payload) with an explicit
schema. Each micro-batch, in ``foreachBatch``:

1. routes every line (``rowhouse.sources.landing.route``); lines that are empty or not
   a JSON object go to the quarantine folder with their reason (a JSON object without
   a listing code is still stored, with a null code);
2. reduces stored lines to one row per (file_name, line_no), keeping the earliest
   arrival of the batch;
3. drops lines already in the store (an anti-join against the store's keys, pruned to
   the runs present in the batch, since the store is partitioned by run);
   a known line that turns out to have arrived earlier is noted beside the store, and
   ``read_store`` gives the earliest arrival;
4. writes the new lines as the batch's own partition (``batch_id=N``) with dynamic
   partition overwrite.

Steps 1 and 4 overwrite only what belongs to batch N, and step 3 ignores batch N's own
partition, so replaying a batch after a failure rewrites the same files: the store
holds each line exactly once whatever the restarts. Progress is kept in the
checkpoint folder.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.schema import LANDING_SCHEMA, RAW_FIELDS
from rowhouse.session import list_folder
from rowhouse.sources import landing

STORE_COLUMNS = ["file_name", "line_no", "first_arrived_at", *RAW_FIELDS]


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest pipeline (all on storage every executor can reach)."""

    store: str
    quarantine: str
    checkpoint: str

    @property
    def arrivals(self) -> str:
        """Arrivals found later that are earlier than the stored ones."""
        return f"{self.store}-arrivals"

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint")


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stored_lines(spark: SparkSession, store: str, runs: list, batch_id: int) -> DataFrame | None:
    """What other batches stored of these runs, with ``_run``, ``_file`` and ``_line`` to join on.

    ``store`` is partitioned by run and batch. None if nothing is stored yet.
    """
    if not any(name.startswith("run_id=") for name in list_folder(spark, store) or []):
        return None
    stored = spark.read.parquet(store)
    known_runs = [r for r in runs if r is not None]
    in_runs = F.col("run_id").isin(known_runs) if known_runs else F.lit(False)
    if len(known_runs) < len(runs):
        in_runs = in_runs | F.col("run_id").isNull()
    return stored.where(in_runs & (F.col("batch_id") != batch_id)).withColumnsRenamed(
        {"run_id": "_run", "file_name": "_file", "line_no": "_line"}
    )


def same_line() -> Column:
    """Whether a line is the same as one of ``stored_lines``."""
    return (
        F.col("run_id").eqNullSafe(F.col("_run"))
        & F.col("file_name").eqNullSafe(F.col("_file"))
        & F.col("line_no").eqNullSafe(F.col("_line"))
    )


def write_batch(rows: DataFrame, batch_id: int, store: str) -> None:
    """Write the batch's part of every run; a replayed batch replaces its own files."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "batch_id")
        .parquet(store)
    )


QUARANTINED = ("empty", "not_json_object")


def ingest_batch(
    batch: DataFrame, batch_id: int, paths: IngestPaths, quarantined=QUARANTINED
) -> None:
    """Process one micro-batch (idempotent for a given batch_id)."""
    spark = batch.sparkSession
    routed = landing.route(batch).withColumn(
        "_stored", ~F.coalesce(F.col("reason").isin(*quarantined), F.lit(False))
    ).persist()
    try:
        rejects = routed.where(~F.col("_stored")).select(
            "file_name", "line_no", "arrived_at", "run_id", "reason", "payload"
        )
        rejects.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")

        accepted = routed.where(F.col("_stored"))
        first = accepted.groupBy("run_id", "file_name", "line_no").agg(
            F.min_by(F.col("payload"), F.col("arrived_at")).alias("payload"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        runs = [r[0] for r in first.select("run_id").distinct().collect()]
        known = stored_lines(spark, paths.store, runs, batch_id)
        if known is not None:
            known = known.select("_run", "_file", "_line", F.col("first_arrived_at").alias("_first"))
            same = same_line()
            earlier = first.join(known, same & (F.col("first_arrived_at") < F.col("_first")), "left_semi")
            earlier.select("run_id", "file_name", "line_no", "first_arrived_at").write.mode("overwrite").parquet(
                f"{paths.arrivals}/batch_id={batch_id}"
            )
            first = first.join(known, same, "left_anti")
        new = first.select(
            "file_name",
            "line_no",
            "first_arrived_at",
            *landing.raw_fields(F.col("payload")),
            "run_id",
        )
        write_batch(new, batch_id, paths.store)
    finally:
        routed.unpersist()


def start_ingest(stream: DataFrame, paths: IngestPaths, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it stops once the source is drained."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_store(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The ingested raw store: one row per landing line that is a JSON object."""
    stored = spark.read.parquet(paths.store).select(*STORE_COLUMNS)
    if list_folder(spark, paths.arrivals) is None:
        return stored
    earlier = (
        spark.read.parquet(paths.arrivals)
        .groupBy("file_name", "line_no")
        .agg(F.min("first_arrived_at").alias("_earlier"))
    )
    first = F.least("first_arrived_at", "_earlier").alias("first_arrived_at")
    found = stored.join(earlier, ["file_name", "line_no"], "left")
    return found.select(*[first if c == "first_arrived_at" else c for c in STORE_COLUMNS])


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine)
