"""Running per-run counts of landing lines.

Every micro-batch adds to two tables under one folder:

* ``lines``: one narrow row for each line not seen in an earlier batch (a redelivered file or
  repeated line counts once), partitioned by run and batch. Lines are looked up only in the
  runs that the batch touches, so no streaming state grows with the number of lines.
* ``arrivals``: the latest ``arrived_at`` of any row per run, redeliveries included.

``run_counts`` sums both up. A replayed batch replaces its own files, and a restart resumes
from the checkpoint, so the counts stay the same.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.sources import landing
from rowhouse.streaming.ingest import same_line, stored_lines, write_batch


def count_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Process one micro-batch (idempotent for a given batch_id)."""
    spark = batch.sparkSession
    lines = (
        landing.route(batch)
        .groupBy("run_id", "file_name", "line_no")
        .agg(F.min_by("accepted", "arrived_at").alias("accepted"), F.max("arrived_at").alias("_last"))
        .persist()
    )
    try:
        arrivals = lines.groupBy("run_id").agg(F.max("_last").alias("last_arrived_at"))
        arrivals.write.mode("overwrite").parquet(f"{root}/arrivals/batch_id={batch_id}")
        runs = [r[0] for r in lines.select("run_id").distinct().collect()]
        known = stored_lines(spark, f"{root}/lines", runs, batch_id)
        new = lines if known is None else lines.join(known.select("_run", "_file", "_line"), same_line(), "left_anti")
        write_batch(new.select("run_id", "file_name", "line_no", "accepted"), batch_id, f"{root}/lines")
    finally:
        lines.unpersist()


def start_run_counts(stream: DataFrame, root: str, available_now: bool = True):
    """Start counting; with ``available_now`` the query stops once the source is drained."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: count_batch(df, bid, root)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts: one row per run."""
    lines = (
        spark.read.parquet(f"{root}/lines")
        .groupBy(F.col("run_id").cast("bigint").alias("run_id"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("accepted").alias("n_accepted"),
            F.count_if(~F.col("accepted")).alias("n_rejected"),
        )
    )
    arrivals = spark.read.parquet(f"{root}/arrivals").groupBy(F.col("run_id").alias("_run")).agg(
        F.max("last_arrived_at").alias("last_arrived_at")
    )
    return lines.join(arrivals, F.col("run_id").eqNullSafe(F.col("_run")), "left").drop("_run")
