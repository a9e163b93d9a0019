"""Late landing files merged into the current state of each listing, as a stream.

A listing's state is its record with the greatest place: the later run wins, in one run the stored
record wins over late ones, and among late ones the last line. The place depends on the records
alone, so any order of arrival, redelivery, batch boundary or restart ends in the same state.

Each micro-batch first takes its best record per listing, drops those that are not newer than the
state, and writes the next version of the state table only if something is left.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.operators import cleaning
from rowhouse.plans.snapshot import VersionedTable
from rowhouse.schema import CLEAN_COLUMNS, RAW_FIELDS
from rowhouse.session import staged
from rowhouse.sources import landing

#: Decide between records of one listing.
PLACE = ["run_id", "stored", "file_name", "line_no"]
STATE = [*PLACE, *RAW_FIELDS]


def stored_state(docs: DataFrame) -> DataFrame:
    """The stored record of each listing's latest run, the last one inserted."""
    latest = docs.where("listing_code IS NOT NULL").groupBy("listing_code").agg(
        F.max_by(F.struct("run_id", *RAW_FIELDS[1:]), F.struct("run_id", "inserted_at", "doc_id")).alias("record")
    )
    rows = latest.select("listing_code", "record.*")
    none = {"stored": F.lit(True), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}
    return rows.withColumns(none).select(*STATE)


def best_lines(lines: DataFrame) -> DataFrame:
    """The best record of each listing among landing lines; lines without a code or run don't count."""
    records = landing.distinct_lines(lines).where("listing_code IS NOT NULL AND run_id IS NOT NULL")
    best = records.withColumn("stored", F.lit(False)).groupBy("listing_code").agg(
        F.max_by(F.struct(*PLACE, *RAW_FIELDS[1:]), F.struct(*PLACE)).alias("record")
    )
    return best.select("listing_code", "record.*").select(*STATE)


def merge_late(state: DataFrame, best: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next state, and the records among ``best`` (one per listing) that are new in it."""
    place = F.struct(*PLACE)
    now = state.select("listing_code", place.alias("now"))
    newer = staged(best.join(now, "listing_code", "left").where(F.col("now").isNull() | (place > F.col("now"))).select(*STATE), "newer")
    return state.join(newer.select("listing_code"), "listing_code", "left_anti").select(*STATE).unionByName(newer), newer


def merge_batch(batch: DataFrame, batch_id: int, table: VersionedTable, quarantine: str) -> None:
    """Merge one micro-batch of landing lines. Repeating it changes nothing."""
    broken = batch.where(~F.coalesce(landing.is_json_object(F.col("payload")), F.lit(False)))
    broken.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    state, newer = merge_late(table.current(), best_lines(batch))
    if not newer.isEmpty():
        table.publish(state)


def start_corrections(stream: DataFrame, docs: DataFrame, root: str):
    """Start merging ``stream`` into the state kept under ``root``, which begins with the records of ``docs``."""
    table = VersionedTable(docs.sparkSession, f"{root}/state")
    if table.current() is None:
        table.publish(stored_state(docs))
    writer = stream.writeStream.foreachBatch(lambda df, n: merge_batch(df, n, table, f"{root}/quarantine"))
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def clean_state(state: DataFrame) -> DataFrame:
    """The state as clean listings, unpriced ones included, with ``run_id`` and ``source`` of each."""
    source = F.when(F.col("stored"), "store").otherwise("late")
    typed = cleaning.typed_listings(state.select("run_id", source.alias("source"), *RAW_FIELDS), keep=["run_id", "source"])
    return cleaning.fill_missing(typed).select("Property_ID", "run_id", "source", *CLEAN_COLUMNS[1:])
