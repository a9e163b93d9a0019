"""Upsert jobs: the latest-listing snapshot and the published location dimension.

Both keep their published table in versioned folders under a root: a merge reads the
current version and writes the next one, so a reader never sees a half-written table
and a failed merge leaves the current version intact.
"""

from pyspark.sql import DataFrame, SparkSession

from rowhouse.operators import cleaning, model, snapshot
from rowhouse.session import job_dir, list_folder
from rowhouse.sinks.files import write_table
from rowhouse.sources.tables import listing_docs


class VersionedTable:
    """A table published as ``root/v00001``, ``root/v00002``, ... (latest wins).

    Opening a root that already holds versions continues from the latest complete one
    (a version folder counts once its ``_SUCCESS`` marker is written).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version()

    def _latest_version(self) -> int:
        versions = [
            int(name[1:])
            for name in list_folder(self.spark, self.root) or []
            if name.startswith("v") and name[1:].isdigit()
            and "_SUCCESS" in (list_folder(self.spark, f"{self.root}/{name}") or [])
        ]
        return max(versions, default=0)

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v{self.version:05d}")

    def publish(self, df: DataFrame) -> DataFrame:
        self.version += 1
        path = f"{self.root}/v{self.version:05d}"
        write_table(df, path)
        return self.spark.read.parquet(path)


def merge_snapshot(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch of stored records into the raw snapshot table; returns the new version."""
    return table.publish(snapshot.merge_latest(table.current(), batch))


def merge_location_dimension(table: VersionedTable, clean_batch: DataFrame) -> DataFrame:
    """Merge a batch of clean listings into the published location table.

    The batch's locations are written first, so that it is cleaned only once.
    """
    current = table.current()
    if current is None:
        return table.publish(model.location_table(clean_batch))
    spark = clean_batch.sparkSession
    found = f"{job_dir(spark, 'batch-locations')}/table"
    write_table(model.location_table(clean_batch), found)
    return table.publish(model.merge_locations(current, spark.read.parquet(found)))


def latest_listing_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the store into the snapshot kept at ``target`` (default: a new, empty one) and return
    the cleaned snapshot: one row per listing code. Merging the same records again changes nothing."""
    table = VersionedTable(spark, target or job_dir(spark, "snapshot"))
    return snapshot.clean_snapshot(merge_snapshot(table, listing_docs(spark, data_dir)))


def location_dimension_upsert(
    spark: SparkSession, batches: list[DataFrame], root: str | None = None
) -> DataFrame:
    """Publish the location table from the first batch of stored records, then merge each
    later batch (each cleaned with its own median); returns the final table."""
    table = VersionedTable(spark, root or job_dir(spark, "locations"))
    out = None
    for batch in batches:
        out = merge_location_dimension(table, cleaning.clean_listings(batch))
    return out
