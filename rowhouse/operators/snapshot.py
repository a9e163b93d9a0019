"""Current state of each listing, kept as an upsert target keyed by listing code.

The snapshot keeps, per listing code, the stored record with the greatest
(inserted_at, doc_id). Merging is associative: merging a later batch into a snapshot
gives the same rows as building the snapshot from the union, and merging the same batch
twice changes nothing. Cleaning is applied when the snapshot is read, with the Area
median taken over the snapshot's own rows and no price filter (an unpriced listing is
still current).
"""

from pyspark.sql import DataFrame

from rowhouse.operators import cleaning
from rowhouse.operators.history import latest_records
from rowhouse.schema import CLEAN_COLUMNS, STORE_COLUMNS

SNAPSHOT_COLUMNS = ["Property_ID", "run_id", "inserted_at", *CLEAN_COLUMNS[1:]]


def merge_latest(snapshot: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Raw snapshot rows after merging ``batch`` (records without a code are ignored)."""
    rows = batch.select(*STORE_COLUMNS)
    if snapshot is not None:
        rows = snapshot.select(*STORE_COLUMNS).unionByName(rows)
    return latest_records(rows).select(*STORE_COLUMNS)


def clean_snapshot(raw_snapshot: DataFrame) -> DataFrame:
    """The snapshot under the clean listing rules (median over the snapshot, no price
    filter), with the kept record's run_id and inserted_at."""
    typed = cleaning.typed_listings(raw_snapshot, keep=["run_id", "inserted_at"])
    filled = cleaning.fill_missing(typed)
    return filled.select(*SNAPSHOT_COLUMNS)

