"""Exact deduplication with a cuckoo-filter index over live text digests.

A text's digest is the SHA-256 of its UTF-8 bytes after lower-casing A-Z. Each task keeps
the digests it works on in a cuckoo filter: short fingerprints say where a digest may be,
and a hit counts only when the full digest stored in that bucket is equal. The copies of a
text are first combined inside each input partition, so a text that makes up a large part of
the corpus reaches the shuffle as one row per partition; after it, equal digests are
adjacent, and the index again needs only its few live ones. Digests that cannot return are
deleted from the index, which bounds its memory.

Defined results: a null text counts as empty, and empty texts are copies of each other; the
row with the largest id stays, and null ids are smaller than any other.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.llm.staging import staged
from rowhouse.workers import in_slices, ship_by_value

#: Digests that one index keeps before it lets the oldest go.
LIVE_DIGESTS = 100_000


class CuckooIndex:
    """Digest -> value, found through a cuckoo filter of 16-bit fingerprints.

    A digest may lie in two buckets of four slots. A slot holds the fingerprint and the key
    of the stored entry. When an insertion moves too many fingerprints about, the filter is
    rebuilt with twice the buckets from the stored keys.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 1024):
        self.entries: dict[bytes, list] = {}
        self.clear_filter(buckets)

    def clear_filter(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(buckets)]

    def places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint and both buckets of a digest."""
        fingerprint = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return fingerprint, first, self.other(first, fingerprint)

    def other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ ((fingerprint + 1) * 0x5BD1E995 & self.mask)

    def get(self, digest: bytes) -> list | None:
        fingerprint, first, second = self.places(digest)
        for bucket in (first, second):
            for found, key in self.buckets[bucket]:
                if found == fingerprint and key == digest:
                    return self.entries[key]
        return None

    def insert(self, digest: bytes, value: list) -> None:
        """Add a digest that is not in the index."""
        self.entries[digest] = value
        if not self.place(digest):
            self.resize()

    def place(self, digest: bytes) -> bool:
        fingerprint, first, second = self.places(digest)
        for bucket in (first, second):
            if len(self.buckets[bucket]) < self.SLOTS:
                self.buckets[bucket].append((fingerprint, digest))
                return True
        bucket = second
        for move in range(self.MOVES):
            slots = self.buckets[bucket]
            slots.append((fingerprint, digest))
            fingerprint, digest = slots.pop(move % self.SLOTS)
            bucket = self.other(bucket, fingerprint)
            if len(self.buckets[bucket]) < self.SLOTS:
                self.buckets[bucket].append((fingerprint, digest))
                return True
        return False

    def resize(self) -> None:
        buckets = self.mask + 1
        while True:
            buckets *= 2
            self.clear_filter(buckets)
            if all(map(self.place, self.entries)):
                return

    def delete(self, digest: bytes) -> list | None:
        """Remove a digest; its value, or None if it is not in the index."""
        fingerprint, first, second = self.places(digest)
        for bucket in (first, second):
            if (fingerprint, digest) in self.buckets[bucket]:
                self.buckets[bucket].remove((fingerprint, digest))
                return self.entries.pop(digest)
        return None

    def oldest(self) -> bytes:
        return next(iter(self.entries))

    def __len__(self) -> int:
        return len(self.entries)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash`` of the exact text and ``digest`` of the normalised one."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    names = ["id", "text_hash", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            digests = [
                hashlib.sha256((text or "").encode().lower()).digest()
                for text in batch.column("text").to_pylist()
            ]
            columns = [batch.column("id"), batch.column("text_hash"), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).cast("string").alias("text"),
    )
    return rows.mapInArrow(run, f"id {kind}, text_hash long, digest binary")


def combined(rows: DataFrame, live: int) -> DataFrame:
    """Merge rows (digest, keep_id, keep_hash, group_size) of equal digests inside each partition.

    At most ``live`` digests are kept; the oldest leaves first. The result is complete for a
    partition whose equal digests are adjacent, and a partial one for any other.
    """
    names = rows.columns

    def rank(entry: list) -> tuple:
        return entry[1] is not None, entry[1], entry[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, types = CuckooIndex(), []

        def batch_of(entries: list[list]) -> pa.RecordBatch:
            columns = zip(*entries) if entries else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            types, leaving = batch.schema.types, []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                new = list(row)
                old = index.get(new[0])
                if old is None:
                    if len(index) >= live:
                        leaving.append(index.delete(index.oldest()))
                    index.insert(new[0], new)
                else:
                    size = old[3] + new[3]
                    old[:] = new if rank(new) > rank(old) else old
                    old[3] = size
            yield batch_of(leaving)
        if types:
            yield batch_of(list(index.entries.values()))

    return rows.mapInArrow(run, rows.schema)


def copy_groups(digests: DataFrame, live: int = LIVE_DIGESTS) -> DataFrame:
    """One row per distinct text: ``digest``, the row that stays and ``group_size``."""
    single = digests.select(
        "digest",
        F.col("id").alias("keep_id"),
        F.col("text_hash").alias("keep_hash"),
        F.lit(1).cast("long").alias("group_size"),
    )
    return combined(combined(single, live).repartition("digest").sortWithinPartitions("digest"), live)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and ``digest``."""
    digests = staged(text_digests(docs, id_col, text_col), "text-digests")
    groups = copy_groups(digests).filter("group_size > 1")
    alone = F.col("group_size").isNull()
    stays = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash"))
    return digests.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        "text_hash",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | stays).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without superseded copies, in their own columns.

    Rows that repeat both id and text are one document, of which one row stays.
    """
    kept = exact_copies(docs, id_col, text_col).filter("kept")
    kept = kept.select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    marked = docs.withColumn("__text_hash", F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    left = marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__text_hash"])
    return left.select(*docs.columns)


ship_by_value(__name__)
