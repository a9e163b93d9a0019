"""File sinks: the append-only document store and the CSV / JSON-lines feeds.

Every write is one distributed job (one file per task), never a single-file export
through one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.schema import FEED_KEYS, RAW_FIELDS


def append_documents(df: DataFrame, path: str | None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append records to a document store. No key, merge or overwrite: loading the same
    records twice stores them twice. ``fmt`` and ``options`` select any Spark data source
    (a folder format, or a document database connector configured by the caller)."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if path:
        writer.save(path)
    else:
        writer.save()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Replace a table folder with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def feed_frame(df: DataFrame, keys=()) -> DataFrame:
    """The 13 raw fields under their feed keys, in feed order, after any ``keys``."""
    return df.select(*keys, *[F.col(raw).alias(key) for raw, key in zip(RAW_FIELDS, FEED_KEYS)])


def write_csv_feed(df: DataFrame, path: str, keys=()) -> None:
    """Replace a CSV feed: UTF-8, header of the feed keys, RFC 4180 quoting.

    Null is written as an empty unquoted field and '' as "", so the two stay distinct;
    leading and trailing spaces are kept.
    """
    (
        feed_frame(df, keys)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_feed(df: DataFrame, path: str, keys=()) -> None:
    """Replace a JSON-lines feed: one object per record, every key present, null as null."""
    feed_frame(df, keys).write.mode("overwrite").option("ignoreNullFields", False).option(
        "encoding", "UTF-8"
    ).json(path)

