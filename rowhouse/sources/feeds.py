"""CSV feeds of raw listings.

``parse_feed_files`` reads feed files stored as rows (file_name, body): each body is one
CSV file with a header of the feed keys, CRLF records and RFC 4180 quoting. Files are
parsed in parallel, record by record, with the standard ``csv`` module (an
unquoted empty field reads as null, a quoted one as ''). ``read_feed`` reads a feed
folder written by ``rowhouse.sinks.files.write_csv_feed``.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowhouse.schema import FEED_KEYS, RAW_FIELDS, RAW_SCHEMA
from rowhouse.workers import ship_by_value

ship_by_value(__name__)

# Never written by the feed writer; tells the reader that only unquoted empty fields
# are null.
NULL_SENTINEL = "\u0000null\u0000"

#: Records that a task returns at once.
FEED_SLICE = 1000

FEED_ROWS_SCHEMA = "file_name string, record_no int, " + ", ".join(f"{c} string" for c in RAW_FIELDS)


def csv_records(lines: Iterable[str]) -> Iterator[list[str | None]]:
    """Data records of one CSV file, one after the other; unquoted empty fields are None.

    The header and blank lines are skipped. Fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(lines, quoting=csv.QUOTE_NOTNULL, strict=False)
    return islice(filter(None, reader), 1, None)


def parse_csv_body(body: str) -> list[list[str | None]]:
    """All data records of one CSV file (see ``csv_records``)."""
    return list(csv_records(io.StringIO(body, newline="")))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(RAW_FIELDS)
    for batch in batches:
        for name, body in zip(batch.column("file_name").to_pylist(), batch.column("body")):
            # Decoded line by line: a whole file takes several times its size as Python text.
            lines = io.TextIOWrapper(pa.BufferReader(body.as_buffer() or b""), "utf-8", newline="")
            for records in batched(enumerate(csv_records(lines), start=1), FEED_SLICE):
                for i, rec in records:
                    if len(rec) != width:
                        raise ValueError(f"{name}: record {i} has {len(rec)} fields instead of {width}")
                numbers, rows = zip(*records)
                columns = [pa.array([name] * len(rows), pa.string()), pa.array(numbers, pa.int32())]
                columns += [pa.array(values, pa.string()) for values in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["file_name", "record_no", *RAW_FIELDS])


def parse_feed_files(files: DataFrame) -> DataFrame:
    """One row per CSV record: file_name, record_no (1-based) and the 13 raw fields,
    mapped by header position."""
    return files.select("file_name", "body").mapInArrow(_parse_batches, FEED_ROWS_SCHEMA)


def csv_read_options() -> dict[str, str]:
    """Reader options matching ``write_csv_feed``: header, RFC 4180 quotes, records that
    span lines, spaces kept, and only unquoted empty fields read as null."""
    return {
        "header": "true",
        "multiLine": "true",
        "encoding": "UTF-8",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Columns are taken by position from the given schema, whatever the header says.
        "enforceSchema": "true",
    }


def read_feed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV feed folder; columns are mapped to ``schema`` (default: the 13 raw
    fields) by position, so the feed's own header names do not matter."""
    schema = schema or RAW_SCHEMA
    return spark.read.options(**csv_read_options()).schema(schema).csv(path)


def read_json_feed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a JSON-lines feed written under the feed keys into raw column names."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = schema or RAW_SCHEMA
    raw_to_key = dict(zip(RAW_FIELDS, FEED_KEYS))
    fields = [T.StructField(raw_to_key.get(f.name, f.name), f.dataType, True) for f in schema.fields]
    df = spark.read.schema(T.StructType(fields)).json(path)
    return df.select(*[F.col(f"`{raw_to_key.get(f.name, f.name)}`").alias(f.name) for f in schema.fields])

