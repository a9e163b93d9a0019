"""Turn legacy ARC archives into WARC archives, storing equal payloads once.

Each task reads whole archives, parses the version-specific header lines and declared lengths, and
synthesises what WARC wants and ARC lacks: record ids, timestamps, types and digests. Of responses
with equal payloads, the first keeps it; the others become ``revisit`` records that refer to it.

Which records are copies is settled on digests alone. Archives are bounded in size, and a common
payload is looked up once per salt, so no task holds a whole group of copies. All files go through
Spark's own readers and writers, so any storage that Spark reaches will do.

Empty payloads count as equal, too. An archive without records gives none; a record cut off by the
end of its archive is kept and marked ``WARC-Truncated``; a line that is no header is an error.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.llm import archive_format as A
from rowhouse.llm.staging import staged
from rowhouse.workers import ship_by_value

ship_by_value("rowhouse.llm.archive_format", __name__)

#: Unpacked bytes of an archive, unless a single record has more.
ARCHIVE_BYTES = 16 << 20
#: Bytes of blocks in one batch between a task and its Python worker.
BATCH_BYTES = 4 << 20
#: Tasks over which the copies of one payload are dealt.
SALTS = 64

RECORD = (
    "archive string, offset long, id string, url string, ip string, date string, type string, "
    "number long, payload_bytes long, payload_sha1 string, content binary, cut boolean"
)


def volumes(records: Iterable[bytes], first: bytes = b"", end: bytes = b"") -> Iterator[bytes]:
    """Records joined to archives of about ``ARCHIVE_BYTES``. Each begins with ``first``."""
    parts, size = [], 0
    for record in records:
        if parts and size + len(record) > ARCHIVE_BYTES:
            yield first + end.join(parts)
            parts, size = [], 0
        parts.append(record)
        size += len(record) + len(end)
    if parts:
        yield first + end.join(parts)


def write_archives(archives: DataFrame, path: str, end: str) -> None:
    """Write each row's only, binary column as one gzipped file, closed by ``end``."""
    text = archives.select(F.col(archives.columns[0]).cast("string").alias("value"))
    text.write.option("lineSep", end).option("maxRecordsPerFile", 1).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def batches_of(rows: Iterable[tuple], schema: pa.Schema, block: int) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size; ``block`` is the position of the column that takes most of it."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[block] or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def arc_rows(archives: DataFrame, number_header: str | None = None) -> DataFrame:
    """Every record of ARC archives (path, content), with what WARC needs to know about it.

    ``number`` is read from the HTTP header ``number_header``. ``content`` is the whole block and
    ``payload_sha1`` is null for records that hold no HTTP response.
    """
    types = dict(string=pa.string(), long=pa.int64(), binary=pa.binary(), boolean=pa.bool_())
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])
    number_key = (number_header or "").lower()

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for path, content in zip(batch.column(0), batch.column(1)):
            path = path.as_py()
            for record in A.arc_records(content.as_py()):
                head, payload = A.http_parts(record.block)
                number = A.header_lines(head).get(number_key, "")
                yield (
                    path,
                    record.offset,
                    f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}')}>",
                    record.fields["url"],
                    record.fields["ip"],
                    A.warc_date(record.fields["date"]),
                    record.fields["type"],
                    int(number) if number.lstrip("-").isdigit() else None,
                    len(payload),
                    A.sha1_base32(payload) if head else None,
                    record.block,
                    record.cut,
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batches_of(rows(batch), schema, schema.names.index("content"))

    return archives.mapInArrow(run, RECORD)


def looked_up(rows: DataFrame, values: DataFrame, key: str, row_id: Column) -> DataFrame:
    """``rows`` with the columns of ``values``, which has each ``key`` once; null where it has none.

    Rows with the same key are dealt over ``SALTS`` tasks. Each of these gets its own copy of the
    value, made from the keys that occur there.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)))
    near = salted.select(key, "__salt").distinct().join(values, key)
    return salted.join(near, [key, "__salt"], "left").drop("__salt")


def revisits(records: DataFrame, min_payload: int) -> DataFrame:
    """Records (archive, offset) whose payload an earlier record holds, with that record.

    Earlier means a smaller ``number``, then date and place in the archives.
    """
    found = records.filter(F.col("payload_sha1").isNotNull() & (F.col("payload_bytes") >= min_payload))
    order = F.struct(F.col("number").isNull(), "number", "date", "archive", "offset")
    firsts = found.groupBy("payload_sha1", "payload_bytes").agg(
        F.min_by(F.struct("id", "url", "date"), order).alias("first"), F.count("*").alias("copies")
    )
    # Digests and lengths together are one key.
    key = F.concat_ws("/", "payload_sha1", "payload_bytes").alias("payload")
    firsts = firsts.filter("copies > 1").select(key, "first")
    copies = looked_up(found.select("archive", "offset", "id", key), firsts, "payload", F.col("id"))
    return copies.filter("first.id <> id").select("archive", "offset", "first")


def warc_bytes(row: dict) -> bytes:
    """The WARC record of one row of ``arc_rows`` with the record ``first`` that it revisits, if any."""
    head, payload = A.http_parts(row["content"])
    first = row["first"]
    headers = {"WARC-Record-ID": row["id"], "WARC-Date": row["date"]}
    if row["url"].startswith("filedesc://"):
        headers |= {"WARC-Type": "warcinfo", "WARC-Filename": row["url"].removeprefix("filedesc://")}
        return A.warc_record(headers | {"Content-Type": "text/plain"}, row["content"])
    headers |= {"WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"]}
    headers["WARC-Truncated"] = "unspecified" if row["cut"] else None
    if not head:
        headers |= {"WARC-Type": "resource", "Content-Type": row["type"]}
        return A.warc_record(headers | {"WARC-Block-Digest": f"sha1:{A.sha1_base32(payload)}"}, payload)
    block = row["content"]
    headers |= {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{row['payload_sha1']}"}
    if first:
        block = head
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": first["id"],
            "WARC-Refers-To-Target-URI": first["url"],
            "WARC-Refers-To-Date": first["date"],
        }
    headers |= {"WARC-Block-Digest": f"sha1:{A.sha1_base32(block)}"}
    return A.warc_record(headers | {"Content-Type": "application/http; msgtype=response"}, block)


def convert_archives(
    spark: SparkSession, source: str, target: str, min_payload: int = 0, number_header: str | None = None
) -> None:
    """Write the ARC archives in ``source`` as WARC archives to the new folder ``target``.

    Responses with equal payloads of at least ``min_payload`` bytes are stored once: in the record
    with the smallest number in the HTTP header ``number_header``, otherwise in the oldest.
    """
    records = arc_rows(read_archives(spark, source), number_header)
    copies = staged(revisits(staged(records.drop("content", "ip", "type", "cut"), "arc-records"), min_payload), "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in pieces(batch) for row in part.to_pylist())
        for archive in volumes(map(warc_bytes, rows), end=A.END_OF_RECORD):
            yield pa.RecordBatch.from_pydict({"archive": [archive]}, pa.schema([("archive", pa.binary())]))

    converted = records.join(copies, ["archive", "offset"], "left").mapInArrow(run, "archive binary")
    write_archives(converted, target, A.END_OF_RECORD.decode())


def pieces(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def warc_rows(spark: SparkSession, path: str, http_headers: Iterable[str] = ()) -> DataFrame:
    """Every record of the WARC archives in ``path``, payloads left out.

    ``stored_bytes`` and ``stored_sha1`` are measured on the payload that the record holds, and
    ``http`` has the values of the named HTTP headers.
    """
    wanted = [name.lower() for name in http_headers]
    fields = {
        "id": "warc-record-id",
        "type": "warc-type",
        "url": "warc-target-uri",
        "date": "warc-date",
        "payload_digest": "warc-payload-digest",
        "refers_to": "warc-refers-to",
    }
    types = [(name, pa.string()) for name in fields] + [
        ("stored_bytes", pa.int64()),
        ("stored_sha1", pa.string()),
        ("http", pa.list_(pa.string())),
    ]
    schema = pa.schema(types)

    def rows(content: bytes) -> Iterator[dict]:
        for headers, block in A.warc_records(content):
            head, payload = A.http_parts(block)
            http = A.header_lines(head)
            yield {name: headers.get(key) for name, key in fields.items()} | {
                "stored_bytes": len(payload),
                "stored_sha1": A.sha1_base32(payload),
                "http": [http.get(name) for name in wanted],
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(rows(content.as_py())), schema)

    kinds = ", ".join(f"{name} string" for name in fields)
    return (
        read_archives(spark, path)
        .select("content")
        .mapInArrow(run, f"{kinds}, stored_bytes long, stored_sha1 string, http array<string>")
    )


def captures(records: DataFrame) -> DataFrame:
    """Responses and revisits of ``warc_rows`` with the size and digest of the whole payload.

    A revisit takes them from the response that it refers to, whose HTTP values are ``first_http``.
    """
    stored = records.filter("type = 'response'").select(
        F.col("id").alias("refers_to"),
        F.col("stored_bytes").alias("first_bytes"),
        F.col("stored_sha1").alias("first_sha1"),
        F.col("http").alias("first_http"),
    )
    again = looked_up(records.filter("type = 'revisit'"), stored, "refers_to", F.col("id"))
    columns = ["id", "type", "url", "date", "http", "payload_bytes", "payload_sha1", "first_http"]
    again = again.withColumnsRenamed({"first_bytes": "payload_bytes", "first_sha1": "payload_sha1"})
    own = records.filter("type = 'response'").withColumnsRenamed(
        {"stored_bytes": "payload_bytes", "stored_sha1": "payload_sha1"}
    )
    return own.withColumn("first_http", F.lit(None).cast("array<string>")).select(columns).unionByName(again.select(columns))
