"""Records of web archives as bytes: ARC versions 1 and 2 are read, WARC 1.1 is written and read.

Spark-free helpers that tasks use on one archive at a time. Archives may be gzipped, as a whole or
record by record; they are read as a stream, one record after the other.
"""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

#: Fields of a record's header line, by the version that the archive's first record states.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
GZIP_MAGIC = b"\x1f\x8b"
END_OF_RECORD = b"\r\n\r\n"


class ArcRecord(NamedTuple):
    """``offset`` counts unpacked bytes. ``cut`` says that the archive ends inside the block."""

    offset: int
    fields: dict[str, str]
    block: bytes
    cut: bool


def opened(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == GZIP_MAGIC else raw


def header_fields(line: bytes, names: tuple[str, ...]) -> dict[str, str]:
    """Values of a header line. Addresses and types may hold spaces, so the date is found first."""
    words = line.decode("utf-8", "replace").split(" ")
    after_type = len(names) - names.index("type") - 1
    dates = [i for i, word in enumerate(words) if i > 1 and re.fullmatch(r"\d{8,17}", word)]
    if not dates or len(words) - after_type < dates[0] + 1 or not words[-1].isdigit():
        raise ValueError(f"not an ARC header line: {line[:200]!r}")
    at, end = dates[0], len(words) - after_type
    values = [" ".join(words[: at - 1]), words[at - 1], words[at], " ".join(words[at + 1 : end]), *words[end:]]
    return dict(zip(names, values))


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """All records of an archive, the description of the archive first.

    The description names the version, which fixes the fields of all later header lines. A line
    that is no header is an error, so that damage does not go unnoticed.
    """
    stream, names, offset = opened(content), ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        first = line.startswith(b"filedesc://")
        # The description has the fields of version 1, or those of the version that it states.
        fields = header_fields(line.rstrip(b"\r\n"), ARC_FIELDS[b"1"] if first else names)
        length = int(fields["length"])
        block = stream.read(length)
        offset += len(block)
        if first:
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version: {version[:20]!r}")
            names = ARC_FIELDS[version]
        yield ArcRecord(start, fields, block, len(block) < length)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its blank line) and payload of an HTTP response; without a head, all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def header_lines(head: bytes) -> dict[str, str]:
    """Fields of an HTTP or WARC head by lower-case name; the first line is not a field."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_date(arc_date: str) -> str:
    """``19970101120000`` as ``1997-01-01T12:00:00Z``; missing parts are the earliest ones."""
    digits = (arc_date[:14] + "00000101000000"[len(arc_date) :])[:14]
    year, month, day, hour, minute, second = digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2))
    return f"{year}-{month}-{day}T{hour}:{minute}:{second}Z"


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record with its declared length, without the two line ends that close it."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of every record."""
    stream = opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:200]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        headers = header_lines(b"".join(head))
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"archive ends inside record {headers.get('warc-record-id')}")
        yield headers, block
