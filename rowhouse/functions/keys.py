"""Content-derived 64-bit keys.

A key is the first 16 hex digits (64 bits) of the MD5 of an unambiguous encoding of the
key columns: each value is written as its UTF-8 byte length, ':' and the text, or as
'~' for null. The same values give the same key on every run and under any
partitioning, so dimension and fact tables can compute a shared key without a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    text = c.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def content_key(*cols: Column) -> Column:
    """Deterministic bigint key of the given values (nulls are distinct from '').

    All 64 bits are used, so keys can be negative.
    """
    encoded = F.concat_ws("|", *[_encode(c) for c in cols])
    return F.conv(F.substring(F.md5(encoded), 1, 16), 16, -10).cast("bigint")


def fingerprint(*cols: Column) -> Column:
    """SHA-256 of the same unambiguous encoding, as 32 bytes: a compact stand-in for the
    values when grouping or joining on many long text columns (nulls distinct from '')."""
    encoded = F.concat_ws("|", *[_encode(c) for c in cols])
    return F.unhex(F.sha2(encoded, 256))
