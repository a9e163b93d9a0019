"""Shrink a wide table before it is joined with a set of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table of ids. One bitmap of Spark's holds 2^15 of them in 4 kB.
BITS = 1 << 23


def with_flag(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``__possible``: whether ``id_col`` may be in the one column of ``ids``.

    Hashed ids set bits in a table of 1 MB, which is broadcast whatever the number of ids. The flag
    is true for every id of the set and for some others, so an ordinary join must follow.
    """

    def position(name: str):
        return F.pmod(F.xxhash64(F.col(name)), F.lit(BITS)) + 1

    place = position(ids.columns[0])
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("__part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")
    )
    at = F.bitmap_bit_position(position(id_col))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    set_ = F.getbit(byte.cast("long"), (at % 8).cast("int")) == 1
    found = rows.withColumn("__part", F.bitmap_bucket_number(position(id_col))).join(F.broadcast(bits), "__part", "left")
    return found.select(*rows.columns, F.coalesce(set_, F.lit(False)).alias("__possible"))


def possible_members(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` without most of those whose ``id_col`` is not in the one column of ``ids``."""
    return with_flag(rows, ids, id_col).filter("__possible").drop("__possible")


def without_members(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` without those whose ``id_col`` is in the one column of ``ids``; few others are shuffled."""
    flagged = with_flag(rows, ids, id_col)
    left = flagged.filter("__possible").join(ids.toDF("__member"), F.col(id_col) == F.col("__member"), "left_anti")
    return flagged.filter("NOT __possible").unionByName(left).drop("__possible")
