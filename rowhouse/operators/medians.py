"""Exact and approximate medians.

The exact lower median is the ceil(n/2)-th smallest non-null value (for even n the
lower middle value, never an average). Spark's percentile functions either interpolate
or buffer every value of a group in one task, so the exact median here is a selection
over a histogram that narrows down to ever smaller buckets:

1. ``groupBy(keys, value).count()`` – partial aggregation collapses repeated values on
   the map side, and the shuffle is spread over (keys, value), so a hot group is split
   across tasks.
2. Each distinct value gets an order-preserving bucket: its range (the signed power of
   two of its magnitude, at most a few hundred) and sub-range (one of 1,024 equal parts
   of that range). A running count over a group's bucket totals (bounded by ranges x
   sub-ranges, whatever the data) finds the bucket holding rank ceil(n/2) and the rank
   inside it.
3. For 64-bit types, whose buckets can still hold any number of distinct values, the
   bucket found is split again into 2^20 equal parts between its smallest and largest
   value. A bucket of a 32-bit type holds few enough values as it is.
4. A running count over the distinct values of the last bucket picks the value.

Every window therefore sees a number of rows that the type bounds (a few million narrow
ones at most), never all rows or all values of a hot group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SUB_RANGES = 1024
#: Equal parts of a bucket of a 64-bit type.
FINE_PARTS = 1 << 20
NARROW_TYPES = ("tinyint", "smallint", "int", "float", "date")


def magnitude_range(v: Column) -> Column:
    """Order-preserving coarse range of a number: sign x (floor(log2(|v| + 1)) + 1).

    Zero is range 0; larger magnitudes give larger (or, for negatives, smaller) ranges.
    """
    mag = F.least(F.floor(F.log2(F.abs(v.cast("double")) + F.lit(1.0))), F.lit(4096)) + 1
    return (F.signum(v.cast("double")).cast("int") * mag).cast("int")


def sub_range(v: Column, rng: Column) -> Column:
    """Position of a number inside its magnitude range, split into ``SUB_RANGES`` equal
    parts (order-preserving within the range; reversed sign for negatives)."""
    low = F.pow(F.lit(2.0), F.abs(rng) - 1)
    pos = F.floor((F.abs(v.cast("double")) + F.lit(1.0)) / low * SUB_RANGES - SUB_RANGES)
    clamped = F.greatest(F.lit(0), F.least(pos, F.lit(SUB_RANGES - 1)))
    return (F.signum(v.cast("double")).cast("int") * clamped).cast("int")


def _values_at_rank(hist: DataFrame, keys: list[str], place: list[str], rank: str | None = None) -> DataFrame:
    """The distinct values of the bucket (columns ``place``) that holds each group's rank.

    Adds the rank inside the bucket as ``_r`` and the bucket's smallest and largest value. The
    rank sought is the column ``rank`` of ``hist``, by default the middle one.
    """
    totals = hist.groupBy(*keys, *place).agg(
        F.sum("_c").alias("_bc"),
        F.min("_v").alias("_low"),
        F.max("_v").alias("_high"),
        *([F.first(rank).alias("_sought")] if rank else []),
    )
    group = Window.partitionBy(*keys)
    upto = group.orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sought = F.col("_sought") if rank else F.ceil(F.sum("_bc").over(group) / 2)
    ranked = totals.withColumn("_cum", F.sum("_bc").over(upto)).withColumn("_r", sought - F.col("_cum") + F.col("_bc"))
    hit = ranked.where((F.col("_r") > 0) & (F.col("_r") <= F.col("_bc")))

    # Null-safe throughout: plain equality would add filters to one use of the histogram only,
    # and Spark could not share its shuffle between both.
    found = hit.select(*[F.col(c).alias(f"_j_{c}") for c in keys + place], "_r", "_low", "_high")
    same = [F.col(c).eqNullSafe(F.col(f"_j_{c}")) for c in keys + place]
    return hist.select(*keys, *place, "_v", "_c").join(found, same).select(*keys, "_v", "_c", "_r", "_low", "_high")


def middle_values(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Of a histogram (keys, ``_v``, ``_c``), the last bucket of each group: values among which
    the median is the one with rank ``_r``."""
    hist = hist.withColumn("_k1", magnitude_range(F.col("_v"))).withColumn(
        "_k2", sub_range(F.col("_v"), F.col("_k1"))
    )
    inside = _values_at_rank(hist, keys, ["_k1", "_k2"])
    if dict(hist.dtypes)["_v"] in NARROW_TYPES:
        return inside
    low, high = F.col("_low").cast("double"), F.col("_high").cast("double")
    part = F.floor((F.col("_v").cast("double") - low) / (high - low) * FINE_PARTS)
    fine = inside.withColumn("_k3", F.when(high > low, part).otherwise(0)).withColumnRenamed("_r", "_before")
    return _values_at_rank(fine, keys, ["_k3"], "_before")


def lower_median(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    name: str = "median",
    weight: str | Column | None = None,
) -> DataFrame:
    """Exact lower median of ``value`` per group of ``by`` (one row when ``by`` is empty).

    A row counts ``weight`` times, by default once. Groups whose values are all null are
    absent; for an ungrouped median use ``global_lower_median`` to get a null instead.
    """
    v = value if isinstance(value, Column) else F.col(value)
    times = F.lit(1) if weight is None else F.col(weight) if isinstance(weight, str) else weight
    keys = list(by)
    values = df.select(*keys, v.alias("_v"), times.alias("_c")).where(F.col("_v").isNotNull())
    hist = values.groupBy(*keys, "_v").agg(F.sum("_c").alias("_c"))
    inside = middle_values(hist, keys)
    ordered = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = inside.select(*keys, "_v", "_c", "_r", F.sum("_c").over(ordered).alias("_cum"))
    hit_value = (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
    return within.where(hit_value).select(*keys, F.col("_v").alias(name))


def global_lower_median(df: DataFrame, value: str | Column, name: str = "median") -> DataFrame:
    """One-row DataFrame with the exact lower median of ``value`` (null when no values)."""
    return lower_median(df, value, (), name).agg(F.max(name).alias(name))


def approx_median(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    rank_error: float = 0.01,
    name: str = "median",
) -> DataFrame:
    """Approximate median per group within ``rank_error`` x n ranks.

    Uses Spark's ``percentile_approx`` (mergeable quantile summaries, partial
    aggregation), whose result is always one of the input values. The accuracy
    parameter is set so that the summary's rank error is well below the bound.
    """
    v = value if isinstance(value, Column) else F.col(value)
    accuracy = max(100, int(round(10.0 / rank_error)))
    agg = F.percentile_approx(v, 0.5, accuracy).alias(name)
    if by:
        return df.groupBy(*by).agg(agg)
    return df.agg(agg)
