"""Relational model of clean listings: property, location and listing tables.

Keys are content-derived (``rowhouse.functions.keys``), so the location table and the
listing table compute the same ``Location_ID`` independently, without a join or a
global sort, and every run gives the same keys. A ``Listing_ID`` also numbers listings
whose hashes are equal, so it is unique whatever the size of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.functions.keys import content_key
from rowhouse.schema import LISTING_COLUMNS, LOCATION_COLUMNS, PROPERTY_COLUMNS, WIDE_COLUMNS

LOCATION_KEY = ("District", "City", "Street_Name")

# Identical listing rows are expanded from their count in chunks of this many rows,
# so that a listing repeated millions of times is spread over many tasks.
EXPAND_CHUNK = 100_000
# The lowest bits of a Listing_ID number the rows of a chunk, the next ones the chunks of
# equal hash; the hash fills the rest.
ROW_BITS = 17
CLASH_BITS = 8


def location_id() -> Column:
    """Location_ID expression of (District, City, Street_Name)."""
    return content_key(*[F.col(c) for c in LOCATION_KEY])


def property_table(clean: DataFrame) -> DataFrame:
    """One row per clean listing, no deduplication (Property_ID may repeat or be null)."""
    return clean.select(*PROPERTY_COLUMNS)


def wide_table(clean: DataFrame) -> DataFrame:
    """The denormalised 12-column table in its published column order."""
    return clean.select(*WIDE_COLUMNS)


def location_table(clean: DataFrame) -> DataFrame:
    """One row per distinct (District, City, Street_Name), nulls equal, with its key.

    ``groupBy`` deduplicates on the map side first, so the shuffle carries at most one
    row per location per task.
    """
    distinct = clean.select(*LOCATION_KEY).distinct()
    return distinct.select(location_id().alias("Location_ID"), *LOCATION_KEY)


LISTING_GROUP = ["Property_ID", *LOCATION_KEY, "Title"]


def listing_groups(clean: DataFrame) -> DataFrame:
    """Clean listings counted per (Property_ID, District, City, Street_Name, Title).

    Partial aggregation collapses repeated listings on the map side; both the listing
    table and the location table can be derived from these counts.
    """
    return clean.groupBy(*LISTING_GROUP).agg(F.count(F.lit(1)).alias("_n"))


def listing_table_from_groups(counted: DataFrame) -> DataFrame:
    """Expand listing groups back to one row per listing with its Listing_ID."""
    group = LISTING_GROUP
    chunks = counted.select(
        *group,
        "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / EXPAND_CHUNK))).alias("_chunk"),
    )
    loc = location_id()
    hash_ = content_key(F.col("Property_ID"), loc, F.col("Title"), F.col("_chunk"))
    slot = hash_.bitwiseAND((1 << (64 - ROW_BITS - CLASH_BITS)) - 1)
    # Numbering the chunks of each hash also spreads them over tasks before their rows are made.
    nth = F.row_number().over(Window.partitionBy("_slot").orderBy("_chunk", *group)) - 1
    too_many = F.raise_error(F.lit("more listings share a hash than a Listing_ID can number"))
    numbered = chunks.withColumn("_slot", slot).withColumn("_nth", nth)
    clash = F.when(F.col("_nth") < 1 << CLASH_BITS, F.col("_nth").cast("bigint")).otherwise(too_many)
    left = F.least(F.col("_n") - F.col("_chunk") * EXPAND_CHUNK, F.lit(EXPAND_CHUNK))
    first = F.shiftleft("_slot", ROW_BITS + CLASH_BITS).bitwiseOR(F.shiftleft(clash, ROW_BITS))
    rows = numbered.select(*group, first.alias("_first"), F.explode(F.sequence(F.lit(0), left - 1)).alias("_row"))
    return rows.select(
        F.col("_first").bitwiseOR(F.col("_row")).alias("Listing_ID"), "Property_ID", loc.alias("Location_ID"), "Title"
    ).select(*LISTING_COLUMNS)


def location_table_from_groups(counted: DataFrame) -> DataFrame:
    """The location table from listing groups (each location once, nulls equal)."""
    return location_table(counted)


def listing_table(clean: DataFrame) -> DataFrame:
    """One row per clean listing: Listing_ID, Property_ID, Location_ID, Title.

    Rows equal on (Property_ID, location, Title) are counted, and the group is expanded
    back to that many rows in chunks. Listing_ID is made of the chunk's hash, its place among
    the chunks of equal hash and the row's place in the chunk, so it is unique, and it depends
    only on the rows' content, never on partitioning or order. A heavily repeated listing is
    counted with partial aggregation and expanded in parallel.
    """
    return listing_table_from_groups(listing_groups(clean))


def shared_location_keys(location: DataFrame) -> DataFrame:
    """Location_ID values that occur more than once, with their ``count``."""
    return location.groupBy("Location_ID").count().where("count > 1")


def key_checks(location: DataFrame, listing: DataFrame) -> DataFrame:
    """Key checks before publishing: (check_name, passed, violations).

    * location_id_unique – Location_ID values that occur more than once.
    * listing_id_unique – Listing_ID values that occur more than once.
    * listing_location_found – listing rows whose Location_ID does not match exactly one
      location row.
    """
    dup_loc = shared_location_keys(location).agg(F.count(F.lit(1)).alias("v"))
    dup_lst = (
        listing.groupBy("Listing_ID").count().where("count > 1").agg(F.count(F.lit(1)).alias("v"))
    )
    loc_counts = location.groupBy("Location_ID").agg(F.count(F.lit(1)).alias("_m"))
    # Pre-aggregate listing rows per Location_ID so the join carries one row per key.
    per_loc = listing.groupBy("Location_ID").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = (
        per_loc.join(loc_counts, "Location_ID", "left")
        .where(F.col("Location_ID").isNull() | F.col("_m").isNull() | (F.col("_m") != 1))
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("v"))
    )

    def row(name: str, counted: DataFrame) -> DataFrame:
        return counted.select(
            F.lit(name).alias("check_name"),
            (F.col("v") == 0).alias("passed"),
            F.col("v").cast("bigint").alias("violations"),
        )

    return (
        row("location_id_unique", dup_loc)
        .unionByName(row("listing_id_unique", dup_lst))
        .unionByName(row("listing_location_found", orphans))
    )


def merge_locations(published: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge the locations of ``batch`` (District, City, Street_Name) into a published table.

    Locations already published keep their Location_ID; new ones get their content key. New
    ones whose key another location has, published or new, are numbered from the largest key
    on, so every key is unique. Re-merging the same batch changes nothing. Matching is
    null-safe on the three text columns.
    """
    incoming = location_table(batch)
    cond = [published[c].eqNullSafe(incoming[c]) for c in LOCATION_KEY]
    new = incoming.join(published, cond, "left_anti").select(*LOCATION_COLUMNS)
    keys = published.select("Location_ID").unionByName(new.select("Location_ID"))
    shared = keys.groupBy(F.col("Location_ID").alias("_shared")).count().where("count > 1").select("_shared")
    clash = F.col("Location_ID") == F.col("_shared")
    largest = keys.agg(F.max("Location_ID").alias("_largest")).scalar()
    # Only locations with equal 64-bit hashes are numbered here.
    following = largest + F.row_number().over(Window.orderBy(*LOCATION_KEY))
    rekeyed = new.join(shared, clash, "left_semi").select(following.alias("Location_ID"), *LOCATION_KEY)
    free = new.join(shared, clash, "left_anti")
    return published.select(*LOCATION_COLUMNS).unionByName(free).unionByName(rekeyed)
