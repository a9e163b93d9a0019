"""History of each listing as versions, each with the runs in which it was valid.

A version is an unbroken series of crawl runs that stored a listing with the same cleaned values.
It holds from its first run (``valid_from``) up to, but without, the run ``valid_to``; the versions
of the latest run have none yet. The market as of run R is therefore
``valid_from <= R AND (valid_to IS NULL OR valid_to > R)``.

Versions are found on fingerprints of the values; listing texts are only looked up for the first
record of each version. Windows see one small row for each listing and run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.functions.keys import fingerprint
from rowhouse.operators.cleaning import typed_listings
from rowhouse.schema import CLEAN_COLUMNS

VALUES = CLEAN_COLUMNS[1:]
VERSION_COLUMNS = ["Property_ID", "valid_from", "valid_to", *VALUES]


def cleaned(docs: DataFrame) -> DataFrame:
    """Cleaned records with a listing code and a run; missing areas and prices stay as they are."""
    coded = docs.dropna(subset=["listing_code", "run_id"])
    typed = typed_listings(coded, keep=["run_id", "inserted_at", "doc_id"])
    return typed.fillna({"Bedrooms": 0, "Bathrooms": 0, "Legal_Status": "Unknown"})


def unbroken(states: DataFrame, runs: DataFrame) -> DataFrame:
    """``Property_ID``, ``valid_from``, ``valid_to`` and first ``doc_id`` of each series of equal states.

    ``states`` has one row (Property_ID, run_id, mark, doc_id) for each listing and run; ``runs`` names
    every run. Runs are few: their order reaches the states as a single map.
    """
    in_order = Window.orderBy("run_id")
    place = F.struct(F.row_number().over(in_order).alias("number"), F.lead("run_id").over(in_order).alias("next"))
    placed = runs.dropna().distinct().select("run_id", place.alias("place"))
    places = placed.agg(F.map_from_entries(F.collect_list(F.struct("run_id", "place"))).alias("places")).scalar()

    by_listing = Window.partitionBy("Property_ID").orderBy("run_id")
    goes_on = (F.lag("number").over(by_listing) + 1 == F.col("number")) & (F.lag("mark").over(by_listing) == F.col("mark"))
    return (
        states.withColumn("number", F.element_at(places, F.col("run_id"))["number"])
        .withColumn("begins", F.when(goes_on, 0).otherwise(1))
        .withColumn("version", F.sum("begins").over(by_listing))
        .groupBy("Property_ID", "version")
        .agg(F.min("run_id").alias("valid_from"), F.max("run_id").alias("last"), F.min_by("doc_id", "run_id").alias("doc_id"))
        .select("Property_ID", "valid_from", F.element_at(places, F.col("last"))["next"].alias("valid_to"), "doc_id")
    )


def merge_versions(versions: DataFrame | None, docs: DataFrame) -> DataFrame:
    """The version table after the runs of ``docs`` that are later than all of its own.

    Merging run by run gives the same rows as building the table from all runs at once, and
    merging a run again changes nothing. Records without a listing code only count as a sign that
    their run took place.
    """
    if versions is not None:
        known = versions.agg(F.max(F.greatest("valid_from", "valid_to")).alias("run_id"))
        docs = docs.where(known.scalar().isNull() | (F.col("run_id") > known.scalar()))
    records, runs = cleaned(docs), docs.select("run_id")
    latest = F.struct("inserted_at", "doc_id")
    states = records.groupBy("Property_ID", "run_id").agg(
        F.max_by(fingerprint(*map(F.col, VALUES)), latest).alias("mark"), F.max_by("doc_id", latest).alias("doc_id")
    )
    if versions is not None:
        valid = versions.where("valid_to IS NULL")
        mark = fingerprint(*map(F.col, VALUES)).alias("mark")
        # a version still valid goes on from the table's last run
        states = states.unionByName(
            valid.select("Property_ID", known.scalar().alias("run_id"), mark, F.lit(None).cast("string").alias("doc_id"))
        )
        runs = runs.unionByName(known)
    found = unbroken(states, runs)
    begun = found.where("doc_id IS NOT NULL").withColumnRenamed("valid_from", "run_id")
    new = (
        records.join(begun, ["Property_ID", "run_id", "doc_id"])
        .dropDuplicates(["Property_ID", "run_id"])
        .withColumnRenamed("run_id", "valid_from")
        .select(VERSION_COLUMNS)
    )
    if versions is None:
        return new
    ends = found.where("doc_id IS NULL").select("Property_ID", "valid_to")
    continued = valid.drop("valid_to").join(ends, "Property_ID").select(VERSION_COLUMNS)
    return versions.where("valid_to IS NOT NULL").select(VERSION_COLUMNS).unionByName(continued).unionByName(new)
