"""Current listings published as property, location and listing tables whose keys hold.

All three tables of a release are checked as written and then switched together. If a write or a
check fails, readers keep the earlier release. Locations keep their ids from release to release.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowhouse.operators import cleaning, model
from rowhouse.operators.history import latest_records
from rowhouse.schema import CLEAN_COLUMNS, LOCATION_COLUMNS, PROPERTY_COLUMNS
from rowhouse.session import job_dir, staged
from rowhouse.sinks.release import Releases
from rowhouse.sources.tables import listing_docs


def keyed_tables(current: DataFrame, locations: DataFrame | None) -> dict[str, DataFrame]:
    """The three tables of ``current`` listings, one per Property_ID; known ``locations`` keep their ids."""
    if locations is None:
        locations = model.location_table(current).limit(0)
    merged = staged(model.merge_locations(locations, current), "locations")
    own = merged.select("Location_ID", *[F.col(c).alias(f"_{c}") for c in model.LOCATION_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in model.LOCATION_KEY]
    return {
        "property": current.select(PROPERTY_COLUMNS),
        "location": merged.select(LOCATION_COLUMNS),
        "listing": current.join(own, same).select("Property_ID", "Location_ID", "Title"),
    }


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise an error unless primary keys are unique and every listing has its property and location."""
    for name, key in (("property", "Property_ID"), ("listing", "Property_ID"), ("location", "Location_ID")):
        broken = tables[name].groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
        if not broken.isEmpty():
            raise ValueError(f"{name}: {key} is missing or repeated, for example {broken.first()}")
    listing = tables["listing"]
    for name, key in (("property", "Property_ID"), ("location", "Location_ID")):
        if not listing.join(tables[name], key, "left_anti").isEmpty():
            raise ValueError(f"listing: a {key} is not in {name}")
    if listing.count() != tables["property"].count():
        raise ValueError("listing: some properties have no listing")


def publish_current(releases: Releases, docs: DataFrame) -> int:
    """Publish the latest priced records of ``docs``; returns the number of the release."""
    filled = cleaning.fill_missing(cleaning.typed_listings(latest_records(docs)))
    current = staged(cleaning.filter_priced(filled).select(CLEAN_COLUMNS), "current-listings")
    known = releases.read("location") if releases.latest() else None
    return releases.publish(keyed_tables(current, known), check=check_keys)


def read_listings(releases: Releases, release: int) -> DataFrame:
    """What readers of a release find when they follow its keys."""
    listing, location, property_ = (releases.read(name, release) for name in ("listing", "location", "property"))
    return listing.join(location, "Location_ID").join(property_, "Property_ID")


def publish_keyed_release(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the listings as they were before the latest run, then as they are now; both releases
    stay readable."""
    docs = listing_docs(spark, data_dir)
    releases = Releases(spark, target or job_dir(spark, "keyed-release"))
    latest_run = docs.agg(F.max("run_id")).scalar()
    numbers = [publish_current(releases, docs.where(F.col("run_id") < latest_run)), publish_current(releases, docs)]
    columns = ["Property_ID", "Location_ID", "Title", "Street_Name", *[c for c in CLEAN_COLUMNS[3:]]]
    found = [read_listings(releases, number).select(F.lit(i).alias("release"), *columns) for i, number in enumerate(numbers, 1)]
    return found[0].unionByName(found[1])
