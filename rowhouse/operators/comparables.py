"""Comparable listings: for each listing, the priced ones of its district that are most like it.

Listings of a district are never compared pair by pair. Only the distinct areas, and for each of
them the distinct numbers of bedrooms, are put in order; a listing looks at the next few priced
values on both sides of its own. Listings with the same area and bedrooms share one answer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.functions import values
from rowhouse.session import staged

DISTRICT = ["city", "district"]
KIND = [*DISTRICT, "area", "bedrooms"]


def nearest_offered(points: DataFrame, group: Sequence[str], value: str, reach: int) -> DataFrame:
    """``group``, ``value`` and ``near``: for each distinct value, the ``reach`` nearest offered values at
    or below it and as many above it. ``points`` has the column ``offered`` beside these."""
    so_far = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct = points.groupBy(*group, value).agg(F.bool_or("offered").alias("offered"))
    numbered = distinct.withColumn("place", F.count_if("offered").over(so_far))
    places = F.explode(F.sequence(F.col("place") - (reach - 1), F.col("place") + reach)).alias("place")
    offered = numbered.where("offered").select(*group, F.col(value).alias("near"), "place")
    return numbered.select(*group, value, places).join(offered, [*group, "place"]).drop("place")


def comparable_listings(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most comparable priced listings of each listing, or all if there are fewer.

    ``records`` has one raw record for each listing. Nearest is the smallest difference in area, then
    in bedrooms, then the latest record, then the smallest code. Listings without a district, a city
    or an area above 0 take no part (nor do areas of more than 28 digits); unpriced ones get
    comparables but are none.
    """
    price = values.parse_price_decimal(F.col("price_text"))
    listings = records.select(
        "listing_code",
        *DISTRICT,
        values.area_decimal(F.col("area_text"), "decimal(38,10)").alias("area"),
        F.coalesce(values.rooms_from_digits(F.col("bedrooms_text")), F.lit(0)).cast("long").alias("bedrooms"),
        F.when(price > 0, price).alias("price"),
        (-F.unix_micros("inserted_at")).alias("age"),
    )
    listings = staged(listings.where("area > 0").dropna(subset=["listing_code", *DISTRICT]), "comparable-listings")

    # One more than asked for, since a listing may find itself.
    reach = k + 1
    nth = F.row_number().over(Window.partitionBy(*KIND).orderBy("age", "listing_code"))
    offers = (
        listings.where("price IS NOT NULL")
        .withColumn("nth", nth)
        .where(F.col("nth") <= reach)
        .groupBy(*DISTRICT, F.col("area").alias("near_area"), F.col("bedrooms").alias("near_bedrooms"))
        .agg(F.collect_list(F.struct("age", "listing_code", "price")).alias("offers"))
    )
    areas = nearest_offered(listings.withColumn("offered", F.col("price").isNotNull()), DISTRICT, "area", reach)
    kinds = listings.select(KIND).distinct().join(areas.withColumnRenamed("near", "near_area"), [*DISTRICT, "area"])
    rooms = kinds.select(*DISTRICT, "near_area", "bedrooms", F.lit(False).alias("offered")).unionByName(
        offers.select(*DISTRICT, "near_area", F.col("near_bedrooms").alias("bedrooms"), F.lit(True).alias("offered"))
    )
    rooms = nearest_offered(rooms, [*DISTRICT, "near_area"], "bedrooms", reach)
    ranked = F.transform(
        "offers",
        lambda x: F.struct(
            F.abs(F.col("area") - F.col("near_area")).alias("by_area"),
            F.abs(F.col("bedrooms") - F.col("near_bedrooms")).alias("by_bedrooms"),
            x["age"].alias("age"),
            x["listing_code"].alias("code"),
            x["price"].alias("price"),
            F.col("near_area").alias("area"),
        ),
    )
    best = (
        kinds.join(rooms.withColumnRenamed("near", "near_bedrooms"), [*DISTRICT, "near_area", "bedrooms"])
        .join(offers, [*DISTRICT, "near_area", "near_bedrooms"])
        .groupBy(KIND)
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, reach).alias("best"))
    )
    others = F.slice(F.filter("best", lambda x: x["code"] != F.col("listing_code")), 1, k)
    return (
        listings.join(best, KIND)
        .select(F.col("listing_code").alias("Property_ID"), F.posexplode(others).alias("place", "found"))
        .select(
            "Property_ID",
            (F.col("place") + 1).alias("rank"),
            F.col("found.code").alias("comparable_id"),
            F.col("found.price").alias("comparable_price"),
            (F.col("found.price") / F.col("found.area").cast("double")).alias("comparable_price_per_m2"),
        )
    )
