"""Price estimates for listings that state none, learned from those that do.

A ridge regression of the logarithm of the price on the logarithm of the area, the rooms, the legal
status and the location, fitted by Spark ML over all training rows. Rare values such as street
names share hashed columns, so the model has a fixed size. A missing value adds nothing but a
column of its own, so every listing gets an estimate.

Listings are held out by their code alone. The model learns only from priced listings that are
not held out, and only from their own latest price.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.functions import text, values
from rowhouse.session import staged

#: One in so many listings is held out.
HELD_OUT = 5
#: Columns of the model.
WIDTH = 1 << 12
#: Areas outside this range of square metres are taken as misread; most homes are near the middle one.
AREAS = (15, 70, 1000)
TEXTS = ["street", "district", "city", "legal", "bedrooms", "bathrooms"]
#: Estimates stay in this range of đồng.
LEAST, MOST = 1e6, 1e15


def held_out(code: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("held out"), code), F.lit(HELD_OUT)) == 0


def features(listings: DataFrame) -> DataFrame:
    """``listing_code``, ``price`` and what the model learns from, read from raw records."""

    def known(name: str, value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit("missing")).alias(name)

    area = values.area_decimal(F.col("area_text"))
    area = F.when(area.between(AREAS[0], AREAS[2]), area)
    return listings.select(
        "listing_code",
        values.parse_price_decimal(F.col("price_text")).alias("price"),
        F.coalesce(F.ln(area / AREAS[1]), F.lit(0.0)).alias("log_area"),
        F.when(area.isNull(), 1.0).otherwise(0.0).alias("no_area"),
        known("street", F.col("street")),
        known("district", F.col("district")),
        known("city", F.col("city")),
        known("legal", text.legal_status_prefix(F.col("legal_text"), trim=True)),
        known("bedrooms", values.rooms_from_digits(F.col("bedrooms_text"))),
        known("bathrooms", values.rooms_from_digits(F.col("bathrooms_text"))),
    )


def estimate_prices(listings: DataFrame, prior: int = 30) -> DataFrame:
    """Estimates for the unpriced and the held-out ones among ``listings`` (one raw record per code).

    ``Property_ID``, ``role`` ('unpriced' or 'held_out'), ``price`` (null if unpriced) and
    ``estimated_price``. A value counts as if ``prior`` average listings had it, too. Without a
    priced listing to learn from, there are no rows.
    """
    rows = staged(features(listings), "price-features")
    priced = F.coalesce(F.col("price") > 0, F.lit(False))
    known = rows.where(priced & ~held_out(F.col("listing_code")))
    asked = rows.where(~priced | held_out(F.col("listing_code")))
    result = ["listing_code", "price", "prediction"]
    n_known = known.count()
    if not n_known:
        estimated = asked.limit(0).withColumn("prediction", F.lit(0.0)).select(result)
    else:
        hasher = FeatureHasher(
            inputCols=["log_area", "no_area", *TEXTS], categoricalCols=TEXTS, outputCol="features", numFeatures=WIDTH
        )
        labelled = hasher.transform(known).select("features", F.ln("price").alias("label"))
        regression = LinearRegression(regParam=prior / n_known, standardization=False, solver="l-bfgs", maxIter=50)
        fitted = regression.fit(labelled)
        estimated = fitted.transform(hasher.transform(asked)).select(result)
    price = F.least(F.greatest(F.exp("prediction"), F.lit(LEAST)), F.lit(MOST))
    return estimated.select(
        F.col("listing_code").alias("Property_ID"),
        F.when(priced, "held_out").otherwise("unpriced").alias("role"),
        F.when(priced, F.col("price")).alias("price"),
        price.alias("estimated_price"),
    )
