"""Grouped statistics of clean listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.operators.medians import lower_median

#: Parts over which the listings of one run and city are spread in a join.
SALTS = 64


def district_price_stats(clean: DataFrame) -> DataFrame:
    """Per (City, District): count, min/max/mean price, mean area and lower median price.

    All of them come from one histogram of the prices of each group, so the listings are
    read and shuffled once, and a hot district is spread over its prices.
    """
    keys = ["City", "District"]
    area = F.col("Area").cast("double")
    prices = clean.groupBy(*keys, "Price").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(area).alias("_area"), F.count(area).alias("_areas")
    )
    price, n = F.col("Price").cast("double"), F.col("_n")
    basic = prices.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.try_divide(F.sum(price * n), F.sum(F.when(price.isNotNull(), n))).alias("avg_price"),
        F.try_divide(F.sum("_area"), F.sum("_areas")).alias("avg_area"),
    )
    med = lower_median(prices, "Price", keys, "median_price", weight="_n")
    cond = [basic[k].eqNullSafe(med[k]) for k in keys]
    return basic.join(med, cond, "left").select(
        *[basic[k] for k in keys],
        "n_rows",
        "min_price",
        "max_price",
        "avg_price",
        "avg_area",
        med["median_price"].cast("bigint").alias("median_price"),
    )


def legal_status_mix(clean: DataFrame) -> DataFrame:
    """Per (City, Legal_Status): rows and their share of the City's clean rows."""
    counts = clean.groupBy("City", "Legal_Status").agg(F.count(F.lit(1)).alias("n_rows"))
    per_city = Window.partitionBy("City")
    return counts.select(
        "City",
        "Legal_Status",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(per_city)).cast("double").alias("share"),
    )


def approx_price_per_m2_by_city(clean: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per City: rows with Area > 0 and an approximate median of Price / Area."""
    priced = clean.where(F.col("Area") > 0).select(
        "City", (F.col("Price").cast("double") / F.col("Area").cast("double")).alias("_ppm")
    )
    counts = priced.groupBy("City").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_ppm", 0.5, max(100, int(round(10.0 / rank_error)))).alias("median_ppm"),
    )
    return counts.select("City", "n_rows", F.col("median_ppm").cast("double"))


def price_trend_by_city(typed_with_run: DataFrame) -> DataFrame:
    """Per (run_id, City): usable-price records, distinct listings, lower median price and
    lower median price per m² over records with a stored area.

    Takes typed listings with ``run_id`` kept and nothing filled, so imputed areas never
    enter the price per m²; records without a usable price are left out.
    """
    priced = typed_with_run.where(F.col("Price") != 0)
    keys = ["run_id", "City"]
    counts = (
        priced.groupBy(*keys, "Property_ID")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("n_records"), F.count("Property_ID").alias("n_listings"))
    )
    med_price = lower_median(priced, "Price", keys, "median_price")
    ppm = priced.where(F.col("Area") > 0).select(
        *keys, (F.col("Price").cast("double") / F.col("Area").cast("double")).alias("_ppm")
    )
    med_ppm = lower_median(ppm, "_ppm", keys, "median_price_per_m2")
    out = counts
    for med in (med_price, med_ppm):
        cond = [out[k].eqNullSafe(med[k]) for k in keys]
        extra = [med[c] for c in med.columns if c not in keys]
        out = out.join(med, cond, "left").select(*[out[c] for c in out.columns], *extra)
    return out.select(
        *keys, "n_records", "n_listings", F.col("median_price").cast("bigint"), "median_price_per_m2"
    )


def price_per_m2_outliers(typed_with_run: DataFrame, k: float = 5.0) -> DataFrame:
    """Listings whose price per m² is far from their run and city: more than ``k``
    median absolute deviations from the median.

    Uses priced records with a stored area (no imputed areas). Per (run_id, City) the
    exact lower median m of price per m² and the lower median of |value - m| (MAD) are
    computed with the histogram median; groups whose MAD is 0 flag nothing.
    """
    keys = ["run_id", "City"]
    priced = typed_with_run.where((F.col("Price") != 0) & (F.col("Area") > 0)).select(
        *keys,
        "Property_ID",
        "Price",
        "Area",
        (F.col("Price").cast("double") / F.col("Area").cast("double")).alias("price_per_m2"),
    )
    med = lower_median(priced, "price_per_m2", keys, "median_price_per_m2")
    with_med = _join_on_groups(priced, med, keys)
    dev = with_med.select(*keys, F.abs(F.col("price_per_m2") - F.col("median_price_per_m2")).alias("_dev"))
    mad = lower_median(dev, "_dev", keys, "mad")
    scored = _join_on_groups(with_med, mad, keys)
    distance = F.abs(F.col("price_per_m2") - F.col("median_price_per_m2"))
    flagged = scored.where((F.col("mad") > 0) & (distance > F.lit(k) * F.col("mad")))
    return flagged.select(
        *keys,
        "Property_ID",
        "Price",
        "Area",
        "price_per_m2",
        "median_price_per_m2",
        "mad",
        (distance / F.col("mad")).alias("score"),
    )


def _join_on_groups(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the statistics of their group.

    Each group is spread over ``SALTS`` parts, so that a city with most listings does not
    meet its one row of statistics in one task where the planner shuffles both sides.
    """
    values = [c for c in stats.columns if c not in keys]
    parts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_g_salt")
    renamed = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *values, parts)
    salt = F.pmod(F.xxhash64("Property_ID", "Price", "Area"), F.lit(SALTS))
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    joined = rows.join(renamed, [*cond, salt == F.col("_g_salt")], "inner")
    return joined.drop("_g_salt", *[f"_g_{k}" for k in keys])
