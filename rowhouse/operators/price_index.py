"""Price index of matched listings: how asking prices move from run to run on the same listings.

In each city, the logarithm of a price is explained as the sum of a listing effect and a run effect
(least squares). Listing effects are taken out by subtracting each listing's mean, which leaves
one equation for each run. Spark adds up these equations; only they, a table of runs by runs for
a city, are solved in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.functions.values import parse_price_decimal
from rowhouse.workers import ship_by_value


def run_effects(runs: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Index of each run of one city; null for runs that no chain of links joins to the first.

    ``runs``: city, run_id, n_listings and ``excess``, the sum of its log prices less their listings'
    means. ``links``: shared_city, run_id, other_id and ``weight``, by which the other run's effect counts in the means.
    """
    runs = runs.sort_values("run_id", ignore_index=True)
    place = pd.Series(runs.index, index=runs["run_id"])
    shared = np.zeros((len(runs), len(runs)))
    shared[place[links["run_id"]], place[links["other_id"]]] = links["weight"]
    linked = np.arange(len(runs)) == 0
    while (more := linked | (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    solved = np.flatnonzero(linked)[1:]
    equations = np.diag(runs["n_listings"].to_numpy(float)) - shared
    effects = np.full(len(runs), np.nan)
    effects[0] = 0
    effects[solved] = np.linalg.solve(equations[np.ix_(solved, solved)], runs["excess"].to_numpy()[solved])
    index = pd.Series(100 * np.exp(effects)).astype(object)
    return runs[["city", "run_id", "n_listings"]].assign(price_index=index.where(index.notna(), None))


def matched_price_index(records: DataFrame) -> DataFrame:
    """``city``, ``run_id``, ``n_listings`` and ``price_index`` (100 in the city's first run).

    ``records`` has one raw record for each listing and run. Those without a city or a price above 0
    are left out. Listings seen in the same runs are counted together before their runs are paired.
    """
    price = parse_price_decimal(F.col("price_text"))
    priced = records.select("city", "listing_code", "run_id", F.when(price > 0, F.ln(price)).alias("log_price")).dropna()
    seen = F.sort_array(F.collect_list(F.struct("run_id", "log_price")))
    listings = priced.groupBy("city", "listing_code").agg(seen.alias("seen"), F.avg("log_price").alias("mean"))
    runs = (
        listings.select("city", "mean", F.inline("seen"))
        .groupBy("city", "run_id")
        .agg(F.count("*").alias("n_listings"), F.sum(F.col("log_price") - F.col("mean")).alias("excess"))
    )
    links = (
        listings.groupBy("city", F.col("seen.run_id").alias("together"))
        .count()
        .withColumn("weight", F.col("count") / F.size("together"))
        .select("city", "together", "weight", F.explode("together").alias("run_id"))
        .select("city", "weight", "run_id", F.explode("together").alias("other_id"))
        .groupBy("city", "run_id", "other_id")
        .agg(F.sum("weight").alias("weight"))
        .withColumnRenamed("city", "shared_city")
    )
    return (
        runs.groupBy("city")
        .cogroup(links.groupBy("shared_city"))
        .applyInPandas(run_effects, "city string, run_id long, n_listings long, price_index double")
    )


ship_by_value(__name__)
