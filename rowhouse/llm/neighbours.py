"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard pseudo-rotations (three rounds of random signs and a Walsh-Hadamard transform)
turn each vector; its bucket in a table is the signed axis it then points to most. A query
looks into the buckets of its ``probes`` nearest axes in every table. Queries and candidates
of a bucket meet in blocks of bounded size, and candidates are ranked by the inner product of
the original vectors in double precision. A query whose buckets hold fewer than ``k`` others is
compared with all candidates, in the same blocks.

Equal vectors are hashed and compared once: only their ``k + 1`` smallest ids can appear in a
result, so a vector repeated any number of times costs no more than that. Buckets are chosen by
direction, as is right for vectors of about equal length.

Defined results: vectors that are null, zero, of an unusual length, or hold null or non-finite
components take no part; ties go to the smaller id; fewer candidates than ``k`` are all
given; ids must be unique and rows with a null id take no part.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.llm.staging import staged
from rowhouse.workers import ship_by_value

#: Vectors of one side that meet in one block.
BLOCK = 4096

#: Buckets of a table lie this far from those of the next.
TABLE = 1_000_000


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-rotation of row vectors, padded with zeros to a power of two."""
    width = signs.shape[1]
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    for flips in signs:
        turned *= flips
        step = 1
        while step < width:
            halves = turned.reshape(-1, 2, step)
            turned = np.stack([halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1)
            step *= 2
        turned = turned.reshape(-1, width)
    return turned


def nearest_axes(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in each table, nearest first."""
    random = np.random.default_rng(seed)
    width = 1 << max(0, math.ceil(math.log2(vectors.shape[1])))
    found = []
    for _ in range(tables):
        turned = rotate(vectors, random.choice([-1.0, 1.0], (3, width)))
        found.append(np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")[:, :probes])
    return np.stack(found, axis=1)


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def hashed(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """``vectors`` (ids, vector) once for each bucket that they lie in or look into."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                axes = nearest_axes(np.stack(batch["vector"]).astype(float), tables, probes, seed)
                batch["buckets"] = (axes + np.arange(tables)[:, None] * TABLE).reshape(len(batch), -1).tolist()
                yield batch

    rows = vectors.mapInPandas(run, "ids array<long>, vector array<double>, buckets array<int>")
    return rows.select("ids", "vector", F.explode("buckets").alias("bucket"))


def dealt(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Put each row in one of its side's parts of the bucket, against every part of the other side."""
    part = F.pmod(F.xxhash64(F.col("ids")[0]), F.col(f"{own}_parts")).cast("int").alias(f"{own}_part")
    met = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part")
    return rows.join(F.broadcast(sizes), "bucket").select("ids", "vector", "bucket", part, met)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 8,
    probes: int = 16,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest other rows found for each query."""
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (usual["n"] if usual else 0))

    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.withColumn("nth", smallest).filter(F.col("nth") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    candidates = staged(hashed(distinct.select("ids", "vector"), tables, 1, seed), "vector-buckets")
    asked = rows.filter("is_query").select(F.array("id").alias("ids"), "vector")
    queries = staged(hashed(asked, tables, probes, seed), "query-buckets")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        asked, stored = np.stack(left["vector"]), np.stack(right["vector"])
        most = min(k + 1, len(stored))
        # chosen by a fast product, then scored row by row, so that equal vectors score alike
        rough = asked @ stored.T
        chosen = np.argpartition(-rough, most - 1, axis=1)[:, :most]
        exact = (stored[chosen] * asked[:, None, :]).sum(axis=2)
        ids = right["ids"].to_numpy()
        return pd.DataFrame(
            {
                "query_id": np.repeat([x[0] for x in left["ids"]], most),
                "ids": list(ids[chosen.ravel()]),
                "score": exact.ravel(),
            }
        )

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{name}_parts"))

    key = ["bucket", "candidate_part", "query_part"]
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def best(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """The ``k`` nearest of the candidates that share a bucket with each query."""
        # one row for each axis and table
        sizes = parts(candidates, "candidate").join(parts(queries, "query"), "bucket")
        found = (
            dealt(queries, sizes, "query", "candidate")
            .groupBy(*key)
            .cogroup(dealt(candidates, sizes, "candidate", "query").groupBy(*key))
            .applyInPandas(compare, "query_id long, ids array<long>, score double")
        )
        # a pair can meet in several tables; its score is the same in each
        pairs = found.groupBy("query_id", F.col("ids")[0].alias("first_id")).agg(
            F.first("ids").alias("ids"), F.first("score").alias("score")
        )
        return (
            pairs.select("query_id", F.explode("ids").alias("vec_id"), "score")
            .filter("query_id <> vec_id")
            .withColumn("rank", place)
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    near = staged(best(queries, candidates), "near-vectors")
    complete = near.filter(F.col("rank") == k).select("query_id")
    anywhere = F.lit(-1).alias("bucket")
    short = asked.join(complete, F.col("ids")[0] == F.col("query_id"), "left_anti").select("ids", "vector", anywhere)
    # each vector lies in one bucket of the first table
    everything = candidates.filter(F.col("bucket") < TABLE).select("ids", "vector", anywhere)
    return near.join(complete, "query_id", "left_semi").unionByName(best(staged(short, "short-queries"), everything))


ship_by_value(__name__)
