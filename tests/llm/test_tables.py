"""Joins, searches and mixing over whole tables, against brute force on built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowhouse.llm import neighbours, ngram_join, source_mixing
from rowhouse.operators.components import components


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    star = [(5, i) for i in range(100, 130)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (200, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 5 for i in [5, *range(100, 130)]}, 1: 1, 200: 1}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(spark, n, percent):
    random = np.random.default_rng(n)
    texts = [None, "", "  ", "One", "one", "one two"]
    for size in (3, 8, 12, 19, 25, 60, 200):
        base = [f"w{random.integers(5000)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for at in random.integers(size, size=changes):
                copy[at] = f"x{random.integers(50)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [grams(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(docs.limit(0), n, percent).count() == 0


def test_nearest_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[50:150] = vectors[50]  # one vector a hundred times
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] * 16, 0), (903, [float("nan")] * 16, 0), (904, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, rank int")
    got = neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-12
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    best = {}
    for q in range(0, 400, 10):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -9
        best[q] = np.lexsort((np.arange(400), -scores))[:10].tolist()
    assert found[50] == best[50] == list(range(51, 61))
    assert np.mean([len({*found[q]} & {*best[q]}) / 10 for q in best]) >= 0.9


@pytest.mark.parametrize("n", [1, 8, 30])
def test_few_vectors_are_all_compared(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert all(len(ids) == min(20, n - 1) for ids in found.values()) and len(found) == (n > 1) * -(-n // 10)
    if n <= 21:
        assert all(ids == sorted(set(range(n)) - {q}, key=lambda i: -(vectors[i] @ vectors[q])) for q, ids in found.items())


def test_targets_share_and_stop():
    assert source_mixing.targets({"a": 100, "b": 100, None: 100}, 300, (5, 2, 1), 3) == {"a": 187.5, "b": 75.0, None: 37.5}
    capped = source_mixing.targets({"a": 10, "b": 100, "c": 90}, 200, (5, 2, 1), 3)
    assert capped["a"] == 30 and abs(sum(capped.values()) - 200) < 1e-9


def test_flow_repeats_as_little_as_possible():
    taken = source_mixing.cheapest_flow({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 25, "b": 5}, 3)
    assert sum(taken.values()) == 30 and taken[("b",)] <= 10 and max(taken[("a",)], taken[("a", "b")]) <= 20


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 13), ["a", "b", None][min(2, i % 5)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = source_mixing.with_draws(docs, F.array("source"))
    drawn = drawn.withColumn("size", source_mixing.word_count(F.col("text")))

    def mixed():
        taken = source_mixing.with_copies(drawn, source_mixing.plan_mix(drawn))
        return {r["doc_id"]: (r["source"], r["size"], r["copies"], r["target"]) for r in taken.collect()}

    first = mixed()
    assert first == mixed() and len(first) == 3000 and max(c for _, _, c, _ in first.values()) <= 3
    for source in ("a", "b", None):
        own = [x for x in first.values() if x[0] == source]
        assert abs(sum(size * copies for _, size, copies, _ in own) - own[0][3]) <= 2
    assert source_mixing.with_copies(drawn.limit(0), source_mixing.plan_mix(drawn.limit(0))).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_mix_fills_gaps_around_long_texts(spark, seed):
    """A small source with two texts longer than its quota's rest: shorter ones fill the gap."""
    rows = [(i, "w " * 10, "a") for i in range(3000)] + [(3000 + i, "w " * 60_000, "a") for i in range(2)]
    rows += [(4000 + i, "w " * 100, "b") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = source_mixing.with_draws(docs, F.array("source"), seed).withColumn("size", source_mixing.word_count(F.col("text")))
    drawn = drawn.drop("text").persist()
    plan = source_mixing.plan_mix(drawn, weights=(1, 1))
    taken = source_mixing.with_copies(drawn, plan).collect()
    for source in ("a", "b"):
        own = [r for r in taken if r["source"] == source]
        gap = own[0]["target"] - sum(r["size"] * r["copies"] for r in own)
        whole = min(r["copies"] for r in own)
        assert all(r["size"] > gap for r in own if r["copies"] == whole), (source, gap)


def test_mixed_documents_keep_their_columns(spark):
    names = ["doc_id", "text", "source", "target", "draw", "copies", "source_set", "size", "cuts", "doc", "sources"]
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 2], *[f"{n}{i}" for n in names[3:]]) for i in range(40)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    mixed = source_mixing.mix(docs, F.array("source"))
    assert mixed.columns == names and {tuple(r) for r in mixed.collect()} <= set(rows)
