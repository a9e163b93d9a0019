"""Ranked search compared with scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from rowhouse.llm import ranked_search

TERM = re.compile(ranked_search.TERM_PATTERN)
DOCS = "doc_id long, text string, item string, score int, n int"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc[0], Counter(plain_terms(doc[1]))) for doc in docs]
    counts = [(doc, terms) for doc, terms in counts if terms]
    n_docs, n_all = len(counts), sum(terms.total() for _, terms in counts)
    df = Counter(term for _, terms in counts for term in terms)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for doc, tf in counts:
            length = 10 + (90 * tf.total() * n_docs) // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * length))
                for t in terms
                if t in tf
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(4)
    words = ["the", "The", "Ñu", "ñu", "a1", "b", "c-d", "e_f", *[f"w{i}" for i in range(60)]]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(400)]
    copies = [texts[0]] * 40
    odd = [None, "", " .,;", "\x85 w1 w2", "w3 " * 50_000]
    return [(i, text, "x", 1, 2) for i, text in enumerate([*texts, *copies, *odd])]


ITEMS = [(1, "the w1 w2 w3"), (2, "W5, w6! b ñu Ñu"), (3, None), (4, "unknown"), (5, "w7"), (5, "w8 w7"), (6, "the w9 w10 w11 " * 9)]


@pytest.mark.parametrize("step,share", [(32, 20_000), (1, 50)])
def test_search_equals_scoring_all(spark, docs, monkeypatch, step, share):
    monkeypatch.setattr(ranked_search, "FIRST_STEP", step)
    monkeypatch.setattr(ranked_search, "SHARE_DOCUMENTS", share)
    items = [*ITEMS, (7, docs[0][1])]
    found = ranked_search.search(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=7
    )
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 7)


def test_several_blocks_of_items(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = ranked_search.search(spark.createDataFrame(docs, DOCS), items, k=3)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, ITEMS, 3)


def test_search_stops_before_the_lists_end():
    import numpy as np

    n = 10_000
    lists = ranked_search.ImpactLists(
        np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.concatenate([np.arange(n), np.arange(n)]) + 1, n, 2
    )
    looked_up = []
    places = lists.places
    lists.places = lambda terms, docs: looked_up.append(len(docs)) or places(terms, docs)
    docs, scores = lists.best(np.array([0, 1]), 3, np.arange(n))
    assert docs.tolist() == [n - 1, n - 2, n - 3] and scores.tolist() == [2 * n, 2 * n - 2, 2 * n - 4]
    assert sum(looked_up) == ranked_search.FIRST_STEP


@pytest.mark.parametrize("texts,items", [([], ITEMS), ([(1, "w1", "", 0, 0)], []), ([(1, None, "", 0, 0)], ITEMS)])
def test_nothing_to_search(spark, texts, items):
    found = ranked_search.search(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item", "rank", "doc", "score"] and found.collect() == []
