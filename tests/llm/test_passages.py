"""Removal of repeated passages compared with looking at every run of sentences and span of words."""

import random
import re

import numpy as np
import pytest

from rowhouse.llm import span_dedup


def plain_removal(rows: list[tuple], run: int, min_words: int, span: int) -> dict:
    """Look up every passage among all earlier ones, by id and position."""
    firsts, found = {}, {i: ([], []) for i, _ in rows}
    for doc, text in sorted(rows):
        sentences = [s.strip(" ") for s in re.findall(span_dedup.SENTENCE, text or "")]
        for at in range(len(sentences) - run + 1):
            joined = " ".join(sentences[at : at + run])
            if len(joined.split(" ")) >= min_words and firsts.setdefault(("run", joined), (doc, at)) != (doc, at):
                found[doc][0].append(at)
        words = (text or "").split()
        for at in range(len(words) - span + 1):
            first = firsts.setdefault(("span", *words[at : at + span]), (doc, at))
            if first[0] != doc or first[1] + span <= at:
                found[doc][1].append(at << span_dedup.GROUP_BITS | 1)
    return {
        doc: (text, 0) if not any(found[doc]) else span_dedup.without(text, np.array(found[doc][0], int), run, np.array(found[doc][1], int), span)
        for doc, text in rows
    }


def made_texts(seed: int) -> list[tuple]:
    """Made up: passages and whole texts that recur, periodic ones, and texts shorter than a span."""
    draw = random.Random(seed)

    def words(n):
        return [draw.choice("abcdefgh") + draw.choice(["", "", "x", ".", "!\n"]) for _ in range(n)]

    passages = [words(n) for n in (4, 9, 14, 25, 40)]
    texts = [None, "", "a b " * 30, "a " * 25, "a b c " * 9 + "d"]
    for _ in range(50):
        parts = [draw.choice([words(draw.randint(0, 12)), draw.choice(passages)]) for _ in range(draw.randint(1, 5))]
        texts.append(" ".join(word for part in parts for word in part))
    return list(enumerate([*texts, *texts[3:12], texts[6]]))


@pytest.mark.parametrize("seed,span", [(1, 12), (2, 15), (3, 20)])
def test_removal_equals_looking_at_every_passage(spark, seed, span):
    rows = made_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = span_dedup.drop_repeated_spans(docs, run=2, min_words=5, span=span).collect()
    assert {r.doc_id: (r.text, r.removed_sentences) for r in found} == plain_removal(rows, 2, 5, span)
