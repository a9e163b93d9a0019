"""Find license notices in texts with an exact set-similarity join.

Each line of a text is a block of words, if it has at most ``ROOM`` times as many as the notice. A block matches a notice if it contains at least
``threshold`` of the notice's distinct words, among them those that tell it from similar notices.
Words are numbered from rare to frequent over the
whole corpus; a match must then contain one of a notice's few rarest words (prefix), enough
notice words at all (length), and enough of them after the first common one (position). What
passes is compared exactly, so no match is missed.

In longer lines, and where a notice is wrapped over several lines, it is found around its rarest
words: there, as many consecutive words as the notice has must contain enough of it, whatever line
they are in. Words scattered over a long line are therefore no notice.

Beside that, fixed phrases are found wherever their words stand consecutively.

Defined results: null and empty texts have no words and no labels; words are runs of ASCII
letters, digits and non-ASCII characters, without regard to the case of A-Z; repeated rows
give repeated results; texts are read whole, other columns are ignored.
"""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.llm.staging import staged

#: Phrases whose words name a license wherever they stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
}

#: Words that a match must contain, as the rest of the notice also stands in others.
TELLING = {
    "apache": "apache",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "gpl": "general public",
    "mit": "mit",
}

#: Words of a line that may hold a notice anywhere, as a multiple of the notice's own.
ROOM = 2

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+"))


def phrase_pattern(phrases: dict[str, str]) -> str:
    """Matches any of the phrases; as whole words, in any case of A-Z."""
    return f"(?i)(?:{'|'.join(f'{GAP}+'.join(p.split()) for p in phrases)})(?!{WORD})"


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``docs`` (row, text) with word and phrase counts, first and last place, and labels."""
    # a phrase may not begin inside a word
    pattern = f"(?<!{WORD})" + phrase_pattern(phrases)
    text = F.coalesce("text", F.lit(""))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    plain = F.transform(
        "found", lambda x: F.regexp_replace(F.lower(x), f"{GAP}+", " ")
    )
    labels = F.create_map(*(F.lit(x) for pair in phrases.items() for x in pair))
    around = F.split("text", pattern, -1)
    any_ = F.size("found") > 0
    return (
        docs.withColumn("text", text)
        .withColumn("n_words", count_words(F.col("text")).cast("long"))
        .withColumn("found", found)
        .withColumn("plain", plain)
        .select(
            *[c for c in docs.columns if c != "text"],
            "n_words",
            F.size("found").cast("long").alias("n_base"),
            F.when(any_, count_words(around[0])).cast("long").alias("first_word"),
            F.when(
                any_,
                F.col("n_words")
                - count_words(F.element_at(around, -1))
                - count_words(F.element_at("found", -1)),
            ).alias("last_word"),
            F.array_distinct(F.transform("plain", lambda x: labels[x])).alias("base"),
        )
    )


def words_around(docs: DataFrame, rare: list[str], reach: int) -> DataFrame:
    """``row``, ``word`` and the words ``around`` it, fewer than ``reach`` on each side, for all ``rare`` words."""
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i + 1)))

    def around(i: Column) -> Column:
        first = F.greatest(F.lit(1), i - (reach - 1))
        return F.struct(F.get("words", i - 1).alias("word"), F.slice("words", first, i + reach - first).alias("around"))

    return (
        docs.select("row", F.split(F.lower("text"), f"{GAP}+").alias("words"))
        .select("row", F.explode(F.transform(places, around)).alias("found"))
        .select("row", "found.*")
    )


def matching_notices(
    docs: DataFrame, notices: dict[str, str], telling: dict[str, str], threshold: float
) -> DataFrame:
    """``row``, ``notices`` and ``score`` of the documents (row, text) that hold a notice."""
    words = {label: set(re.findall("[0-9a-z]+", text.lower())) for label, text in notices.items()}
    vocabulary = sorted(set().union(*words.values()))
    need = {label: math.ceil(threshold * len(found) - 1e-9) for label, found in words.items()}
    line_words = F.split(F.lower("line"), f"{GAP}+")
    lines = docs.select("row", F.explode(F.split("text", "\n")).alias("line")).select(
        "row",
        F.array_intersect(line_words, F.lit(vocabulary)).alias("words"),
        F.size(F.array_remove(line_words, "")).alias("n_words"),
    )
    lines = staged(lines.filter(F.size("words") > 0), "notice-words")
    counts = lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}  # at most one row for each notice word
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {word: i for i, word in enumerate(order)}

    length = {label: len(re.findall("[0-9a-z]+", text.lower())) for label, text in notices.items()}
    prefixes = []
    for label, found in words.items():
        ranks = sorted(rank[w] for w in found)
        own = [rank[w] for w in telling.get(label, "").split() if w in found]
        prefixes += [
            (order[r], length[label], r, at, label, ranks, need[label], own)
            for at, r in enumerate(ranks[: len(ranks) - need[label] + 1])
        ]
    prefix = docs.sparkSession.createDataFrame(
        prefixes,
        "word string, length int, rank int, notice_at int, label string, notice array<int>, need int, telling array<int>",
    )
    ranks_of = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    ranked = F.array_sort(F.transform("words", lambda w: ranks_of[w]))
    shared = F.size(F.array_intersect("notice", "line"))
    in_lines = (
        lines.filter(F.size("words") >= min(need.values()))
        .select("row", "n_words", ranked.alias("line"))
        .select("row", "n_words", "line", F.posexplode("line").alias("line_at", "rank"))
        .join(F.broadcast(prefix), "rank")
        .filter((F.size("line") >= F.col("need")) & (F.col("n_words") <= ROOM * F.col("length")))
        .filter(
            F.least("line_at", "notice_at")
            + F.least(F.size("line") - F.col("line_at"), F.size("notice") - F.col("notice_at"))
            >= F.col("need")
        )
        .filter((shared >= F.col("need")) & (F.size(F.array_except("telling", "line")) == 0))
        .select("row", "label", (shared / F.size("notice")).alias("score"))
    )
    places = words_around(docs, sorted({p[0] for p in prefixes}), max(length.values()))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("around") - F.col("length") + 1))
    stretches = F.transform(starts, lambda i: F.array_intersect("notice", F.slice("ranks", i, F.col("length"))))
    enough = F.filter(
        stretches, lambda x: (F.size(x) >= F.col("need")) & (F.size(F.array_except("telling", x)) == 0)
    )
    across_lines = (
        places.join(F.broadcast(prefix), "word")
        .withColumn("ranks", F.transform("around", lambda w: ranks_of[w]))
        .filter(F.size(F.array_intersect("notice", "ranks")) >= F.col("need"))
        .select("row", "label", (F.array_max(F.transform(enough, F.size)) / F.size("notice")).alias("score"))
        .filter("score IS NOT NULL")
    )
    return (
        in_lines.unionAll(across_lines)
        .groupBy("row")
        .agg(F.collect_set("label").alias("notices"), F.max("score").alias("score"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    telling: dict[str, str] = TELLING,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with its word count, phrase places and license labels.

    ``base_labels`` come from phrases alone, ``labels`` from phrases and notices. ``score`` is 1
    with a phrase, else the largest share of a notice's words found in one place, else 0.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    places = phrase_places(rows, phrases)
    found = matching_notices(rows, notices, telling, threshold)
    labels = F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))
    return places.join(found, "row", "left").select(
        F.col("row.id").alias(id_col),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )
