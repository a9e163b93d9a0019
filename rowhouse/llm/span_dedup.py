"""Remove passages that repeat across a corpus.

A passage is a repeat in either of two ways:

* ``run`` consecutive sentences with at least ``min_words`` words occur again;
* any ``span`` consecutive words occur again, wherever they begin and end in their sentences.

The first occurrence (by id, then position) stays, and what any later one covers is removed.

Of identical texts with ``span`` words or more, only the first is hashed: every word of the others
is a repeat. Of all other texts, runs of sentences are all hashed.

Of spans there is one for every word, so they are compared in groups. Each span chooses one of its
short word sequences by hash (its anchor), and equal spans choose equal anchors. Neighbours with
the same anchor form a group, and a group with the same words as an earlier one repeats it span by
span. Only where an anchor occurs among different words, as at the ends of a passage, are the
spans of the first group of each kind compared one by one, so no repeated span is missed.

A hash that occurs in a large part of the corpus is counted before the shuffle, and the join
that finds its later occurrences is an ordinary equi-join that adaptive execution can split.

Defined results: null texts stay null and empty ones empty; sentences end after ``.``, ``!``,
``?`` or a line break; words end at ASCII white space and are compared with case and punctuation;
passages repeated inside one document are removed too, but a span that overlaps its own first
occurrence is no repeat; rows with equal id and text are one document; all columns are kept.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowhouse.llm.membership import possible_members, without_members
from rowhouse.llm.ngram_join import WordHashes
from rowhouse.llm.staging import staged
from rowhouse.workers import ship_by_value

WORD = r"[^ \t-\r]+"
SENTENCE = r"[^.!?\n]*[.!?\n]+[ \t\r\n]*|[^.!?\n]+"
#: Most words of an anchor. Shorter ones are shared by more spans, so there are fewer.
ANCHOR = 10
#: What orders the places of a passage.
PLACE = ("id", "text_hash", "at")
#: Bits for the number of spans in a group.
GROUP_BITS = 20
#: Stands for all sentences of a text in place of a run's number.
WHOLE = -1
#: Odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def sentence_runs(docs: DataFrame, run: int, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``at`` and ``hash`` of every run of sentences."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, found = [], [], []
            for i, text in enumerate(batch.column("text")):
                cut = [s.strip(b" ") for s in re.findall(SENTENCE.encode(), text.as_buffer().to_pybytes() if text.is_valid else b"")]
                for at in range(len(cut) - run + 1):
                    joined = b" ".join(cut[at : at + run])
                    if joined.count(b" ") + 1 >= min_words:
                        rows.append(i)
                        places.append(at)
                        found.append(xxhash.xxh3_64_intdigest(joined))
            yield place_rows(batch, np.array(rows, np.int64), np.array(places), np.array(found, np.uint64))

    texts = hashed_texts(docs, id_col, text_col)
    return texts.mapInArrow(hashed, f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, at int, hash long")


def text_mark(text_col: str) -> Column:
    """32 bits that tell texts with the same id apart; every shuffled place carries them."""
    return F.xxhash64(text_col).bitwiseAND(0xFFFFFFFF)


def hashed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("text_hash"), F.col(text_col).alias("text"))


def place_rows(batch: pa.RecordBatch, rows: np.ndarray, at: np.ndarray, found: np.ndarray, **more) -> pa.RecordBatch:
    """Places ``at`` in the texts ``rows`` of the batch, with their hashes."""
    columns = {
        "id": batch.column("id").take(pa.array(rows, pa.int64())),
        "text_hash": batch.column("text_hash").take(pa.array(rows, pa.int64())),
        "at": pa.array(at.astype(np.int32)),
        "hash": pa.array(found.astype(np.uint64).view(np.int64)),
    }
    columns |= {name: pa.array(values) for name, values in more.items()}
    return pa.RecordBatch.from_pydict(columns)


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences between ``starts`` and ``ends``, from the words' hashes."""
    power = np.cumprod(np.full(len(words), BASE, dtype=np.uint64))
    back = np.cumprod(np.full(len(words), pow(BASE, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * power)])
    found = (sums[ends] - sums[starts]) * back[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(BASE)
    return found ^ (found >> np.uint64(29))


def groups_of(words: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring spans with the same anchor: first span, number of spans, and the
    hashes of the anchor and of all words that the group covers."""
    size = min(ANCHOR, span)
    starts = np.arange(len(words) - size + 1)
    hashes = range_hashes(words, starts, starts + size)
    chosen = np.lib.stride_tricks.sliding_window_view(hashes, span - size + 1).argmin(axis=1) + np.arange(len(words) - span + 1)
    at = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    n = np.diff(np.append(at, len(chosen)))
    return at, n, hashes[chosen[at]], range_hashes(words, at, at + n - 1 + span)


def word_hashes(text: pa.Scalar, known: WordHashes) -> np.ndarray:
    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def span_groups(texts: DataFrame, span: int) -> DataFrame:
    """All groups of spans in ``texts``: ``id``, ``text_hash``, ``at``, ``n``, ``anchor``, and ``hash`` of the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found, rows = [], []
            for i, text in enumerate(batch.column("text")):
                words = word_hashes(text, known)
                if len(words) >= span:
                    found.append(groups_of(words, span))
                    rows.append(np.full(len(found[-1][0]), i))
            if rows:
                at, n, anchor, words = map(np.concatenate, zip(*found))
                yield place_rows(batch, np.concatenate(rows), at, words, n=n.astype(np.int32), anchor=anchor.view(np.int64))

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, text_hash long, at int, hash long, n int, anchor long")


def single_spans(texts: DataFrame, span: int) -> DataFrame:
    """``id``, ``text_hash``, ``at`` and ``hash`` of the spans in the ``groups`` of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, places, found = [], [], []
            for i, text in enumerate(batch.column("text")):
                groups = batch.column("groups")[i].values.to_numpy()
                starts, sizes = groups >> GROUP_BITS, groups & ((1 << GROUP_BITS) - 1)
                at = np.concatenate([np.arange(start, start + n) for start, n in zip(starts, sizes)])
                rows.append(np.full(len(at), i))
                places.append(at)
                found.append(range_hashes(word_hashes(text, known), at, at + span))
            if rows:
                yield place_rows(batch, *map(np.concatenate, (rows, places, found)))

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, text_hash long, at int, hash long")


def group_code(n) -> Column:
    """First span and number of spans of a group as one number."""
    return F.shiftleft(F.col("at").cast("long"), GROUP_BITS).bitwiseOR(n)


def repeated_spans(docs: DataFrame, span: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash`` and ``group`` of all spans that repeat an earlier one."""
    texts = hashed_texts(docs, id_col, text_col)
    groups = staged(span_groups(texts, span), "span-groups")
    shared = (
        groups.groupBy("anchor")
        .agg(F.min("hash").alias("least"), F.max("hash").alias("most"), F.count("*").alias("times"))
        .filter("times > 1")
        .select("anchor", (F.col("least") < F.col("most")).alias("mixed"))
    )
    groups = staged(groups.join(shared, "anchor").drop("anchor"), "shared-groups")
    firsts = first_places(groups)
    later = F.coalesce(is_later(apart=span), F.lit(False)).alias("later")
    groups = groups.join(firsts, "hash", "left").select("id", "text_hash", group_code(F.col("n")).alias("group"), "mixed", later)
    groups = staged(groups.filter("later OR mixed"), "compared-groups")

    open_ = groups.filter("NOT later").groupBy("id", "text_hash").agg(F.collect_set("group").alias("groups"))
    open_ = staged(open_.withColumnsRenamed({"id": "__id", "text_hash": "__hash"}), "open-groups")
    found = possible_members(texts, open_.select("__hash"), "text_hash").join(
        open_, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    )
    spans = staged(single_spans(found.select("id", "text_hash", "text", "groups"), span), "word-spans")
    single = later_places(spans, apart=span).select("id", "text_hash", group_code(F.lit(1).cast("long")).alias("group"))
    return groups.filter("later").select("id", "text_hash", "group").unionByName(single)


def first_places(places: DataFrame) -> DataFrame:
    """The ``first`` place of every hash that occurs more than once."""
    counted = places.groupBy("hash").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("times"))
    return counted.filter("times > 1").select("hash", "first")


def is_later(apart: int) -> Column:
    """Whether a place is after the ``first`` one, at least ``apart`` if in the same document."""
    same = F.struct("id", "text_hash") == F.struct("first.id", "first.text_hash")
    return (F.struct(*PLACE) != F.col("first")) & ~(same & (F.col("at") < F.col("first.at") + apart))


def later_places(places: DataFrame, apart: int = 0) -> DataFrame:
    """The ``places`` whose hash has an earlier one, at least ``apart`` before if in the same document."""
    return places.join(first_places(places), "hash").filter(is_later(apart))


def later_copies(docs: DataFrame, span: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text_hash`` of documents that repeat a whole earlier text of at least ``span`` words."""
    texts = hashed_texts(docs, id_col, text_col).withColumn("whole", F.xxhash64("text"))
    ids = F.struct("id")
    firsts = texts.groupBy("whole").agg(F.min(ids).alias("first"), F.max(ids).alias("last"))
    firsts = staged(firsts.filter("first < last").select("whole", "first"), "repeated-texts")
    long = F.regexp_count("text", F.lit(WORD)) >= span
    repeated = possible_members(texts, firsts.select("whole"), "whole").filter(long)
    later = repeated.select("id", "text_hash", "whole").join(firsts, "whole").filter(ids > F.col("first"))
    return staged(later.select("id", "text_hash"), "later-copies")


def without(text: str, runs: np.ndarray, run: int, spans: np.ndarray, span: int) -> tuple[str, int]:
    """The text without the given runs of sentences and groups of spans, and how many sentences lost text."""
    data = text.encode("utf-8", "surrogatepass")
    ends = np.array([0, *(m.end() for m in re.finditer(SENTENCE.encode(), data))])
    if WHOLE in runs:
        return "", len(ends) - 1
    gone = np.zeros(len(data), dtype=bool)
    for at in runs:
        gone[ends[at] : ends[at + run]] = True
    if len(spans):
        # a word goes with the white space after it
        starts = [m.start() for m in re.finditer(WORD.encode(), data)]
        starts = np.array([0, *starts[1:], len(data)])
        for group in spans:
            at, n = group >> GROUP_BITS, group & ((1 << GROUP_BITS) - 1)
            gone[starts[at] : starts[at + n - 1 + span]] = True
    left = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes().decode("utf-8", "surrogatepass")
    return left, int(np.logical_or.reduceat(gone, ends[:-1]).sum())


def drop_repeated_spans(
    docs: DataFrame,
    run: int = 3,
    min_words: int = 8,
    span: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated passages removed from the text, and ``removed_sentences``.

    Sentences that lost only a part of their words count as removed.
    """
    copies = later_copies(docs, span, id_col, text_col)
    document = F.xxhash64(F.col(id_col), text_mark(text_col))
    fresh = without_members(
        docs.select(id_col, text_col, document.alias("__document")),
        copies.select(F.xxhash64("id", "text_hash")),
        "__document",
    )
    runs = later_places(staged(sentence_runs(fresh, run, min_words, id_col, text_col), "sentence-runs"))
    spans = repeated_spans(fresh, span, id_col, text_col)
    key = [F.col("id").alias("__id"), F.col("text_hash").alias("__hash")]
    later = (
        runs.select(*key, F.col("at").alias("run"), F.lit(None).cast("long").alias("span"))
        .unionAll(spans.select(*key, F.lit(None).cast("int").alias("run"), F.col("group").alias("span")))
        .groupBy("__id", "__hash")
        .agg(F.collect_set("run").alias("__runs"), F.collect_set("span").alias("__spans"))
        .unionAll(copies.distinct().select(*key, F.array(F.lit(WHOLE)), F.array().cast("array<long>")))
    )

    def cut(texts: pd.Series, runs: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [
            (None, 0) if r is None else without(text, r, run, s, span) for text, r, s in zip(texts, runs, spans)
        ]
        return pd.DataFrame(rows, columns=["text", "removed"])

    found = F.col("__runs").isNotNull()
    left = F.pandas_udf(cut, "text string, removed int")(F.when(found, F.col(text_col)), "__runs", "__spans")
    return (
        docs.withColumn("__text_hash", text_mark(text_col))
        .join(later, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")
        .withColumn("__left", left)
        .withColumn(text_col, F.when(found, F.col("__left.text")).otherwise(F.col(text_col)))
        .withColumn("removed_sentences", F.col("__left.removed"))
        .select(*docs.columns, "removed_sentences")
    )


ship_by_value(__name__)
