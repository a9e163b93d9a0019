"""The best documents for each search item, found with the Best Position Algorithm.

A document scores the sum of its terms' impacts. Each task holds a share of the documents as
impact lists, one per term of the items, sorted by falling impact. For an item, the lists of its
terms are read from the top in parallel, and every new document is looked up directly in all of
them. Seen positions are tracked: up to its best position, all entries of a list have been seen.
The impacts at the best positions bound every document not seen yet, and the search stops when
this bound is strictly below the k-th best score, so that ties are complete. The best of each
share are ranked once more over all shares.

All scores are integers, so they don't depend on how documents are dealt. Corpus statistics cover
every document. Items are searched in blocks whose number grows with them, and only a block's terms are
sent to the tasks.

Null and empty texts have no terms: such documents are never found and such items find nothing.
Repeated documents are ranked one by one; rows with the same item id are one item. Other columns
are ignored.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rowhouse.llm.staging import staged
from rowhouse.workers import ship_by_value

ship_by_value(__name__)

#: A term is a run of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for UTF-8 bytes: what separates terms becomes a space.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

#: Distinct terms of all items in one block, about.
BLOCK_TERMS = 500_000
#: Documents and list entries in one share of a task.
SHARE_DOCUMENTS = 20_000
SHARE_ENTRIES = 4_000_000
#: Positions read from each list in the first step; each further step doubles them.
FIRST_STEP = 32


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct terms of every item: ``item`` and ``term``."""
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    term = F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0)))
    return items.select(F.col(item_col).alias("item"), term.alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document with terms: ``doc``, ``n`` (all terms), and those of the vocabulary with their counts."""
    numbers = {term: i for i, term in enumerate(vocabulary)}
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = pa.schema([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ns, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                known = Counter(map(numbers.get, found))
                known.pop(None, None)
                ns.append(len(found))
                terms.append(np.fromiter(known.keys(), np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int32, len(known)))
            columns = [pa.array(c, t) for c, t in zip((ns, terms, counts), schema.types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", *schema.names])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    counted = rows.mapInArrow(run, f"doc {kind}, n long, terms array<int>, counts array<int>")
    return counted.filter("n > 0")


def document_counts(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=n_terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["term", "df"])

    found = counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(n_terms, np.int64)
    for batch in found.toArrow().to_batches():
        df[batch.column("term").to_numpy()] = batch.column("df").to_numpy()
    return df


def term_weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)


def impacts(weight, tf, n, n_docs: int, n_all: int):
    """What a term adds to a document's score: rare terms, repeated ones and short documents count more."""
    length = 100 - 90 + (90 * n * n_docs) // n_all
    return weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * length))


class ImpactLists:
    """The entries of some documents by term, sorted by impact, with direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        by_impact = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[by_impact], impact[by_impact]
        self.start = np.searchsorted(term[by_impact], np.arange(n_terms + 1))
        keys = term[by_impact].astype(np.int64) * n_docs + self.doc
        self.place = np.argsort(keys)
        self.keys, self.n_docs = keys[self.place], n_docs

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document (row) stands in the list of each term (column), or -1."""
        wanted = terms[None, :] * self.n_docs + docs[:, None]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.place[at], -1)

    def best(self, terms: np.ndarray, k: int, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest sums of impacts above 0, and these sums.

        Of equal sums, documents with the smaller value in ``ties`` come first.
        """
        starts, ends = self.start[terms], self.start[terms + 1]
        terms, starts, ends = (x[ends > starts] for x in (terms.astype(np.int64), starts, ends))
        found = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return found
        seen_docs = np.zeros(self.n_docs, bool)
        seen = [np.zeros(end - start, bool) for start, end in zip(starts, ends)]
        position = np.zeros(len(terms), np.int64)
        depth, step = 0, FIRST_STEP
        while True:
            read = [self.doc[start + depth : min(start + depth + step, end)] for start, end in zip(starts, ends)]
            depth, step = depth + step, step * 2
            new = np.unique(np.concatenate(read))
            new = new[~seen_docs[new]]
            seen_docs[new] = True
            if len(new):
                at = self.places(terms, new)
                sums = np.where(at >= 0, self.impact[at], 0).sum(axis=1)
                for i, start in enumerate(starts):
                    own = at[:, i]
                    seen[i][own[own >= 0] - start] = True
                docs, scores = np.concatenate([found[0], new]), np.concatenate([found[1], sums])
                order = np.lexsort((ties[docs], -scores))[:k]
                found = docs[order], scores[order]
            bound = 0
            for i, flags in enumerate(seen):
                # The best position: the first entry not seen yet comes after it.
                rest = flags[position[i] :]
                gap = int(np.argmin(rest)) if len(rest) else 0
                position[i] = position[i] + gap if len(rest) and not rest[gap] else len(flags)
                if position[i] < len(flags):
                    bound += int(self.impact[starts[i] + max(position[i] - 1, 0)])
            if bound == 0 or len(found[0]) == k and bound < found[1][-1]:
                above = found[1] > 0
                return found[0][above], found[1][above]


def search_shares(
    counted: DataFrame, items: list[tuple], item_type: T.DataType, weights: np.ndarray, n_docs: int, n_all: int, k: int
) -> DataFrame:
    """The best ``k`` documents of each share for each item: ``item``, ``doc`` and ``score``."""
    kind = counted.schema["doc"].dataType.simpleString()

    def searched(share: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = pa.concat_arrays([batch.column("doc") for batch in share])
        n = np.concatenate([batch.column("n").to_numpy() for batch in share])
        terms = np.concatenate([batch.column("terms").flatten().to_numpy() for batch in share])
        tf = np.concatenate([batch.column("counts").flatten().to_numpy() for batch in share]).astype(np.int64)
        sizes = np.concatenate([batch.column("terms").value_lengths().to_numpy() for batch in share])
        if not len(terms):
            return
        doc = np.repeat(np.arange(len(docs)), sizes)
        impact = impacts(weights[terms], tf, n[doc], n_docs, n_all)
        lists = ImpactLists(terms, doc, impact, len(docs), len(weights))
        # Nulls come last, as in the ranking over all shares.
        ties = np.argsort(pa.compute.array_sort_indices(docs).to_numpy())
        for item, wanted in items:
            best, scores = lists.best(wanted, k, ties)
            columns = [pa.array([item] * len(best), item_arrow), docs.take(pa.array(best)), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, rows, entries = [], 0, 0
        for batch in batches:
            share.append(batch)
            rows, entries = rows + batch.num_rows, entries + len(batch.column("terms").flatten())
            if rows >= SHARE_DOCUMENTS or entries >= SHARE_ENTRIES:
                yield from searched(share)
                share, rows, entries = [], 0, 0
        if share:
            yield from searched(share)

    item_arrow = to_arrow_type(item_type)
    return counted.mapInArrow(run, f"item {item_type.simpleString()}, doc {kind}, score long")


def search_block(docs: DataFrame, terms: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame | None:
    """The best of every share for the items of one block, given by their ``terms``."""
    rows = terms.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()
    vocabulary = sorted({term.encode() for row in rows for term in row.terms})
    counted = staged(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_all = counted.agg(F.count("*"), F.sum("n")).first()
    if not vocabulary or not n_docs:
        return None
    weights = term_weights(document_counts(counted, len(vocabulary)), n_docs)
    numbers = {term: i for i, term in enumerate(vocabulary)}
    items = [(row.item, np.array([numbers[term.encode()] for term in row.terms])) for row in rows]
    return search_shares(counted, items, terms.schema["item"].dataType, weights, n_docs, n_all, k)


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item``, ``rank`` from 1, ``doc`` and ``score``.

    Only scores above 0 count; of equal scores, the smaller id comes first.
    """
    terms = staged(item_terms(items, item_col, item_text_col), "item-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    found = []
    for block in range(blocks):
        part = terms.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        result = search_block(docs, part, k, id_col, text_col)
        found += [] if result is None else [staged(result, "found")]
    kinds = [terms.schema["item"], T.StructField("doc", docs.schema[id_col].dataType), T.StructField("score", T.LongType())]
    nothing = docs.sparkSession.createDataFrame([], T.StructType(kinds))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.unionByName, found, nothing).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).select("item", "rank", "doc", "score")
