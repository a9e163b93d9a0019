"""Near-duplicate texts by a size-aware join on word n-grams.

A document is its set of distinct word n-grams; two documents are linked when the Jaccard
similarity of their sets reaches a threshold. Sets are treated by size:

* small (light) sets list all subsets of the size that a link needs in common, so two linked
  sets share a listed subset;
* large (heavy) sets scan inverted lists, though only those of their rarest n-grams and of
  sets of about their size: linked sets share one of these, and lists of common phrases are
  never read.

The boundary is the size at which the expected cost is lowest. Rarity comes from counts of all
n-grams of the corpus in a table of fixed size; a collision there only costs time.

Of sets that meet in a list, most pairs are ruled out by an upper bound of what they share. The
rest form clusters, whose sets are then compared exactly. Both steps work in blocks of bounded
size and return only a spanning forest of what they find, so a large group of near copies never
becomes a table of its pairs. Equal sets are compared once.

Defined results: a text with fewer words than an n-gram has is one n-gram; null texts and texts
without words have empty sets and no links, not even with each other; rows with equal id are one
document; a document with a null id has no component; only id and text are read.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.operators.components import components
from rowhouse.llm.membership import possible_members
from rowhouse.llm.staging import staged
from rowhouse.workers import in_slices, ship_by_value

#: Cells of the table of n-gram counts, and the parts in which it is summed.
CELLS = 1 << 20
PARTS = 16
#: Cost of one inverted list, with the comparisons it leads to, in listed subsets.
LIST_COST = 20
#: Largest size that can be light.
LARGEST_LIGHT = 40
#: Ranges of the hashes that ``spread`` counts.
SLOTS = 128
#: Sets that are compared at once.
BLOCK = 512
REMEMBERED_WORDS = 100_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class WordHashes(dict):
    """Word -> 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams, without regard to the case of A-Z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(n, len(words))
    gram = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        gram = (gram ^ word[k : k + len(gram)]) * np.uint64(FACTORS[k % 3])
        gram ^= gram >> np.uint64(29)
    return np.unique(gram)


def least_shared(a: int, b: int, percent: int) -> int:
    """N-grams that sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def subsets(size: int, percent: int) -> int:
    """Number of subsets that a light set of this size lists."""
    return sum(comb(size, least_shared(size, other, percent)) for other in partner_sizes(size, percent))


def prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest light size, for which listing subsets and scanning lists cost least together.

    ``sizes`` counts the sets of each size up to ``LARGEST_LIGHT``. Light sets near the
    boundary are listed both ways, as their partners can be heavy.
    """

    def cost(boundary: int) -> int:
        light = sum(n * subsets(s, percent) for s, n in sizes.items() if s <= boundary)
        first = least_heavy(boundary, percent)
        return light + sum(n * LIST_COST * prefix_length(s, percent) for s, n in sizes.items() if s >= first)

    return min(range(1, LARGEST_LIGHT + 1), key=lambda b: (cost(b), b))


def least_heavy(boundary: int, percent: int) -> int:
    """The smallest size that can be linked with a heavy set."""
    return -(-percent * (boundary + 1) // 100)


def join_keys(grams: np.ndarray, counts: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """Hashes under which a set meets every set that it can be linked with."""
    size, keys = len(grams), []
    if size <= boundary:
        for other in partner_sizes(size, percent) if size else ():
            shared = least_shared(size, other, percent)
            tag = f"{min(size, other)},{max(size, other)}".encode()
            keys += [
                xxhash.xxh64_intdigest(tag + np.array(chosen).tobytes())
                for chosen in combinations(grams, shared)
            ]
    keys = np.array(keys, dtype=np.uint64)
    if size >= least_heavy(boundary, percent):
        rarest = grams[np.argsort(counts[grams % np.uint64(CELLS)], kind="stable")]
        # linked sets are of the same size class or the next; the smaller one needs fewer lists
        own = size_class(size, percent)
        longer = size - least_shared(size, size, percent) + 1
        lists = (rarest[: prefix_length(size, percent)], own), (rarest[:longer], own + 1)
        keys = np.concatenate([keys, *((g ^ np.uint64(c)) * np.uint64(FACTORS[0]) for g, c in lists)])
    return keys.view(np.int64)


def size_class(size: int, percent: int) -> int:
    """Number of the size class; a class ends before a set could be linked with two further ones."""
    return int(log(size) / (log(100 / percent) * (1 + 1e-9))) if percent < 100 else size


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def measured(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``size`` and ``set_hash`` of every row, and each task's n-gram counts in ``PARTS`` rows."""
    names = ["id", "size", "set_hash", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(CELLS, dtype=np.int32)
        for batch in in_slices(batches):
            sizes, digests = [], []
            for text in batch.column("text").to_pylist():
                grams = ngram_set(text, n, hashes)
                np.add.at(counts, grams % np.uint64(CELLS), 1)
                sizes.append(len(grams))
                digests.append(xxhash.xxh128_digest(grams.tobytes()))
            empty = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
                + [empty.cast(pa.int32()), empty.cast(pa.binary())],
                names=names,
            )
        none = pa.nulls(PARTS)
        parts = pa.array([x.tobytes() for x in np.split(counts, PARTS)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64())] * 2 + [none.cast(pa.binary()), pa.array(range(PARTS), pa.int32()), parts],
            names=names,
        )

    return docs.mapInArrow(run, "id long, size long, set_hash binary, part int, counts binary")


def summed(parts: DataFrame) -> np.ndarray:
    """The tasks' n-gram counts added up, in two steps so that no task adds up all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                kind = np.dtype(f"i{len(counts) * PARTS // CELLS}")
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=kind).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["part", "counts"],
        )

    schema = "part int, counts binary"
    some = parts.select("part", "counts").repartition(4 * PARTS, "part", F.hash("counts") % 4).mapInArrow(run, schema)
    rows = some.repartition(PARTS, "part").mapInArrow(run, schema).collect()  # CELLS numbers in all
    total = np.zeros((PARTS, CELLS // PARTS), dtype=np.int64)
    for row in rows:
        total[row["part"]] += np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(total.ravel(), 2**31 - 1).astype(np.int32)


def listed(docs: DataFrame, n: int, counts: np.ndarray, boundary: int, percent: int) -> DataFrame:
    """``id``, ``set_hash``, ``keys`` and ``spread`` of every row with a set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            digests, keys, spreads = [], [], []
            for text in batch.column("text").to_pylist():
                grams = ngram_set(text, n, hashes)
                digests.append(xxhash.xxh128_digest(grams.tobytes()))
                keys.append(join_keys(grams, counts, boundary, percent))
                spreads.append(spread(grams).tobytes())
            columns = [pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(spreads, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns], names=["id", "set_hash", "keys", "spread"]
            )

    return docs.mapInArrow(run, "id long, set_hash binary, keys array<long>, spread binary")


def spread(grams: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall in each of ``SLOTS`` equal ranges.

    Two sets share no more than the sum of the smaller counts, which rules most pairs out.
    """
    return np.bincount((grams >> np.uint64(57)).astype(np.int64), minlength=SLOTS).astype("<u4")


def runs_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal ``keys``, from batches in which these rows are adjacent."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        new[0] = bool(kept) and (batch[keys].iloc[0] != kept[-1][keys].iloc[-1]).any()
        cuts = [0, *np.flatnonzero(new).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if new[start] and kept:
                yield pd.concat(kept)
                kept = []
            if end > start:
                kept.append(batch.iloc[start:end])
    if kept:
        yield pd.concat(kept)


def compared(rows: DataFrame, sizes: DataFrame, key: str, compare) -> DataFrame:
    """Edges ``a``, ``b`` that ``compare`` finds among the rows (id, ...) of each ``key``.

    ``sizes`` has the number of rows of each key. Large groups are compared in blocks.
    """
    parts = sizes.select(key, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    names = [key, "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in runs_of(batches, names):
            block = block.drop_duplicates("id")
            if len(block) > 1:
                yield forest(block["id"].to_numpy(), compare(block))

    blocks = (
        rows.join(parts, key)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least(own, "other"))
        .withColumn("high", F.greatest(own, "other"))
        .drop("parts", "other")
    )
    return blocks.repartition(*names).sortWithinPartitions(*names).mapInPandas(run, "a long, b long")


def forest(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Some of the links (a square table of booleans) that connect whatever all of them connect."""
    place = label = np.arange(len(ids))
    edges = []
    while True:
        nearest = np.where(linked, label, len(ids))
        source = nearest.argmin(axis=1)
        lower = nearest[place, source]
        moved = lower < label
        edges.append(pd.DataFrame({"a": ids[moved], "b": ids[source[moved]]}))
        if not moved.any():
            return pd.concat(edges)
        label = np.minimum(label, lower)


def enough(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes are similar enough, given what each pair shares."""
    return (100 + percent) * shared >= percent * (sizes[:, None] + sizes)


def may_link(block: pd.DataFrame, percent: int) -> np.ndarray:
    """Pairs of the block that their spreads don't rule out."""
    counts = np.frombuffer(b"".join(block["spread"]), dtype="<u4").reshape(len(block), SLOTS).astype(np.int64)
    shared = np.stack([np.minimum(counts, row).sum(axis=1) for row in counts])
    return enough(shared, counts.sum(axis=1), percent)


def with_grams(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``cluster`` and the set itself, as 48-bit hashes, where the text has that set."""
    names = ["id", "cluster", "grams"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            sets = [ngram_set(text, n, hashes) for text in batch.column("text").to_pylist()]
            same = [xxhash.xxh128_digest(g.tobytes()) == h for g, h in zip(sets, batch.column("set_hash").to_pylist())]
            grams = [g.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for g in sets]
            columns = [batch.column("id"), batch.column("cluster"), pa.array(grams, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(same, pa.bool_()))

    return docs.mapInArrow(run, "id long, cluster long, grams binary")


def are_linked(block: pd.DataFrame, percent: int) -> np.ndarray:
    """Exact comparison of all sets of the block."""
    sizes = np.array([len(x) // 6 for x in block["grams"]])
    packed = np.frombuffer(b"".join(block["grams"]), dtype=np.uint8).reshape(-1, 6)
    grams = np.pad(packed, ((0, 0), (0, 2))).view("<u8").ravel()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    common = times[gram] > 1
    owner, gram = owner[common], number[gram[common]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = min(4096, int(number[-1]) + 1)
    for start in range(0, int(number[-1]) + 1, max(1, width)):
        of = slice(*np.searchsorted(gram, [start, start + width]))
        held = np.zeros((len(sizes), width), dtype=np.float32)
        held[owner[of], gram[of] - start] = 1
        shared += held @ held.T
    return enough(shared.astype(np.int64), sizes, percent)


def near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of word ``n``-grams have a Jaccard similarity of at
    least ``percent`` hundredths; ``component_id`` is the smallest id reachable by links.
    """
    texts = texts_of(docs, id_col, text_col)
    rows = staged(measured(texts, n), "ngram-sizes")
    sets = rows.filter("part IS NULL").select("id", "size", "set_hash")
    counts = summed(rows.filter("part IS NOT NULL"))
    small = sets.filter(F.col("size").between(1, LARGEST_LIGHT)).groupBy("size").count().collect()
    boundary = light_boundary({r["size"]: r["count"] for r in small}, percent)

    # equal sets are represented by their smallest id
    groups = sets.filter("size > 0").groupBy("set_hash").agg(F.min("id").alias("first"))
    keys = listed(texts, n, counts, boundary, percent).withColumnRenamed("id", "first")
    keys = staged(
        keys.join(groups, ["set_hash", "first"], "left_semi").dropDuplicates(["set_hash", "first"]), "ngram-keys"
    )
    # dealt once, for both counting the lists and finding who meets in them
    entries = keys.select(F.col("first").alias("id"), F.explode("keys").alias("key")).repartition("key")
    lists = entries.groupBy("key").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("all")
    )
    # near copies meet in many lists with the same members, of which one is enough
    lists = lists.filter("low < high").groupBy("low", "high", "n", "all").agg(F.min("key").alias("key"))
    lists = staged(lists.select("key", "n"), "ngram-lists")
    spreads = keys.select(F.col("first").alias("id"), "spread")
    meetings = entries.join(lists.select("key"), "key").join(spreads, "id")
    plausible = compared(meetings, lists, "key", lambda block: may_link(block, percent))
    clusters = components(plausible).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    clusters = staged(clusters, "ngram-clusters")

    members = clusters.join(keys.select(F.col("first").alias("id"), "set_hash"), "id")
    sets_of = with_grams(possible_members(texts, clusters.select("id"), "id").join(members, "id"), n)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    links = compared(sets_of, sizes, "cluster", lambda block: are_linked(block, percent))
    found = components(links)

    component = groups.join(found, groups["first"] == found["node"], "left").select(
        "set_hash", F.coalesce("component", "first").alias("component")
    )
    return sets.join(component, "set_hash", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with the smallest id of each component, and all those without links."""
    found = near_duplicates(docs, n, percent, id_col, text_col)
    dropped = found.filter(F.col("component_id") < F.col(id_col)).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


ship_by_value(__name__)
