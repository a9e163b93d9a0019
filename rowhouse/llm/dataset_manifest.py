"""Merkle manifest of a dataset: one hash for all documents, and a proof for each.

Every document is a leaf. Within its source, leaves are ordered by id, and every ``FANOUT``
consecutive nodes become one parent until a single node, the subroot, is left. The subroots,
ordered by source, form the root in the same way. A document's proof holds the hashes beside it
on its way to the root, so whoever has the root can check one document without the others.

Each level is a slot pivot: rows are grouped by parent, and conditional aggregates spread the
children into ``FANOUT`` columns. The columns together hash to the parent; the columns around a
child's own slot are its siblings.

Nulls hash as ``-`` and differ from empty texts. Rows without a source form the first source.
Rows with equal ids are ordered by their leaf, so repeated rows give the same manifest in any
order. An empty table has no rows and no root. Only hashes and ids are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.llm.staging import staged

FANOUT = 16
#: The columns that a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Type of a proof: per level, the hashes before and after the node.
PATH = "array<struct<before: string, after: string>>"


def leaf(values: list[Column]) -> Column:
    """Hash of a row: ``-`` for each null, else the length in bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    measured = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*measured), 256)


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each group by ``order``, and ``size`` of the group.

    Rows are dealt by ranges of the whole order and numbered where they lie; only counts per
    range and group are summed up, so no task sorts a whole group.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    numbered = staged(dealt.withColumn("__row", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("__row", 33)
    runs = numbered.groupBy(part.alias("__part"), F.col(group).alias("__group")).agg(
        F.min("__row").alias("__first"), F.count("*").alias("__n")
    )
    parts = Window.partitionBy("__group")
    until = parts.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select(
        "__part",
        "__group",
        (F.sum("__n").over(until) - F.col("__n") - F.col("__first")).alias("__shift"),
        F.sum("__n").over(parts).alias("size"),
    )
    same_run = (part == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group"))
    return numbered.join(runs, same_run).select(
        *rows.columns, (F.col("__row") + F.col("__shift")).alias("place"), "size"
    )


def slots() -> list[Column]:
    return [F.col(f"slot{i}") for i in range(FANOUT)]


def parents(nodes: DataFrame) -> DataFrame:
    """The next level over nodes (tree, place, size, node): every parent with its children in slots.

    ``node`` is a struct with the field ``hash``.
    """
    own = F.pmod("place", F.lit(FANOUT))
    spread = [F.max(F.when(own == i, F.col("node"))).alias(f"slot{i}") for i in range(FANOUT)]
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.first("size") / FANOUT).alias("size"), *spread
    )
    return grouped.withColumn("hash", F.sha2(F.concat_ws("", *slots(".hash")), 256))


def slots(field: str = "") -> list[Column]:
    return [F.col(f"slot{i}{field}") for i in range(FANOUT)]


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents over nodes (tree, place, size, node), and the top of every tree.

    Trees have different heights: the top of a tree with ``height`` 0 is its only node.
    """
    levels, level = [], nodes
    tops = nodes.filter("size = 1").select("tree", "node.hash", F.lit(0).alias("height"))
    while True:
        above = staged(parents(level.filter("size > 1")), "manifest-level")
        if above.isEmpty():
            return levels, tops
        levels.append(above)
        tops = tops.unionByName(above.filter("size = 1").select("tree", "hash", F.lit(len(levels)).alias("height")))
        level = above.select("tree", "place", "size", F.struct("hash").alias("node"))


def descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The bottom ``node`` of every place, with the ``path`` from it upwards and the columns of its top.

    ``tops`` has tree, height, path and further columns, which every node below inherits. Paths
    are passed on from parent to child, so a large tree is never joined on its name alone.
    """
    inherited = [name for name in tops.columns if name not in ("tree", "height", "path")]

    def tops_at(height: int) -> DataFrame:
        here = tops.filter(F.col("height") == height)
        return here.select("tree", F.lit(0).cast("long").alias("place"), "path", *inherited)

    known = None
    for height in range(len(levels), 0, -1):
        known = tops_at(height) if known is None else known.drop("node").unionByName(tops_at(height))
        parent = levels[height - 1].join(known, ["tree", "place"]).withColumn("slots", F.array(*slots()))
        child = parent.select("tree", "place", "path", *inherited, "slots", F.posexplode("slots").alias("slot", "node"))
        before = F.array_join(F.slice("slots.hash", F.lit(1), F.col("slot")), "").alias("before")
        after = F.array_join(F.slice("slots.hash", F.col("slot") + 2, F.lit(FANOUT)), "").alias("after")
        known = child.filter("node IS NOT NULL").select(
            "tree",
            (F.col("place") * FANOUT + F.col("slot")).alias("place"),
            F.concat(F.array(F.struct(before, after)), "path").alias("path"),
            *inherited,
            "node",
        )
    alone = nodes.filter("size = 1").select("tree", "node").join(tops_at(0), "tree")
    return alone if known is None else alone.unionByName(known)


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and its proof.

    ``proof_sha256`` is the hash of all siblings from the bottom to the root. ``received`` is the
    text as someone got it (default: the text itself). Its leaf is folded with the siblings into
    ``folded_root``, and ``verified`` says whether that is the root.
    """
    own = [F.col(name) for name in LEAF_COLUMNS]
    claimed = F.col("text") if received is None else received
    leaves = docs.select(
        # Null comes first and joins like any other name.
        F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("tree"),
        "doc_id",
        leaf(own).alias("hash"),
        F.when(~claimed.eqNullSafe(F.col("text")), leaf([*own[:-1], claimed])).alias("claimed"),
    )
    node = F.struct("hash", "doc_id", "claimed").alias("node")
    documents = placed(staged(leaves, "manifest-leaves"), "tree", ["doc_id", "hash"]).select("tree", "place", "size", node)
    levels, subroots = grow(documents)

    node = F.struct("hash", F.col("source").alias("tree"), "height").alias("node")
    sources = subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("source"), "hash", "height")
    sources = staged(placed(staged(sources, "subroots"), "tree", ["source"]).select("tree", "place", "size", node), "sources")
    upper, root = grow(sources)
    root = root.select("tree", "height", F.expr(f"CAST(array() AS {PATH})").alias("path"), F.col("hash").alias("root"))
    proven = descend(sources, upper, root).select("node.tree", "node.height", "path", F.col("node.hash").alias("subroot"), "root")

    beside = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    folded = F.aggregate(
        "path",
        F.coalesce("node.claimed", "node.hash"),
        lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256),
    )
    return (
        descend(documents, levels, staged(proven, "subroot-proofs"))
        .select(
            "node.doc_id",
            F.col("node.hash").alias("leaf"),
            "subroot",
            "root",
            F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
            folded.alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
