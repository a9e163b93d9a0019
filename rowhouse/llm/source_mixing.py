"""Mix overlapping sources to target weights by minimum-cost flow.

Documents are aggregated by the set of sources they belong to. A small flow network then routes
the tokens of each set to the quotas of its sources: the first copy of a text costs nothing,
every further copy more than the one before, so the cheapest flow repeats as little as
possible. Each set's tokens become whole copies for all its documents, and one copy more for
documents chosen by a seeded hash until the rest of the quota is reached.

The sets and sources go to the driver as one row each; documents never do. Within a set the
extra copies are chosen by hash order; a document too long for what is missing is left out, and
the search goes on until no other one fits.

The driver's part grows with the number of different source sets, not with documents: it suits
thousands of sets (crawls, languages, licenses), not one for every web host.

Defined results: a text's size is its number of words (null: 0); a null source is a source of
its own and comes last; documents of size 0 are never taken; empty tables give empty results.
"""

import json
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowhouse.llm.staging import staged

#: The documents of a set are dealt over 2^12 ranges of their draws.
RANGE_BITS = 12
#: Type of a set's cuts: documents up to this draw and size.
CUTS = "array<struct<draw: bigint, size: bigint>>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(
    sizes: dict[str | None, int], total: int, weights: tuple[float, ...], most: int
) -> dict[str | None, float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size.

    Sources take the weights in turn, in code-point order with null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    open_, left, found = set(order), float(total), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > most * sizes[s]}
        for source in full or open_:
            found[source] = float(most * sizes[source]) if full else weight[source] * share
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def cheapest_flow(
    supply: dict[tuple, int], quota: dict[str | None, int], most: int
) -> dict[tuple, int]:
    """Tokens to take from each set of sources so that the quotas are met with least repetition.

    Successive shortest paths; the n-th copy of a token costs n - 1, so costs are convex.
    """
    nodes = ["start", "end", *supply, *(("quota", s) for s in quota)]
    number = {node: i for i, node in enumerate(nodes)}
    edges: list[list[int]] = []  # to, free capacity, cost; edge i ^ 1 is the way back
    leaving: list[list[int]] = [[] for _ in nodes]

    def connect(a, b, capacity: int, cost: int) -> int:
        for x, y, free, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[number[x]].append(len(edges))
            edges.append([number[y], free, price])
        return len(edges) - 2

    copies = {group: [connect("start", group, size, n) for n in range(most)] for group, size in supply.items()}
    for group, size in supply.items():
        for source in group:
            connect(group, ("quota", source), most * size, 0)
    for source, amount in quota.items():
        connect(("quota", source), "end", amount, 0)

    while True:
        cost, via = {0: 0}, {}
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for i in leaving[node]:
                to, free, price = edges[i]
                if free > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    waiting.append(to)
        if 1 not in via:
            break
        path, node = [], 1
        while node:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= amount
            edges[i ^ 1][1] += amount
    return {group: sum(edges[i ^ 1][1] for i in ways) for group, ways in copies.items()}


def with_draws(docs: DataFrame, sources: Column, seed: int = 17, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``source_set`` (the set as JSON text) and ``draw``, a seeded hash of id and text."""
    draw = F.xxhash64(F.lit(seed), id_col, F.xxhash64("text")).bitwiseAND((1 << 63) - 1)
    return docs.withColumns({"source_set": F.to_json(F.array_sort(F.array_distinct(sources))), "draw": draw})


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What to take from each set of sources, as one row per set, for ``with_copies``.

    ``rows`` has ``source_set``, ``draw`` and ``size`` of every document. The sources' quotas
    share the corpus's size by ``weights``; no document is taken more than ``most`` times.
    Each row also has ``source_size`` and ``target`` of the set's first source.
    """
    supply = {g["source_set"]: g["size"] for g in rows.groupBy("source_set").agg(F.sum("size").alias("size")).collect()}
    members = {group: tuple(json.loads(group)) for group in supply}
    sizes: dict[str | None, int] = {}
    for group, amount in supply.items():
        for source in members[group]:
            sizes[source] = sizes.get(source, 0) + amount
    goal = targets(sizes, sum(supply.values()), weights, most)
    taken = cheapest_flow(
        {members[group]: amount for group, amount in supply.items()},
        {source: round(target) for source, target in goal.items()},
        most,
    )
    plan = {
        group: (sizes[sources[0]], goal[sources[0]], *divmod(taken[sources], max(1, supply[group])))
        for group, sources in members.items()
        if sources
    }
    cuts = find_cuts(rows, {group: rest for group, (*_, rest) in plan.items()})
    return rows.sparkSession.createDataFrame(
        [(group, *row[:3], cuts[group]) for group, row in plan.items()],
        f"source_set string, source_size long, target double, whole long, cuts {CUTS}",
    )


def chosen() -> Column:
    """Whether one of the ``cuts`` covers a document."""
    return F.exists("cuts", lambda cut: (F.col("draw") <= cut.draw) & (F.col("size") <= cut.size))


def find_cuts(rows: DataFrame, rest: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Choose documents in the order of their draws so that each set of sources gets ``rest`` words.

    Where the next document is larger than what is missing, documents that don't fit are left out
    and the search goes on among the others, until none fits. The result is a list of cuts for each
    set: a cut (draw, size) covers all documents up to this draw and size.
    """
    cuts: dict[str, list[tuple[int, int]]] = {group: [] for group in rest}
    missing, limit = dict(rest), {group: 1 << 62 for group, words in rest.items() if words}
    while limit:
        state = rows.sparkSession.createDataFrame(
            [(group, missing[group], size, cuts[group]) for group, size in limit.items()],
            f"source_set string, missing long, most long, cuts {CUTS}",
        )
        found = {row["source_set"]: row for row in next_cuts(rows, state).collect()}
        for group in list(limit):
            row = found.get(group)
            if row and row["words"]:
                cuts[group].append((row["cut"], limit[group]))
                missing[group] -= row["words"]
            # Without progress, the next document didn't fit, or several equal ones didn't together.
            size = min(missing[group], limit[group] if row and row["words"] else limit[group] // 2) if row else 0
            limit[group] = size
            if not size:
                del limit[group]
    return cuts


def next_cuts(rows: DataFrame, state: DataFrame) -> DataFrame:
    """How far the documents still to choose from fit into what is ``missing``: ``cut`` and ``words``.

    No task sees all documents of a large set: ranges of draws are summed first, and only the
    documents of the range that holds the end are put in order.
    """
    # state has one row for each row that the driver holds, so it is small enough to broadcast
    left = (
        rows.join(F.broadcast(state), "source_set")
        .filter((F.col("size") > 0) & (F.col("size") <= F.col("most")) & ~chosen())
        .select("source_set", "draw", "size", "missing", F.shiftright("draw", 63 - RANGE_BITS).alias("range"))
    )
    in_order = Window.partitionBy("source_set")
    ends = (
        left.groupBy("source_set", "missing", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("end", F.sum("words").over(in_order.orderBy("range")))
        .groupBy("source_set", "missing")
        .agg(
            F.min(F.when(F.expr("end > missing"), F.col("range"))).alias("edge"),
            F.coalesce(F.max(F.when(F.expr("end <= missing"), F.col("end"))), F.lit(0)).alias("before"),
        )
    )
    within = (
        left.join(F.broadcast(ends.select("source_set", "edge", "before")), "source_set")
        .filter("range = edge")
        .withColumn("sum", F.col("before") + F.sum("size").over(in_order.orderBy("draw")))
        .filter("sum <= missing")
        .groupBy("source_set")
        .agg(F.max("draw").alias("last"), F.max("sum").alias("sum"))
    )
    range_end = F.coalesce(F.shiftleft("edge", 63 - RANGE_BITS) - 1, F.lit((1 << 63) - 1))
    return ends.join(within, "source_set", "left").select(
        "source_set", F.coalesce("last", range_end).alias("cut"), F.coalesce("sum", "before").alias("words")
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan's columns and ``copies``: how often the mix takes the document."""
    copies = (F.col("whole") + chosen().cast("long")).cast("int")
    return rows.join(F.broadcast(plan), "source_set").withColumn("copies", copies)


def mix(docs: DataFrame, sources: Column, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents that reach the target weights, each as often as the mix takes it, in their own columns."""
    kept = docs.select(F.struct("*").alias("doc"), "doc_id", "text", sources.alias("sources"))
    drawn = with_draws(kept, F.col("sources")).withColumn("size", word_count(F.col("text")))
    plan = plan_mix(staged(drawn.select("source_set", "draw", "size"), "document-sizes"), weights, most)
    taken = with_copies(drawn.select("doc", "source_set", "draw", "size"), plan).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
