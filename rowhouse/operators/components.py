"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowhouse.session import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge ``a``-``b``.

    Each round maps nodes to the smallest node next to them and goes on with the graph between
    those; at least half of the nodes go each time. Edges to oneself or to null don't count.
    """
    linked = edges.filter("a <> b").select("a", "b")
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = staged(linked.select(F.inline(ways)).distinct(), "edges")
    found = None
    while found is None or not linked.isEmpty():
        step = staged(
            linked.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("next")),
            "component-step",
        )
        if found is None:
            found = step.select("node", F.col("next").alias("component"))
        else:
            then = step.withColumnRenamed("node", "component")
            found = found.join(then, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component")
            )
            found = staged(found, "components")
        a, b = (step.select(F.col("node").alias(x), F.col("next").alias(f"next_{x}")) for x in "ab")
        shorter = linked.join(a, "a").join(b, "b").filter("next_a <> next_b")
        linked = staged(shorter.select(F.col("next_a").alias("a"), F.col("next_b").alias("b")).distinct(), "edges")
    return found
