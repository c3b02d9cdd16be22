"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxforge.plans.publish import stage


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, root`` for every node that has an edge to another; one root per component.

    Each round moves every node to the member of its neighbourhood that a fresh random
    order puts first and keeps the edges between the nodes moved to. That shrinks the
    graph by a constant factor whatever its shape, chains included, so the number of
    rounds grows with the logarithm of its size. Rounds are written as tables; the
    moves are then followed from the last round back. NULL ends and loops are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where(a != b)
    links = stage(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionAll(links.select(b.alias("a"), a.alias("b")))
        order = F.lit(len(moves))
        first = F.least(
            F.min(F.struct(F.xxhash64(b, order).alias("rank"), b.alias("node"))),
            F.first(F.struct(F.xxhash64(a, order).alias("rank"), a.alias("node"))),
        )
        move = stage(both.groupBy("a").agg(first.getField("node").alias("to")), "moves")
        moves.append(move.select(F.col("a").alias("node"), "to"))
        at_a, at_b = (move.select(F.col("a").alias(x), F.col("to").alias(f"to_{x}")) for x in ("a", "b"))
        moved = links.join(at_a, "a").join(at_b, "b").where("to_a != to_b")
        links = stage(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
    if not moves:
        return links.select(a.alias("node"), b.alias("root"))
    roots = moves.pop().select("node", F.col("to").alias("root"))
    while moves:
        later = roots.select(F.col("node").alias("to"), "root")
        roots = moves.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots
