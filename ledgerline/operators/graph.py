"""Connected groups in a graph that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``group_id``, the smallest node that any chain of links reaches, for every linked node.

    Every node points to a smaller one, at first to its smallest neighbour.
    A round links all neighbours of a node to its target, then lets every node
    point to the target's own target, so long chains shrink by more than half
    each time.  Each round's result is checkpointed.  The small table of
    targets is stored before it is joined, so that Spark can split a node
    with very many links.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("target")).where(
        "node <> target").distinct().checkpoint()
    before, state = None, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "target"))).first()
    while state != before:
        least = edges.groupBy("node").agg(F.min("target").alias("least")).checkpoint()
        # a node keeps its smallest neighbour; the others are linked to that one instead
        moved = edges.join(least, "node").where("target <> least").select(F.col("target").alias("node"), F.col("least").alias("target"))
        further = least.select(F.col("node").alias("least"), F.col("least").alias("next"))
        pointed = least.join(further, "least", "left").select("node", F.coalesce("next", "least").alias("target"))
        edges = pointed.union(moved).distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "target"))).first()
    ends = edges.select("target").distinct()
    return edges.select("node", F.col("target").alias("group_id")).union(ends.select("target", "target"))
