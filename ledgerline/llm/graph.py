"""Connected components of an undirected graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.graph import connected_groups


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in `edges` (columns a, b): columns node, component."""
    return connected_groups(edges, "a", "b").withColumnRenamed("group_id", "component")
