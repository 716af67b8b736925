"""Group near-duplicates into connected components from their pairwise links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seaquilt.llm.frames import checkpoint_to_storage
from seaquilt.operators.components import connected_components


def find_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(node, component, leader)`` for each node that appears in a link ``(a, b)``.

    A component's ``leader`` is the minimum ``first`` of its nodes. Leaders are checkpointed before
    being joined back to the members so adaptive query execution can split a skewed component.
    """
    children = connected_components(links, "a", "b")
    roots = children.select(col("component").alias("node"), "component").distinct()
    members = children.unionByName(roots)
    leaders = (
        members.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    return checkpoint_to_storage(
        members.join(checkpoint_to_storage(leaders), "component")
    )
