"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from wordloom.llm.groups import skew_join_groups
from wordloom.plans.lineage import Stage, checkpoint


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(node, component_id)`` for each node in ``edges`` except its component's smallest.

    ``edges`` are ``(node, neighbour)`` with ``neighbour < node``. Each step reconnects a node's
    larger or smaller neighbours to its minimum neighbour. The edge count never grows, and the graph
    converges to one star per component in O(log^2 n) steps, regardless of its diameter.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_node = col("lowest")
    for is_large_star in cycle([True, False]):
        edges = stage(edges.distinct())
        reversed_edges = edges.select(neighbour.alias("node"), node.alias("neighbour"))
        node_stats = (
            edges.union(reversed_edges)
            .groupBy("node")
            .agg(
                least(node, F.min(neighbour)).alias("lowest"), count("*").alias("size")
            )
        )
        nodes = checkpoint(node_stats)
        if nodes.filter((min_node < node) & (col("size") > 1)).isEmpty():
            return edges.toDF("node", "component_id")
        joined = skew_join_groups(
            reversed_edges if is_large_star else edges, nodes, "node"
        )
        source_node = when(neighbour == min_node, node).otherwise(neighbour)
        edges = joined.select(source_node.alias("node"), min_node.alias("neighbour"))
