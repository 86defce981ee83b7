"""Graph helpers for grouping near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.common.stages import materialize_stage
from coverlake.operators.components import connected_components


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the ``left``-``right`` edges to a forest with the same connected components.

    Tasks use this to prune edges locally, so they never emit every pair in a dense cluster.
    """
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over each node's connected component.

    ``nodes`` must be unique by ``node``, and ``edges`` has the columns ``node`` and ``neighbour``.
    """
    members = materialize_stage(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    minimums = materialize_stage(
        members.groupBy("component").agg(F.min(column).alias(column))
    )
    # Use a sort-merge join: most nodes are singletons, so neither side is small once decompressed.
    return (
        members.drop(column).join(minimums.hint("merge"), "component").drop("component")
    )
