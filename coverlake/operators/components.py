"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ordering.
The graph shrinks by a constant factor per iteration regardless of its shape, so even a long chain
needs only O(log n) iterations, and no component is ever collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to at least one other node.

    ``edges`` has the string columns ``node`` and ``neighbour``. Edge direction and duplicate edges
    are ignored. Each component is identified by one of its nodes.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_choose_merges(remaining_edges, seed=len(mappings)))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges, "node", mappings[-1]),
            "neighbour",
            mappings[-1],
        )
        remaining_edges = materialize(_normalize_edges(contracted))

    if not mappings:
        return remaining_edges.withColumnRenamed("neighbour", "component")
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.col("node"), F.col("neighbour")
    ordered = F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias(
        "neighbour"
    )
    return edges.filter(endpoints[0] != endpoints[1]).select(*ordered).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``component`` by taking two hops towards the lowest pseudo-random rank."""

    def with_rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )

    min_endpoint = F.least(with_rank("node"), with_rank("neighbour")).alias("first_end")
    one_hop = (
        edges.select(
            F.explode(F.array("node", "neighbour")).alias("node"), min_endpoint
        )
        .groupBy("node")
        .agg(F.min("first_end")["name"].alias("component"))
    )
    return _relabel_nodes(one_hop, "component", one_hop)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    relabelled = lookup_join(df, targets, column).withColumn(
        column, F.coalesce("target", column)
    )
    return relabelled.drop("target")
