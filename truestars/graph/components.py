"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.workspace import stage


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column edge table in both directions, as `node` and `neighbour`."""
    forward = edges.toDF("node", "neighbour")
    return forward.union(forward.select("neighbour", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with a representative node, `component`.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    drops the resulting self-loops. The graph shrinks by a constant factor on average, so even a
    long chain takes a logarithmic number of iterations, and a clique takes one.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        adjacency = symmetrize_edges(edges)
        node_priority, neighbour_priority = (
            struct(
                xxhash64(key, lit(len(mappings))).alias("luck"), col(key).alias("node")
            )
            for key in ("node", "neighbour")
        )
        label = F.min(least(node_priority, neighbour_priority))["node"].alias(
            "component"
        )
        mappings.append(stage(adjacency.groupBy("node").agg(label)))
        edges = stage(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        lookup = components.toDF("component", "final")
        joined = salted_join(mapping, lookup, ["component"], "left", spread_by=["node"])
        final_label = coalesce("final", "component").alias("component")
        components = stage(joined.select("node", final_label))
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using `mapping`, then drop self-loops and duplicate edges."""
    hot_keys = find_hot_keys(symmetrize_edges(edges), ["node"])
    relabelled = edges.toDF("a", "b")
    for key, other_key in (("a", "b"), ("b", "a")):
        lookup = mapping.toDF(key, f"new_{key}")
        relabelled = salted_join(
            relabelled, lookup, [key], spread_by=[other_key], hot=hot_keys
        )
    cross_edges = relabelled.filter(col("new_a") != col("new_b"))
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return cross_edges.select(*endpoints).distinct()
