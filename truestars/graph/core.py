"""K-core computation for the review graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from truestars.columns import PRODUCT, USER
from truestars.functions.numbers import sum_or_zero
from truestars.graph.links import OTHER_SIDE, ReviewGraph, union_nodes
from truestars.sources.workspace import stage


def compute_k_core(graph: ReviewGraph, min_degree: int = 4) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least `min_degree`.

    Low-degree users and products are pruned alternately until the product count is stable.
    Once at least 10% of the staged edges are pruned, the rest are restaged. Later iterations then
    scan few pruned edges, and total storage stays within ten times the original edge table.
    """
    degree = count("*").alias("core_degree")
    has_min_degree = col("core_degree") >= min_degree
    edges = graph.links

    def filter_edges(side: str, nodes: DataFrame, df: DataFrame) -> DataFrame:
        return graph.attach(side, nodes, df, "left_semi")

    def prune_nodes(side: str, neighbours: DataFrame) -> DataFrame:
        active_edges = filter_edges(OTHER_SIDE[side], neighbours, edges)
        return stage(active_edges.groupBy(side).agg(degree).filter(has_min_degree))

    products = edges.groupBy(PRODUCT).agg(degree).filter(has_min_degree)
    staged_edge_count = edges.count()
    prev_product_count = None
    while True:
        users = prune_nodes(USER, products)
        products = prune_nodes(PRODUCT, users)
        product_count, edge_count = products.agg(
            count("*"), sum_or_zero("core_degree")
        ).first()
        if product_count == prev_product_count:
            return union_nodes(users, products)
        prev_product_count = product_count
        if edge_count <= 0.9 * staged_edge_count:
            edges = stage(
                filter_edges(PRODUCT, products, filter_edges(USER, users, edges))
            )
            staged_edge_count = edge_count
