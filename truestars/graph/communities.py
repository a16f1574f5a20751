"""Community detection on the bipartite user-product review graph.

The objective is bipartite modularity (Barber, 2007): intra-community edges count only to the extent
that they exceed the number expected from node degrees. This prevents a best-selling product from
pulling all users into one community, as it would under plain label propagation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from truestars.columns import PRODUCT, USER
from truestars.functions.numbers import fraction_where
from truestars.graph.links import NODE_TYPES, OTHER_SIDE, ReviewGraph, union_nodes
from truestars.operators.skew import salted_join, find_hot_keys, get_hot_key_threshold
from truestars.sources.workspace import stage

_DEGREE_COLUMNS = {USER: "user_degree", PRODUCT: "product_degree"}


def detect_communities(graph: ReviewGraph, min_gain: float = 1e-4) -> DataFrame:
    """Return one row per node with its community and its fraction of intra-community edges.

    Each product starts in its own community, and each user joins the one with the highest gain.
    Each level merges communities and reassigns users, as long as modularity improves by more than
    `min_gain`; otherwise the level is discarded. The first phase merges every community into its
    best neighbour, which is fast but can over-merge. The second merges only mutual best neighbours,
    whose gains are guaranteed to be additive. A community's ID is its smallest product key.
    """
    search = _CommunitySearch(graph)
    with search.graph.pinned():
        products = search.each_product_alone()
        edges = search.ties(products)
        modularity, merge_targets = search.modularity(edges), search.best_neighbours(
            edges
        )
        for mutual_only in (False, True):
            while not merge_targets.isEmpty():
                merged = search.merge(products, merge_targets, mutual_only)
                edges = search.ties(merged)
                if (score := search.modularity(edges)) <= modularity + min_gain:
                    break
                products, modularity, merge_targets = (
                    merged,
                    score,
                    search.best_neighbours(edges),
                )
        products = search.choose(PRODUCT, search.choose(USER, products))
        return _add_community_stats(
            search.link_ends(search.choose(USER, products), products)
        )


class _CommunitySearch:
    """Modularity optimization steps. Each side is a table of its key, `degree` and `community`."""

    def __init__(self, graph: ReviewGraph):
        users, products = (
            graph.links.groupBy(side).count().toDF(side, degree)
            for side, degree in _DEGREE_COLUMNS.items()
        )
        # Every level sorts the edges by user, which is much faster on a numeric surrogate key.
        users = stage(users.withColumn("user_no", monotonically_increasing_id()))
        self.graph = ReviewGraph(
            graph.attach(PRODUCT, products, graph.attach(USER, users))
        )
        self._link_count = graph.links.count()

    def each_product_alone(self) -> DataFrame:
        """Initialize each product as a singleton community."""
        degrees = self.graph.links.groupBy(PRODUCT).agg(count("*").alias("degree"))
        return stage(degrees.withColumn("community", xxhash64(PRODUCT)))

    def choose(self, side: str, neighbours: DataFrame) -> DataFrame:
        """Assign each node of `side` to the adjacent community with the highest modularity gain."""
        return stage(
            self._offers(side, neighbours)
            .groupBy(side, _DEGREE_COLUMNS[side], "community", "volume")
            .agg(self._gain(side))
            .groupBy(side, col(_DEGREE_COLUMNS[side]).alias("degree"))
            .agg(_best("community"))
        )

    def ties(self, products: DataFrame) -> DataFrame:
        """Assign users as in `choose`, then count edges for each connected pair of communities.

        Pairs are ordered so that `community` <= `target`. `out` counts edges from the users of
        `community` to the products of `target`, and `into` counts the reverse. A community's
        self-loop row holds its users' total `gain`. Each user's candidate communities already
        identify where their edges lead, so the edges are not joined again.
        """
        edges = self._offers(USER, products)
        degree = col(_DEGREE_COLUMNS[USER])

        def score_candidates(links: DataFrame) -> DataFrame:
            grouped = links.groupBy("user_no", degree, "community", "volume")
            return grouped.agg(count("*").alias("links"), self._gain(USER))

        has_hubs = bool(self.graph.hubs(USER))
        is_hub = lit(has_hubs) & (degree >= get_hot_key_threshold(edges))
        best = F.max(struct("gain", "community")).over(Window.partitionBy("user_no"))
        scored = score_candidates(edges.filter(~is_hub).repartition("user_no"))
        scored = scored.withColumn("choice", best["community"])
        if has_hubs:
            # Avoid skew: a window would send all of a hub's candidates to a single task.
            hub_candidates = score_candidates(edges.filter(is_hub))
            assignments = hub_candidates.groupBy("user_no").agg(
                _best("community").alias("choice")
            )
            scored = scored.unionByName(
                hub_candidates.join(broadcast(assignments), "user_no")
            )

        endpoints = src, dst = col("choice"), col("community")
        pairs = scored.groupBy(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("target")
        ).agg(
            F.sum(when(src <= dst, col("links")).otherwise(0)).alias("out"),
            F.sum(when(src >= dst, col("links")).otherwise(0)).alias("into"),
            F.sum(when(src == dst, col("gain"))).alias("gain"),
        )
        return stage(pairs.withColumnRenamed("low", "community"))

    def modularity(self, community_edges: DataFrame) -> float:
        """Compute modularity from the community edges returned by `ties`."""
        return (community_edges.agg(F.sum("gain")).first()[0] or 0.0) / max(
            self._link_count, 1
        )

    def link_ends(self, users: DataFrame, products: DataFrame) -> DataFrame:
        """Label each edge with its endpoints' communities, `of_user` and `of_product`."""
        user_labels = users.select(USER, col("community").alias("of_user"))
        product_labels = products.select(PRODUCT, col("community").alias("of_product"))
        return self.graph.attach(
            PRODUCT, product_labels, self.graph.attach(USER, user_labels)
        )

    def best_neighbours(self, community_edges: DataFrame) -> DataFrame:
        """Return the best merge `target` for each `community` that would gain by merging."""
        cross_edges = community_edges.filter(col("community") != col("target")).drop(
            "gain"
        )
        target_endpoints = cross_edges.select("target", "into", "out")
        endpoints = community_edges.select("community", "out", "into").union(
            target_endpoints
        )
        volumes = stage(
            endpoints.groupBy("community").sum("out", "into").toDF(*endpoints.columns)
        )
        hot_keys = find_hot_keys(endpoints, ["community"])
        pair_cols = ["community", "target"]
        for key in pair_cols:
            lookup = volumes.toDF(key, f"{key}_out", f"{key}_into").hint("shuffle_hash")
            cross_edges = salted_join(
                cross_edges, lookup, [key], spread_by=pair_cols, hot=hot_keys
            )
        expected_edges = col("community_out") / self._link_count * col("target_into")
        expected_edges += col("target_out") / self._link_count * col("community_into")
        gains = cross_edges.withColumn(
            "gain", col("out") + col("into") - expected_edges
        )
        reverse = struct(
            col("target").alias("community"), col("community").alias("target")
        )
        candidates = gains.filter("gain > 0").select(
            "gain", inline(array(struct(*pair_cols), reverse))
        )
        return stage(candidates.groupBy("community").agg(_best("target")))

    def merge(
        self, products: DataFrame, merge_targets: DataFrame, mutual_only: bool
    ) -> DataFrame:
        """Reassign each community's products to its merge target."""
        # Follow the target's own merge by one hop; mutual pairs resolve to the smaller label.
        mutual_label = when(
            col("next") == col("community"), least("community", "target")
        )
        two_hop = salted_join(
            merge_targets, merge_targets.toDF("target", "next"), ["target"], "left"
        )
        new_label = (
            mutual_label if mutual_only else coalesce(mutual_label, "next", "target")
        )
        mapping = two_hop.select("community", new_label.alias("final"))
        joined = salted_join(
            products, mapping, ["community"], "left", spread_by=[PRODUCT]
        )
        community = coalesce("final", "community").alias("community")
        return stage(joined.select(PRODUCT, "degree", community))

    def _offers(self, side: str, neighbours: DataFrame) -> DataFrame:
        """Join each edge to the `community` opposite `side` and its `volume` (total degree)."""
        volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
        with_volumes = salted_join(
            neighbours, volumes, ["community"], spread_by=[OTHER_SIDE[side]]
        )
        return self.graph.attach(OTHER_SIDE[side], with_volumes.drop("degree"))

    def _gain(self, side: str) -> Column:
        """Build an aggregate for a node's actual minus expected edge count to a community."""
        expected_edges = col("volume") / self._link_count * col(_DEGREE_COLUMNS[side])
        return (count("*") - expected_edges).alias("gain")


def _best(column: str) -> Column:
    """Build an aggregate for the `column` value with max `gain`, breaking ties deterministically."""
    return F.max(struct("gain", column))[column].alias(column)


def _add_community_stats(labelled_edges: DataFrame) -> DataFrame:
    def compute_node_stats(side: str, community_col: str) -> DataFrame:
        return labelled_edges.groupBy(side, col(community_col).alias("community")).agg(
            count("*").alias("link_count"),
            fraction_where(col("of_user") == col("of_product")).alias("internal_share"),
        )

    nodes = stage(
        union_nodes(
            compute_node_stats(USER, "of_user"),
            compute_node_stats(PRODUCT, "of_product"),
        )
    )
    is_product = col("node_type") == NODE_TYPES[PRODUCT]
    internal_share = F.sum(col("internal_share") * col("link_count")) / F.sum(
        "link_count"
    )
    summaries = nodes.groupBy("community").agg(
        F.min(when(is_product, col("node_id"))).alias("community_id"),
        count_if(~is_product).alias("community_users"),
        count_if(is_product).alias("community_products"),
        internal_share.alias("community_internal_share"),
    )
    return salted_join(nodes, summaries, ["community"], spread_by=["node_id"]).drop(
        "community"
    )
