"""The bipartite user-product graph, with the joins and aggregations shared by its algorithms."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from truestars.columns import PRODUCT, USER
from truestars.operators.reviews import deduplicate_reviews
from truestars.operators.skew import (
    HotKeys,
    salted_join,
    find_hot_keys,
    partition_for_joins,
    get_shuffle_partitions,
)
from truestars.sources.tables import cached
from truestars.sources.workspace import materialize

OTHER_SIDE = {USER: PRODUCT, PRODUCT: USER}
NODE_TYPES = {USER: "user", PRODUCT: "product"}

# Below this, letting Spark coalesce small partitions at each step is faster than pre-partitioning.
_MIN_PINNED_LINKS_PER_PARTITION = 5000


class ReviewGraph:
    """A materialized edge table, one row per user-product pair, with cached hot keys.

    Each side of the graph is identified by its key column, `USER` or `PRODUCT`.
    """

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        self._hubs: dict[str, HotKeys] = {}
        self._pinned: dict[str, DataFrame] = {}

    @classmethod
    def of_reviews(cls, reviews: DataFrame) -> "ReviewGraph":
        """Build a graph from the distinct non-null user-product pairs in `reviews`."""
        return cls(reviews.select(USER, PRODUCT).dropna().distinct())

    @classmethod
    def of_ratings(cls, reviews: DataFrame) -> "ReviewGraph":
        """Build edges from deduplicated 1-5 star reviews, with `ratings` count and `stars` sum."""
        deduplicated = deduplicate_reviews(
            reviews, [USER, PRODUCT, "user_rating"]
        ).dropna()
        pairs = deduplicated.filter(col("user_rating").between(1, 5)).groupBy(
            USER, PRODUCT
        )
        return cls(
            pairs.agg(count("*").alias("ratings"), F.sum("user_rating").alias("stars"))
        )

    def hubs(self, side: str) -> HotKeys:
        """Return the hot keys of `side`, computing them on first use."""
        if side not in self._hubs:
            self._hubs[side] = find_hot_keys(self.links, [side])
        return self._hubs[side]

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Cache large edge tables partitioned by each side, so joins shuffle only node values."""
        min_edges = _MIN_PINNED_LINKS_PER_PARTITION * get_shuffle_partitions(self.links)
        with ExitStack() as stack:
            stack.callback(self._pinned.clear)
            if self.links.count() >= min_edges:
                for side, other in OTHER_SIDE.items():
                    hubs = self.hubs(side)
                    partitioned = partition_for_joins(
                        self.links, [side], spread_by=[other], hot=hubs
                    )
                    self._pinned[side] = stack.enter_context(cached(partitioned))
            yield

    def attach(
        self,
        side: str,
        node_values: DataFrame,
        links: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join one row per node of `side` to the graph's edges, or to `links` derived from them."""
        if links is None and side in self._pinned:
            # A hash join avoids sorting the edges; each partition has far fewer nodes than edges.
            links = self._pinned[side]
            node_values = node_values.hint("shuffle_hash")
        elif links is None:
            links = self.links
        salt_cols = [OTHER_SIDE[side]]
        return salted_join(
            links, node_values, [side], how, spread_by=salt_cols, hot=self.hubs(side)
        )

    def gather(
        self, side: str, neighbours: DataFrame, **aggregates: Column
    ) -> DataFrame:
        """For each node of `side`, aggregate over its edges and its `neighbours`' values."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.attach(OTHER_SIDE[side], neighbours).groupBy(side).agg(*agg_exprs)


def union_nodes(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union users and products into one table keyed by `node_type` and `node_id`."""

    def to_node_schema(nodes: DataFrame, side: str) -> DataFrame:
        key_cols = [
            lit(NODE_TYPES[side]).alias("node_type"),
            col(side).alias("node_id"),
        ]
        return nodes.select(*key_cols, *nodes.drop(side).columns)

    return to_node_schema(users, USER).unionByName(to_node_schema(products, PRODUCT))
