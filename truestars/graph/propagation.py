"""Score propagation between users and products for a fixed number of iterations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import clip
from truestars.graph.links import ReviewGraph, union_nodes
from truestars.sources.workspace import materialize

# Longer query plans are slow to optimize and cost more to recompute when an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 2

Aggregates = Mapping[str, Column]


def _propagate_bipartite(
    graph: ReviewGraph,
    users: DataFrame,
    to_product: Aggregates,
    to_user: Aggregates,
    iterations: int,
) -> DataFrame:
    """Update all products from their users, then all users from their products, and repeat."""
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    with graph.pinned():
        for remaining in reversed(range(iterations)):
            products = graph.gather(PRODUCT, users, **to_product)
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                products = materialize(products)
            users = graph.gather(USER, products, **to_user)
    return union_nodes(users, products)


def compute_trust_weighted_ratings(
    reviews: DataFrame, iterations: int = 10
) -> DataFrame:
    """Iteratively compute trust-weighted product ratings and reviewer trust scores.

    Ratings are first averaged per user-product pair. A user's trust is 1 / (1 + e), where e is
    the mean squared error between those averages and the weighted product ratings.
    """
    graph = ReviewGraph.of_ratings(reviews)
    mean_rating = col("stars") / col("ratings")
    score = col("score")
    weighted_rating = clip(F.sum(score * mean_rating) / F.sum(score), 1.0, 5.0)
    trust = 1 / (1 + avg((mean_rating - score) * (mean_rating - score)))
    return _propagate_bipartite(
        graph,
        graph.links.select(USER).distinct().withColumn("score", lit(1.0)),
        to_product={"opinion_count": count("*"), "score": weighted_rating},
        to_user={"opinion_count": count("*"), "score": trust},
        iterations=iterations,
    )


def propagate_suspicion(
    reviews: DataFrame,
    verdicts: DataFrame,
    restart_prob: float = 0.15,
    iterations: int = 10,
) -> DataFrame:
    """Propagate suspicion scores in [0, 1] from seed users who have an abusive review.

    A product's score is the mean of its users' scores. A user's score blends the mean of their
    products' scores with their own seed score, weighted by `restart_prob`, which keeps suspicion
    concentrated near the seeds.
    """
    abusive_reviews = reviews.join(
        verdicts.filter("is_abusive"), REVIEW_SEQ, "left_semi"
    )
    seed_users = abusive_reviews.select(USER).distinct().withColumn("mark", lit(1.0))
    graph = ReviewGraph.of_reviews(reviews)
    graph = ReviewGraph(
        graph.attach(USER, seed_users, how="left").fillna({"mark": 0.0})
    )
    seed_score = F.max("mark")
    neighbour_mean = avg("suspicion")
    return _propagate_bipartite(
        graph,
        graph.links.groupBy(USER).agg(seed_score.alias("suspicion")),
        to_product={"suspicion": neighbour_mean},
        to_user={
            "suspicion": restart_prob * seed_score + (1 - restart_prob) * neighbour_mean
        },
        iterations=iterations,
    )
