"""Detect pairs and rings of accounts that review the same products at nearly the same time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    unix_millis,
    when,
    zeroifnull,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER
from truestars.functions.times import HOUR_MS
from truestars.graph.components import symmetrize_edges, connected_components
from truestars.graph.overlap_join import OverlapJoin
from truestars.graph.swarms import MIN_SWARM_SIZE, build_swarm_edges
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join
from truestars.sources.workspace import materialize, stage


def find_lockstep_pairs(reviews: DataFrame, max_hours: int = 72) -> DataFrame:
    """Find all user pairs who reviewed at least three products within `max_hours` of each other.

    Reviews are assigned to overlapping time buckets of twice that length, so two reviews within
    the limit always share a bucket. Only a user's first and last timestamps per product and bucket
    are needed to test for a match, so repeated reviews are aggregated into one row.
    """
    max_gap_ms = max_hours * HOUR_MS
    visits = _bucket_visits_by_time(reviews, max_gap_ms)
    totals = visits.groupBy("owner").agg(count_distinct("item").alias("total"))
    pairs = OverlapJoin(visits).pairs(totals, _is_within_time_gap(max_gap_ms))
    return pairs.toDF("user_a", "user_b", "shared_products", "products_a", "products_b")


def detect_rings(pairs: DataFrame, min_size: int = 3) -> DataFrame:
    """Return the members of each connected component of `pairs` with at least `min_size` users.

    A ring's ID is its smallest user ID. `tie_count` is the number of pairs a member appears in.
    """
    edges = stage(pairs.select("user_a", "user_b"))
    by_user = symmetrize_edges(edges).groupBy(col("node").alias(USER))
    return _assign_ring_ids(edges, min_size).join(
        by_user.agg(count("*").alias("tie_count")), USER
    )


def find_ring_members(
    reviews: DataFrame,
    max_hours: int = 72,
    min_size: int = 3,
    min_crowd: int = MIN_SWARM_SIZE,
) -> DataFrame:
    """Find ring members without enumerating all lockstep pairs.

    Equivalent to `detect_rings` on the output of `find_lockstep_pairs`, without `tie_count`.
    """
    return _assign_ring_ids(
        stage(build_spanning_edges(reviews, max_hours, min_crowd)), min_size
    )


def build_spanning_edges(
    reviews: DataFrame, max_hours: int = 72, min_crowd: int = MIN_SWARM_SIZE
) -> DataFrame:
    """Build a sparse edge set with the same connected components as `find_lockstep_pairs`.

    Users in swarms of at least `min_crowd` are grouped first, using one edge per user. The overlap
    join then searches only across groups. `min_crowd` affects performance, not the resulting rings.
    """
    max_gap_ms = max_hours * HOUR_MS
    visits = _bucket_visits_by_time(reviews, max_gap_ms)
    swarm_edges = stage(build_swarm_edges(visits, max_gap_ms, min_crowd))
    if not swarm_edges.isEmpty():
        groups = connected_components(swarm_edges).toDF("owner", "group")
        swarm_edges = groups.filter(col("owner") != col("group"))
        with_groups = salted_join(
            visits, groups, ["owner"], "left", spread_by=["item", "cell"]
        )
        visits = materialize(
            with_groups.withColumn("group", coalesce("group", "owner"))
        )
    cross_group_edges = (
        OverlapJoin(visits).ties(_is_within_time_gap(max_gap_ms)).drop("shared")
    )
    return swarm_edges.union(cross_group_edges).toDF("user_a", "user_b")


def find_ring_targets(
    reviews: DataFrame, members: DataFrame, min_members: int = 2
) -> DataFrame:
    """Find products rated by several members of a ring, and compare with non-ring users' ratings.

    A large positive `rating_lift` indicates promotion; a large negative one indicates an attack.
    """
    rated_reviews = reviews.dropna(subset=[PRODUCT, "user_rating"])
    ring_lookup = members.select(USER, "ring_id")
    with_rings = salted_join(
        rated_reviews, ring_lookup, [USER], "left", spread_by=[REVIEW_SEQ]
    )
    rating_stats = materialize(
        with_rings.groupBy("ring_id", PRODUCT).agg(
            count_distinct(when(isnotnull("ring_id"), col(USER))).alias("member_count"),
            count("*").alias("review_count"),
            avg("user_rating").alias("avg_rating"),
        )
    )
    baseline = rating_stats.filter(isnull("ring_id")).select(
        PRODUCT,
        col("review_count").alias("outside_count"),
        col("avg_rating").alias("outside_avg_rating"),
    )
    targets = rating_stats.filter(
        isnotnull("ring_id") & (col("member_count") >= min_members)
    )
    return salted_join(
        targets, baseline, [PRODUCT], "left", spread_by=["ring_id"]
    ).select(
        *targets.columns,
        zeroifnull("outside_count").alias("outside_count"),
        "outside_avg_rating",
        (col("avg_rating") - col("outside_avg_rating")).alias("rating_lift"),
    )


def _bucket_visits_by_time(reviews: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return `first` and `last` times per user (`owner`), product (`item`) and bucket (`cell`)."""
    timestamp_ms = unix_millis("date_reviewed")
    bucket = floor(timestamp_ms / max_gap_ms)
    return materialize(
        cast_reviews(reviews)
        .dropna(subset=[USER, PRODUCT, "date_reviewed"])
        .withColumn("cell", explode(array(bucket, bucket + 1)))
        .groupBy(col(USER).alias("owner"), col(PRODUCT).alias("item"), "cell")
        .agg(F.min(timestamp_ms).alias("first"), F.max(timestamp_ms).alias("last"))
    )


def _is_within_time_gap(max_gap_ms: int) -> Column:
    return greatest("a.first", "b.first") - least("a.last", "b.last") <= max_gap_ms


def _assign_ring_ids(edges: DataFrame, min_size: int) -> DataFrame:
    members = connected_components(edges)
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    rings = component_stats.filter(col("ring_size") >= min_size)
    ring_members = salted_join(members, rings, ["component"], spread_by=["node"])
    return ring_members.select(col("node").alias(USER), "ring_id", "ring_size")
