"""Build lockstep edges within swarms of accounts without pairwise comparison.

Time is split into buckets as long as the maximum allowed gap. Users who reviewed the same three
products in the same three buckets form a clique, so one edge from each to the smallest user ID
connects them. Several offset bucket grids connect swarms that span a bucket boundary.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from truestars.graph.overlap_join import MIN_SHARED
from truestars.operators.ordered import top_n_per_group
from truestars.operators.skew import salted_join
from truestars.sources.workspace import stage

# Below this many users per product and time bucket, pairwise comparison is cheap enough.
MIN_SWARM_SIZE = 50

# Each user emits one key per combination of three anchor products in each grid: 40 keys at most.
_ANCHORS, _GRIDS = 5, 4


def build_swarm_edges(
    visits: DataFrame, max_gap_ms: int, min_swarm_size: int = MIN_SWARM_SIZE
) -> DataFrame:
    """Return (`owner`, `leader`) pairs who visited the same three items within `max_gap_ms`.

    `visits` holds the `first` timestamp per `owner`, `item` and time bucket (`cell`). The result is
    only a subset of the true lockstep pairs, and its size is linear in the number of owners.
    """
    anchors = stage(_select_anchor_visits(visits, min_swarm_size))
    if anchors.isEmpty():
        return anchors.select("owner", col("owner").alias("leader"))
    index_combos = lit(
        [list(combo) for combo in combinations(range(_ANCHORS), MIN_SHARED)]
    )
    offsets = lit([max_gap_ms * grid // _GRIDS for grid in range(_GRIDS)])
    anchor_col = col("anchors")
    offset = col("shift")
    buckets = transform(
        "chosen",
        lambda i: struct(
            anchor_col[i]["item"], floor((anchor_col[i]["first"] + offset) / max_gap_ms)
        ),
    )
    keys = (
        anchors.withColumn("chosen", explode(index_combos))
        .filter(array_max("chosen") < size(anchor_col))
        .withColumn("shift", explode(offsets))
        .select("owner", struct(offset, buckets.alias("slots")).alias("key"))
    )
    swarms = keys.groupBy("key").agg(
        F.min("owner").alias("leader"), count("*").alias("size")
    )
    members = salted_join(
        keys, swarms.filter(col("size") > 1), ["key"], spread_by=["owner"]
    )
    return (
        members.select("owner", "leader")
        .filter(col("owner") != col("leader"))
        .distinct()
    )


def _select_anchor_visits(visits: DataFrame, min_swarm_size: int) -> DataFrame:
    """Collect each owner's highest-traffic visits to distinct items, sorted by item.

    Owners with fewer than three qualifying items are dropped.
    """
    bucket_keys = ["item", "cell"]
    bucket_sizes = visits.groupBy(bucket_keys).agg(count("*").alias("crowd"))
    large_buckets = bucket_sizes.filter(col("crowd") >= min_swarm_size)
    peak_visits = (
        salted_join(visits, large_buckets, bucket_keys, spread_by=["owner"])
        .groupBy("owner", "item")
        .agg(F.max(struct("crowd", "first")).alias("visit"))
    )
    return (
        top_n_per_group(
            peak_visits, ["owner"], [desc("visit.crowd"), "item"], _ANCHORS, "rank"
        )
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("item", "visit.first"))).alias("anchors"))
        .filter(size("anchors") >= MIN_SHARED)
    )
