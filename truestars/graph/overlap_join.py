"""An exact, skew-resistant set overlap join for owners that share at least three items.

A naive self-join on item produces quadratically many pairs for popular items. Two optimizations
avoid this without losing any matches:

1. Prefix filtering. Owners that share three items still share two after each drops its most
   popular item, so that item is excluded from candidate generation.
2. Per-row join strategy. Two shared items can be found by joining on single items, which scans
   each item's posting list (its owners), or by joining on pairs of an owner's items. Each row
   uses the cheaper strategy, so its cost is roughly the smaller of its posting list length
   (`crowd`) and its owner's set size (the bound of Chiba and Nishizeki, 1985).

Candidate pairs are then verified by counting their exact overlap across all items.

The input has distinct rows of `owner` and `item`. An optional `cell` column, such as a time bucket,
acts as a blocking key: owners then share an item only if they have it in the same cell.
An optional `group` column identifies owners already known to be connected. Owners in the same
group are never paired, so the cost of a group is linear in its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from truestars.operators.skew import (
    HotKeys,
    salted_join,
    find_hot_keys,
    get_hot_key_threshold,
)
from truestars.sources.workspace import materialize

MIN_SHARED = 3

# The single-item join is simpler, so use it for posting lists up to this multiple of the set size.
CROWD_FACTOR = 8


class OverlapJoin:
    """Finds owners with overlapping item sets in a stored or materialized membership table."""

    def __init__(self, memberships: DataFrame, crowd_factor: float = CROWD_FACTOR):
        self._memberships = memberships
        self._crowd_factor = crowd_factor
        self._place = [name for name in ("item", "cell") if name in memberships.columns]
        self._group = ["group"] if "group" in memberships.columns else []
        self._hot_owners = find_hot_keys(memberships, ["owner"])
        self._hot_places = find_hot_keys(memberships, self._place)

    def candidates(self) -> DataFrame:
        """Return distinct (`smaller`, `larger`) candidates, including all sharing three items."""
        df = self._without_top_items()
        is_frequent = col("crowd") > col("size") * self._crowd_factor
        pairs = self._through_crowds(df, df.filter(~is_frequent))
        return pairs.union(
            self._through_item_pairs(df, df.filter(is_frequent))
        ).distinct()

    def count_shared(
        self, pairs: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Add the exact `shared` item count to `pairs`, probing with the smaller owner's items.

        `condition` is an additional join predicate on the two owners' rows, aliased `a` and `b`.
        """
        larger_items = self._memberships.withColumnRenamed("owner", "larger").alias("b")
        probes = self._by_owner(
            self._memberships, pairs.withColumn("owner", col("smaller"))
        )
        # Both sides come straight from a shuffle, so adaptive execution splits any hot key.
        matches = probes.alias("a").join(larger_items, ["larger", *self._place])
        matches = matches if condition is None else matches.filter(condition)
        shared_count = count_distinct("item") if "cell" in self._place else count("*")
        return matches.groupBy(*pairs.columns).agg(shared_count.alias("shared"))

    def with_owner_values(
        self, pairs: DataFrame, values: DataFrame, join_key: str
    ) -> DataFrame:
        """Join a table keyed by `owner` to the `join_key` column of `pairs`."""
        lookup = values.withColumnRenamed("owner", join_key)
        return salted_join(pairs, lookup, [join_key], hot=self._hot_owners)

    def ties(self, condition: Column | None = None) -> DataFrame:
        """Return the (`smaller`, `larger`) owner pairs with at least three `shared` items."""
        return self.count_shared(self.candidates(), condition).filter(
            col("shared") >= MIN_SHARED
        )

    def pairs(self, totals: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return matches as `owner_a` < `owner_b`, with `shared` and both owners' `totals`."""
        pairs = self.ties(condition).select(
            least("smaller", "larger").alias("owner_a"),
            greatest("smaller", "larger").alias("owner_b"),
            "shared",
        )
        for suffix in "ab":
            lookup = totals.withColumnRenamed("total", f"total_{suffix}")
            pairs = self.with_owner_values(pairs, lookup, f"owner_{suffix}")
        return pairs.select("owner_a", "owner_b", "shared", "total_a", "total_b")

    def _by_place(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_join(
            df, lookup, self._place, spread_by=["owner"], hot=self._hot_places
        )

    def _by_owner(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return salted_join(
            df, lookup, ["owner"], spread_by=self._place, hot=self._hot_owners
        )

    def _without_top_items(self) -> DataFrame:
        """Return prefix-filtered rows with posting list length (`crowd`) and owner set `size`."""
        df = self._memberships.select("owner", *self._place, *self._group)
        frequencies = (
            df.groupBy(*self._place)
            .agg(count("*").alias("crowd"))
            .filter(col("crowd") > 1)
            .withColumn("popularity", F.sum("crowd").over(Window.partitionBy("item")))
        )
        shared_rows = materialize(self._by_place(df, frequencies))
        owner_stats = shared_rows.groupBy("owner").agg(
            count("*").alias("size"),
            F.max(struct("popularity", "item"))["item"].alias("top"),
        )
        joined = self._by_owner(
            shared_rows, owner_stats.filter(col("size") >= MIN_SHARED)
        )
        return materialize(
            joined.filter(col("item") != col("top")).drop("top", "popularity")
        )

    def _through_crowds(self, df: DataFrame, infrequent_df: DataFrame) -> DataFrame:
        """Find pairs sharing two items that are infrequent relative to the larger owner's size."""
        probes = self._as_others(infrequent_df, self._place)
        matches = self._by_place(df, probes).filter(_is_smaller() & self._are_apart())
        item_hash = xxhash64("item")
        pairs = matches.groupBy(
            col("owner").alias("smaller"), col("other_owner").alias("larger")
        )
        pairs = pairs.agg((F.min(item_hash) != F.max(item_hash)).alias("several"))
        return pairs.filter("several").drop("several")

    def _through_item_pairs(self, df: DataFrame, frequent_df: DataFrame) -> DataFrame:
        """Find pairs sharing two items, the more common of which is frequent for both owners."""
        # An item pair has no more owners than its rarer item, so only hot items can form a hot key.
        is_hot = col("crowd") >= get_hot_key_threshold(df, paired=True)
        hot_candidates = self._item_pairs(df.filter(is_hot), frequent_df.filter(is_hot))
        hot_keys = find_hot_keys(hot_candidates, ["both"], paired=True)

        keyed = self._item_pairs(df, frequent_df)
        keyed = (
            _with_probe_flag(keyed, hot_keys)
            if self._group
            else keyed.withColumn("looks", lit(True))
        )
        probes = self._as_others(keyed.filter("looks"), ["both"])
        matches = salted_join(
            keyed, probes, ["both"], spread_by=["owner"], hot=hot_keys
        )
        owner = col("owner")
        other_owner = col("other_owner")
        return matches.filter(
            (_is_smaller() | ~col("looks")) & self._are_apart()
        ).select(
            when(_is_smaller(), owner).otherwise(other_owner).alias("smaller"),
            when(_is_smaller(), other_owner).otherwise(owner).alias("larger"),
        )

    def _item_pairs(self, df: DataFrame, frequent_df: DataFrame) -> DataFrame:
        """Hash each frequent item with each of its owner's rarer items into the join key `both`."""
        sort_key = struct("crowd", *self._place)
        item_pairs = self._by_owner(
            df, frequent_df.select("owner", sort_key.alias("crowded"))
        )
        is_rarer = (sort_key < col("crowded")) & (col("item") != col("crowded.item"))
        pair_hash = xxhash64(sort_key, "crowded").alias("both")
        return item_pairs.filter(is_rarer).select(
            pair_hash, "owner", "size", *self._group
        )

    def _as_others(self, df: DataFrame, join_keys: list[str]) -> DataFrame:
        prefixed = [
            col(name).alias(f"other_{name}") for name in ("owner", "size", *self._group)
        ]
        return df.select(*join_keys, *prefixed)

    def _are_apart(self) -> Column:
        return col("group") != col("other_group") if self._group else lit(True)


def _with_probe_flag(item_pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep item pairs that occur in multiple groups, and flag probe rows in the `looks` column.

    Rows in an item pair's largest group need not probe, as the other groups' probes match them.
    """
    group_counts = item_pairs.groupBy("both", "group").count().groupBy("both")
    largest = F.max(struct("count", "group"))["group"].alias("largest")
    shared_keys = group_counts.agg(largest, count("*").alias("groups")).filter(
        col("groups") > 1
    )
    joined = salted_join(
        item_pairs, shared_keys, ["both"], spread_by=["owner"], hot=hot_keys
    )
    is_probe = col("group") != col("largest")
    return materialize(joined.select(*item_pairs.columns, is_probe.alias("looks")))


def _is_smaller() -> Column:
    size = col("size")
    other_size = col("other_size")
    return (size < other_size) | (
        (size == other_size) & (col("owner") < col("other_owner"))
    )
