"""Exact multiset diff of two tables: `EXCEPT ALL` in both directions, plus their overlap.

Keys are hashed into a Merkle-style tree of buckets. Each bucket's checksum is the sum of its row
digests, so it is independent of row order. Only buckets with mismatched checksums are traversed.
Rows in all other buckets are filtered out before the shuffle, so comparing two nearly identical
loads shuffles very little text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    conv,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from truestars.columns import require_columns
from truestars.sources.workspace import stage

_BITS_PER_LEVEL = 12

# Stop descending before the number of mismatched buckets exceeds this limit, to bound the broadcast
# (8 bytes per bucket). Coarser buckets let more matching rows into the exact comparison, but never
# miss a difference.
_MAX_BUCKETS = 2_000_000

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class TableDiff:
    """The differences between two tables. Comparison is null-safe and sensitive to array order.

    `tallies` holds distinct rows with their `old_copies` and `new_copies` counts. It covers every
    key that differs and may also include unchanged keys.
    """

    tallies: DataFrame
    key: Sequence[str]
    fields: Sequence[str]

    def excess_rows(self) -> DataFrame:
        """Return rows whose counts differ, with `excess_in` (`old` or `new`) and extra `copies`."""
        count_diff = col("new_copies") - col("old_copies")
        return self.tallies.filter(count_diff != 0).select(
            *self.key,
            *self.fields,
            when(count_diff > 0, "new").otherwise("old").alias("excess_in"),
            F.abs(count_diff).alias("copies"),
        )

    def by_key(self) -> DataFrame:
        """Return each `added`, `lost` or `changed` key with its old, new and common row counts.

        For a changed key, `changed_fields` lists the fields whose sets of values differ.
        """
        old = col("old_copies")
        new = col("new_copies")
        row_digest = struct(
            lit(None).cast("string"), _digest([*self.key, *self.fields])
        )
        digests = [
            row_digest,
            *[struct(lit(name), _digest([name])) for name in self.fields],
        ]
        value_counts_df = (
            self.tallies.select("*", inline(array(*digests)).alias("_field", "_of"))
            .groupBy(*self.key, "_field", "_of")
            .agg(F.sum(old).alias("old_copies"), F.sum(new).alias("new_copies"))
        )

        def count_rows(copies: Column) -> Column:
            return F.sum(when(isnull("_field"), copies))

        changed_field = when(least(old, new) == 0, col("_field"))
        key_summary_df = value_counts_df.groupBy(*self.key).agg(
            when(count_rows(old) == 0, "added")
            .when(count_rows(new) == 0, "lost")
            .otherwise("changed")
            .alias("change_type"),
            count_rows(old).alias("old_rows"),
            count_rows(new).alias("new_rows"),
            count_rows(least(old, new)).alias("common_rows"),
            when(
                least(count_rows(old), count_rows(new)) > 0,
                sort_array(collect_set(changed_field)),
            )
            .otherwise(array())
            .alias("changed_fields"),
        )
        return key_summary_df.filter(
            col("common_rows") < greatest("old_rows", "new_rows")
        )


class _Buckets(NamedTuple):
    """A subset of buckets at one tree level, identified by the leading `bits` of the key hash."""

    numbers: DataFrame
    bits: int

    def keep(self, rows: DataFrame) -> DataFrame:
        join_condition = _bucket(self.bits) == col("_bucket")
        return rows.join(
            broadcast(self.numbers.select("_bucket")), join_condition, "left_semi"
        )


def compare_tables(
    old: DataFrame, new: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> TableDiff:
    """Compare two tables on the `key` and `fields` columns, allowing duplicate and null keys."""
    compare_cols = [*key, *fields]
    require_columns(old, compare_cols, "the old table")
    require_columns(new, compare_cols, "the new table")
    combined_df = (
        old.select(*compare_cols, lit(-1).alias("_sign"))
        .unionByName(new.select(*compare_cols, lit(1).alias("_sign")))
        .withColumn("_place", xxhash64(*key))
    )
    digest_df = stage(
        combined_df.select("_place", "_sign", *_digest_parts(_digest(compare_cols)))
    )
    counts_df = (
        _differing_buckets(digest_df)
        .keep(combined_df)
        .groupBy(compare_cols)
        .agg(
            count_if(col("_sign") < 0).alias("old_copies"),
            count_if(col("_sign") > 0).alias("new_copies"),
        )
    )
    return TableDiff(stage(counts_df), key, fields)


def _differing_buckets(digest_df: DataFrame) -> _Buckets:
    """Split mismatched buckets until each has one key or the next level exceeds `_MAX_BUCKETS`."""
    sums = [
        F.sum(col(part).cast("decimal(20,0)") * col("_sign"))
        for part in ("_high", "_low")
    ]
    differs = (sums[0] != 0) | (sums[1] != 0) | (F.sum("_sign") != 0)
    has_multiple_keys = F.min("_place") != F.max("_place")
    buckets = None
    for bits in range(_BITS_PER_LEVEL, 64, _BITS_PER_LEVEL):
        level_df = stage(
            (buckets.keep(digest_df) if buckets else digest_df)
            .groupBy(_bucket(bits).alias("_bucket"))
            .agg(differs.alias("differs"), has_multiple_keys.alias("is_mixed"))
            .filter("differs")
        )
        bucket_count, multi_key_count = level_df.agg(
            count("*"), count_if("is_mixed")
        ).first()
        if buckets and bucket_count > _MAX_BUCKETS:
            break
        buckets = _Buckets(level_df, bits)
        if not multi_key_count:
            break
    return buckets


def _bucket(bits: int) -> Column:
    return shiftrightunsigned("_place", 64 - bits)


def _digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of `columns` serialized as JSON.

    Unlike Spark's built-in hashes, this distinguishes null from an empty array or missing element.
    """
    return sha2(to_json(struct(*columns), _LOSSLESS_JSON), 256)


def _digest_parts(digest: Column) -> list[Column]:
    """Split the first 120 bits of a digest into two longs that can be summed."""
    return [
        conv(substring(digest, start, 15), 16, 10).cast("long").alias(name)
        for name, start in (("_high", 1), ("_low", 16))
    ]
