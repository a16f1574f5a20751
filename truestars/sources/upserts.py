"""Upserts into a plain Parquet table that is partitioned by a hash bucket of its key.

An upsert is an ordinary join that reads and overwrites only the buckets containing its keys. Any
Parquet reader can read the table. Parquet has no transactions, so a concurrent reader may see a
mix of old and new buckets during an upsert.

Most rows in a bucket are unaffected by an upsert. When there are few affected keys, their hashes
are broadcast, and all other rows are rewritten without a shuffle.
"""

import json
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    explode,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from truestars.columns import DELETED
from truestars.operators.skew import get_shuffle_partitions
from truestars.sources import files
from truestars.sources.tables import read_back, write_partitions, write_table
from truestars.sources.workspace import stage

# Session config for a new table's bucket count. Defaults to one per shuffle partition, up to 32.
# Beyond that, every read needs a file listing job. A large bucket is split into many files.
BUCKETS_SETTING = "spark.truestars.buckets"
_MAX_DEFAULT_BUCKETS = 32

# Broadcast limits for the hashes of the input keys, and for those of keys found in the table.
_MAX_GIVEN_HASHES = 100_000
_MAX_FOUND_HASHES = 1_000_000

# Every update adds files. Below this average file size, the affected buckets are compacted.
_MIN_FILE_BYTES = 2 << 20

_BUCKET = "bucket"
_IS_ROW = "_is_row"
_HASH = "_key_hash"
_COUNT_MARK = "_BUCKETS_"
_STEP_MARK = "_STEP_"
_COPIED_MARK = "_COPIED"

Transformation = Callable[[DataFrame], DataFrame]


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path`, dropping the bucket column."""
    return spark.read.parquet(path).drop(_BUCKET)


class BucketedTable:
    """A table with the schema of `template_df`, bucketed on `by` and created empty if missing.

    Spark cannot overwrite a path it is reading, and a crash mid-write could lose a bucket. New
    buckets are therefore staged in `<path>_pending` and then copied into the table. Opening a
    table completes any interrupted copy. Files are sorted by `sorted_by`, if provided.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        by: Sequence[str],
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark = template_df.sparkSession
        self._path = path
        self._pending = f"{path.rstrip('/')}_pending"
        self._by, self._sorted_by = by, sorted_by
        nulls = [
            lit(None).cast(f.dataType).alias(f.name)
            for f in template_df.schema.toNullable()
        ]
        self._empty = spark.range(0, numPartitions=1).select(nulls)

        if not files.matching(spark, f"{path}/{_COUNT_MARK}*"):
            self._empty.write.parquet(f"{path}/{_BUCKET}=0", mode="append")
            default_buckets = min(
                get_shuffle_partitions(template_df), _MAX_DEFAULT_BUCKETS
            )
            num_buckets = spark.conf.get(BUCKETS_SETTING, None) or default_buckets
            files.touch(spark, f"{path}/{_COUNT_MARK}{num_buckets}")
        count_marker = files.matching(spark, f"{path}/{_COUNT_MARK}*")[0]
        self._bucket_count = int(count_marker.rpartition("_")[2])
        self._bucket = (
            pmod(self._hash(by), lit(self._bucket_count)).cast("int").alias(_BUCKET)
        )
        self._copy_pending()

    def read(self) -> DataFrame:
        """Return all rows, without the bucket column."""
        return self._with_buckets().drop(_BUCKET)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df`, whose columns include the bucketing columns.

        The join is null-safe. `keys_df` is evaluated more than once, so stage it if it is costly.
        """
        return self.around(keys_df).join(*_build_key_join(keys_df), "left_semi")

    def around(self, keys_df: DataFrame, mostly_new: bool = False) -> DataFrame:
        """Return all rows that match `keys_df`, and possibly all rows of some other keys.

        This saves a shuffle for callers that then join or group by the keys, which may be any
        columns. With `mostly_new`, a join on key hashes first narrows them to the stored keys.
        """
        buckets, count = self._survey(keys_df)
        return self._split(self._in_buckets(buckets), keys_df, count, mostly_new)[0]

    def revise(
        self,
        step_id: str,
        keys_df: DataFrame,
        transform: Transformation,
        mostly_new: bool = False,
    ) -> None:
        """Apply `transform` to the candidate rows for `keys_df` (see `around`) and save the result.

        `transform` must preserve the rows of other keys and add none for them. This is a no-op if
        `step_id` matches the last update, so a batch replayed after a restart is not applied twice.
        """
        if self._is_done(step_id):
            return
        buckets, count = self._survey(keys_df)
        if buckets:
            candidates, rest = self._split(
                self._in_buckets(buckets), keys_df, count, mostly_new
            )
            self._replace(step_id, buckets, transform(candidates), rest)

    def update(
        self, step_id: str, keys_df: DataFrame, transform: Transformation
    ) -> None:
        """Like `revise`, but `transform` receives and returns only rows that match `keys_df`."""
        join_args = _build_key_join(keys_df)

        def transform_matches(candidates: DataFrame) -> DataFrame:
            updated = transform(candidates.join(*join_args, "left_semi"))
            return candidates.join(*join_args, "left_anti").unionByName(updated)

        self.revise(step_id, keys_df, transform_matches)

    def upsert(
        self,
        step_id: str,
        rows: DataFrame,
        keys: Sequence[str],
        merge: Transformation | None = None,
    ) -> DataFrame:
        """Upsert `rows` on the `keys` columns and return the staged input.

        If `rows` has an extra `is_deleted` column, flagged rows delete their key. If provided,
        `merge` instead reduces the existing and new rows to one per key, e.g. by summing them.
        """
        rows = stage(rows)

        def apply_changes(existing: DataFrame) -> DataFrame:
            if merge:
                return merge(existing.unionByName(rows))
            return (
                rows.filter(~col(DELETED)).drop(DELETED)
                if DELETED in rows.columns
                else rows
            )

        self.update(step_id, rows.select(*keys), apply_changes)
        return rows

    def synchronize(self, step_id: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert, update and delete as needed so that the table contains exactly `rows`.

        Only buckets that differ are rewritten. `rows` is evaluated up to three times.
        """
        if self._is_done(step_id):
            return
        source = rows.select(*self._empty.columns, self._bucket)
        combined = source.withColumn("_sign", lit(1)).unionByName(
            self._with_buckets().withColumn("_sign", lit(-1))
        )
        count_delta = F.sum("_sign").alias("_surplus")
        # A bucket whose row count changed must differ, so only the others are compared row by row.
        bucket_deltas = dict(combined.groupBy(_BUCKET).agg(count_delta).collect())
        dirty = [bucket for bucket in bucket_deltas if bucket_deltas[bucket]]
        if len(dirty) < len(bucket_deltas):
            same_size = combined.filter(~col(_BUCKET).isin(dirty))
            same_size = same_size.groupBy(*keys, *source.drop(*keys).columns)
            diff = same_size.agg(count_delta).filter("_surplus != 0")
            dirty += diff.agg(collect_set(_BUCKET)).first()[0]
        if dirty:
            self._replace(
                step_id, dirty, source.filter(col(_BUCKET).isin(dirty)).drop(_BUCKET)
            )

    def _with_buckets(self) -> DataFrame:
        return read_back(self._empty.select("*", self._bucket), self._path)

    def _hash(self, columns: Sequence[str]) -> Column:
        return xxhash64(
            *[col(key).cast(self._empty.schema[key].dataType) for key in columns]
        )

    def _survey(self, keys_df: DataFrame) -> tuple[list[int], int]:
        """Return the buckets that may contain the keys, and the row count of `keys_df`."""
        if not set(self._by) <= set(keys_df.columns):
            return list(range(self._bucket_count)), keys_df.count()
        return keys_df.agg(collect_set(self._bucket), F.count("*")).first()

    def _split(
        self, existing: DataFrame, keys_df: DataFrame, count: int, mostly_new: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Split `existing` into rows that may match one of the `count` keys and rows that can't."""
        key_hash = self._hash(keys_df.columns)
        hashes = keys_df.select(key_hash.alias(_HASH))
        cond = key_hash == col(_HASH)
        can_broadcast = count <= _MAX_GIVEN_HASHES
        if mostly_new and not can_broadcast:
            existing_hashes = existing.select(key_hash.alias(_HASH))
            hashes = stage(hashes.distinct().join(existing_hashes, _HASH, "left_semi"))
            can_broadcast = hashes.count() <= _MAX_FOUND_HASHES
        if not can_broadcast:
            return existing, self._empty
        hashes = broadcast(hashes)
        return existing.join(hashes, cond, "left_semi"), existing.join(
            hashes, cond, "left_anti"
        )

    def _step_mark(self, step_id: str) -> str:
        return f"{self._pending}/{_STEP_MARK}{quote(step_id, safe='')}"

    def _is_done(self, step_id: str) -> bool:
        self._copy_pending()
        return files.is_file(self._spark, self._step_mark(step_id))

    def _replace(
        self,
        step_id: str,
        buckets: list[int],
        rows: DataFrame,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Overwrite `buckets` with `rows` plus the `unchanged` rows read directly from them."""
        meta_cols = self._bucket, lit(True).alias(_IS_ROW)
        if (
            unchanged is not None
            and files.mean_file_size(self._spark, self._path) < _MIN_FILE_BYTES
        ):
            rows = unchanged.unionByName(rows)
            unchanged = None
        pending = rows.select("*", *meta_cols).hint("rebalance", _BUCKET)
        if unchanged is not None:
            pending = unchanged.select("*", *meta_cols).unionByName(pending)
        # Add a placeholder row per affected bucket so that emptied buckets are recorded too.
        bucket_ids = explode(from_json(lit(json.dumps(buckets)), "array<int>")).alias(
            _BUCKET
        )
        one_row = self._spark.range(1, numPartitions=1)
        placeholders = one_row.select(bucket_ids, lit(False).alias(_IS_ROW))
        write_table(
            pending.unionByName(placeholders, allowMissingColumns=True), self._pending
        )
        files.touch(self._spark, self._step_mark(step_id))
        self._copy_pending()

    def _in_buckets(self, buckets: Sequence[int]) -> DataFrame:
        return self._with_buckets().filter(col(_BUCKET).isin(buckets)).drop(_BUCKET)

    def _copy_pending(self) -> None:
        step_markers = files.matching(self._spark, f"{self._pending}/{_STEP_MARK}*")
        if not step_markers or files.is_file(
            self._spark, f"{self._pending}/{_COPIED_MARK}"
        ):
            return
        template_df = self._empty.select("*", self._bucket, lit(True).alias(_IS_ROW))
        pending = read_back(template_df, self._pending)
        for bucket, has_rows in (
            pending.groupBy(_BUCKET).agg(bool_or(_IS_ROW)).collect()
        ):
            if not has_rows:
                write_table(self._empty, f"{self._path}/{_BUCKET}={bucket}")
        rows = pending.filter(_IS_ROW).drop(_IS_ROW)
        sorted_rows = rows.sortWithinPartitions(_BUCKET, *self._sorted_by)
        write_partitions(sorted_rows, self._path, [_BUCKET])
        files.touch(self._spark, f"{self._pending}/{_COPIED_MARK}")


def _build_key_join(keys_df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the right side and the conditions of a null-safe join on all columns of `keys_df`."""
    right_df = keys_df.toDF(*[f"_wanted_{key}" for key in keys_df.columns])
    return right_df, [
        col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys_df.columns
    ]
