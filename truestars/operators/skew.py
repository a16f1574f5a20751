"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which does not hold when one side is an aggregate on the join key. That is the usual case
here, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# Session config: a key with at least this many rows is salted across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.truestars.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50
_SALTS_PER_PARTITION = 4
_SALT = "_salt"

# Maps the hash of each hot key to its number of salt values.
HotKeys = Mapping[int, int]


def get_hot_key_threshold(df: DataFrame, paired: bool = False) -> int:
    """Return the row count at which a key is hot, or its square root for `paired` self-joins."""
    limit = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    return math.isqrt(limit) if paired else limit


def find_hot_keys(df: DataFrame, keys: Sequence[str], paired: bool = False) -> HotKeys:
    """Estimate the hot keys and their salt counts from a small sample of the key columns.

    Hot keys share a budget of a few salts per shuffle partition, in proportion to their row counts.
    This bounds join replication regardless of data size. The estimate only affects partitioning:
    false positives and false negatives do not change query results.
    """
    threshold = get_hot_key_threshold(df, paired)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts_df = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    hot_keys_df = counts_df.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    counts = dict(hot_keys_df.take(_MAX_HOT_KEYS))
    rows_per_salt = sum(counts.values()) / (
        _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    )
    # Round up to a power of two to limit the number of distinct salt counts.
    return {
        key: 2 ** math.ceil(math.log2(max(n / rows_per_salt, 2)))
        for key, n in counts.items()
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed `df` to `lookup_df`, which has few rows per key.

    Rows with a hot key are salted by the hash of `spread_by` (default: all scalar columns), so
    salting is deterministic across task retries. Only the lookup rows of hot keys are replicated.
    Spark's own size check decides whether to broadcast `lookup_df`. Pass `hot` if the hot keys are
    already known or are cheaper to compute from a table other than `df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(on), how)

    salt_values = sequence(lit(0), _salt_count(df, on, hot) - 1)
    replicated_df = lookup_df.withColumn(_SALT, explode(salt_values))
    salted_df = df if _SALT in df.columns else _with_salt(df, on, spread_by, hot)
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def partition_for_joins(
    df: DataFrame, on: Sequence[str], *, spread_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Repartition `df` for a `salted_join` with the same arguments.

    Cache the result to join it repeatedly without reshuffling. Use it only for those joins, as it
    may contain an extra salt column.
    """
    if not hot:
        return df.repartition(*on)
    return _with_salt(df, on, spread_by, hot).repartition(*on, _SALT)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, before any AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the scalar columns, which are hashed to salt the rows of a key."""
    return [field.name for field in df.schema if isinstance(field.dataType, AtomicType)]


def _salt_count(df: DataFrame, on: Sequence[str], hot: HotKeys) -> Column:
    # Equal numbers of different types hash differently, so cast both sides to the types in `df`.
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in on])
    cases = [
        when(
            key_hash.isin(sorted(key for key in hot if hot[key] == num_salts)),
            num_salts,
        )
        for num_salts in sorted(set(hot.values()))
    ]
    return coalesce(*cases, lit(1))


def _with_salt(
    df: DataFrame, on: Sequence[str], spread_by: Sequence[str] | None, hot: HotKeys
) -> DataFrame:
    row_hash = F.hash(*(spread_by or scalar_columns(df)))
    return df.withColumn(_SALT, pmod(row_hash, _salt_count(df, on, hot)))
