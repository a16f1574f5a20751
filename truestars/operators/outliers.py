"""Quantile capping and outlier detection based on population statistics.

Statistics are computed over the whole table, or per group of the non-null columns `by`. These
operators scan their input more than once, so pass a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, least, lit, stddev_pop, when

from truestars.functions.numbers import to_number
from truestars.operators.quantiles import Quantile, group_quantiles, table_quantiles
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.rules import DEFAULT_RULES, ScoringRules

_MEASURED = "_measured"

# Prevents floating-point error from flagging a value that is exactly on the threshold.
_ROUNDING_MARGIN = 1 + 1e-12


def cap_at_quantile(
    df: DataFrame, column: str, probability: float, by: Sequence[str] = ()
) -> DataFrame:
    """Cap a numeric column at its exact quantile for `probability`, preserving nulls."""
    stats_df, (cap,) = _with_quantiles(df, column, [probability], by)
    capped = when(col(column).isNotNull(), least(col(column).cast("double"), cap.value))
    return stats_df.withColumn(column, capped).select(*df.columns)


def flag_outliers(
    df: DataFrame,
    column: str,
    flag_col: str,
    method: str = "zscore",
    rules: ScoringRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a non-null boolean column `flag_col` that is true where `column` is an outlier.

    `zscore` flags values by their distance from the mean, in population standard deviations.
    `iqr` flags values outside the IQR fences, using exact quartiles. Other methods flag nothing.
    """
    stats_df = df.withColumn(
        _MEASURED, to_number(col(column), df.schema[column].dataType)
    )
    value = col(_MEASURED)
    if method == "zscore":
        stats_df, mean, stddev = _with_mean_and_deviation(stats_df, _MEASURED, by)
        threshold = stddev * rules.zscore_threshold * _ROUNDING_MARGIN
        is_outlier = (stddev > 0) & (F.abs(value - mean) > threshold)
    elif method == "iqr":
        stats_df, quartiles = _with_quantiles(stats_df, _MEASURED, [0.25, 0.75], by)
        is_outlier = _outside_fences(value, *quartiles, rules)
    else:
        is_outlier = lit(False)
    other_cols = [name for name in df.columns if name != flag_col]
    return stats_df.select(
        *other_cols, coalesce(is_outlier, lit(False)).alias(flag_col)
    )


def flag_product_outliers(
    products: DataFrame, rules: ScoringRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Add `rating_outlier` and `helpful_outlier`, skipping any whose input column is missing."""
    if "avg_rating" in products.columns:
        products = flag_outliers(
            products, "avg_rating", "rating_outlier", "zscore", rules, by
        )
    if "helpful_votes" in products.columns:
        products = flag_outliers(
            products, "helpful_votes", "helpful_outlier", "iqr", rules, by
        )
    return products


def cap_votes_and_flag_outliers(
    products: DataFrame, rules: ScoringRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Derive capped `helpful_votes` and both outlier flags from `raw_votes` and `avg_rating`.

    Equivalent to capping and then flagging, but computes the cap and the quartiles of the
    capped totals in the same pass.
    """
    probs = [rules.vote_cap_quantile, 0.25, 0.75]
    flagged_df = flag_outliers(
        products, "avg_rating", "rating_outlier", "zscore", rules, by
    )
    stats_df, (cap, *quartiles) = _with_quantiles(
        flagged_df, "raw_votes", probs, by, products
    )
    votes = least(col("raw_votes").cast("double"), cap.value)
    is_outlier = _outside_fences(
        votes, *[q.capped(cap.value) for q in quartiles], rules
    )
    return stats_df.select(
        *flagged_df.columns,
        votes.alias("helpful_votes"),
        is_outlier.alias("helpful_outlier"),
    )


def _outside_fences(
    value: Column, q1: Quantile, q3: Quantile, rules: ScoringRules
) -> Column:
    low, high = q1.value, q3.value
    margin = (high - low) * rules.iqr_factor
    return (value < low - margin) | (value > high + margin)


def _with_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    by: Sequence[str],
    source_df: DataFrame | None = None,
) -> tuple[DataFrame, list[Quantile]]:
    """Return `df`, joined to its group quantiles if `by` is set, and the quantile expressions.

    `source_df` is an optional table with the same rows as `df` that is cheaper to scan.
    """
    source_df = df if source_df is None else source_df
    if not by:
        return df, table_quantiles(source_df, column, probs)
    probs_by_name = {f"_quantile_{i}": prob for i, prob in enumerate(probs)}
    quantiles_df = group_quantiles(source_df, by, column, **probs_by_name)
    joined_df = salted_join(
        df, quantiles_df, by, "left", hot=find_hot_keys(source_df, by)
    )
    return joined_df, [Quantile.from_struct(name) for name in probs_by_name]


def _with_mean_and_deviation(
    df: DataFrame, column: str, by: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    stats_df = df.groupBy(*by).agg(
        avg(column).alias("_mean"), stddev_pop(column).alias("_std")
    )
    if not by:
        mean, stddev = (lit(value).cast("double") for value in stats_df.first())
        return df, mean, stddev
    return salted_join(df, stats_df, by, "left"), col("_mean"), col("_std")
