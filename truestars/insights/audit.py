"""Data quality checks for the raw inputs, and row count reconciliation for the cleaning steps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from truestars.columns import PRODUCT, REVIEW_SEQ, USER, require_columns
from truestars.functions.json_fields import get_field_types, parse_object
from truestars.functions.numbers import sum_or_zero
from truestars.functions.text import strip
from truestars.functions.times import HOUR_MS, epoch_micros, utc_month
from truestars.operators.dedup import keep_first
from truestars.operators.features import aggregate_by_product
from truestars.operators.listings import listed_product_keys
from truestars.operators.quantiles import Quantile, group_quantiles
from truestars.operators.reviews import cast_reviews, with_dedup_key
from truestars.operators.skew import salted_join
from truestars.sources.workspace import materialize

_CHECKED_FIELDS = (
    PRODUCT,
    USER,
    "rating",
    "text",
    "timestamp",
    "helpful_vote",
    "received_at",
)
_EARLIEST_PLAUSIBLE = datetime(2000, 1, 1)


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition a valid review meets. A null result is a violation."""
    earliest_ms = epoch_micros(_EARLIEST_PLAUSIBLE) // 1000
    return {
        "missing_product": col(PRODUCT).isNotNull(),
        "unknown_product": col(PRODUCT).isNull() | col("_listed"),
        "missing_user": col(USER) != "",
        "bad_rating": col("rating").between(1, 5),
        "blank_text": strip("text") != "",
        "bad_time": col("timestamp").between(earliest_ms, unix_millis("received_at")),
        "bad_votes": col("helpful_vote") >= 0,
    }


def with_rule_violations(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Add a `broken_rules` array to each raw review. The array is empty for valid reviews."""
    require_columns(reviews, [REVIEW_SEQ, *_CHECKED_FIELDS], "reviews")
    listed = listed_product_keys(meta).withColumn("_listed", lit(True))
    joined = salted_join(reviews, listed, [PRODUCT], "left", spread_by=[REVIEW_SEQ])
    violations = [
        when(is_valid, None).otherwise(rule)
        for rule, is_valid in _build_validation_rules().items()
    ]
    return joined.select(
        *reviews.columns, array_compact(array(*violations)).alias("broken_rules")
    )


def count_rule_violations(validated: DataFrame) -> DataFrame:
    """Count the reviews that violate each rule, including rules with no violations."""
    counts = [
        count_if(array_contains("broken_rules", rule)).alias(rule)
        for rule in _build_validation_rules()
    ]
    return validated.agg(*counts).unpivot([], None, "rule_name", "review_count")


def count_cleaning_outcomes(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Count each input's rows by outcome: kept, or dropped as duplicate, null-key or unmatched."""
    keyed, dedup_keys = with_dedup_key(cast_reviews(reviews))
    deduped = keep_first(
        keyed.select(REVIEW_SEQ, PRODUCT, *dedup_keys),
        REVIEW_SEQ,
        dedup_keys,
        rows=F.count("*"),
    )
    combined = deduped.select(PRODUCT, "rows").unionByName(
        meta.select(PRODUCT), allowMissingColumns=True
    )
    key_counts = combined.groupBy(PRODUCT).agg(
        F.count("rows").alias("reviews"),
        F.sum(col("rows") - 1).alias("repeats"),
        count_if(col("rows").isNull()).alias("listings"),
    )
    n_reviews = col("reviews")
    n_listings = col("listings")
    has_key = col(PRODUCT).isNotNull()
    outcomes = {
        ("reviews", "duplicate"): col("repeats"),
        ("reviews", "null_key"): when(~has_key, n_reviews),
        ("reviews", "unmatched"): when(has_key & (n_listings == 0), n_reviews),
        ("reviews", "kept"): when(has_key & (n_listings > 0), n_reviews),
        ("product_meta", "null_key"): when(~has_key, n_listings),
        ("product_meta", "duplicate"): when(has_key & (n_listings > 0), n_listings - 1),
        ("product_meta", "unmatched"): when(
            has_key & (n_listings > 0) & (n_reviews == 0), 1
        ),
        ("product_meta", "kept"): when(has_key & (n_listings > 0) & (n_reviews > 0), 1),
    }
    outcome_structs = [
        struct(
            lit(table).alias("source_table"),
            lit(outcome).alias("outcome"),
            sum_or_zero(count).alias("row_count"),
        )
        for (table, outcome), count in outcomes.items()
    ]
    return key_counts.agg(array(*outcome_structs).alias("rows")).select(inline("rows"))


def profile_field_types(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the JSON type distribution of each top-level field per group, over object lines."""
    # Append a null entry to each object's fields so the same aggregation also counts the lines.
    entries = array_append(get_field_types(col("raw_line")), lit(None))
    entries = when(parse_object(col("raw_line")).isNotNull(), entries)
    counts = materialize(
        lines.select(*group_cols, inline(entries))
        .groupBy(*group_cols, "field_name", "json_type")
        .agg(F.count("*").alias("line_count"))
    )
    is_total = col("field_name").isNull()
    totals = counts.filter(is_total).select(
        *group_cols, col("line_count").alias("object_lines")
    )
    fields = salted_join(
        counts.filter(~is_total), totals, group_cols, spread_by=["field_name"]
    )
    share = col("line_count") / col("object_lines")
    return fields.withColumn("line_share", share).drop("object_lines")


def summarize_arrival_delays(
    reviews: DataFrame, late_after_hours: int = 168
) -> DataFrame:
    """Summarize the delay in hours between event time and arrival time, per arrival month.

    Use this to decide how long to wait before treating a period's scores as final. Rows with no
    event time are dropped. Rows dated after their arrival are counted but have no delay.
    """
    delay_micros = unix_micros("received_at") - unix_micros("date_reviewed")
    delay_hours = when(delay_micros >= 0, delay_micros / (HOUR_MS * 1000)).alias(
        "hours"
    )
    dated = cast_reviews(reviews).dropna(subset="date_reviewed")
    delays = dated.select(utc_month("received_at").alias("arrival_month"), delay_hours)
    counts = delays.groupBy("arrival_month").agg(
        F.count("*").alias("review_count"),
        count_if(isnull("hours")).alias("future_dated_count"),
        count_if(col("hours") > late_after_hours).alias("late_count"),
    )
    probabilities = {"median_hours": 0.5, "p99_hours": 0.99}
    quantiles = group_quantiles(delays, ["arrival_month"], "hours", **probabilities)
    quantile_cols = [
        Quantile.from_struct(name).value.alias(name) for name in probabilities
    ]
    return counts.join(quantiles, "arrival_month", "left").select(
        *counts.columns, *quantile_cols
    )


def compute_rating_coverage(deduped: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each listed product's ratio of deduplicated reviews to the shop's `total_ratings`.

    Low coverage means the score represents few of the raters. More reviews than ratings indicates
    a stale listing, or reviews that the shop has since removed.
    """
    joined = listings.join(aggregate_by_product(deduped), PRODUCT, "left").fillna(
        {"review_count": 0}
    )
    n_reviews = col("review_count")
    n_ratings = col("total_ratings")
    coverage = when(n_ratings > 0, n_reviews / n_ratings)
    return joined.withColumns(
        {"coverage": coverage, "exceeds_total": n_reviews > n_ratings}
    )
