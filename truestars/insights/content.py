"""Review text quality metrics and the 0-1 trust score derived from them.

Text metrics are computed map-side, so only the metrics and a hash of the word sequence are
shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from truestars.columns import BRAND, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import fraction_where
from truestars.functions.text import digest
from truestars.insights.sentiment import lexicon_verdict, with_polarity_sum, with_words
from truestars.operators.features import aggregate_by_product
from truestars.operators.quantiles import group_medians
from truestars.operators.reviews import deduplicate_reviews
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.sources.workspace import materialize

SHORT_REVIEW_WORD_THRESHOLD = 5


@dataclass(frozen=True)
class TrustWeights:
    """Relative weights of the trust score components. They need not sum to 1."""

    diversity: float = 1.0
    content: float = 1.0
    consistency: float = 1.0

    def __post_init__(self):
        if min(self.diversity, self.content, self.consistency) < 0:
            raise ValueError("weights must not be negative")
        if self.diversity + self.content == 0:
            raise ValueError(
                "diversity or content needs a weight, as consistency can be unknown"
            )


EQUAL_WEIGHTS = TrustWeights()


def _with_text_metrics(reviews: DataFrame) -> DataFrame:
    return with_words(reviews).withColumns(
        {
            "word_count": array_size("words").cast("long"),
            "distinct_words": array_size(array_distinct("words")).cast("long"),
            "wording": digest(array_join("words", " ")),
        }
    )


def review_quality(
    reviews: DataFrame, lexicon: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated reviews with word counts, `richness`, `is_short` and `is_duplicate`.

    `is_duplicate` is true if another deduplicated review has the same word sequence. If a lexicon
    is given, `is_consistent` indicates whether the sentiment agrees with the rating. `carried`
    lists the typed review columns to pass through to the output.
    """
    metrics = _with_text_metrics(reviews)
    columns = [PRODUCT, USER, *carried, "word_count", "distinct_words"]
    if lexicon is not None:
        metrics = with_polarity_sum(metrics, lexicon).withColumns(lexicon_verdict())
        columns.append("is_consistent")
    deduped = deduplicate_reviews(metrics, [*columns, "wording"])

    # Identify the unique texts so the join key is review_seq, which common phrases cannot skew.
    text_counts = deduped.groupBy("wording").agg(
        F.min(REVIEW_SEQ).alias(REVIEW_SEQ), count("*").alias("n")
    )
    unique_texts = text_counts.filter(col("n") == 1).drop("wording")
    return deduped.join(unique_texts, REVIEW_SEQ, "left").select(
        REVIEW_SEQ,
        *columns,
        zeroifnull(try_divide("distinct_words", "word_count")).alias("richness"),
        (col("word_count") < SHORT_REVIEW_WORD_THRESHOLD).alias("is_short"),
        ((col("word_count") > 0) & col("n").isNull()).alias("is_duplicate"),
    )


def _content_score() -> Column:
    """Build the aggregate for mean richness, counting short and duplicate reviews as 0."""
    is_low_quality = col("is_short") | col("is_duplicate")
    return avg(when(is_low_quality, 0.0).otherwise(col("richness")))


def aggregate_product_quality(quality: DataFrame) -> DataFrame:
    """Aggregate the output of `review_quality` by product."""
    metrics = materialize(
        quality.select(PRODUCT, "word_count", "richness", "is_short", "is_duplicate")
    )
    shares = {
        "short_share": fraction_where("is_short"),
        "duplicate_share": fraction_where("is_duplicate"),
    }
    means = {"avg_richness": avg("richness"), "content_score": _content_score()}
    medians = group_medians(metrics, [PRODUCT], "word_count", "median_words")
    summary = aggregate_by_product(metrics, **shares, **means).join(medians, PRODUCT)
    return summary.select(PRODUCT, "review_count", *shares, "median_words", *means)


def find_cross_user_duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Find word sequences posted by at least two distinct users, ignoring short reviews."""
    deduped = deduplicate_reviews(
        _with_text_metrics(reviews), [PRODUCT, USER, "word_count", "wording"]
    )
    duplicate_texts = (
        deduped.filter(col("word_count") >= SHORT_REVIEW_WORD_THRESHOLD)
        .groupBy("wording")
        .agg(
            F.min(REVIEW_SEQ).alias(REVIEW_SEQ),
            count("*").alias("review_count"),
            count_distinct(USER).alias("user_count"),
            count_distinct(PRODUCT).alias("product_count"),
        )
        .filter(col("user_count") >= 2)
    )
    return with_words(duplicate_texts.join(reviews, REVIEW_SEQ)).select(
        col(REVIEW_SEQ).alias("first_review_seq"),
        array_join("words", " ").alias("copied_text"),
        "review_count",
        "user_count",
        "product_count",
    )


def compute_trust_scores(
    quality: DataFrame, key: str, weights: TrustWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Compute the weighted mean of diversity, content score and consistency per non-null `key`.

    `quality` must come from `review_quality` called with a lexicon. When consistency is null, both
    it and its weight are excluded.
    """
    # Wrapping the user in a struct makes all null users count as one distinct value.
    components = (
        quality.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("review_count"),
            (count_distinct(struct(USER)) / count("*")).alias("diversity"),
            _content_score().alias("content_score"),
            avg(col("is_consistent").cast("double")).alias("consistency"),
        )
    )
    weighted_sum = (
        col("diversity") * weights.diversity
        + col("content_score") * weights.content
        + zeroifnull("consistency") * weights.consistency
    )
    consistency_weight = (
        col("consistency").isNotNull().cast("int") * weights.consistency
    )
    total_weight = weights.diversity + weights.content + consistency_weight
    return components.withColumn("trust_score", weighted_sum / total_weight)


def compute_brand_trust(
    reviews: DataFrame,
    brands: DataFrame,
    lexicon: DataFrame,
    weights: TrustWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute each brand's trust score over all its reviews. `brands` has one row per product."""
    hot_keys = find_hot_keys(reviews, [PRODUCT])
    quality = review_quality(reviews, lexicon)
    brand_reviews = salted_join(
        quality, brands, [PRODUCT], spread_by=[REVIEW_SEQ], hot=hot_keys
    )
    return compute_trust_scores(brand_reviews, BRAND, weights)
