"""Dashboard tables: scores by brand and category, rankings and example reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from truestars.columns import BRAND, CATEGORY, PRODUCT, REVIEW_SEQ, USER
from truestars.functions.numbers import round_for_stability, sum_or_zero
from truestars.functions.text import strip
from truestars.operators.features import FEATURE_INPUTS, AsOf
from truestars.operators.ordered import top_n_per_group
from truestars.operators.products import score_deduplicated_reviews
from truestars.operators.quantiles import group_medians
from truestars.operators.reviews import deduplicate_reviews, cast_reviews
from truestars.operators.scoring import (
    GAINS,
    PENALTIES,
    SCORE_COLUMNS,
    confidence_breakdown,
)
from truestars.operators.skew import salted_join
from truestars.operators.skyline import skyline, with_dominator_stats
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.workspace import materialize, stage

UNKNOWN_CATEGORY = "Unknown"
ROLLUP_WILDCARD = "*"

# Minimum product confidence score required for each review badge.
MEDIUM_BADGE_THRESHOLD = 2.5
HIGH_BADGE_THRESHOLD = 4.0

_ROLLUP_LEVELS = {
    "all": (),
    "category": (CATEGORY,),
    "brand": (BRAND,),
    "category_brand": (CATEGORY, BRAND),
}


def _fill_missing_category(scored: DataFrame) -> DataFrame:
    return scored.fillna({CATEGORY: UNKNOWN_CATEGORY})


def aggregate_brand_confidence(
    scored: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each brand's mean product scores and its confidence weighted by review count."""
    weighted_avg = F.sum(col("confidence_score") * col("review_count")) / F.sum(
        "review_count"
    )
    brand_stats = scored.groupBy(BRAND).agg(
        count("*").alias("product_count"),
        F.sum("review_count").alias("review_count"),
        avg("confidence_score").alias("avg_confidence"),
        avg("reliability_score").alias("avg_reliability"),
        weighted_avg.alias("weighted_confidence"),
    )
    return brand_stats.withColumn(
        "normalized_confidence", col("weighted_confidence") / rules.max_score
    )


def aggregate_brand_confidence_terms(
    scored: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each confidence term's signed mean and affected product count, per brand."""
    breakdown = confidence_breakdown(scored, rules)
    terms = breakdown.unpivot(BRAND, [*GAINS, *PENALTIES], "term", "amount")
    amount = col("amount")
    contribution = when(col("term").isin(*GAINS), amount).otherwise(-amount)
    return terms.groupBy(BRAND, "term").agg(
        avg(contribution).alias("avg_contribution"),
        count_if(amount != 0).alias("products_affected"),
    )


def assign_confidence_badge(confidence: Column) -> Column:
    """Map a confidence score to a `low`, `medium` or `high` badge."""
    return (
        when(confidence >= HIGH_BADGE_THRESHOLD, "high")
        .when(confidence >= MEDIUM_BADGE_THRESHOLD, "medium")
        .otherwise("low")
    )


def select_example_reviews(
    reviews: DataFrame,
    brands: DataFrame,
    as_of: AsOf,
    per_brand: int = 3,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Select each brand's most helpful non-blank reviews, with their product's confidence badge."""
    deduped = prepare_example_candidates(reviews)
    return select_examples_with_badges(
        reviews,
        deduped,
        score_deduplicated_reviews(deduped, brands, as_of, rules),
        per_brand,
    )


def prepare_example_candidates(reviews: DataFrame) -> DataFrame:
    """Deduplicate and materialize the reviews, keeping the scoring inputs and `has_text`."""
    typed = cast_reviews(reviews).withColumn("has_text", strip("review_text") != "")
    return materialize(deduplicate_reviews(typed, [*FEATURE_INPUTS, "has_text"]))


def select_examples_with_badges(
    reviews: DataFrame, deduped: DataFrame, scored: DataFrame, per_brand: int = 3
) -> DataFrame:
    """Build the `select_example_reviews` output from precomputed candidates and product scores.

    Ranking runs without the review text, which is joined back for the selected reviews only.
    """
    typed = cast_reviews(reviews)
    confidence = scored.select(PRODUCT, BRAND, "confidence_score")
    with_text = deduped.filter("has_text").fillna({"helpful_votes": 0})
    candidates = salted_join(with_text, confidence, [PRODUCT], spread_by=[REVIEW_SEQ])
    order_by = [desc("helpful_votes"), REVIEW_SEQ]
    top_reviews = top_n_per_group(
        candidates, [BRAND], order_by, per_brand, "example_rank"
    )
    return top_reviews.join(typed.select(REVIEW_SEQ, "review_text"), REVIEW_SEQ).select(
        BRAND,
        "example_rank",
        REVIEW_SEQ,
        PRODUCT,
        strip("review_text").alias("review_text"),
        "user_rating",
        "helpful_votes",
        "confidence_score",
        assign_confidence_badge(col("confidence_score")).alias("badge"),
    )


def build_brand_overview(
    scored: DataFrame, confidence: DataFrame, trust: DataFrame, examples: DataFrame
) -> DataFrame:
    """Build one row per brand with its most common product category, scores and example texts."""
    category_counts = _fill_missing_category(scored).groupBy(BRAND, CATEGORY).count()
    top_category = F.min(struct((-col("count")).alias("fewness"), CATEGORY))[CATEGORY]
    texts = sort_array(collect_list(struct("example_rank", "review_text")))[
        "review_text"
    ]
    return (
        confidence.join(
            category_counts.groupBy(BRAND).agg(top_category.alias("top_category")),
            BRAND,
        )
        .join(trust.drop("review_count"), BRAND)
        .join(examples.groupBy(BRAND).agg(texts.alias("example_texts")), BRAND, "left")
        .select(
            BRAND,
            "top_category",
            "product_count",
            "review_count",
            "weighted_confidence",
            "avg_reliability",
            *trust.drop(BRAND, "review_count").columns,
            coalesce("example_texts", array()).alias("example_texts"),
        )
    )


def score_histogram(
    scored: DataFrame, num_buckets: int = 10, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count products in equal-width buckets per category and score, including empty buckets."""
    scores = _fill_missing_category(scored).unpivot(
        CATEGORY, list(SCORE_COLUMNS), "score_name", "score"
    )
    bucket = least(
        floor(round_for_stability("score") * (num_buckets / rules.max_score)),
        lit(num_buckets - 1),
    )
    counts = array(*[count_if(col("bucket") == i) for i in range(num_buckets)])
    return (
        scores.withColumn("bucket", bucket)
        .groupBy(CATEGORY, "score_name")
        .agg(counts.alias("counts"), count("*").alias("products"))
        .select("*", posexplode("counts").alias("bucket_no", "product_count"))
        .select(
            CATEGORY,
            "score_name",
            col("bucket_no").cast("long"),
            "product_count",
            (col("product_count") / col("products")).alias("product_share"),
        )
    )


def build_category_brand_rollup(scored: DataFrame, deduped: DataFrame) -> DataFrame:
    """Compute exact totals, reviewer counts and medians overall and by category, brand and both."""
    group_cols = ["rollup_level", CATEGORY, BRAND]

    def expand_grouping_sets(df: DataFrame, *measures: str) -> DataFrame:
        levels = [
            struct(
                lit(level).alias("rollup_level"),
                *[
                    (col(d) if d in dims else lit(ROLLUP_WILDCARD)).alias(d)
                    for d in (CATEGORY, BRAND)
                ],
            )
            for level, dims in _ROLLUP_LEVELS.items()
        ]
        return df.select(inline(array(*levels)), *measures)

    measures = ["review_count", *SCORE_COLUMNS]
    scored = materialize(
        _fill_missing_category(scored).select(PRODUCT, CATEGORY, BRAND, *measures)
    )
    expanded_products = expand_grouping_sets(scored, *measures)
    totals = expanded_products.groupBy(*group_cols).agg(
        count("*").alias("product_count"),
        F.sum("review_count").alias("review_count"),
        avg("confidence_score").alias("avg_confidence"),
    )
    user_reviews = deduped.select(REVIEW_SEQ, PRODUCT, USER).dropna()
    enriched_reviews = salted_join(
        user_reviews,
        scored.select(PRODUCT, CATEGORY, BRAND),
        [PRODUCT],
        spread_by=[REVIEW_SEQ],
    )
    expanded_users = expand_grouping_sets(enriched_reviews, USER)
    reviewer_counts = expanded_users.groupBy(*group_cols).agg(
        count_distinct(USER).alias("users")
    )
    medians = group_medians(
        expanded_products, group_cols, "reliability_score", "median_reliability"
    )
    return (
        totals.join(medians, group_cols)
        .join(reviewer_counts, group_cols, "left")
        .select(
            *group_cols,
            "product_count",
            "review_count",
            zeroifnull("users").alias("reviewer_count"),
            "avg_confidence",
            "median_reliability",
        )
    )


def get_most_reliable_products(scored: DataFrame, per_category: int = 10) -> DataFrame:
    """Return each category's most reliable products, with their `rating_rank` by mean rating.

    To avoid sorting a whole category, the rating rank is derived from the number of products at
    each higher rating.
    """
    products = _fill_missing_category(scored)
    order_by = [
        round_for_stability("reliability_score").desc(),
        desc("review_count"),
        PRODUCT,
    ]
    output_cols = [
        PRODUCT,
        "product_title",
        "review_count",
        "avg_rating",
        "reliability_score",
    ]
    top_products = top_n_per_group(
        products, [CATEGORY], order_by, per_category, "reliability_rank"
    )
    top_products = top_products.select(CATEGORY, "reliability_rank", *output_cols)

    rating_counts = products.groupBy(
        CATEGORY, round_for_stability("avg_rating").alias("rating")
    ).count()
    joined = salted_join(rating_counts, top_products, [CATEGORY], spread_by=["rating"])
    n_higher_rated = sum_or_zero(
        when(col("rating") > round_for_stability("avg_rating"), col("count"))
    )
    rank = when(col("avg_rating").isNotNull(), n_higher_rated + 1)
    return joined.groupBy(*top_products.columns).agg(rank.alias("rating_rank"))


def find_best_value_products(scored: DataFrame) -> DataFrame:
    """Find each category's skyline (Pareto frontier) over price, mean rating and reliability.

    Only rated products with a positive price are compared; `compared_count` is their number.
    """
    candidates = _filter_comparable_products(scored)
    criteria = [
        -col("product_price"),
        round_for_stability("avg_rating"),
        round_for_stability("reliability_score"),
    ]
    counts = candidates.groupBy(CATEGORY).agg(count("*").alias("compared_count"))
    with_counts = salted_join(candidates, counts, [CATEGORY], spread_by=[PRODUCT])
    return skyline(stage(with_counts), [CATEGORY], criteria).select(
        *candidates.columns, "compared_count"
    )


def find_cheaper_alternatives(scored: DataFrame) -> DataFrame:
    """Find products with a cheaper same-category alternative of no lower rating or reliability.

    The cheapest alternative is chosen, with ties broken by highest rating, reliability and key, so
    it always appears in `find_best_value_products`. `as_good_count` counts all other products in
    the category with at least the original's rating and reliability, at any positive price.
    """
    price = col("product_price")
    best_offer = col("best_offer")
    criteria = round_for_stability("avg_rating").alias("rating"), round_for_stability(
        "reliability_score"
    ).alias("trust")
    sort_key = struct((-price).alias("cheapness"), *criteria, PRODUCT)
    candidates = stage(_filter_comparable_products(scored))
    saving = price + best_offer["cheapness"]
    dominated = with_dominator_stats(candidates, [CATEGORY], criteria, sort_key).filter(
        saving > 0
    )
    return dominated.select(
        *candidates.columns,
        (col("rival_count") - 1).alias("as_good_count"),
        best_offer[PRODUCT].alias("alternative_asin"),
        (-best_offer["cheapness"]).alias("alternative_price"),
        saving.alias("saving"),
    )


def _filter_comparable_products(scored: DataFrame) -> DataFrame:
    output_cols = [
        PRODUCT,
        CATEGORY,
        "product_title",
        "product_price",
        "avg_rating",
        "reliability_score",
    ]
    is_comparable = (col("product_price") > 0) & isnotnull("avg_rating")
    return _fill_missing_category(scored).filter(is_comparable).select(output_cols)
