"""Score products directly from flat review rows, without nesting them first.

Use this path for large inputs. Review text is hashed before the shuffle, and every step after
deduplication works on a narrow, pre-aggregated table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from truestars.columns import PRODUCT, REVIEW_SEQ
from truestars.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_INPUTS,
    AsOf,
    product_features,
)
from truestars.operators.outliers import cap_votes_and_flag_outliers
from truestars.operators.reviews import DEDUP_KEY, deduplicate_reviews
from truestars.operators.scoring import REQUIRED_FEATURES, SCORE_COLUMNS, with_scores
from truestars.operators.skew import salted_join, find_hot_keys
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.workspace import materialize

SCORED_COLUMNS = (
    "helpful_votes",
    "verified_purchases",
    *FEATURE_COLUMNS,
    *SCORE_COLUMNS,
)


def score_products(
    reviews: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    dedup_key: Sequence[str] = DEDUP_KEY,
) -> DataFrame:
    """Deduplicate raw reviews and compute features and both scores for each reviewed product.

    `catalog` has one row per product, as returned by `listed_product_keys` or `clean_meta`. Its
    columns are passed through, and products missing from it are excluded from the output and all
    thresholds. Deduplication and thresholds apply independently to each group of the columns `by`.
    """
    deduped_df = deduplicate_reviews(reviews, [*by, *FEATURE_INPUTS], [*by, *dedup_key])
    return score_deduplicated_reviews(deduped_df, catalog, as_of, rules, by)


def score_deduplicated_reviews(
    deduped_df: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `score_products`, but for reviews that are already typed and deduplicated."""
    return score_features(
        product_features(deduped_df, as_of, rules, by), catalog, rules, by
    )


def score_features(
    features: DataFrame,
    catalog: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the steps that depend on all products: vote capping, outlier flagging and scoring."""
    join_keys = [name for name in (*by, PRODUCT) if name in catalog.columns]
    products = materialize(features.join(catalog, join_keys))
    scored_df = with_scores(cap_votes_and_flag_outliers(products, rules, by), rules)
    return scored_df.select(*dict.fromkeys([*by, *catalog.columns]), *SCORED_COLUMNS)


def score_single_reviews(
    reviews: DataFrame,
    catalog: DataFrame,
    as_of: AsOf,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each deduplicated review from its votes, verified flag and product-level features."""
    deduped_df = materialize(deduplicate_reviews(reviews, FEATURE_INPUTS))
    features = score_deduplicated_reviews(deduped_df, catalog, as_of, rules).select(
        PRODUCT, *REQUIRED_FEATURES
    )
    hot_keys = find_hot_keys(deduped_df, [PRODUCT])
    review_df = deduped_df.select(
        REVIEW_SEQ, PRODUCT, "user_rating", "helpful_votes", "verified_purchases"
    )
    joined_df = salted_join(
        review_df, features, [PRODUCT], spread_by=[REVIEW_SEQ], hot=hot_keys
    )
    return with_scores(joined_df, rules, hot_keys)
