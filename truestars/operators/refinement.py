"""Post-processing applied to a product table before it is written."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, try_divide, zeroifnull

from truestars.columns import BRAND
from truestars.functions.lists import collapse_to_sum
from truestars.functions.numbers import clip, round_half_even, to_number
from truestars.operators.brands import DEFAULT_ALIASES, normalize_brands
from truestars.operators.columnwise import map_columns
from truestars.operators.outliers import cap_at_quantile
from truestars.rules import DEFAULT_RULES, ScoringRules

_ROUNDED_RATIOS = ("recent_review_ratio", "review_velocity")
_RATIO_PLACES = 3


def refine(
    products: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Apply the following transformations, skipping any whose input columns are missing.

    * Cap `helpful_votes` at a high quantile across all products, which rescans the table.
    * Normalize `product_store` to a brand name.
    * Replace a missing or non-numeric `product_price` with 0 and set `price_unavailable`.
    * Derive `low_volume_flag` from `review_count`. Combine the count with `verified_purchases` for
      a 0-1 `verified_ratio`, and with `avg_rating` for a baseline `confidence_score` that rewards
      volume.
    * Round `recent_review_ratio` and `review_velocity` for display.
    """
    types = {field.name: field.dataType for field in products.schema}
    if "helpful_votes" in types:
        totals_df = map_columns(products, ["helpful_votes"], collapse_to_sum)
        products = cap_at_quantile(totals_df, "helpful_votes", rules.vote_cap_quantile)
    if BRAND in types:
        products = normalize_brands(products, aliases)

    ratio_cols = [name for name in _ROUNDED_RATIOS if name in types]
    updates = {name: round_half_even(col(name), _RATIO_PLACES) for name in ratio_cols}
    if "product_price" in types:
        price = to_number(col("product_price"), types["product_price"])
        updates["product_price"] = coalesce(price, lit(0.0))
        updates["price_unavailable"] = price.isNull()
    if "review_count" in types:
        count = col("review_count")
        updates["low_volume_flag"] = coalesce(
            count < rules.low_volume_below, lit(False)
        )
        if "verified_purchases" in types:
            verified = collapse_to_sum(
                col("verified_purchases"), types["verified_purchases"]
            )
            updates["verified_ratio"] = zeroifnull(
                clip(try_divide(verified, count), 0.0, 1.0)
            )
        if "avg_rating" in types:
            baseline = log1p(count) * to_number(col("avg_rating"), types["avg_rating"])
            updates["confidence_score"] = clip(baseline, 0.0, rules.max_score)
    return products.withColumns(updates)
