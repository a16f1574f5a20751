"""The two stages of the batch job: cleaning into a nested product table, and scoring it."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    explode,
    inline,
    lit,
    sequence,
)

from truestars.columns import PRODUCT, USER, require_columns
from truestars.operators.brands import DEFAULT_ALIASES
from truestars.operators.columnwise import map_columns
from truestars.operators.features import (
    FEATURE_COLUMNS,
    aggregate_by_product,
    product_features,
    vote_aggregates,
)
from truestars.operators.list_features import add_list_features
from truestars.operators.listings import LISTING_COLUMNS, clean_meta
from truestars.operators.nesting import PAGE, REVIEW_LIST_COLUMNS, nest_selected_reviews
from truestars.operators.outliers import cap_at_quantile, flag_product_outliers
from truestars.operators.reviews import deduplicate_reviews
from truestars.operators.scoring import SCORE_COLUMNS, with_scores
from truestars.operators.skew import salted_join
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.session import run_concurrently
from truestars.sources.workspace import materialize

CLEANED_COLUMNS = (
    USER,
    "user_rating",
    "review_text",
    "images_link",
    "date_reviewed",
    "helpful_votes",
    "verified_purchases",
    *LISTING_COLUMNS,
    "price_unavailable",
)


class ProductTables(NamedTuple):
    """A table with one row per product, and a table of its paginated review arrays."""

    products: DataFrame
    pages: DataFrame

    @classmethod
    def from_pages(cls, df: DataFrame) -> "ProductTables":
        """Split a denormalized table that repeats the product columns on every page."""
        first_pages = df.filter(col(PAGE) == 1).drop(PAGE, *REVIEW_LIST_COLUMNS)
        return cls(first_pages, df.select(PRODUCT, PAGE, *REVIEW_LIST_COLUMNS))


def clean_products(
    reviews: DataFrame,
    meta: DataFrame,
    page_size: int | None = None,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Nest each product's deduplicated reviews into arrays and join its cleaned listing.

    Reviews are deduplicated before any product is filtered out. The `helpful_votes` cap is computed
    only from products that have both reviews and a listing. If `page_size` is set, a product with
    more reviews than that spans several rows, which differ only in `page_no` and the review arrays.
    """
    nested, products = _build_nested_reviews_and_products(
        reviews, meta, page_size, rules, aliases
    )
    if page_size is None:
        return nested.join(products, PRODUCT).select(PRODUCT, *CLEANED_COLUMNS)
    pages = salted_join(
        _page_keys(products, page_size), products, [PRODUCT], spread_by=[PAGE]
    )
    return nested.join(pages, [PRODUCT, PAGE]).select(PRODUCT, PAGE, *CLEANED_COLUMNS)


def clean_product_tables(
    reviews: DataFrame,
    meta: DataFrame,
    page_size: int,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> ProductTables:
    """Return the `clean_products` data as product and page tables that fit any product size."""
    nested, products = _build_nested_reviews_and_products(
        reviews, meta, page_size, rules, aliases
    )
    return ProductTables(
        products.select(
            PRODUCT,
            *[name for name in CLEANED_COLUMNS if name not in REVIEW_LIST_COLUMNS]
        ),
        nested.join(_page_keys(products, page_size), [PRODUCT, PAGE], "left_semi"),
    )


def score_nested_products(
    products: DataFrame, as_of: datetime, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add features, outlier flags and both scores to a nested table with one row per product.

    Votes are summed but not capped. `verified_purchases` becomes a count, and `user_rating` and
    columns ending in `_array` are dropped as intermediate data. All other columns pass through.
    """
    if PAGE in products.columns:
        raise ValueError("pages are not products; see ProductTables.from_pages")
    return _flag_and_score(
        add_list_features(products, as_of, rules), products.columns, rules
    )


def score_product_tables(
    cleaned: ProductTables, as_of: datetime, rules: ScoringRules = DEFAULT_RULES
) -> ProductTables:
    """Score paginated tables in the same way as `score_nested_products`.

    Only the arrays needed for features are exploded, so no review text is shuffled.
    """
    feature_inputs = arrays_zip(
        USER, "user_rating", "date_reviewed", "verified_purchases"
    )
    features = product_features(
        cleaned.pages.select(PRODUCT, inline(feature_inputs)), as_of, rules
    )
    enriched = materialize(features.join(cleaned.products, PRODUCT))
    return ProductTables(
        _flag_and_score(
            enriched, [*cleaned.products.columns, "verified_purchases"], rules
        ),
        cleaned.pages.drop("user_rating", "verified_purchases"),
    )


def _build_nested_reviews_and_products(
    reviews: DataFrame,
    meta: DataFrame,
    page_size: int | None,
    rules: ScoringRules,
    aliases: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the nested deduplicated reviews, and product totals joined to cleaned listings."""
    require_columns(reviews, [PRODUCT], "reviews")
    listings = clean_meta(meta, aliases=aliases)
    # The output schema holds one inner array per listing, but only the first listing is kept.
    listings = map_columns(
        listings, ["product_features", "product_images"], lambda x, _: array(x)
    )
    deduped = materialize(deduplicate_reviews(reviews, [PRODUCT, "helpful_votes"]))
    totals = aggregate_by_product(deduped, **vote_aggregates()).withColumnRenamed(
        "raw_votes", "helpful_votes"
    )

    def build_capped_products() -> DataFrame:
        products = materialize(totals.join(listings, PRODUCT))
        return cap_at_quantile(products, "helpful_votes", rules.vote_cap_quantile)

    def build_nested_reviews() -> DataFrame:
        return nest_selected_reviews(reviews, deduped, page_size).drop("helpful_votes")

    return run_concurrently(
        reviews.sparkSession, build_nested_reviews, build_capped_products
    )


def _page_keys(products: DataFrame, page_size: int) -> DataFrame:
    """Generate every (product, page) key, so joins need not reshuffle the nested reviews."""
    page_numbers = sequence(lit(1).cast("long"), ceil(col("review_count") / page_size))
    return products.select(PRODUCT, explode(page_numbers).alias(PAGE))


def _flag_and_score(
    products: DataFrame, input_cols: Sequence[str], rules: ScoringRules
) -> DataFrame:
    added_cols = [*FEATURE_COLUMNS, *SCORE_COLUMNS]
    passthrough_cols = [
        c
        for c in input_cols
        if c not in ("user_rating", *added_cols) and not c.endswith("_array")
    ]
    return with_scores(flag_product_outliers(products, rules), rules).select(
        *passthrough_cols, *added_cols
    )
