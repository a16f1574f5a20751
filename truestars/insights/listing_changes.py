"""Effects of listing changes on ratings: inherited reviews and responses to price changes.

Each review is matched to its listing version with one as-of join and then aggregated per version.
This avoids a many-to-many join of reviews and versions for best-sellers or long histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from truestars.columns import BRAND, DELETED, PRODUCT
from truestars.functions.times import DAY_MICROS
from truestars.insights.prices import (
    detect_brand_sales,
    filter_known_brands,
    find_price_cuts,
    compute_price_periods,
)
from truestars.operators.brands import UNKNOWN_BRAND
from truestars.operators.skew import salted_join
from truestars.operators.temporal import VALID_FROM, VALID_TO, as_of_join
from truestars.sources.workspace import stage

_WRITTEN, _RATING = "date_reviewed", "user_rating"


def find_products_with_inherited_reviews(
    deduped: DataFrame, versions: DataFrame
) -> DataFrame:
    """Find listed products with ratings that were given under a different brand.

    A seller who takes over a well-rated listing keeps its ratings. A 1-5 rating is inherited if
    the brand in `build_listing_versions` at review time differs from the latest version's brand.
    Unknown brands, empty brands and undated reviews are inconclusive, so those ratings count as
    the product's own. `rating_lift` is the overall mean minus the mean of its own ratings.
    """
    brand = col(BRAND)
    branded_versions = versions.filter(~col(DELETED) & ~brand.isin("", UNKNOWN_BRAND))
    brand_history = stage(branded_versions.select(PRODUCT, VALID_FROM, VALID_TO, BRAND))
    current_brands = brand_history.filter(isnull(VALID_TO)).select(PRODUCT, BRAND)
    brand_totals = (
        as_of_join(_filter_valid_ratings(deduped), brand_history, [PRODUCT], _WRITTEN)
        .groupBy(PRODUCT, brand.alias("brand_then"))
        .agg(F.count("*").alias("ratings"), F.sum(_RATING).alias("stars"))
    )
    is_inherited = coalesce(col("brand_then") != brand, lit(False))
    by_product = salted_join(stage(brand_totals), current_brands, [PRODUCT]).groupBy(
        PRODUCT, BRAND
    )
    return by_product.agg(
        count_if(is_inherited).alias("earlier_brands"),
        *_rating_count_and_mean("inherited", is_inherited),
        *_rating_count_and_mean("own", ~is_inherited),
        (_mean_rating(lit(True)) - _mean_rating(~is_inherited)).alias("rating_lift"),
    ).filter(col("earlier_brands") > 0)


def compute_price_change_effects(
    deduped: DataFrame, versions: DataFrame, days: int = 30
) -> DataFrame:
    """Compare ratings before and after each change from `old_price` to `new_price`.

    Each window extends `days` from `changed_at`, clipped to its price's validity period, so a
    rating is never attributed to a price the reviewer did not see. A rating exactly at `changed_at`
    counts as after. `rating_shift` is the change in the mean, or null if either window is empty.
    """
    price_periods = stage(compute_price_periods(versions))
    valid_periods = price_periods.dropna(subset="new_price").select(
        PRODUCT, VALID_FROM, VALID_TO
    )
    period_ratings = as_of_join(
        _filter_valid_ratings(deduped), valid_periods, [PRODUCT], _WRITTEN
    )

    # A rating falls after the change that starts its price period and before the one that ends it.
    offset_micros = unix_micros(_WRITTEN) - unix_micros("changed_at")
    window_micros = days * DAY_MICROS
    is_after = col("is_after")
    window_totals = (
        period_ratings.withColumn("changed_at", explode(array(VALID_FROM, VALID_TO)))
        .filter((-window_micros <= offset_micros) & (offset_micros < window_micros))
        .groupBy(PRODUCT, "changed_at", (offset_micros >= 0).alias("is_after"))
        .agg(F.count("*").alias("ratings"), F.sum(_RATING).alias("stars"))
    )
    changes = price_periods.select(
        PRODUCT, col(VALID_FROM).alias("changed_at"), "old_price", "new_price"
    )
    by_change = (
        changes.dropna()
        .join(window_totals, [PRODUCT, "changed_at"], "left")
        .groupBy(changes.columns)
    )
    return by_change.agg(
        *_rating_count_and_mean("before", ~is_after),
        *_rating_count_and_mean("after", is_after),
        (_mean_rating(is_after) - _mean_rating(~is_after)).alias("rating_shift"),
    )


def compute_brand_sale_effects(
    deduped: DataFrame, versions: DataFrame, brands: DataFrame
) -> DataFrame:
    """Aggregate the ratings of all a brand's products during each sale from `detect_brand_sales`.

    `rating_shift` is the mean during the sale minus the brand's baseline, which is the mean of its
    dated ratings outside all sales. `brands` has one row per product.
    """
    known_brands = filter_known_brands(brands)
    sales = stage(detect_brand_sales(find_price_cuts(versions), known_brands))
    sale_periods = sales.select(BRAND, "sale_start", "sale_end").toDF(
        BRAND, VALID_FROM, VALID_TO
    )
    brand_reviews = stage(
        salted_join(
            _filter_valid_ratings(deduped).dropna(subset=_WRITTEN),
            known_brands,
            [PRODUCT],
        )
    )
    rating_stats = stage(
        as_of_join(brand_reviews, sale_periods, [BRAND], _WRITTEN)
        .groupBy(BRAND, col(VALID_FROM).alias("sale_start"))
        .agg(F.count("*").alias("rating_count"), avg(_RATING).alias("avg_rating"))
    )
    avg_rating = col("avg_rating")
    baseline = rating_stats.filter(isnull("sale_start")).select(
        BRAND, avg_rating.alias("usual_avg_rating")
    )
    joined = sales.join(rating_stats, [BRAND, "sale_start"], "left").join(
        baseline, BRAND, "left"
    )
    rating_shift = avg_rating - col("usual_avg_rating")
    return joined.fillna(0, ["rating_count"]).withColumn("rating_shift", rating_shift)


def _filter_valid_ratings(deduped: DataFrame) -> DataFrame:
    return stage(deduped.filter(col(_RATING).between(1, 5)).dropna(subset=PRODUCT))


def _rating_count_and_mean(prefix: str, condition: Column) -> tuple[Column, Column]:
    count = zeroifnull(F.sum(when(condition, col("ratings"))))
    return count.alias(f"{prefix}_count"), _mean_rating(condition).alias(
        f"{prefix}_avg_rating"
    )


def _mean_rating(condition: Column) -> Column:
    return F.sum(when(condition, col("stars"))) / F.sum(when(condition, col("ratings")))
