"""Listing history: point-in-time lookups, price cuts, and their overlap with review bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_date,
    unix_micros,
    when,
)

from truestars.columns import BRAND, DELETED, PRODUCT, require_columns
from truestars.functions.times import DAY_MICROS, DAY_MS
from truestars.operators.brands import UNKNOWN_BRAND
from truestars.operators.intervals import (
    Periods,
    count_overlaps,
    merge_periods,
    overlap_join,
)
from truestars.operators.listings import (
    clean_listings,
    get_first_listings,
    normalize_meta_schema,
)
from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.reviews import cast_reviews
from truestars.operators.skew import salted_join
from truestars.operators.temporal import (
    VALID_FROM,
    VALID_TO,
    as_of_join,
    validity_periods,
)
from truestars.sources.workspace import stage

_PRICE = "product_price"
_VERSION_COLUMNS = (PRODUCT, "update_id", VALID_FROM, VALID_TO, DELETED)


def build_listing_versions(
    meta: DataFrame, updates: DataFrame, columns: tuple[str, ...] = (BRAND, _PRICE)
) -> DataFrame:
    """Build the SCD Type 2 listing history with `update_id`, `is_deleted` and cleaned `columns`.

    A product's initial version has an unbounded start and no `update_id`. Each update is valid
    from its `changed_at`; on a tie, the last one in the feed is used. A deletion produces a
    tombstone version whose `columns` are null.
    """
    feed = normalize_meta_schema(updates)
    cdc_cols = [PRODUCT, "update_id", "changed_at", DELETED]
    require_columns(feed, [*cdc_cols, *columns], "the listing updates")
    initial_listings = get_first_listings(meta, columns).withColumn(DELETED, lit(False))
    changes = clean_listings(feed.select(*cdc_cols, *columns)).unionByName(
        clean_listings(initial_listings), allowMissingColumns=True
    )
    versions = validity_periods(changes, [PRODUCT], "changed_at", ["update_id"])
    value_cols = versions.drop(*_VERSION_COLUMNS).columns
    return versions.select(
        *_VERSION_COLUMNS,
        *[when(~col(DELETED), col(name)).alias(name) for name in value_cols]
    )


def with_listing_as_of(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Cast the reviews and join each to the `build_listing_versions` row valid at review time.

    `listing_state` is the first match among `undated`, `unlisted`, `deleted` and `listed`.
    """
    typed = cast_reviews(reviews)
    state = (
        when(isnull("date_reviewed"), "undated")
        .when(isnull(DELETED), "unlisted")
        .when(col(DELETED), "deleted")
        .otherwise("listed")
    )
    return as_of_join(typed, versions, [PRODUCT], "date_reviewed").select(
        *typed.columns,
        state.alias("listing_state"),
        *versions.drop(PRODUCT, DELETED).columns
    )


def compute_price_periods(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions at the same `new_price` into periods, with the prior `old_price`.

    The price is null for deleted versions and versions without a positive price.
    """
    price = when(col(_PRICE) > 0, col(_PRICE)).alias("new_price")
    prices = versions.select(PRODUCT, VALID_FROM, price)
    lag_exprs = {"_before": struct(VALID_FROM, "new_price")}
    with_previous = with_preceding_aggregates(
        prices, [PRODUCT], [VALID_FROM], {}, lag_exprs
    )
    old_price = col("old_price")
    new_price = col("new_price")
    transitions = with_previous.select(
        *prices.columns, col("_before.new_price").alias("old_price")
    )
    return validity_periods(
        transitions.filter(~old_price.eqNullSafe(new_price)), [PRODUCT], VALID_FROM
    )


def find_price_cuts(versions: DataFrame) -> DataFrame:
    """Find price periods whose `new_price` is below the immediately preceding `old_price`.

    A cut lasts from `cut_start` to `cut_end`, which is null while it is ongoing. A deleted or
    zero-priced version has a null price, so it ends a cut but never starts one.
    """
    price_periods = compute_price_periods(versions)
    old_price = col("old_price")
    new_price = col("new_price")
    return price_periods.filter(new_price < old_price).select(
        PRODUCT,
        col(VALID_FROM).alias("cut_start"),
        col(VALID_TO).alias("cut_end"),
        old_price,
        new_price,
    )


def merge_consecutive_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each product's consecutive `daily_bursts` into periods aligned to UTC midnight."""
    epoch_day = unix_date("review_day").cast("long")
    island_id = epoch_day - row_number().over(
        Window.partitionBy(PRODUCT).orderBy("review_day")
    )
    return (
        bursts.withColumn("run", island_id)
        .groupBy(PRODUCT, "run")
        .agg(
            timestamp_millis(F.min(epoch_day) * DAY_MS).alias("burst_start"),
            timestamp_millis((F.max(epoch_day) + 1) * DAY_MS).alias("burst_end"),
            F.sum("review_count").alias("review_count"),
        )
        .drop("run")
    )


def join_bursts_to_price_cuts(
    bursts: DataFrame, cuts: DataFrame, brands: DataFrame
) -> DataFrame:
    """Left join `merge_consecutive_bursts` rows to overlapping `find_price_cuts` rows by product.

    `brand_cuts` counts overlapping cuts across all the brand's products, to reveal brand-wide
    sales. It is null if the product has no known brand in `brands`, which has one row per product.
    """
    known_brands = filter_known_brands(brands)
    burst_periods = Periods(
        stage(bursts.join(known_brands, PRODUCT, "left")), "burst_start", "burst_end"
    )
    cut_periods = Periods(
        stage(cuts.join(known_brands, PRODUCT, "left")), "cut_start", "cut_end"
    )
    with_counts = count_overlaps(burst_periods, cut_periods, [BRAND], "brand_cuts")
    with_counts = with_counts.withColumn(
        "brand_cuts", when(isnotnull(BRAND), col("brand_cuts"))
    )
    burst_periods = burst_periods._replace(rows=stage(with_counts.drop(BRAND)))
    joined = overlap_join(burst_periods, cut_periods, [PRODUCT], "left")
    return joined.select(*bursts.columns, *cuts.drop(PRODUCT).columns, "brand_cuts")


def detect_brand_sales(
    cuts: DataFrame,
    known_brands: DataFrame,
    min_products: int = 1,
    max_cut_days: int = 30,
) -> DataFrame:
    """Find periods when at least `min_products` of a brand's products have an active price cut.

    A cut from `find_price_cuts` is active for up to `max_cut_days`, then becomes the regular price.
    Each sale has `peak_products` and a total `cut_count`. `known_brands` maps products to brands.
    """
    expires_at = timestamp_micros(unix_micros("cut_start") + max_cut_days * DAY_MICROS)
    discounts = salted_join(stage(cuts), known_brands, [PRODUCT]).select(
        BRAND,
        col("cut_start").alias("sale_start"),
        least("cut_end", expires_at).alias("sale_end"),
    )
    sales = merge_periods(
        Periods(discounts, "sale_start", "sale_end"), [BRAND], min_products
    )
    return sales.withColumnsRenamed(
        {"peak": "peak_products", "period_count": "cut_count"}
    )


def filter_known_brands(brands: DataFrame) -> DataFrame:
    """Return the product-to-brand mapping, excluding unknown and empty brands."""
    return stage(
        brands.select(PRODUCT, BRAND).filter(~col(BRAND).isin("", UNKNOWN_BRAND))
    )
