"""Register the cleaning rules and both scores as SQL functions in a Spark session.

The functions are SQL UDFs defined in this package's `.sql` files. Spark inlines them into
the calling query, so they are optimized and compiled with it, and no Python worker is involved.
"""

from collections.abc import Iterable, Mapping
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from truestars.columns import require_columns
from truestars.functions import numbers, text
from truestars.operators.brands import DEFAULT_ALIASES, UNKNOWN_BRAND
from truestars.operators.listings import MAX_TITLE_LENGTH, UNKNOWN_TITLE
from truestars.operators.scoring import REQUIRED_FEATURES, SCORE_COLUMNS
from truestars.rules import DEFAULT_RULES, ScoringRules

# The `ScoringRules` fields that each score function accepts as optional named parameters.
CONFIDENCE_RULES = (
    "helpful_weight",
    "verified_weight",
    "reward",
    "diverse_above_users",
    "verified_above_ratio",
    "established_after_days",
    "low_volume_below",
    "low_volume_penalty",
    "repeat_weight",
    "burst_above_recent_ratio",
    "burst_above_velocity",
    "burst_penalty",
    "outlier_penalty",
    "max_score",
)
RELIABILITY_RULES = ("few_reviewers_below", "single_review_share", "max_score")

_OPTIONAL_FEATURES = (
    "helpful_votes",
    "verified_purchases",
    "repeat_reviewer_ratio",
    "recent_review_ratio",
    "review_velocity",
)


def register_functions(
    spark: SparkSession,
    rules: ScoringRules = DEFAULT_RULES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> None:
    """Register the scalar SQL functions in this session, with parameter defaults from `rules`.

    Registers `clean_text`, `clean_title`, `clean_brand`, `clean_price`, `price_unavailable`,
    `remove_special_chars`, `confidence_score`, `reliability_score` and a few helpers.
    Use `DESCRIBE FUNCTION EXTENDED` to see each function's description and parameters.
    """
    _execute_sql_file(
        spark,
        "cleaning_functions",
        white_space=_to_sql_string_expression(text.WHITE_SPACE),
        not_plain=_to_sql_string_expression(text.NON_ALNUM_OR_SPACE_PATTERN),
        cased_runs=_to_sql_string_expression(text.CASED_RUNS),
        decimal=_to_sql_string_expression(numbers.DECIMAL_PATTERN),
        unknown_title=_to_sql_string_expression(UNKNOWN_TITLE),
        max_title_length=MAX_TITLE_LENGTH,
        unknown_brand=_to_sql_string_expression(UNKNOWN_BRAND),
        aliases=", ".join(
            _to_sql_string_expression(name) for pair in aliases.items() for name in pair
        ),
    )
    _execute_sql_file(
        spark,
        "score_functions",
        confidence_rules=_format_sql_parameters(CONFIDENCE_RULES, rules),
        reliability_rules=_format_sql_parameters(RELIABILITY_RULES, rules),
    )


def register_score_table(
    products: DataFrame,
    name: str = "scored_products",
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Register a table-valued function `name` that scores `products` with optional rule overrides.

    `products` must have the feature and flag columns of a scored table and is registered as the
    temporary view `<name>_features`. Call `register_functions` first.

    Example: `SELECT * FROM scored_products(low_volume_below => 10)`.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be the name of a function")
    require_columns(
        products, ["avg_rating", *REQUIRED_FEATURES, *_OPTIONAL_FEATURES], "products"
    )
    products.drop(*SCORE_COLUMNS).createOrReplaceTempView(f"{name}_features")
    _execute_sql_file(
        products.sparkSession,
        "score_table_function",
        name=name,
        rules=_format_sql_parameters(
            dict.fromkeys([*CONFIDENCE_RULES, *RELIABILITY_RULES]), rules
        ),
        confidence_rules=", ".join(f"{name}.{rule}" for rule in CONFIDENCE_RULES),
        reliability_rules=", ".join(f"{name}.{rule}" for rule in RELIABILITY_RULES),
    )


def render_sql_template(file: str, /, **values: object) -> str:
    """Read a SQL template from this package and substitute its `$placeholders`."""
    path = Path(__file__).with_name(f"{file}.sql")
    return Template(path.read_text(encoding="utf-8")).substitute(values)


def _execute_sql_file(spark: SparkSession, file: str, /, **values: object) -> None:
    for statement in filter(None, render_sql_template(file, **values).split(";\n")):
        spark.sql(statement)


def _format_sql_parameters(names: Iterable[str], rules: ScoringRules) -> str:
    return ", ".join(
        f"{name} DOUBLE DEFAULT double('{getattr(rules, name)}')" for name in names
    )


def _to_sql_string_expression(value: str) -> str:
    """Return a hex-encoded SQL string expression unaffected by quotes, backslashes or session config."""
    return f"string(X'{value.encode().hex()}')"
