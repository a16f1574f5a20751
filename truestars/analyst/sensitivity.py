"""Sensitivity analysis of brand scores to each scoring threshold, using the SQL functions."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from truestars.analyst.functions import register_functions, render_sql_template
from truestars.rules import DEFAULT_RULES, ScoringRules


def compute_brand_sensitivity(
    scored_df: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean scores and changed products per brand when each threshold is halved or doubled.

    `scored_df` must include brands and have been scored with `rules`. As a side effect, `rules`
    become the defaults for the session's SQL functions.
    """
    spark = scored_df.sparkSession
    register_functions(spark, rules)
    sql_literals = {name: f"double('{value}')" for name, value in asdict(rules).items()}
    return spark.sql(
        render_sql_template("brand_sensitivity", **sql_literals), products=scored_df
    )
