"""Backfill point-in-time score snapshots for past dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from truestars.insights.scenarios import (
    compute_scores_as_of_dates,
    with_previous_confidence,
)
from truestars.rules import DEFAULT_RULES, ScoringRules
from truestars.sources.tables import replace_partitions


def backfill_scores(
    reviews: DataFrame,
    catalog: DataFrame,
    dates: Sequence[date],
    path: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite each date's snapshot and return all snapshots with the prior year's confidence.

    That confidence is joined at read time, so recomputing one date leaves no other snapshot stale.
    """
    scored = compute_scores_as_of_dates(reviews, catalog, dates, rules)
    history = replace_partitions(scored, path, "as_of_date", map(date.isoformat, dates))
    return with_previous_confidence(history)
