"""Small summary reports, such as counts per rule or a model's holdout metrics."""

import logging

from pyspark.sql import DataFrame

from truestars.sources.tables import write_table

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50


def write_report(summary: DataFrame, path: str) -> None:
    """Write a summary table and log up to `_MAX_LOGGED_ROWS` of its rows."""
    report = write_table(summary, path)
    if log.isEnabledFor(logging.INFO):
        for row in report.take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", path.rpartition("/")[2], row.asDict())
