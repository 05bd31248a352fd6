"""Write the reports that accompany a job's output."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_concurrently

log = logging.getLogger(__name__)

LOGGED_ROWS = 20


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> None:
    """Write each report in full as JSON lines to ``<folder>/<name>`` and log its first rows."""
    writes = [
        partial(_write_report, df, f"{folder}/{name}") for name, df in reports.items()
    ]
    run_concurrently(spark, writes)


def _write_report(rows: DataFrame, path: str) -> None:
    rows.write.json(path, ignoreNullFields=False)
    if log.isEnabledFor(logging.INFO):
        preview = rows.sparkSession.read.text(path).take(LOGGED_ROWS)
        log.info("Report %s\n%s", path, "\n".join(line.value for line in preview))
