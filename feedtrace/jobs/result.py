"""Result type for batch jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger("feedtrace")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, as stored, and its run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish(job_name: str, df: DataFrame, report: dict[str, Any]) -> JobResult:
    """Log the job's report and return it with the output DataFrame."""
    logger.info("%s finished: %s", job_name, report)
    return JobResult(df, report)
