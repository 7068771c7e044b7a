"""Default output locations for jobs run without explicit paths."""

import hashlib

from pyspark.sql import SparkSession

from feedtrace.runtime import new_scratch_path
from feedtrace.sources.change_log import ChangeLog


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path accessible to all executors."""
    return output or new_scratch_path(spark, "output")


def open_change_log(
    spark: SparkSession, output: str, change_log_path: str | None
) -> ChangeLog:
    """Open the change log at ``change_log_path``, defaulting to ``<output>/change_log``."""
    return ChangeLog(spark, change_log_path or f"{output}/change_log")


def dataset_name(data_dir: str, purpose: str) -> str:
    """Return a deterministic dataset name for the input folder, namespaced to avoid collisions with real datasets."""
    return (
        f"feedtrace_{purpose}_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"
    )
