"""Scheduler plans: DAG metadata, run event streaming and reliability metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedtrace.functions.dates import utc
from feedtrace.jobs.scheduler_ingest import ingest_scheduler_metadata
from feedtrace.operators import dags, prediction, runs
from feedtrace.plans.folders import open_change_log, resolve_output_folder
from feedtrace.sources.tables import read_table, stream_table
from feedtrace.streaming.runs import (
    ExecutionTracker,
    FailureWindows,
    RunListener,
    TimeoutAlerts,
)

_TRAIN_BEFORE = utc("2026-03-21")


def _read_dags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dag_defs")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "run_events")


def task_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dependencies between the tasks of every DAG."""
    return dags.task_edges(_read_dags(spark, data_dir))


def flow_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each DAG's tags to its flow."""
    return dags.flow_tags(_read_dags(spark, data_dir))


def scheduler_metadata_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Publish DAGs, tasks, tags, task dependencies and runs to the catalog; return one row per published entity."""
    log = open_change_log(spark, resolve_output_folder(spark, output), change_log)
    return ingest_scheduler_metadata(
        _read_dags(spark, data_dir), _read_events(spark, data_dir), log
    ).rows


def dag_run_listener(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deny: Sequence[str] = ("tmp_",),
) -> DataFrame:
    """Stream run events and emit DAG run start and completion records, excluding DAGs that match the denylist."""
    listener = RunListener(
        spark,
        resolve_output_folder(spark, output),
        runs.CaptureConfig(enabled=True, deny=deny),
    )
    return listener.catch_up(_read_event_stream(spark, data_dir))


def run_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start time, end time and status of every DAG run and task attempt in batch mode."""
    return runs.run_instances(_read_events(spark, data_dir))


def run_instances_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream run events into a current-state table with one row per DAG run and task attempt."""
    return ExecutionTracker(spark, resolve_output_folder(spark, output)).catch_up(
        _read_event_stream(spark, data_dir)
    )


def sync_timeout_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream run events and maintain alerts for sync tasks that exceed the one-hour timeout or never report an end."""
    alerts = TimeoutAlerts(
        spark, resolve_output_folder(spark, output), _read_dags(spark, data_dir)
    )
    return alerts.catch_up(_read_event_stream(spark, data_dir))


def run_failure_windows(
    spark: SparkSession, data_dir: str, output: str | None = None, hours: int = 6
) -> DataFrame:
    """Stream run events and maintain DAG run and task failure rates over sliding windows."""
    return FailureWindows(spark, resolve_output_folder(spark, output), hours).catch_up(
        _read_event_stream(spark, data_dir)
    )


def dag_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly run counts, success rate and mean duration for each DAG."""
    return runs.dag_reliability(_read_events(spark, data_dir))


def failed_run_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the first task to fail in each failed DAG run and count the blocked tasks."""
    return runs.find_failed_run_causes(_read_events(spark, data_dir))


def task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration quantiles of each task, for use in setting timeouts."""
    return runs.task_duration_quantiles(_read_events(spark, data_dir))


def task_duration_anomalies(
    spark: SparkSession, data_dir: str, train_before: datetime = _TRAIN_BEFORE
) -> DataFrame:
    """Compute each task's baseline duration and flag outlier attempts started at or after ``train_before``."""
    return runs.detect_task_duration_anomalies(
        _read_events(spark, data_dir), train_before
    )


def task_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = _TRAIN_BEFORE,
    num_features: int = prediction.NUM_FEATURES,
    max_iterations: int = prediction.MAX_ITERATIONS,
) -> DataFrame:
    """Train a failure classifier on first attempts and score those started at or after ``train_before``."""
    params = {"num_features": num_features, "max_iterations": max_iterations}
    return prediction.predict_task_failures(
        _read_events(spark, data_dir),
        _read_dags(spark, data_dir),
        train_before,
        **params
    )
