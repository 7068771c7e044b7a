"""Aggregate scheduler run events into executions and execution metrics.

An execution is one DAG run (null ``task_id``) or one task attempt. Its earliest ``running`` event sets the start time,
and its latest ``success`` or ``failed`` event sets the end time and status. Events may be late, duplicated or missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import DEFAULT_ENVIRONMENT
from feedtrace.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_week_start,
)
from feedtrace.functions.text import matches_any_prefix
from feedtrace.functions.urns import dag_urn
from feedtrace.operators.groups import exact_median, join_summary
from feedtrace.operators.profiling import QUANTILE_ACCURACY
from feedtrace.runtime import checkpoint

TASK_KEY = ("dag_id", "task_id")
EXECUTION_KEY = ("dag_id", "run_id", "task_id", "try_number")
END_STATES = ("success", "failed")
SYNC_TIMEOUT_SECONDS = SECONDS_PER_HOUR

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class CaptureConfig:
    """Allow and deny lists for publishing DAG runs to the catalog.

    Patterns match case-insensitively at the start of the DAG ID, and ``deny`` takes precedence.
    """

    enabled: bool = False
    allow: Sequence[str] = (".*",)
    deny: Sequence[str] = ()


def filter_run_events(events: DataFrame, config: CaptureConfig) -> DataFrame:
    """Return the events of the DAGs allowed by ``config``, or no rows if capture is disabled."""
    dag_id = F.col("dag_id")
    is_allowed = matches_any_prefix(dag_id, config.allow) & ~matches_any_prefix(
        dag_id, config.deny
    )
    return events.filter(F.lit(config.enabled) & (dag_id != "") & is_allowed)


def run_records(events: DataFrame, environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Build a ``START`` or ``COMPLETE`` record for each event that starts or ends a DAG run."""
    state = F.col("state")
    return events.filter(
        F.isnull("task_id") & state.isin("running", *END_STATES)
    ).select(
        "event_id",
        dag_urn("dag_id", environment).alias("flow_urn"),
        "run_id",
        F.when(state == "running", "START").otherwise("COMPLETE").alias("record_type"),
        F.when(state == "success", "SUCCESS")
        .when(state == "failed", "FAILURE")
        .alias("result"),
        "event_ts",
    )


def execution_facts(events: DataFrame) -> DataFrame:
    """Map start events to ``started_at`` and terminal events to an ``ending`` struct of time, event ID and state."""
    state = F.col("state")
    return events.filter(
        (F.col("dag_id") != "") & state.isin("running", *END_STATES)
    ).select(
        *EXECUTION_KEY,
        F.when(state == "running", F.col("event_ts")).alias("started_at"),
        F.when(state != "running", F.struct("event_ts", "event_id", "state")).alias(
            "ending"
        ),
    )


def combine_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per execution. The aggregation is order-independent and idempotent."""
    return facts.groupBy(*EXECUTION_KEY).agg(
        F.min("started_at").alias("started_at"), F.max("ending").alias("ending")
    )


def describe_executions(combined_facts: DataFrame) -> DataFrame:
    """Derive each execution's start time, end time, ``status`` and ``duration_ms`` from its combined facts."""
    return combined_facts.select(
        *EXECUTION_KEY,
        "started_at",
        F.col("ending.event_ts").alias("ended_at"),
        F.coalesce("ending.state", F.lit("running")).alias("status"),
        F.floor(micros_between("started_at", "ending.event_ts") / 1000).alias(
            "duration_ms"
        ),
    )


def run_instances(events: DataFrame) -> DataFrame:
    """Return one row per execution that has a start or terminal event."""
    return describe_executions(combine_facts(execution_facts(events)))


def timeout_reason(now: Column, timeout_seconds: int = SYNC_TIMEOUT_SECONDS) -> Column:
    """Return ``overran`` if an execution ended after its timeout, ``no_end`` if it is overdue at ``now``, else null."""
    timeout_micros = timeout_seconds * MICROS_PER_SECOND
    is_overdue = F.isnull("ended_at") & (
        micros_between("started_at", now) > timeout_micros
    )
    return F.when(
        micros_between("started_at", "ended_at") > timeout_micros, "overran"
    ).when(is_overdue, "no_end")


def dag_reliability(events: DataFrame) -> DataFrame:
    """Compute run counts by status, success rate and mean duration per DAG and week.

    Each run is assigned to the week of its first event.
    """
    facts = execution_facts(events.filter(F.isnull("task_id")))
    runs = facts.groupBy("dag_id", "run_id").agg(
        F.min(F.coalesce("started_at", "ending.event_ts")).alias("first_event_at"),
        F.min("started_at").alias("started_at"),
        F.max("ending").alias("ending"),
    )
    duration_micros = micros_between("started_at", "ending.event_ts")
    success_count = F.count_if(F.col("ending.state") == "success")
    return runs.groupBy(
        "dag_id", utc_week_start("first_event_at").alias("week_start")
    ).agg(
        F.count("*").alias("runs"),
        success_count.alias("succeeded"),
        F.count_if(F.col("ending.state") == "failed").alias("failed"),
        F.count_if(F.isnull("ending")).alias("unfinished"),
        F.try_divide(success_count, F.count("ending")).alias("success_rate"),
        (
            F.avg(F.when(duration_micros >= 0, duration_micros)) / MICROS_PER_SECOND
        ).alias("mean_seconds"),
    )


def find_failed_run_causes(events: DataFrame) -> DataFrame:
    """For each failed DAG run, find the first task to fail its final attempt and count failed and blocked tasks."""
    is_task = F.isnotnull("task_id")
    is_terminal = F.col("state").isin(*END_STATES) | (
        is_task & (F.col("state") == "upstream_failed")
    )
    sort_key = F.struct(
        F.when(is_task, F.col("try_number")).alias("try_number"),
        "event_ts",
        "event_id",
        "state",
    )
    final_states = (
        events.filter((F.col("dag_id") != "") & is_terminal)
        .groupBy("dag_id", "run_id", "task_id")
        .agg(F.max(sort_key).alias("outcome"))
        .select("dag_id", "run_id", "task_id", "outcome.*")
    )
    is_failed = F.col("state") == "failed"
    return (
        final_states.filter("state != 'success'")
        .groupBy("dag_id", "run_id")
        .agg(
            F.max(F.when(~is_task, F.col("event_ts"))).alias("failed_at"),
            F.count_if(is_task & is_failed).alias("failed_tasks"),
            F.count_if(is_task & ~is_failed).alias("blocked_tasks"),
            F.min(
                F.when(
                    is_task & is_failed, F.struct("event_ts", "task_id", "try_number")
                )
            ).alias("cause"),
        )
        .filter("failed_at IS NOT NULL")
        .withColumns(
            {
                "cause_task": F.col("cause.task_id"),
                "cause_try": F.col("cause.try_number"),
            }
        )
        .drop("cause")
    )


def _successful_attempts(events: DataFrame) -> DataFrame:
    return run_instances(events.filter(F.isnotnull("task_id"))).filter(
        "status = 'success' AND duration_ms >= 0"
    )


def task_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate duration quantiles of each task's successful attempts with a mergeable sketch, for tuning timeouts."""
    return (
        _successful_attempts(events)
        .groupBy(*TASK_KEY)
        .agg(
            F.count("*").alias("executions"),
            F.percentile_approx(
                "duration_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
            ).alias("ms"),
            F.max("duration_ms").alias("max_ms"),
        )
        .selectExpr(
            *TASK_KEY,
            "executions",
            "ms[0] AS p50_ms",
            "ms[1] AS p95_ms",
            "ms[2] AS p99_ms",
            "max_ms",
        )
    )


def detect_task_duration_anomalies(
    events: DataFrame,
    train_before: datetime,
    min_samples: int = 5,
    threshold: float = 3.5,
) -> DataFrame:
    """Score successful attempts from ``train_before`` onward by modified z-score against the task's earlier durations.

    Uses the median and median absolute deviation because past outliers would inflate the mean and standard deviation.
    """
    attempts = checkpoint(
        _successful_attempts(events).select(*EXECUTION_KEY, "started_at", "duration_ms")
    )
    is_train = F.col("started_at") < F.lit(train_before)
    medians = (
        exact_median(attempts.filter(is_train), TASK_KEY, "duration_ms")
        .filter(F.col("samples") >= min_samples)
        .selectExpr(*TASK_KEY, "median AS median_ms")
    )
    centred = checkpoint(
        join_summary(attempts, medians, TASK_KEY).withColumn(
            "offset", F.expr("duration_ms - median_ms")
        )
    )
    mad_by_task = exact_median(
        centred.filter(is_train).withColumn("distance", F.abs("offset")),
        TASK_KEY,
        "distance",
    )
    return (
        join_summary(centred.filter(~is_train), mad_by_task, TASK_KEY)
        .withColumn("score", F.try_divide("offset", MAD_SCALE_FACTOR * F.col("median")))
        .select(
            *EXECUTION_KEY,
            "duration_ms",
            "median_ms",
            "score",
            (F.abs("score") > threshold).alias("is_anomaly"),
        )
        .fillna({"is_anomaly": False})
    )
