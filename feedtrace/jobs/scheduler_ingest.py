"""Publish the scheduler's DAGs, tasks, tags, task dependencies and runs to the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.text import matches_any_prefix
from feedtrace.functions.urns import infer_urn_kind
from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators import scheduler_records
from feedtrace.operators.changes import union_changes
from feedtrace.operators.runs import run_instances
from feedtrace.runtime import collect_aggregates
from feedtrace.sources.change_log import ChangeLog

PRODUCER = "scheduler"


@dataclass(frozen=True)
class SchedulerOptions:
    """Optional metadata and DAG filters. Patterns match DAG ID prefixes case-insensitively; ``deny`` takes precedence."""

    tags: bool = True
    executions: bool = True
    allow: Sequence[str] = (".*",)
    deny: Sequence[str] = ()


def ingest_scheduler_metadata(
    dags: DataFrame,
    events: DataFrame,
    log: ChangeLog,
    options: SchedulerOptions = SchedulerOptions(),
    label: str = "",
) -> JobResult:
    """Publish the allowed DAGs in one batch and return one row per published flow, job and run.

    A later ingest overwrites the values it republishes and preserves runs that are no longer in ``events``.
    """
    is_allowed = matches_any_prefix(
        F.col("dag_id"), options.allow
    ) & ~matches_any_prefix(F.col("dag_id"), options.deny)
    dags = dags.filter(is_allowed)
    batches = [
        scheduler_records.dag_records(dags, options.tags),
        scheduler_records.task_records(dags),
    ]
    if options.executions:
        batches.append(
            scheduler_records.execution_records(
                run_instances(events.filter(is_allowed))
            )
        )
    published_df = log.append_records(union_changes(*batches), PRODUCER, label)

    kind = F.when(scheduler_records.is_run_record(), "run").otherwise(
        infer_urn_kind(F.col("urn"))
    )
    count_exprs = {
        f"{name}_records": F.count_if(kind == name) for name in ("flow", "job", "run")
    }
    report = collect_aggregates(published_df, **count_exprs, total_records=F.count("*"))
    return finish(
        "Scheduler ingest", scheduler_records.scheduler_entities(published_df), report
    )
