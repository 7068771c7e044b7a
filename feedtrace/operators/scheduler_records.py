"""Catalog change records for the scheduler's DAGs, tasks and runs.

DAGs map to flows and tasks map to jobs. Each run is stored as a separate aspect of its flow or job, so republishing a
run overwrites only that run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtrace.functions.arrays import distinct_non_null
from feedtrace.functions.json import TIMESTAMP_OPTIONS, json_object
from feedtrace.functions.urns import infer_urn_kind, dag_urn, job_urn
from feedtrace.operators.changes import build_aspect_records
from feedtrace.operators.dags import dag_tasks, task_edges
from feedtrace.runtime import union_all

RUN_ASPECT_PREFIX = "run/"

_RUN_SCHEMA = "run_id string, try_number int, started_at timestamp, ended_at timestamp, status string"


def dag_records(dags: DataFrame, with_tags: bool = True) -> DataFrame:
    """Build change records with each DAG's name and, optionally, its distinct non-empty tags."""
    tags = (
        {
            "tags": json_object(
                tags=F.sort_array(F.array_remove(distinct_non_null("tags"), ""))
            )
        }
        if with_tags
        else {}
    )
    return dags.select(
        F.inline(
            build_aspect_records(
                dag_urn("dag_id"), info=json_object(name="dag_id"), **tags
            )
        )
    )


def task_records(dags: DataFrame) -> DataFrame:
    """Build change records with each task's name and lineage, listing the previous stage's tasks as upstreams."""
    flow_urn = dag_urn("dag_id")
    edges = task_edges(dags).withColumnRenamed("downstream_task", "task_id")
    tasks = (
        union_all([dag_tasks(dags).select("dag_id", "task_id"), edges])
        .groupBy("dag_id", "task_id")
        .agg(
            F.sort_array(F.collect_set(job_urn(flow_urn, "upstream_task"))).alias(
                "upstreams"
            )
        )
    )
    payloads = {
        "info": json_object(name="task_id"),
        "lineage": json_object(upstreams="upstreams"),
    }
    return tasks.select(
        F.inline(build_aspect_records(job_urn(flow_urn, "task_id"), **payloads))
    )


def execution_records(executions: DataFrame) -> DataFrame:
    """Build a change record with the start time, end time and status of each DAG run and task attempt."""
    flow_urn = dag_urn("dag_id")
    return executions.select(
        F.coalesce(job_urn(flow_urn, "task_id"), flow_urn).alias("urn"),
        F.format_string(f"{RUN_ASPECT_PREFIX}%s/%s", "try_number", "run_id").alias(
            "aspect"
        ),
        json_object(
            **{name: name for name in StructType.fromDDL(_RUN_SCHEMA).names}
        ).alias("payload"),
    )


def is_run_record() -> Column:
    """Return a predicate that matches the records produced by :func:`execution_records`."""
    return F.col("aspect").startswith(RUN_ASPECT_PREFIX)


def scheduler_entities(records: DataFrame) -> DataFrame:
    """Parse change records into one row per flow, job and run. Expects one record per URN and aspect."""
    runs = records.filter(is_run_record()).select(
        F.lit("run").alias("entity_kind"),
        "urn",
        F.inline(F.array(F.from_json("payload", _RUN_SCHEMA, TIMESTAMP_OPTIONS))),
    )
    payload = F.from_json(
        "payload", "name string, tags array<string>, upstreams array<string>"
    )
    flows_and_jobs = (
        records.filter(~is_run_record())
        .select("urn", F.inline(F.array(payload)))
        .groupBy(infer_urn_kind(F.col("urn")).alias("entity_kind"), "urn")
        .agg(
            F.max("name").alias("name"),
            *(
                F.max(F.array_join(name, ";")).alias(name)
                for name in ("tags", "upstreams")
            ),
        )
    )
    return union_all([flows_and_jobs, runs]).select(
        "entity_kind",
        "urn",
        "run_id",
        "try_number",
        "name",
        "tags",
        "upstreams",
        "started_at",
        "ended_at",
        "status",
    )
