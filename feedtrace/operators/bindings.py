"""Bindings map a scheduler task to the loader connection it triggers. Neither tool stores this mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import (
    BINDING_KEYS,
    DEFAULT_ENVIRONMENT,
    DEFAULT_SERVER_URL,
    LOADER_PLATFORM,
    SCHEDULER_PLATFORM,
    SERVER_KEY,
)
from feedtrace.functions.arrays import distinct_non_null
from feedtrace.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from feedtrace.functions.text import slug
from feedtrace.functions.urls import connection_url, extract_origin
from feedtrace.functions.urns import flow_urn, is_valid_urn_field, job_urn
from feedtrace.operators.connections import connection_targets
from feedtrace.operators.dags import sync_tasks
from feedtrace.operators.groups import join_summary
from feedtrace.sources.snapshots import LoaderSnapshot


def validate_bindings(bindings: DataFrame) -> DataFrame:
    """Apply defaults to each binding and list its validation errors in ``errors``. Defaults only replace nulls."""
    with_defaults = bindings.withColumns(
        {
            "server_url": F.coalesce(SERVER_KEY, F.lit(DEFAULT_SERVER_URL)),
            "environment": F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT)),
        }
    )
    field_errors = F.array(
        *(F.when(F.isnull(key), f"missing:{key}") for key in BINDING_KEYS),
        *(
            F.when(~is_valid_urn_field(F.col(key)), f"bad:{key}")
            for key in (*BINDING_KEYS, "environment")
        ),
        F.when(~F.col("server_url").rlike(r"\Ahttps?://"), f"bad:{SERVER_KEY}"),
    )
    unknown_key_errors = F.transform(
        distinct_non_null("extra_keys"), lambda key: F.concat(F.lit("unknown:"), key)
    )
    errors = F.array_join(F.sort_array(F.concat(field_errors, unknown_key_errors)), ";")
    return (
        with_defaults.select(
            "binding_id",
            *BINDING_KEYS,
            "server_url",
            "environment",
            errors.alias("errors"),
        )
        .withColumn("is_valid", F.col("errors") == "")
        .withColumnsRenamed(BINDING_KEYS)
    )


def resolve_bindings(bindings: DataFrame, loader: LoaderSnapshot) -> DataFrame:
    """Resolve each binding to a sync job that links its task to the tables it writes.

    Returns one row per binding, with ``status`` set to ``ok``, ``invalid``, ``no_connection``, ``no_destination`` or
    ``no_workspace``. Job columns (see :mod:`feedtrace.operators.sync_jobs`) are only populated for ``ok`` rows, so
    one broken binding does not block the others.
    """
    flows = loader.workspaces.select(
        "workspace_id", slug(F.col("workspace_name")).alias("flow_name")
    )
    connections = (
        connection_targets(loader).drop("status").join(flows, "workspace_id", "left")
    )
    status = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.isnull("has_destination"), "no_connection")
        .when(~F.col("has_destination"), "no_destination")
        .when(F.isnull("flow_name") | (F.col("flow_name") == ""), "no_workspace")
        .otherwise("ok")
    )
    loader_flow_urn = flow_urn(LOADER_PLATFORM, "flow_name", "environment")
    job_columns = {
        "flow_urn": loader_flow_urn,
        "flow_name": F.col("flow_name"),
        "job_urn": job_urn(loader_flow_urn, "connection_id"),
        "job_name": F.col("task_id"),
        "url": connection_url(
            extract_origin("server_url"), "workspace_id", "connection_id"
        ),
        "upstream_urn": job_urn(
            flow_urn(SCHEDULER_PLATFORM, "dag_id", "environment"), "task_id"
        ),
        "outlets": F.col("outlets"),
    }
    return (
        validate_bindings(bindings)
        .join(connections, "connection_id", "left")
        .withColumn("status", status)
        .select(
            "binding_id",
            "status",
            "errors",
            *BINDING_KEYS.values(),
            *(
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in job_columns.items()
            ),
        )
    )


def get_resolved_jobs(bindings: DataFrame, loader: LoaderSnapshot) -> DataFrame:
    """Return the rows of :func:`resolve_bindings` with status ``ok``."""
    return resolve_bindings(bindings, loader).filter("status = 'ok'")


def sync_task_coverage(dags: DataFrame, bindings: DataFrame) -> DataFrame:
    """Reconcile sync tasks with bindings, flagging ``unbound`` tasks and ``dangling`` bindings with no sync task."""
    task_keys = ["dag_id", "task_id"]
    binding_counts = (
        bindings.withColumnsRenamed(BINDING_KEYS)
        .dropna(subset=task_keys)
        .groupBy(*task_keys)
        .agg(
            F.count("*").alias("bindings"),
            F.count_distinct("connection_id").alias("connections"),
        )
    )
    status = (
        F.when(F.isnull("bindings"), "unbound")
        .when(F.isnull("listed"), "dangling")
        .otherwise("linked")
    )
    return (
        sync_tasks(dags)
        .withColumn("listed", F.lit(True))
        .join(binding_counts, task_keys, "full")
        .select(*task_keys, "bindings", "connections", status.alias("status"))
        .fillna({"bindings": 0, "connections": 0})
    )


def raw_table_freshness(
    jobs: DataFrame, events: DataFrame, stale_after_seconds: int = 72 * SECONDS_PER_HOUR
) -> DataFrame:
    """Report each raw table's freshness based on the last successful run of its upstream tasks.

    Age is measured against the latest event rather than the wall clock, so replays are deterministic.
    """
    task_keys = ["dag_id", "task_id"]
    last_successes = (
        events.filter("state = 'success'")
        .groupBy(*task_keys)
        .agg(F.max("event_ts").alias("succeeded_at"))
    )
    age_micros = micros_between(
        "last_success_at", events.agg(F.max("event_ts")).scalar()
    )
    is_stale = age_micros > stale_after_seconds * MICROS_PER_SECOND
    status = (
        F.when(F.isnull("last_success_at"), "never")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    task_outlets = jobs.select(
        *task_keys, F.explode("outlets").alias("dataset_urn")
    ).distinct()
    return (
        join_summary(task_outlets, last_successes, task_keys, "left")
        .groupBy("dataset_urn")
        .agg(
            F.count("*").alias("tasks"), F.max("succeeded_at").alias("last_success_at")
        )
        .withColumn("status", status)
    )
