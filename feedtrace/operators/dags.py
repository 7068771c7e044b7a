"""The scheduler's DAG definitions: tasks, their dependencies and tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import DEFAULT_ENVIRONMENT
from feedtrace.functions.arrays import distinct_non_null
from feedtrace.functions.urns import dag_urn

TASKS_PER_SHARD = 1000


def dag_tasks(dags: DataFrame) -> DataFrame:
    """Return one row per task entry with a non-null ID, keeping duplicates."""
    return dags.select("dag_id", F.inline("tasks")).dropna(subset=["task_id"])


def sync_tasks(dags: DataFrame) -> DataFrame:
    """Return the distinct tasks that trigger a sync."""
    return (
        dag_tasks(dags)
        .filter("task_type = 'sync'")
        .select("dag_id", "task_id")
        .distinct()
    )


def task_edges(dags: DataFrame, tasks_per_shard: int = TASKS_PER_SHARD) -> DataFrame:
    """Return each DAG's task dependencies. Every task in a stage is upstream of every task in the next stage.

    The join is salted with a shard key so that a very wide DAG's edges are not all produced by one Spark task.
    """
    tasks = (
        dags.withColumn("shards", F.ceil(F.size("tasks") / tasks_per_shard))
        .select("dag_id", "shards", F.inline(F.array_distinct("tasks")))
        .dropna(subset=["task_id", "stage"])
    )
    upstream = tasks.selectExpr(
        "dag_id",
        "bigint(stage) + 1 AS stage",
        "pmod(xxhash64(task_id), shards) AS shard",
        "task_id AS upstream_task",
    )
    downstream = tasks.selectExpr(
        "dag_id",
        "bigint(stage) AS stage",
        "explode(sequence(0, shards - 1)) AS shard",
        "task_id AS downstream_task",
    )
    edges = upstream.join(downstream, ["dag_id", "stage", "shard"])
    return edges.select("dag_id", "upstream_task", "downstream_task").distinct()


def flow_tags(dags: DataFrame, environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Return each DAG's distinct, non-empty tags, keyed by flow URN."""
    tags = F.array_remove(distinct_non_null("tags"), "")
    return dags.select(
        dag_urn("dag_id", environment).alias("flow_urn"), F.explode(tags).alias("tag")
    )
