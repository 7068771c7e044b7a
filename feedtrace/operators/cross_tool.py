"""Cross-tool lineage from scheduler task to sync job to raw table to model, including column-level lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.urns import dag_urn, job_urn, extract_table_id
from feedtrace.operators.changes import CHANGE_ORDER
from feedtrace.operators.dags import task_edges
from feedtrace.operators.graph import Graph, closure, reach, shared_closure
from feedtrace.operators.groups import latest_per_key
from feedtrace.operators.identity import split_urns
from feedtrace.operators.models import table_lineage
from feedtrace.operators.sync_jobs import sync_edges
from feedtrace.operators.views import view_dependencies
from feedtrace.operators.warehouse import column_lineage
from feedtrace.runtime import checkpoint_to_parquet, union_all

# The lineage path is task -> sync job -> raw table.
HOPS_TO_RAW_TABLE = 2


def task_lineage_edges(dags: DataFrame) -> DataFrame:
    """Return the distinct edges between the job URNs of consecutive tasks."""
    flow_urn = dag_urn("dag_id")
    endpoints = job_urn(flow_urn, "upstream_task").alias("src"), job_urn(
        flow_urn, "downstream_task"
    ).alias("dst")
    return (
        task_edges(dags).select(*endpoints, F.lit("precedes").alias("kind")).distinct()
    )


def model_lineage_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct edges between the dataset URNs of models and their inputs."""
    return (
        table_lineage(nodes)
        .selectExpr("src_urn AS src", "dst_urn AS dst", "'derives' AS kind")
        .distinct()
    )


def end_to_end_edges(dags: DataFrame, jobs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Union the lineage edges of all three tools. They form one graph because the tools use the same table URNs."""
    return union_all(
        [task_lineage_edges(dags), sync_edges(jobs), model_lineage_edges(nodes)]
    )


def graph_entities(edges: DataFrame) -> DataFrame:
    """Return one row per distinct source or destination URN, parsed into its fields."""
    return split_urns(
        edges.select(F.explode(F.array("src", "dst")).alias("urn")).distinct()
    )


def task_dataset_reach(jobs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the raw tables and models downstream of each sync task, with the shortest path length in ``hops``."""
    raw_tables = jobs.select(
        F.col("upstream_urn").alias("task_urn"), F.explode("outlets").alias("vertex")
    )
    reachable = shared_closure(
        Graph(model_lineage_edges(nodes).drop("kind")), raw_tables
    )
    return reachable.selectExpr(
        "task_urn", "vertex AS dataset_urn", f"depth + {HOPS_TO_RAW_TABLE} AS hops"
    )


def column_provenance(column_edges: DataFrame) -> DataFrame:
    """Trace each derived column to its root columns, which have no upstream columns."""
    graph = _column_graph(column_edges)
    roots = graph.edges.select("src").join(
        graph.edges.selectExpr("dst AS src"), "src", "left_anti"
    )
    return (
        reach(graph, roots)
        .filter("depth > 0")
        .selectExpr(
            "vertex.*",
            "start.table_id AS root_table",
            "start.column_name AS root_column",
            "depth",
        )
    )


def column_impact(drift: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the impact, with ``depth``, of the latest drop or type change of each warehouse column in ``drift``.

    The impact covers the column itself and all downstream columns. A manually created view declares no columns, so
    it is reported as a whole, with a null ``column_name``, if it reads an affected table or view.
    """
    start_vertex = F.struct(
        extract_table_id("urn").alias("table_id"),
        F.col("field_name").alias("column_name"),
    )
    breaking_drift = drift.filter("change != 'added'").select(
        start_vertex.alias("start"), "urn", "change", *CHANGE_ORDER
    )
    breaking_drift = breaking_drift.filter("start.table_id IS NOT NULL")
    latest_changes = checkpoint_to_parquet(
        latest_per_key(breaking_drift, ["start"], [*CHANGE_ORDER, "change"])
    )

    columns = reach(
        _column_graph(column_lineage(tables)), latest_changes.select("start")
    )
    view_graph = Graph(
        view_dependencies(tables).selectExpr("src_table AS src", "view_id AS dst")
    )
    frontier = columns.groupBy("start", F.col("vertex.table_id").alias("vertex")).agg(
        F.expr("min(depth) + 1 AS depth")
    )
    views = closure(view_graph, view_graph.step(frontier)).withColumnRenamed(
        "vertex", "table_id"
    )
    return (
        union_all([columns.select("start", "vertex.*", "depth"), views])
        .join(latest_changes, "start")
        .join(tables.select("table_id", "kind"), "table_id", "left")
        .withColumn("field_name", F.col("start.column_name"))
        .select(
            "urn",
            "field_name",
            "change",
            "emitted_at",
            "table_id",
            "column_name",
            "kind",
            "depth",
        )
    )


def _column_graph(column_edges: DataFrame) -> Graph:
    edges = column_edges.selectExpr(
        "struct(src_table AS table_id, src_column AS column_name) AS src",
        "struct(dst_table AS table_id, dst_column AS column_name) AS dst",
    )
    return Graph(edges.filter("src != dst"))
