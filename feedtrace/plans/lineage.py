"""Plans for building, updating and traversing the cross-tool lineage graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.dates import utc
from feedtrace.jobs.lineage_graph import build_lineage_graph
from feedtrace.operators import cross_tool, lineage
from feedtrace.operators.bindings import get_resolved_jobs
from feedtrace.operators.catalog import get_current_tags
from feedtrace.plans.folders import resolve_output_folder
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.tables import read_table, read_tables, stream_table
from feedtrace.streaming.changes import LineageGraphUpdater


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def _read_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.lineage_edges(_read_change_log(spark, data_dir))


def _read_tagged_entities(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    return get_current_tags(_read_change_log(spark, data_dir)).filter(
        F.col("tag") == tag
    )


def end_to_end_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write scheduler, loader and model builder lineage as a single graph and return its edges."""
    dags, bindings, nodes = read_tables(
        spark, data_dir, "dag_defs", "sync_bindings", "build_nodes"
    )
    loader = LoaderSnapshot.from_tables(spark, data_dir)
    edges, _ = build_lineage_graph(
        dags, bindings, loader, nodes, resolve_output_folder(spark, output)
    )
    return edges


def task_dataset_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sync task across tools to all of its downstream raw tables and models."""
    bindings, nodes = read_tables(spark, data_dir, "sync_bindings", "build_nodes")
    return cross_tool.task_dataset_reach(
        get_resolved_jobs(bindings, LoaderSnapshot.from_tables(spark, data_dir)), nodes
    )


def lineage_graph_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the edge table from the change stream, writing only the edges that changed."""
    return LineageGraphUpdater(spark, resolve_output_folder(spark, output)).catch_up(
        stream_table(spark, data_dir, "change_log")
    )


def diff_edges(
    spark: SparkSession, data_dir: str, since: datetime = utc("2026-03-16")
) -> DataFrame:
    """Diff the current graph against its state before ``since``, labeling edges as added, removed or kept."""
    previous_edges = lineage.lineage_edges(
        _read_change_log(spark, data_dir).filter(F.col("emitted_at") < F.lit(since))
    )
    return lineage.diff_edges(previous_edges, _read_lineage_edges(spark, data_dir))


def lineage_descendants(
    spark: SparkSession, data_dir: str, tag: str = "deprecated"
) -> DataFrame:
    """List all entities downstream of each entity tagged ``tag``, to assess the impact of removing it."""
    return lineage.find_descendants(
        _read_lineage_edges(spark, data_dir),
        _read_tagged_entities(spark, data_dir, tag),
    )


def lineage_ancestors(
    spark: SparkSession, data_dir: str, tag: str = "certified"
) -> DataFrame:
    """List all entities upstream of each entity tagged ``tag``, including the root sources."""
    return lineage.find_ancestors(
        _read_lineage_edges(spark, data_dir),
        _read_tagged_entities(spark, data_dir, tag),
    )


def tag_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate tags such as ``pii`` downstream, recording the nearest origin entity for each."""
    return lineage.propagate_tags(
        _read_lineage_edges(spark, data_dir),
        get_current_tags(_read_change_log(spark, data_dir)),
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weakly connected components to identify disconnected lineage."""
    return lineage.find_components(
        _read_lineage_edges(spark, data_dir), _read_change_log(spark, data_dir)
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities that form dependency cycles."""
    return lineage.find_cycles(_read_lineage_edges(spark, data_dir))


def lineage_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Score entities by downstream impact (reverse PageRank) to prioritize testing and documentation."""
    return lineage.rank_entities(_read_lineage_edges(spark, data_dir), iterations)


def impact_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of descendants of each entity without enumerating them."""
    return lineage.estimate_impact_sizes(_read_lineage_edges(spark, data_dir))
