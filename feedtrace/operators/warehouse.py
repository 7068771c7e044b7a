"""Operators over the warehouse information schema: tables, columns and declared lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import (
    distinct_non_null,
    filter_named,
    with_position,
    or_empty,
)
from feedtrace.functions.text import matches_any_prefix
from feedtrace.functions.urns import dataset_urn
from feedtrace.operators.connections import connection_targets
from feedtrace.operators.models import dataset_nodes, model_relations
from feedtrace.operators.views import extract_table_references
from feedtrace.runtime import union_all
from feedtrace.sources.snapshots import LoaderSnapshot

COLUMN_EDGE = ("src_table", "src_column", "dst_table", "dst_column")


def filter_datasets(
    tables: DataFrame, projects: Sequence[str], allow_patterns: Sequence[str]
) -> DataFrame:
    """Filter to tables in ``projects`` whose dataset prefix matches any of ``allow_patterns``, ignoring case."""
    return tables.filter(
        F.col("project").isin(list(projects))
        & matches_any_prefix(F.col("dataset"), allow_patterns)
    )


def describe_tables(tables: DataFrame) -> DataFrame:
    """Add ``dataset_urn``, named ``columns`` with positions, and declared ``upstream_tables`` minus self-references."""
    return tables.withColumns(
        {
            "dataset_urn": dataset_urn("table_id"),
            "columns": filter_named(with_position("table_columns", "column_no")),
            "upstream_tables": F.array_remove(
                distinct_non_null("column_map.src_table"), F.col("table_id")
            ),
        }
    )


def scan_warehouse_catalog(tables: DataFrame) -> DataFrame:
    """Return one row per table column. A table without columns produces a single row with ``column_no`` 0."""
    return (
        describe_tables(tables)
        .select(
            "dataset_urn",
            "kind",
            F.size("upstream_tables").alias("upstream_tables"),
            F.inline_outer("columns"),
        )
        .fillna({"column_no": 0})
        .selectExpr(
            "dataset_urn",
            "column_no",
            "kind",
            "name AS column_name",
            "data_type",
            "upstream_tables",
        )
    )


def column_lineage(tables: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the distinct column-level lineage edges declared in each table's ``column_map``.

    A ``*`` wildcard on both sides matches the two tables' columns by position, as in a union. Source tables are looked
    up in ``catalog``, which defaults to ``tables``.
    """
    mappings = tables.select(
        F.col("table_id").alias("dst_table"),
        F.col("table_columns.name").alias("dst_names"),
        F.inline(F.array_distinct("column_map")),
    ).dropna(subset=COLUMN_EDGE)
    is_wildcard = (F.col("src_column") == "*") & (F.col("dst_column") == "*")
    sources = (catalog or tables).selectExpr(
        "table_id AS src_table", "table_columns.name AS src_names"
    )
    expanded_edges = (
        mappings.filter(is_wildcard)
        .join(sources, "src_table")
        .select(
            "src_table", "dst_table", F.inline(F.arrays_zip("src_names", "dst_names"))
        )
        .withColumnsRenamed({"src_names": "src_column", "dst_names": "dst_column"})
        .dropna()
    )
    return (
        mappings.filter(~is_wildcard)
        .select(*COLUMN_EDGE)
        .unionByName(expanded_edges)
        .distinct()
    )


def reconcile_tables(
    loader: LoaderSnapshot, nodes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Reconcile loader targets, model sources and warehouse tables, reporting where each table appears.

    A table that is not ``matched`` across all three indicates a gap in cross-tool lineage.
    """
    loader_targets = connection_targets(loader).selectExpr(
        "explode(outlets) AS dataset_urn", "'loader' AS tool"
    )
    model_sources = model_relations(nodes.filter("kind = 'source'")).select(
        "dataset_urn", F.lit("builder").alias("tool")
    )
    warehouse_tables = tables.select(
        dataset_urn("table_id").alias("dataset_urn"), F.lit("warehouse").alias("tool")
    )
    return (
        union_all([loader_targets, model_sources, warehouse_tables])
        .groupBy("dataset_urn")
        .agg(
            F.count_if(F.col("tool") == "loader").alias("connections"),
            F.count_if(F.col("tool") == "builder").alias("source_nodes"),
            F.bool_or(F.col("tool") == "warehouse").alias("in_warehouse"),
        )
        .withColumn(
            "matched", F.expr("connections > 0 AND source_nodes > 0 AND in_warehouse")
        )
    )


def find_broken_column_lineage(column_edges: DataFrame, tables: DataFrame) -> DataFrame:
    """Find edges referencing a missing table or column, meaning the next build will fail or the mapping is stale.

    ``fault`` is the first of ``no_source_table``, ``no_source_column`` and ``no_target_column`` that applies. Column
    names are case-insensitive, as in the warehouse.
    """
    column_names = distinct_non_null(
        F.transform("table_columns.name", lambda name: F.lower(name))
    )
    columns_by_table = tables.select("table_id", column_names)
    failure_reason = (
        F.when(F.isnull("src_names"), "no_source_table")
        .when(~F.array_contains("src_names", F.lower("src_column")), "no_source_column")
        .when(
            ~F.array_contains(or_empty("dst_names"), F.lower("dst_column")),
            "no_target_column",
        )
    )
    return (
        column_edges.join(
            columns_by_table.toDF("src_table", "src_names"), "src_table", "left"
        )
        .join(columns_by_table.toDF("dst_table", "dst_names"), "dst_table", "left")
        .select(*COLUMN_EDGE, failure_reason.alias("fault"))
        .filter("fault IS NOT NULL")
    )


def find_unused_raw_tables(
    loader: LoaderSnapshot, nodes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Find tables that are loaded by active connections but not read by any model, derived table or view.

    Data tests do not count as consumers because they produce no downstream data.
    """
    active_targets = (
        connection_targets(loader)
        .filter("status = 'active'")
        .selectExpr("explode(outlets) AS dataset_urn")
    )
    parent_ids = (
        nodes.filter("kind != 'test'")
        .selectExpr("explode(depends_on) AS node_id")
        .distinct()
    )
    node_refs = (
        dataset_nodes(nodes)
        .join(parent_ids, "node_id", "left_semi")
        .select("dataset_urn")
    )
    table_refs = describe_tables(tables).select(
        F.explode(F.array_union("upstream_tables", extract_table_references()))
    )
    used_urns = node_refs.union(table_refs.select(dataset_urn("col"))).distinct()
    return (
        active_targets.groupBy("dataset_urn")
        .agg(F.count("*").alias("connections"))
        .join(used_urns, "dataset_urn", "left_anti")
    )
