"""Warehouse plans: catalog crawling, column and view lineage, and table matching."""

from pyspark.sql import DataFrame, SparkSession

from feedtrace.jobs.warehouse_crawl import CrawlScope, crawl_warehouse
from feedtrace.operators import cross_tool, similarity, views, warehouse
from feedtrace.operators.catalog import schema_drift
from feedtrace.plans.folders import open_change_log, resolve_output_folder
from feedtrace.runtime import union_all
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.tables import read_table, read_tables

NEWS_SCOPE = CrawlScope(projects=("wh-prod", "wh-labs"), allow=("news", "stg_news"))


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_tables")


def warehouse_catalog_crawl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Publish the tables, views, columns and lineage of the news datasets, and return one row per crawled column."""
    output = resolve_output_folder(spark, output)
    return crawl_warehouse(
        _tables(spark, data_dir),
        NEWS_SCOPE,
        output,
        open_change_log(spark, output, change_log),
    ).rows


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive column-level lineage from the column mappings declared by built tables."""
    return warehouse.column_lineage(_tables(spark, data_dir))


def column_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every derived column back to its root source columns."""
    return cross_tool.column_provenance(column_lineage(spark, data_dir))


def column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the broken columns and potentially affected views for each dropped column or data type change."""
    drift = union_all(
        map(schema_drift, read_tables(spark, data_dir, "change_log", "schema_log"))
    )
    return cross_tool.column_impact(drift, _tables(spark, data_dir))


def view_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source tables of each manually defined view, and flag those that no longer exist."""
    tables = _tables(spark, data_dir)
    return views.view_table_lineage(tables, tables)


def match_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loader outputs, model sources and warehouse tables into one entity per table."""
    loader = LoaderSnapshot.from_tables(spark, data_dir)
    nodes = read_table(spark, data_dir, "build_nodes")
    return warehouse.reconcile_tables(loader, nodes, _tables(spark, data_dir))


def similar_schemas(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find candidate duplicate or sibling tables by schema similarity, regardless of table name."""
    return similarity.similar_schemas(_tables(spark, data_dir), threshold)


def broken_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared column mappings that reference a table or column that no longer exists."""
    return warehouse.find_broken_column_lineage(
        column_lineage(spark, data_dir), _tables(spark, data_dir)
    )


def unused_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw tables that are still being loaded but have no downstream consumers."""
    loader = LoaderSnapshot.from_tables(spark, data_dir)
    nodes = read_table(spark, data_dir, "build_nodes")
    return warehouse.find_unused_raw_tables(loader, nodes, _tables(spark, data_dir))
