"""Loader plans: connection metadata, lineage from bindings and manifests, and coverage and drift checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.jobs import sync_lineage
from feedtrace.operators import bindings, connections, manifests, sync_jobs
from feedtrace.plans.folders import open_change_log, resolve_output_folder
from feedtrace.runtime import checkpoint
from feedtrace.sources.manifests import scan_manifests
from feedtrace.sources.snapshots import LoaderSnapshot, scan_sync_metadata
from feedtrace.sources.tables import read_table, read_tables


def _read_bindings_and_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LoaderSnapshot]:
    return read_table(spark, data_dir, "sync_bindings"), LoaderSnapshot.from_tables(
        spark, data_dir
    )


def connection_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every connection's streams with its source, destination and workspace."""
    return connections.connection_inventory(LoaderSnapshot.from_tables(spark, data_dir))


def stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stream's target warehouse table, or report why it cannot be resolved."""
    streams_df = connections.stream_tables(LoaderSnapshot.from_tables(spark, data_dir))
    return streams_df.select("connection_id", "stream_no", "table_id", "error")


def workspace_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify workspace names into flow IDs and flag empty or colliding slugs."""
    return connections.workspace_slugs(
        scan_sync_metadata(read_table(spark, data_dir, "sync_resources"), "workspace")
    )


def table_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables written by more than one active stream."""
    return connections.find_table_write_conflicts(
        LoaderSnapshot.from_tables(spark, data_dir)
    )


def validate_bindings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply binding defaults, report validation errors, and store valid and invalid bindings separately."""
    valid_df, invalid_df = sync_lineage.validate_and_store_bindings(
        read_table(spark, data_dir, "sync_bindings"),
        resolve_output_folder(spark, output),
    )
    return valid_df.union(invalid_df).select(
        "binding_id", "server_url", "environment", "errors", "is_valid"
    )


def sync_lineage_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
    binding_id: int | None = None,
) -> DataFrame:
    """Register each bound connection as a job linking its task to its tables; return one row per binding and table."""
    output = resolve_output_folder(spark, output)
    result = sync_lineage.ingest_sync_lineage(
        *_read_bindings_and_snapshot(spark, data_dir),
        output,
        open_change_log(spark, output, change_log),
        binding_id
    )
    job_columns = ("flow_urn", "job_urn", "job_name", "url", "upstream_urn")
    return result.rows.select(
        "binding_id",
        "status",
        *job_columns,
        F.explode_outer("outlets").alias("outlet_urn")
    )


def sync_change_records(
    spark: SparkSession, data_dir: str, change_log: str | None = None
) -> DataFrame:
    """Build flow and job change records for each registered binding and append them to the change log as one batch."""
    records_df = sync_jobs.change_records(
        checkpoint(
            bindings.get_resolved_jobs(*_read_bindings_and_snapshot(spark, data_dir))
        )
    )
    open_change_log(spark, resolve_output_folder(spark, None), change_log).publish(
        records_df, sync_lineage.PRODUCER
    )
    return records_df.select(
        "binding_id", "urn", "aspect", "entity_kind", "payload", "edge_count"
    )


def flow_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loader's flows: one per workspace and environment with a registered connection."""
    return sync_jobs.flow_entities(
        bindings.get_resolved_jobs(*_read_bindings_and_snapshot(spark, data_dir))
    )


def job_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loader's jobs, deduplicated by URN, with their parent flow and URL."""
    return sync_jobs.job_entities(
        bindings.get_resolved_jobs(*_read_bindings_and_snapshot(spark, data_dir))
    )


def manifest_lineage_emit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Validate hand-written manifests and publish a flow per valid manifest and a job per declared connection."""
    output = resolve_output_folder(spark, output)
    result = sync_lineage.emit_manifest_lineage(
        read_table(spark, data_dir, "sync_manifests"),
        output,
        open_change_log(spark, output, change_log),
    )
    return result.rows.drop("flow_name")


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the lineage declared in manifests and the tables the connections write."""
    manifests_df = scan_manifests(read_table(spark, data_dir, "sync_manifests"))
    return manifests.detect_manifest_drift(
        manifests_df, LoaderSnapshot.from_tables(spark, data_dir)
    )


def sync_task_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sync tasks without a binding and bindings without a matching sync task."""
    return bindings.sync_task_coverage(
        *read_tables(spark, data_dir, "dag_defs", "sync_bindings")
    )


def raw_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's last successful sync time and whether the table is stale."""
    jobs_df = bindings.get_resolved_jobs(*_read_bindings_and_snapshot(spark, data_dir))
    return bindings.raw_table_freshness(
        jobs_df, read_table(spark, data_dir, "run_events")
    )
