"""Schemas and readers for the input tables. Extra columns in the files are ignored."""

from pyspark.sql import DataFrame, SparkSession

from feedtrace.runtime import list_paths

SCHEMAS = {
    "feed_docs": "fetch_id bigint, feed_name string, feed_url string, fetched_at timestamp, xml string",
    "raw_items": """
        raw_id bigint, table_name string, load_id bigint, extracted_at timestamp,
        guid string, title string, author string, link string, published string, description string""",
    "sync_bindings": """
        binding_id bigint, airflow_dag string, airflow_task string, airbyte_connection_id string,
        airbyte_server_url string, environment string, extra_keys array<string>""",
    "sync_connections": """
        connection_id string, name string, status string, source_id string, destination_id string,
        workspace_id string, namespace_definition string, namespace_format string, prefix string,
        streams array<struct<name: string, sync_mode: string, destination_object_name: string, namespace: string>>""",
    "sync_resources": "resource_id string, kind string, name string, connector_type string, configuration string",
    "sync_manifests": "manifest_id bigint, body string",
    "dag_defs": """
        dag_id string, tags array<string>, tasks array<struct<task_id: string, stage: int, task_type: string>>""",
    "run_events": """
        event_id bigint, dag_id string, run_id string, task_id string, try_number int, state string,
        event_ts timestamp, received_at timestamp""",
    "build_nodes": """
        node_id string, kind string, name string, package string, project string, dataset string,
        target_name string, staging_dataset string, layer string, custom_schema string, materialization string,
        path string, description string, depends_on array<string>,
        declared_columns array<struct<name: string, data_type: string, description: string>>,
        meta array<struct<name: string, value: string>>, test_type string, test_column string""",
    "build_results": """
        invocation_id string, node_id string, status string, failures bigint, execution_ms bigint,
        bytes_processed bigint, finished_at timestamp""",
    "warehouse_tables": """
        table_id string, project string, dataset string, table_name string, kind string,
        table_columns array<struct<name: string, data_type: string>>,
        column_map array<struct<dst_column: string, src_table: string, src_column: string>>, view_sql string""",
    "change_log": "seq bigint, urn string, aspect string, payload string, emitted_at timestamp, producer string",
    "build_artifacts": "artifact_id bigint, folder string, file_name string, written_at timestamp, body string",
}
SCHEMAS["schema_log"] = SCHEMAS["change_log"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    if not list_paths(spark, data_dir, f"{name}.parquet"):
        raise FileNotFoundError(f"No table at {table_path(data_dir, name)}.")
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return stream_files(
        spark, table_path(data_dir, "{" + name + "}"), SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession, pattern: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files that match a glob pattern."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"
