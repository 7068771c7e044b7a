"""Plans for the catalog: the change stream, stored metadata and user-facing views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.dates import utc
from feedtrace.jobs import catalog_tables
from feedtrace.jobs.catalog_refresh import ToolSnapshots, refresh_catalog
from feedtrace.operators import catalog, changes, identity
from feedtrace.plans.folders import open_change_log, resolve_output_folder
from feedtrace.plans.warehouse import NEWS_SCOPE
from feedtrace.sources.change_log import decode_messages
from feedtrace.sources.tables import read_table, stream_table
from feedtrace.streaming.changes import ChangeConsumer, stream_changes

_VALUE = ("urn", "aspect", "payload", "emitted_at", "seq")


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def catalog_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
) -> DataFrame:
    """Ingest scheduler, loader, model and warehouse metadata via one change log; return one row per catalog entity."""
    output = resolve_output_folder(spark, output)
    snapshots = ToolSnapshots.from_tables(spark, data_dir)
    return refresh_catalog(
        snapshots, NEWS_SCOPE, output, open_change_log(spark, output, change_log)
    ).rows


def change_stream_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream change records as keyed messages to a file-backed topic and return the decoded messages."""
    output = resolve_output_folder(spark, output)
    records = stream_table(spark, data_dir, "change_log")
    topic_path = f"{output}/topic"
    stream_changes(
        records, f"{output}/checkpoint", "parquet", {"path": topic_path}
    ).awaitTermination()
    return decode_messages(
        spark.read.schema("key string, value string").parquet(topic_path)
    )


def change_stream_consume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change stream to the catalog's current metadata, quarantining undecodable records."""
    consumer = ChangeConsumer(
        spark, resolve_output_folder(spark, output), stop_on_undecodable=False
    )
    return consumer.catch_up(stream_table(spark, data_dir, "change_log")).select(
        *_VALUE, "producer"
    )


def current_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog's current metadata from the full change log in one batch, without materializing it."""
    return changes.current_metadata(_read_change_log(spark, data_dir)).select(
        *_VALUE, "producer"
    )


def metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_from: datetime = utc("2026-03-16"),
) -> DataFrame:
    """Load metadata emitted before ``batch_from``, upsert the remaining records, and report each row's merge action."""
    records = _read_change_log(spark, data_dir)
    in_batch = F.col("emitted_at") >= F.lit(batch_from)
    table = catalog_tables.metadata_table(spark, resolve_output_folder(spark, output))
    table.upsert(changes.decodable(records.filter(~in_batch)))
    return catalog_tables.merge_metadata(table, records.filter(in_batch)).select(
        *_VALUE, "action"
    )


def retain_versions(
    spark: SparkSession, data_dir: str, output: str | None = None, versions: int = 3
) -> DataFrame:
    """Write a compacted log that retains only the latest versions of each entity's aspects."""
    compacted = catalog_tables.compact_log(
        _read_change_log(spark, data_dir),
        resolve_output_folder(spark, output),
        versions,
    )
    return compacted.select(
        "urn", "aspect", "version_no", "seq", "emitted_at", "payload"
    )


def ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each producer's change records by entity kind and in total."""
    return changes.ingestion_report(_read_change_log(spark, data_dir))


def noisy_entities(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: entities that account for a large share of an aspect's change records."""
    return changes.noisy_entities(_read_change_log(spark, data_dir), share)


def split_urns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct URN in the change log and parse it into its fields."""
    return identity.split_urns(
        _read_change_log(spark, data_dir).select("urn").distinct()
    )


def browse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities under each folder of the catalog's browse tree."""
    return identity.browse_counts(_read_change_log(spark, data_dir))


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one catalog profile per entity from its current aspects."""
    return catalog.build_entity_profiles(_read_change_log(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added columns, dropped columns and type changes between consecutive versions of each dataset's schema."""
    return catalog.schema_drift(_read_change_log(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog, description and ownership coverage for the tables in each warehouse dataset."""
    return catalog.catalog_coverage(
        read_table(spark, data_dir, "warehouse_tables"),
        _read_change_log(spark, data_dir),
    )
