"""Maintain the catalog's stored metadata from batches of change records."""

from pyspark.sql import DataFrame, SparkSession

from feedtrace.operators.changes import (
    ASPECT_KEY,
    CHANGE_ORDER,
    decodable,
    newest_records,
    retain_versions,
)
from feedtrace.operators.groups import merge_with_actions
from feedtrace.sources.store import UpsertTable, overwrite_table
from feedtrace.sources.tables import SCHEMAS


def metadata_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores the latest record per entity and aspect."""
    return UpsertTable(spark, path, SCHEMAS["change_log"], newest_records)


def merge_metadata(table: UpsertTable, changes: DataFrame) -> DataFrame:
    """Upsert the decodable records and return the merged table with each record's merge ``action``.

    A newer record replaces the stored one in full, so the merge is idempotent.
    """
    existing_df = table.read()
    return merge_with_actions(
        existing_df,
        table.upsert(decodable(changes)),
        ASPECT_KEY,
        CHANGE_ORDER,
        ["payload"],
    )


def compact_log(changes: DataFrame, output: str, max_versions: int = 3) -> DataFrame:
    """Write and return a compacted log with the latest ``max_versions`` versions per entity and aspect."""
    return overwrite_table(retain_versions(changes, max_versions), output)
