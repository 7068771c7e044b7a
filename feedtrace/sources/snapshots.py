"""Read loader snapshots: connections and the workspaces, sources and destinations they reference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.json import as_text, try_parse_fields
from feedtrace.sources.tables import SCHEMAS, read_tables

# Allowlist of configuration keys per resource kind. Other keys, including secrets, are never extracted as columns.
CONFIGURATION_KEYS = {
    "workspace": (),
    "source": ("url",),
    "destination": ("project_id", "dataset_id", "dataset_location"),
}


def scan_sync_metadata(resources_df: DataFrame, kind: str) -> DataFrame:
    """Select resources of one kind as ``<kind>_id``, ``<kind>_name``, ``<kind>_type`` and their configuration keys."""
    config_keys = CONFIGURATION_KEYS[kind]
    filtered_df = resources_df.filter(F.col("kind") == kind)
    identity_cols = [
        F.col("resource_id").alias(f"{kind}_id"),
        F.col("name").alias(f"{kind}_name"),
    ]
    if not config_keys:
        return filtered_df.select(*identity_cols)
    # A generator stops the optimizer from inlining the JSON parsing into downstream filters.
    parsed_df = filtered_df.select(
        "*", F.inline_outer(F.array(try_parse_fields("configuration", *config_keys)))
    )
    return parsed_df.select(
        *identity_cols,
        F.col("connector_type").alias(f"{kind}_type"),
        *(as_text(F.col(key)).alias(key) for key in config_keys),
    )


@dataclass(frozen=True)
class LoaderSnapshot:
    """A point-in-time snapshot of the loader's ``sync_connections`` and ``sync_resources`` tables."""

    connections: DataFrame
    resources: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "LoaderSnapshot":
        """Read both tables from a directory of Parquet tables."""
        return cls(*read_tables(spark, data_dir, "sync_connections", "sync_resources"))

    @classmethod
    def from_json(
        cls, spark: SparkSession, connections_path: str, resources_path: str
    ) -> "LoaderSnapshot":
        """Read JSON Lines exports. Fail on a malformed record, which would otherwise look like a deleted resource."""

        def read_export(table_name: str, path: str) -> DataFrame:
            return spark.read.schema(SCHEMAS[table_name]).json(path, mode="FAILFAST")

        return cls(
            read_export("sync_connections", connections_path),
            read_export("sync_resources", resources_path),
        )

    @property
    def workspaces(self) -> DataFrame:
        return scan_sync_metadata(self.resources, "workspace")

    @property
    def sources(self) -> DataFrame:
        return scan_sync_metadata(self.resources, "source").withColumnRenamed(
            "url", "source_url"
        )

    @property
    def destinations(self) -> DataFrame:
        return scan_sync_metadata(self.resources, "destination")
