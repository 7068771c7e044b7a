"""Hand-written lineage manifests: JSON documents that declare a workspace's connections and their lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.arrays import or_empty
from feedtrace.functions.json import (
    as_list,
    as_text,
    get_string_field,
    try_parse_fields,
)
from feedtrace.functions.urns import is_urn, is_valid_urn_field

# Maps the JSON fields of a connection entry to their output names.
ENTRY_FIELD_MAPPING = {
    "id": "connection_id",
    "name": "job_name",
    "upstream_datajob": "upstream_urn",
    "downstream_dataset": "outlet_urn",
}


def scan_manifests(manifests: DataFrame) -> DataFrame:
    """Parse and validate each manifest's ``body``; unknown keys are ignored.

    Returns one row per manifest, with its workspace, ``environment`` and ``entries``. ``reason`` holds the first
    validation error, or null if there is none. Validation is all-or-nothing, since a partial manifest would produce
    incorrect lineage.
    """

    def parse_entry(value: Column, index: Column) -> Column:
        string_fields = (
            get_string_field(value, field).alias(name)
            for field, name in ENTRY_FIELD_MAPPING.items()
        )
        return F.struct((index + 1).alias("connection_no"), *string_fields)

    def extract_fields(document: Column) -> Column:
        connections = as_list(document["connections"])
        return F.struct(
            document.isNotNull().alias("is_object"),
            (document["connections"].isNull() | connections.isNotNull()).alias(
                "lists_connections"
            ),
            get_string_field(document["workspace"], "id").alias("workspace_id"),
            get_string_field(document["workspace"], "name").alias("flow_name"),
            get_string_field(document["workspace"], "base_url").alias("base_url"),
            as_text(document["environment"]).alias("environment"),
            or_empty(F.transform(connections, parse_entry)).alias("entries"),
        )

    def has_missing_fields(entry: Column) -> Column:
        return F.concat(
            *(entry[name] for name in ENTRY_FIELD_MAPPING.values())
        ).isNull()

    def has_valid_identifiers(entry: Column) -> Column:
        has_valid_urns = is_urn(entry["upstream_urn"], "job") & is_urn(
            entry["outlet_urn"], "dataset"
        )
        return is_valid_urn_field(entry["connection_id"]) & has_valid_urns

    reason = (
        F.when(~F.col("is_object"), "not_a_json_object")
        .when(
            F.concat("workspace_id", "flow_name", "base_url").isNull(),
            "incomplete_workspace",
        )
        .when(F.isnull("environment"), "no_environment")
        .when(~F.col("lists_connections"), "connections_not_a_list")
        .when(F.exists("entries", has_missing_fields), "incomplete_connection")
        .when(
            ~is_valid_urn_field(F.col("flow_name"))
            | ~is_valid_urn_field(F.col("environment")),
            "bad_flow_urn",
        )
        .when(~F.forall("entries", has_valid_identifiers), "bad_connection_urn")
    )
    document = try_parse_fields("body", "workspace", "environment", "connections")
    return (
        manifests.select(
            "manifest_id",
            "body",
            F.inline(F.transform(F.array(document), extract_fields)),
        )
        .withColumn("reason", reason)
        .drop("is_object", "lists_connections")
    )


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one manifest per JSON file into the ``sync_manifests`` schema. The id is a hash of the file path."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("manifest_id"),
        F.col("value").alias("body"),
    )
