"""Read the model builder's output files in their public format.

Each folder is processed independently. Unknown fields are ignored, and fields of the wrong type are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.arrays import or_empty
from feedtrace.functions.json import (
    STRICT_JSON_OPTIONS,
    as_integer,
    as_list,
    as_number,
    as_object,
    as_string_array,
    is_json_object,
    member,
    get_string_field,
)
from feedtrace.operators.groups import latest_per_key

MANIFEST, CATALOG, RUN_RESULTS = FILE_NAMES = (
    "manifest.json",
    "catalog.json",
    "run_results.json",
)

# Combined schema for the three file types. Entries are variants, so a malformed entry does not affect the others.
_FILE_SCHEMA = "metadata variant, sources map<string, variant>, nodes map<string, variant>, results array<variant>"
# Maps output column names to the JSON paths of a manifest node's string fields.
_NODE_STRING_FIELDS = {
    "kind": "resource_type",
    "name": "name",
    "package": "package_name",
    "path": "original_file_path",
    "description": "description",
    "test_type": "test_metadata.name",
    "test_column": "column_name",
}


def read_builder_folders(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read the builder files under ``paths`` into the ``build_artifacts`` schema."""
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "{" + ",".join(FILE_NAMES) + "}",
    }
    return (
        spark.read.format("binaryFile")
        .load(list(paths), **options)
        .select(
            F.xxhash64("path", "modificationTime").alias("artifact_id"),
            F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("written_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        )
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the builder files that are not JSON objects, with a ``reason`` of ``empty`` or ``not_an_object``."""
    reason = F.when(F.col("body") != "", "not_an_object").otherwise("empty")
    return files.filter(
        F.col("file_name").isin(*FILE_NAMES) & ~is_json_object("body")
    ).withColumn("reason", reason)


def scan_builder_files(files: DataFrame) -> DataFrame:
    """Return one row per ``folder`` and manifest ``node_id``, with the node's catalog columns and last run result.

    Only the latest valid file of each type is used per folder. If an id is in both ``nodes`` and ``sources``, ``nodes``
    takes precedence. Entries are exploded right after parsing to distribute a large folder's nodes across tasks.
    """
    valid_files = files.filter(
        F.col("file_name").isin(*FILE_NAMES) & is_json_object("body")
    )
    latest_files = latest_per_key(
        valid_files.select("folder", "file_name", "written_at", "artifact_id", "body"),
        ["folder", "file_name"],
        ["written_at", "artifact_id"],
    )
    parsed = latest_files.select(
        "*", F.inline(F.array(F.from_json("body", _FILE_SCHEMA, STRICT_JSON_OPTIONS)))
    )
    results = F.transform(
        "results",
        lambda result: F.struct(
            get_string_field(result, "unique_id").alias("key"), result.alias("value")
        ),
    )
    entries = F.concat(
        *map(or_empty, (F.map_entries("sources"), F.map_entries("nodes"), results))
    )
    exploded = parsed.select("*", F.posexplode(entries)).selectExpr(
        "*", "col.key AS node_id", "col.value AS entry"
    )

    def get_last_in_file(file_name: str, value: Column) -> Column:
        in_file = F.col("file_name") == file_name
        return F.max_by(F.when(in_file, value), F.when(in_file, F.col("pos")))

    entry = F.col("entry")
    return (
        exploded.filter(F.isnotnull("node_id") & as_object(entry).isNotNull())
        .groupBy("folder", "node_id")
        .agg(
            get_last_in_file(MANIFEST, _node(entry)).alias("node"),
            get_last_in_file(CATALOG, _table(entry)).alias("table"),
            get_last_in_file(RUN_RESULTS, _parse_run_result(entry)).alias("result"),
        )
        .filter("node IS NOT NULL")
        .select("folder", "node_id", "node.*", "table.*", "result.*")
    )


def _node(node: Column) -> Column:
    def parse_declared_column(column: Column) -> Column:
        string_fields = (
            get_string_field(column["value"], name).alias(name)
            for name in ("data_type", "description")
        )
        return F.struct(column["key"].alias("name"), *string_fields)

    def parse_meta_entry(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"), entry["value"].cast("string").alias("value")
        )

    table = F.coalesce(
        *(get_string_field(node, name) for name in ("identifier", "alias", "name"))
    )
    relation = F.concat(
        get_string_field(node, "database"),
        F.lit("."),
        get_string_field(node, "schema"),
        F.lit("."),
        table,
    )
    return F.struct(
        *(
            get_string_field(node, path).alias(name)
            for name, path in _NODE_STRING_FIELDS.items()
        ),
        F.when(get_string_field(node, "resource_type") != "test", relation).alias(
            "relation"
        ),
        as_string_array(member(node, "depends_on.nodes")).alias("depends_on"),
        F.transform(as_object(member(node, "columns")), parse_declared_column).alias(
            "declared_columns"
        ),
        F.transform(as_object(member(node, "meta")), parse_meta_entry).alias("meta"),
    )


def _table(table: Column) -> Column:
    """Parse a catalog entry's columns in index order. Only this library's builds write the ``column_map`` field."""

    def parse_indexed_column(column: Column) -> Column:
        index = as_integer(member(column["value"], "index"))
        definition = F.struct(
            column["key"].alias("name"),
            get_string_field(column["value"], "type").alias("data_type"),
        )
        return F.struct(index.isNull(), index, definition.alias("column"))

    def parse_mapping(entry: Column) -> Column:
        return F.struct(
            *(
                get_string_field(entry, name).alias(name)
                for name in ("dst_column", "src_table", "src_column")
            )
        )

    return F.struct(
        F.sort_array(
            F.transform(as_object(member(table, "columns")), parse_indexed_column)
        )["column"].alias("table_columns"),
        F.transform(as_list(member(table, "column_map")), parse_mapping).alias(
            "column_map"
        ),
    )


def _parse_run_result(result: Column) -> Column:
    def parse_timestamp(value: Column, name: str) -> Column:
        return get_string_field(value, name).try_cast("timestamp")

    completed_at = F.array_max(
        F.transform(
            as_list(member(result, "timing")),
            lambda step: parse_timestamp(step, "completed_at"),
        )
    )
    return F.struct(
        get_string_field(F.col("metadata"), "invocation_id").alias("invocation_id"),
        get_string_field(result, "status").alias("status"),
        as_integer(member(result, "failures")).alias("failures"),
        as_number(member(result, "execution_time")).alias("execution_time"),
        F.coalesce(
            completed_at,
            parse_timestamp(F.col("metadata"), "generated_at"),
            "written_at",
        ).alias("finished_at"),
    )
