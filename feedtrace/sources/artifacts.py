"""Read and write model build metadata as JSON documents in the ``manifest``, ``catalog`` and ``run_results`` subfolders.

A manifest holds one package's ``nodes`` by id, a catalog holds one dataset's ``tables`` by id, and a run result lists
one invocation's ``results``. Entries use the fields of ``build_nodes``, ``warehouse_tables`` and ``build_results``.
The model builder's native output files are read by :mod:`feedtrace.sources.builder_files`.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from feedtrace.functions.arrays import filter_named, with_position, or_empty
from feedtrace.functions.json import STRICT_JSON_OPTIONS, json_object
from feedtrace.runtime import checkpoint, run_concurrently, union_all
from feedtrace.sources.tables import SCHEMAS, read_tables


class _ArtifactSpec(NamedTuple):
    folder: str
    table: str
    document_key: str
    member: str
    entry_key: str | None


_ARTIFACT_SPECS = (
    _ArtifactSpec("manifest", "build_nodes", "package", "nodes", "node_id"),
    _ArtifactSpec("catalog", "warehouse_tables", "dataset", "tables", "table_id"),
    _ArtifactSpec("run_results", "build_results", "invocation_id", "results", None),
)


@dataclass(frozen=True)
class BuildArtifacts:
    """Metadata from a model build: nodes, warehouse tables and run results."""

    nodes: DataFrame
    tables: DataFrame
    results: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "BuildArtifacts":
        """Load build artifacts from a directory of Parquet tables."""
        return cls(
            *read_tables(spark, data_dir, *(spec.table for spec in _ARTIFACT_SPECS))
        )

    def listing(self) -> DataFrame:
        """Return one row per node, named column and result, with the id of its parent document."""
        nodes = self.nodes.select(
            F.lit("node"),
            "package",
            "node_id",
            "name",
            "kind",
            F.size(F.array_compact(or_empty("depends_on"))),
        )
        columns = self.tables.select(
            "*", F.inline(filter_named(with_position("table_columns", "position")))
        ).select(
            F.lit("column"), "dataset", "table_id", "name", "data_type", "position"
        )
        results = self.results.selectExpr(
            "'result'", "invocation_id", "node_id", "NULL", "status", "execution_ms"
        )
        rows = nodes.union(columns).union(results)
        return rows.toDF(
            "row_type", "document_id", "object_id", "name", "detail", "amount"
        )


def write_build_artifacts(artifacts: BuildArtifacts, folder: str) -> None:
    """Write one document per package, dataset and invocation as JSON Lines. The output subfolders must not exist."""

    def write_artifact(spec: _ArtifactSpec) -> None:
        rows = getattr(artifacts, spec.member)
        key = spec.document_key
        entry = F.struct(*_entry_schema(spec).names)
        if spec.entry_key is None:
            entries = F.collect_set(entry)
        else:
            entries = F.map_from_entries(
                F.collect_list(F.struct(spec.entry_key, entry))
            )
        documents = rows.groupBy(key).agg(entries.alias("entries"))
        documents.select(json_object(**{key: key, spec.member: "entries"})).write.text(
            f"{folder}/{spec.folder}"
        )

    run_concurrently(
        artifacts.nodes.sparkSession,
        *(partial(write_artifact, spec) for spec in _ARTIFACT_SPECS),
    )


def scan_build_artifacts(
    spark: SparkSession, folder: str, one_per_file: bool = False
) -> tuple[BuildArtifacts, DataFrame]:
    """Parse the JSON documents under ``folder``, one per line unless ``one_per_file`` is set. Unknown keys are ignored.

    Returns the parsed artifacts, and the ``artifact`` type, ``file`` and ``text`` of each malformed document.
    """

    def scan_artifact(spec: _ArtifactSpec) -> tuple[DataFrame, DataFrame]:
        documents = checkpoint(
            _parse_artifacts(
                spark.read.text(f"{folder}/{spec.folder}", wholetext=one_per_file), spec
            )
        )
        aliases = ["entry"] if spec.entry_key is None else [spec.entry_key, "entry"]
        rows = (
            documents.filter("text IS NULL")
            .select(spec.document_key, F.explode(spec.member).alias(*aliases))
            .filter("entry IS NOT NULL")
            .select("*", "entry.*")
            .select(*StructType.fromDDL(SCHEMAS[spec.table]).names)
        )
        return rows, documents.filter("text IS NOT NULL").select(
            F.lit(spec.folder).alias("artifact"), "file", "text"
        )

    parsed, malformed = zip(
        *run_concurrently(
            spark, *(partial(scan_artifact, spec) for spec in _ARTIFACT_SPECS)
        )
    )
    return BuildArtifacts(*parsed), union_all(malformed)


def _parse_artifacts(raw_documents: DataFrame, spec: _ArtifactSpec) -> DataFrame:
    """Return each document's ``file`` and parsed fields, plus its raw ``text`` if it is malformed."""
    entry_schema = _entry_schema(spec)
    entries_type = (
        ArrayType(entry_schema)
        if spec.entry_key is None
        else MapType(StringType(), entry_schema)
    )
    document_schema = (
        StructType().add(spec.document_key, "string").add(spec.member, entries_type)
    )
    # Spark stops parsing after the first JSON value, so wrap the document in an outer object to detect trailing text.
    wrapped = F.concat(F.lit('{"document":'), "value", F.lit(',"complete":true}'))
    wrapper_schema = (
        StructType()
        .add("document", document_schema)
        .add("complete", "boolean")
        .add("damaged", "string")
    )
    options = {
        **STRICT_JSON_OPTIONS,
        "timeZone": "UTC",
        "columnNameOfCorruptRecord": "damaged",
    }
    has_required_fields = " AND ".join(
        f"document.{name} IS NOT NULL" for name in document_schema.names
    )
    is_valid = f"complete AND damaged IS NULL AND {has_required_fields}"
    parsed = raw_documents.select(
        "_metadata.file_path",
        "value",
        F.inline_outer(F.array(F.from_json(wrapped, wrapper_schema, options))),
    )
    return parsed.selectExpr(
        "file_path AS file", "document.*", f"if({is_valid}, NULL, value) AS text"
    )


def _entry_schema(spec: _ArtifactSpec) -> StructType:
    fields = StructType.fromDDL(SCHEMAS[spec.table]).fields
    return StructType(
        [
            field
            for field in fields
            if field.name not in (spec.document_key, spec.entry_key)
        ]
    )
