"""Transformations over the model manifest: warehouse relations, dependencies and documentation for each node."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import CODE_BRANCH, CODE_FOLDER, CODE_REPOSITORY
from feedtrace.functions.arrays import distinct_non_null, first_by_name, filter_named
from feedtrace.functions.text import strip
from feedtrace.functions.urns import dataset_urn
from feedtrace.runtime import union_all

# Node kinds that correspond to a warehouse table or view.
DATASET_KINDS = ("model", "source", "seed", "snapshot")


@dataclass(frozen=True)
class CodeLocation:
    """Repository location used to build links to model source files."""

    repository: str = CODE_REPOSITORY
    branch: str = CODE_BRANCH
    folder: str = CODE_FOLDER


@dataclass(frozen=True)
class MetaRule:
    """Rule that maps the meta entry ``name`` to an ``action`` on ``target`` when its value fully matches ``pattern``.

    The ``{value}`` placeholder in the target is replaced with the entry's value.
    """

    name: str
    pattern: str
    action: str
    target: str


STANDARD_META_RULES = (
    MetaRule("has_pii", "(?i)true", "add_tag", "pii"),
    MetaRule("tier", "[123]", "add_tag", "tier_{value}"),
    MetaRule("owner", ".+", "add_owner", "{value}"),
)


def filter_entity_kinds(
    entities: DataFrame, enabled_kinds: Collection[str]
) -> DataFrame:
    """Return the nodes or warehouse tables whose ``kind`` is in ``enabled_kinds``."""
    return entities.filter(F.col("kind").isin(list(enabled_kinds)))


def with_schema_name(nodes: DataFrame) -> DataFrame:
    """Add ``schema_name``, the warehouse dataset that a node is built in.

    Core models use the target dataset and other layers use its staging dataset. Targets other than ``prod`` get a
    ``tmp_`` prefix to isolate development builds from production. A node without a layer may set a custom schema.
    """
    layer_schema = F.concat(
        F.when(F.col("target_name") == "prod", "").otherwise("tmp_"),
        F.when(F.col("layer") == "core", F.col("dataset")).otherwise(
            F.coalesce("staging_dataset", F.concat(F.lit("stg_"), "dataset"))
        ),
    )
    schema = F.when(F.isnull("layer"), F.col("custom_schema")).otherwise(layer_schema)
    return nodes.withColumn(
        "schema_name",
        F.coalesce(F.when(F.col("kind") != "source", strip(schema)), "dataset"),
    )


def model_relations(nodes: DataFrame) -> DataFrame:
    """Add ``schema_name``, ``relation`` and ``dataset_urn``; the last two are null for non-dataset nodes."""
    relation = F.concat("project", F.lit("."), "schema_name", F.lit("."), "name")
    return (
        with_schema_name(nodes)
        .withColumn("relation", F.when(F.col("kind").isin(*DATASET_KINDS), relation))
        .withColumn("dataset_urn", dataset_urn("relation"))
    )


def dataset_nodes(nodes: DataFrame) -> DataFrame:
    """Return the table and view nodes with their relations."""
    return model_relations(filter_entity_kinds(nodes, DATASET_KINDS))


def with_code_url(nodes: DataFrame, code: CodeLocation = CodeLocation()) -> DataFrame:
    """Add ``code_url``, the URL of the node's source file, or null if the node has no path."""
    return nodes.withColumn(
        "code_url",
        F.concat(F.lit(f"{code.repository}/blob/{code.branch}/{code.folder}"), "path"),
    )


def dependency_edges(nodes: DataFrame) -> DataFrame:
    """Return one edge from ``src`` to ``dst`` for each dependency between two of the given nodes."""
    edges = nodes.select(
        F.explode(distinct_non_null("depends_on")).alias("src"),
        F.col("node_id").alias("dst"),
    )
    return edges.join(nodes.select(F.col("node_id").alias("src")), "src", "left_semi")


def table_lineage(nodes: DataFrame) -> DataFrame:
    """Return one row per dependency between dataset nodes, with the IDs and dataset URNs of both nodes."""
    tables = dataset_nodes(nodes)
    downstream = tables.select(
        F.explode(distinct_non_null("depends_on")).alias("src_node"),
        F.col("node_id").alias("dst_node"),
        F.col("dataset_urn").alias("dst_urn"),
    )
    upstream = tables.selectExpr("node_id AS src_node", "dataset_urn AS src_urn")
    return downstream.join(upstream, "src_node").select(
        "src_node", "dst_node", "src_urn", "dst_urn"
    )


def with_physical_columns(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Add ``table_columns``, the named columns of each node's ``relation``, or null if the table does not exist."""
    schemas = tables.select(
        F.col("table_id").alias("relation"),
        filter_named("table_columns").alias("table_columns"),
    )
    # Most nodes are tests with a null relation. Bypass the join for them to avoid skew on the null join key.
    has_relation = F.isnotnull("relation")
    return union_all(
        [
            nodes.filter(has_relation).join(schemas, "relation", "left"),
            nodes.filter(~has_relation),
        ]
    )


def documented_columns() -> Column:
    """Merge a node's ``declared_columns`` and ``table_columns`` into one array, matching names case-insensitively."""

    def compare_columns(name: Column, declared: Column, actual: Column) -> Column:
        status = (
            F.when(declared.isNull(), "undeclared")
            .when(actual.isNull(), "missing")
            .when(
                F.lower(declared["data_type"]) != F.lower(actual["data_type"]),
                "type_differs",
            )
            .otherwise("ok")
        )
        return F.struct(
            name.alias("column_name"),
            declared["description"].alias("description"),
            declared["data_type"].alias("declared_type"),
            actual["data_type"].alias("actual_type"),
            status.alias("status"),
        )

    column_maps = (
        first_by_name(columns, F.lower)
        for columns in ("declared_columns", "table_columns")
    )
    return F.map_values(F.map_zip_with(*column_maps, compare_columns))


def document_columns(nodes: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each dataset node's columns with their declared descriptions and types, flagging schema drift."""
    return with_physical_columns(dataset_nodes(nodes), tables).select(
        "node_id", F.inline(documented_columns())
    )


def meta_actions(rules: Sequence[MetaRule]) -> Column:
    """Return the distinct (``action``, ``target``) pairs produced by applying the rules to a node's ``meta``."""

    def apply_rule(entry: Column, rule: MetaRule) -> Column:
        is_match = (entry["name"] == rule.name) & entry["value"].rlike(
            rf"(?s)\A(?:{rule.pattern})\z"
        )
        target = F.replace(F.lit(rule.target), F.lit("{value}"), entry["value"])
        return F.when(
            is_match,
            F.struct(F.lit(rule.action).alias("action"), target.alias("target")),
        )

    actions_per_entry = F.transform(
        "meta", lambda entry: F.array(*(apply_rule(entry, rule) for rule in rules))
    )
    return distinct_non_null(
        F.flatten(actions_per_entry).cast(
            "array<struct<action: string, target: string>>"
        )
    )


def apply_meta_mapping(nodes: DataFrame, rules: Sequence[MetaRule]) -> DataFrame:
    """Return the tags and owners that the rules assign to each dataset node. Requires no shuffle."""
    return filter_entity_kinds(nodes, DATASET_KINDS).select(
        "node_id", F.inline(meta_actions(rules))
    )


def model_test_coverage(nodes: DataFrame) -> DataFrame:
    """Count each model's tests, declared columns and declared columns covered by a test.

    ``has_tested_key`` is true if any column has both a uniqueness and a not-null test.
    """
    column_names = distinct_non_null(
        F.transform("declared_columns.name", lambda name: F.lower(name))
    )
    declared_columns = nodes.filter("kind = 'model'").select(
        "node_id",
        F.explode_outer(column_names).alias("column_name"),
        F.lit(True).alias("from_model"),
    )
    tested_columns = nodes.filter("kind = 'test'").select(
        F.explode(distinct_non_null("depends_on")).alias("node_id"),
        F.lower("test_column").alias("column_name"),
        F.lit(False).alias("from_model"),
        "test_type",
    )
    column_coverage = (
        union_all([declared_columns, tested_columns])
        .groupBy("node_id", "column_name")
        .agg(
            F.bool_or("from_model").alias("from_model"),
            F.count_if(~F.col("from_model")).alias("tests"),
            F.expr(
                "bool_or(test_type = 'unique') AND bool_or(test_type = 'not_null')"
            ).alias("is_key"),
        )
    )
    return (
        column_coverage.groupBy("node_id")
        .agg(
            F.bool_or("from_model").alias("is_model"),
            F.sum("tests").alias("tests"),
            F.expr("int(count(column_name) FILTER (WHERE from_model))").alias(
                "declared"
            ),
            F.expr(
                "int(count(column_name) FILTER (WHERE from_model AND tests > 0))"
            ).alias("covered"),
            F.expr("count(column_name) FILTER (WHERE is_key) > 0").alias(
                "has_tested_key"
            ),
        )
        .filter("is_model")
        .drop("is_model")
    )
