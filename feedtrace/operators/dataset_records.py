"""Catalog change records for models, tests and warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null, or_empty
from feedtrace.functions.json import json_object
from feedtrace.functions.urns import assertion_urn, dataset_urn
from feedtrace.operators.builds import summarize_runs
from feedtrace.operators.changes import build_aspect_records
from feedtrace.operators.groups import latest_per_key
from feedtrace.operators.models import (
    CodeLocation,
    MetaRule,
    documented_columns,
    meta_actions,
    with_code_url,
    model_relations,
    with_physical_columns,
)
from feedtrace.runtime import union_all
from feedtrace.sources.artifacts import BuildArtifacts


def describe_nodes(artifacts: BuildArtifacts, code_location: CodeLocation) -> DataFrame:
    """Enrich each node with its relation, code URL, physical columns, dependencies and run summary."""
    nodes = with_code_url(model_relations(artifacts.nodes), code_location)
    enriched = with_physical_columns(nodes, artifacts.tables).join(
        summarize_runs(artifacts.results), "node_id", "left"
    )
    with_counts = enriched.withColumn(
        "column_count", F.array_size("table_columns")
    ).fillna(0, ["runs"])
    return _with_upstreams(with_counts, nodes)


def describe_scanned_nodes(
    scanned_nodes: DataFrame, code_location: CodeLocation
) -> DataFrame:
    """Enrich ``scan_builder_files`` rows like :func:`describe_nodes`. These have at most one result per node."""
    duration_ms = F.when(
        F.col("status") != "skipped",
        F.round(F.col("execution_time") * 1000).try_cast("bigint"),
    )
    statuses = {"successes": "success", "errors": "error", "skips": "skipped"}
    summary = {
        name: F.col("status").eqNullSafe(status).cast("bigint")
        for name, status in statuses.items()
    }
    summary |= {
        "runs": F.isnotnull("finished_at").cast("bigint"),
        "last_status": F.col("status"),
    }
    summary |= {
        "total_ms": duration_ms,
        "mean_ms": duration_ms.cast("double"),
        "max_ms": duration_ms,
    }
    nodes = with_code_url(scanned_nodes, code_location).withColumn(
        "dataset_urn", dataset_urn("relation")
    )
    return _with_upstreams(nodes.withColumns(summary), nodes, "folder")


def _with_upstreams(
    enriched_nodes: DataFrame, nodes: DataFrame, *scope_keys: str
) -> DataFrame:
    """Add the count and dataset URNs of each node's dependencies in ``nodes``. IDs are scoped by ``scope_keys``."""
    dependencies = (
        nodes.select(
            *scope_keys,
            "node_id",
            F.explode(distinct_non_null("depends_on")).alias("parent")
        )
        .join(
            nodes.selectExpr(
                *scope_keys, "node_id AS parent", "dataset_urn AS parent_urn"
            ),
            [*scope_keys, "parent"],
        )
        .groupBy(*scope_keys, "node_id")
        .agg(
            F.count("*").cast("int").alias("upstream_count"),
            F.sort_array(F.collect_set("parent_urn")).alias("upstreams"),
        )
    )
    joined = enriched_nodes.join(dependencies, [*scope_keys, "node_id"], "left")
    return joined.withColumn("upstreams", or_empty("upstreams")).fillna(
        0, ["upstream_count"]
    )


def model_records(enriched_nodes: DataFrame, rules: Sequence[MetaRule]) -> DataFrame:
    """Build records with the description, owner, code URL, tags, columns and table lineage of each table node.

    Several nodes can map to one table, e.g. when a model is another package's source. In that case, metadata comes
    from the node that builds the table and upstreams are merged across the nodes. A missing table gets an empty schema.
    """

    def get_targets(action: str) -> Column:
        return F.sort_array(
            F.filter("actions", lambda entry: entry["action"] == action)["target"]
        )

    records = build_aspect_records(
        "dataset_urn",
        info=json_object(
            name="name",
            description="description",
            owner=F.get(get_targets("add_owner"), 0),
            url="code_url",
        ),
        ownership=json_object(owners=get_targets("add_owner")),
        tags=json_object(tags=get_targets("add_tag")),
        schema=schema_payload(or_empty("table_columns")),
        column_docs=json_object(columns=documented_columns()),
        lineage=json_object(upstreams="upstreams"),
    )
    columns = (
        "dataset_urn",
        "node_id",
        "name",
        "description",
        "code_url",
        "meta",
        "declared_columns",
        "table_columns",
    )
    nodes = enriched_nodes.selectExpr(
        *columns, "upstreams AS own", "kind != 'source' AS builds"
    )
    nodes = nodes.filter("dataset_urn IS NOT NULL")
    upstreams = F.sort_array(F.array_distinct(F.flatten(F.collect_set("own")))).alias(
        "upstreams"
    )
    tables = latest_per_key(nodes, ["dataset_urn"], ["builds", *columns[1:]], upstreams)
    return tables.withColumn("actions", meta_actions(rules)).select(F.inline(records))


def performance_records(enriched_nodes: DataFrame) -> DataFrame:
    """Build a record of run metrics for each model that has run."""
    metrics = (
        "runs",
        "successes",
        "errors",
        "skips",
        "total_ms",
        "mean_ms",
        "max_ms",
        "last_status",
    )
    payload = json_object(**{name: name for name in metrics})
    models_with_runs = enriched_nodes.filter("kind = 'model' AND runs > 0")
    return models_with_runs.select(
        F.inline(build_aspect_records("dataset_urn", performance=payload))
    )


def assertion_records(enriched_nodes: DataFrame) -> DataFrame:
    """Build a definition record for each test, with its type and the column and datasets it checks."""
    payload = json_object(
        name="name",
        type="test_type",
        column="test_column",
        datasets="upstreams",
        url="code_url",
    )
    tests = enriched_nodes.filter("kind = 'test'")
    return tests.select(
        F.inline(
            build_aspect_records(assertion_urn("node_id"), test_definition=payload)
        )
    )


def assertion_result_records(results: DataFrame) -> DataFrame:
    """Build one record per test result, timestamped with ``finished_at`` so the latest result is the current one."""
    payload = json_object(
        invocation_id="invocation_id", status="status", failures="failures"
    )
    return results.select(
        F.inline(build_aspect_records(assertion_urn("node_id"), test_result=payload)),
        F.col("finished_at").alias("emitted_at"),
    )


def column_lineage_records(tables: DataFrame, column_edges: DataFrame) -> DataFrame:
    """Build one record per table with its incoming column edges. An empty edge list clears earlier edges."""
    edge = F.struct(
        "dst_column", dataset_urn("src_table").alias("src_urn"), "src_column"
    )
    return (
        union_all([column_edges, tables.selectExpr("table_id AS dst_table")])
        .groupBy("dst_table")
        .agg(
            F.sort_array(F.collect_set(F.when(F.isnotnull("src_table"), edge))).alias(
                "edges"
            )
        )
        .select(
            F.inline(
                build_aspect_records(
                    dataset_urn("dst_table"), column_lineage=json_object(edges="edges")
                )
            )
        )
    )


def schema_payload(columns: Column | str) -> Column:
    """Build the ``schema`` payload from an array of (``name``, ``data_type``) structs."""

    def to_field(column: Column) -> Column:
        return F.struct(column["name"].alias("name"), column["data_type"].alias("type"))

    return json_object(fields=F.transform(columns, to_field))
