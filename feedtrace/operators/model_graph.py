"""Traversals of the model builder's dependency graph."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null
from feedtrace.operators.builds import get_latest_results
from feedtrace.operators.graph import (
    Graph,
    PropagationRule,
    longest_paths,
    shared_closure,
)
from feedtrace.operators.lineage import DOWNSTREAM, UPSTREAM, lineage_closure
from feedtrace.operators.models import dependency_edges
from feedtrace.runtime import checkpoint, run_concurrently, union_all

STORED_MATERIALIZATIONS = ("table", "incremental", "seed", "snapshot")


def resolve_selectors(nodes: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return the nodes selected by each build selector, with their distance from the directly matched models.

    A selector matches models by folder (``models/core``) or, if it has no slash, by name. A leading ``+`` includes
    all ancestors, and a trailing ``+`` includes all descendants.
    """

    def match_models(selector_subset: Sequence[str]) -> DataFrame:
        matches = []
        for selector in selector_subset:
            target = selector.strip("+")
            is_match = (
                F.col("path").startswith(target.rstrip("/") + "/")
                if "/" in target
                else F.col("name") == target
            )
            matches.append(F.when(is_match, selector))
        selector = F.explode(F.array_compact(F.array(*matches).cast("array<string>")))
        return nodes.filter("kind = 'model'").select(
            selector.alias("selector"), F.col("node_id").alias("vertex")
        )

    edges = dependency_edges(nodes)
    selectors_by_direction = {
        UPSTREAM: [selector for selector in selectors if selector.startswith("+")],
        DOWNSTREAM: [selector for selector in selectors if selector.endswith("+")],
    }
    closures = run_concurrently(
        nodes.sparkSession,
        *(
            partial(lineage_closure, edges, match_models(subset), direction)
            for direction, subset in selectors_by_direction.items()
            if subset
        ),
    )
    return (
        union_all([match_models(selectors).withColumn("depth", F.lit(0)), *closures])
        .groupBy("selector", F.col("vertex").alias("node_id"))
        .agg(F.min("depth").alias("depth"))
    )


def failed_test_impact(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Return the tested nodes and their descendants for each test whose latest non-skipped run failed or errored."""
    failures = get_latest_results(
        results.filter("status != 'skipped'"), "status"
    ).filter("status IN ('fail', 'error')")
    buildable_nodes = nodes.filter("kind != 'test'")
    node_kinds = buildable_nodes.selectExpr("node_id AS vertex", "kind")
    tested_nodes = (
        nodes.filter("kind = 'test'")
        .join(failures, "node_id", "left_semi")
        .select(
            F.col("node_id").alias("test_id"),
            F.explode(distinct_non_null("depends_on")).alias("vertex"),
        )
    )
    affected_nodes = shared_closure(
        Graph(dependency_edges(buildable_nodes)), tested_nodes
    )
    return affected_nodes.join(node_kinds, "vertex").selectExpr(
        "test_id", "vertex AS node_id", "kind", "depth"
    )


def build_critical_path(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Return each node's latest execution time, depth in the graph and critical path duration.

    The critical path is the slowest dependency chain ending at the node, and gives its minimum build time with
    unlimited parallelism. Nodes on or downstream of a cycle cannot be built, so ``level`` and ``chain_ms`` are null.
    """
    durations = get_latest_results(
        results.filter("status != 'skipped' AND execution_ms IS NOT NULL"),
        "execution_ms",
    )
    weights = checkpoint(
        nodes.join(durations, "node_id", "left").selectExpr(
            "node_id AS vertex", "coalesce(execution_ms, 0) AS weight"
        )
    )
    return (
        longest_paths(dependency_edges(nodes), weights)
        .join(weights, "vertex")
        .selectExpr(
            "vertex AS node_id", "weight AS own_ms", "level", "total AS chain_ms"
        )
    )


def find_outdated_models(nodes: DataFrame, results: DataFrame) -> DataFrame:
    """Return materialized models whose last successful build is older than that of a materialized ancestor.

    Views are never outdated and rebuilding one changes no data, so they only propagate upstream build times.
    """
    latest_builds = (
        results.filter("status = 'success'")
        .groupBy("node_id")
        .agg(F.max("finished_at").alias("built_at"))
    )
    materialized_nodes = nodes.filter(
        F.col("materialization").isin(*STORED_MATERIALIZATIONS)
    )
    built_nodes = checkpoint(
        materialized_nodes.join(latest_builds, "node_id").selectExpr(
            "node_id AS vertex", "kind", "built_at"
        )
    )
    build_times = built_nodes.selectExpr(
        "vertex",
        "struct(built_at AS upstream_built_at, vertex AS upstream_node) AS value",
    )
    return (
        Graph(dependency_edges(nodes.filter("kind != 'test'")))
        .spread(build_times, PropagationRule(F.max))
        .join(built_nodes, "vertex")
        .filter("kind = 'model' AND value.upstream_built_at > built_at")
        .selectExpr(
            "vertex AS node_id",
            "built_at",
            "value.upstream_node",
            "value.upstream_built_at",
        )
    )
