"""Build and query the catalog's lineage graph. Edges point in the direction of data flow."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.aspects import lineage_of
from feedtrace.operators import graph
from feedtrace.operators.changes import get_current_aspect
from feedtrace.operators.graph import Graph
from feedtrace.operators.groups import join_summary
from feedtrace.runtime import checkpoint, checkpoint_to_parquet, union_all

DOWNSTREAM = "downstream"
UPSTREAM = "upstream"


def declared_edges(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract ``consumes`` and ``produces`` edges from parseable lineage records, with ``owner_urn`` and ``extra_columns``."""

    def make_edge(src: Column, dst: Column, kind: str) -> Column:
        return F.struct(src.alias("src"), dst.alias("dst"), F.lit(kind).alias("kind"))

    owner = F.col("owner_urn")
    input_edges = F.transform(
        "lineage.upstreams", lambda upstream: make_edge(upstream, owner, "consumes")
    )
    output_edges = F.transform(
        "lineage.outlets", lambda outlet: make_edge(owner, outlet, "produces")
    )
    parsed = records.select(
        F.col("urn").alias("owner_urn"),
        *extra_columns,
        lineage_of("payload").alias("lineage"),
    )
    return parsed.select(
        owner, *extra_columns, F.inline(F.concat(input_edges, output_edges))
    )


def lineage_edges(changes: DataFrame) -> DataFrame:
    """Return the distinct (``src``, ``dst``) edges from every entity's current lineage."""
    return (
        declared_edges(get_current_aspect(changes, "lineage"))
        .select("src", "dst")
        .distinct()
    )


def diff_edges(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Compare two snapshots and label each edge's ``change`` as ``added``, ``removed`` or ``kept``."""
    all_edges = union_all(
        [
            old_edges.withColumn("is_new", F.lit(False)),
            new_edges.withColumn("is_new", F.lit(True)),
        ]
    )
    change = (
        F.when(F.min("is_new"), "added")
        .when(F.max("is_new"), "kept")
        .otherwise("removed")
    )
    return all_edges.groupBy("src", "dst").agg(change.alias("change"))


def lineage_closure(
    edges: DataFrame,
    seeds: DataFrame,
    direction: str = DOWNSTREAM,
    max_depth: float = math.inf,
) -> DataFrame:
    """Return all vertices ``downstream`` or ``upstream`` of the seeds. See :func:`feedtrace.operators.graph.closure`."""
    if direction not in (DOWNSTREAM, UPSTREAM):
        raise ValueError(
            f"Unknown direction {direction!r}: use {DOWNSTREAM} or {UPSTREAM}."
        )
    edges = edges.select("src", "dst")
    return graph.closure(
        Graph(edges if direction == DOWNSTREAM else graph.reverse_edges(edges)),
        seeds,
        max_depth,
    )


def find_descendants(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every entity downstream of each ``urn`` in ``starts``, with its minimum depth."""
    return graph.reach(Graph(edges), starts.select("urn")).toDF(
        "start_urn", "urn", "depth"
    )


def find_ancestors(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return every entity upstream of each ``urn`` in ``starts``. ``is_root`` flags those that depend on no other."""
    upstream_graph = Graph(_upstream_edges(edges))
    ancestors = graph.reach(upstream_graph, starts.select("urn")).toDF(
        "start_urn", "urn", "depth"
    )
    non_roots = upstream_graph.edges.selectExpr(
        "src AS urn", "false AS is_root"
    ).distinct()
    return join_summary(ancestors, non_roots, ["urn"], "left").fillna({"is_root": True})


def propagate_tags(edges: DataFrame, tags: DataFrame) -> DataFrame:
    """Propagate each (``urn``, ``tag``) downstream, recording the nearest entity with that tag as ``origin_urn``."""
    inherited = graph.find_nearest_seeds(
        Graph(edges), tags.selectExpr("urn AS vertex", "tag")
    )
    return inherited.withColumnsRenamed({"vertex": "urn", "origin": "origin_urn"})


def find_components(edges: DataFrame, entities: DataFrame) -> DataFrame:
    """Return each entity's connected component. Small components indicate isolated lineage."""
    components = graph.connected_components(edges, entities.selectExpr("urn AS vertex"))
    return components.withColumnsRenamed({"vertex": "urn", "size": "component_size"})


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the entities on a cycle, including self-loops, grouped by strongly connected component."""
    edges = checkpoint(edges)
    self_loops = edges.filter("src = dst").selectExpr(
        "src AS vertex", "true AS has_self_loop"
    )
    return (
        graph.strong_components(edges)
        .join(self_loops, "vertex", "full")
        .selectExpr(
            "vertex AS urn",
            "coalesce(component, vertex) AS cycle_id",
            "coalesce(size, 1) AS cycle_size",
            "coalesce(has_self_loop, false) AS has_self_loop",
        )
    )


def rank_entities(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each entity's importance with PageRank on the reversed graph, and count its direct ``consumers``."""
    upstream_edges = checkpoint_to_parquet(_upstream_edges(edges))
    return _with_consumer_counts(
        graph.page_rank(upstream_edges, iterations), upstream_edges
    )


def estimate_impact_sizes(edges: DataFrame) -> DataFrame:
    """Return each entity's exact direct consumer count and estimated descendant count, excluding itself."""
    upstream_graph = Graph(graph.reverse_edges(edges))
    return _with_consumer_counts(
        graph.estimate_reach(upstream_graph), upstream_graph.edges.filter("src != dst")
    ).selectExpr(
        "urn",
        "consumers AS direct_count",
        "greatest(reached_by, consumers) AS descendant_estimate",
    )


def _with_consumer_counts(vertices: DataFrame, upstream_edges: DataFrame) -> DataFrame:
    counts = upstream_edges.groupBy(F.col("dst").alias("vertex")).agg(
        F.count("*").alias("consumers")
    )
    return (
        vertices.join(counts, "vertex", "left")
        .fillna({"consumers": 0})
        .withColumnRenamed("vertex", "urn")
    )


def _upstream_edges(edges: DataFrame) -> DataFrame:
    """Reverse the edges to point upstream, dropping self-loops."""
    return graph.reverse_edges(edges.filter("src != dst"))
