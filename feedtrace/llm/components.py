"""Distributed connected components of a near-duplicate graph, without collecting edges or components on one node."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.frames import find_hot_keys, salted_join, checkpoint_and_cleanup

BATCHES_PER_FOREST = 100


def with_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` reachable via ``edges (a, b)``, to each distinct ``vertex``."""
    roots = checkpoint_and_cleanup(
        _find_component_roots(edges).join(
            vertices.select("vertex", "first_id"), "vertex"
        )
    )
    component_ids = roots.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    labels = salted_join(
        roots,
        component_ids,
        "leader",
        find_hot_keys(roots.groupBy("leader").count()),
        salt_by="vertex",
    )
    return vertices.join(
        labels.select("vertex", "component_id"), "vertex", "left"
    ).withColumn("component_id", F.coalesce("component_id", "first_id"))


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into the existing ``roots`` and return the smallest index in each element's component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``vertex`` to a ``leader`` that uniquely identifies its component.

    Each pass contracts every vertex into the lowest-ranked of itself and its neighbours, then repeats on the graph of
    leaders. Passes alternate between ranking by vertex id, which collapses the star graphs built within each task, and
    ranking pseudorandomly, which removes a constant fraction of the vertices of any graph, even a chain.
    """
    edges, passes = _simplify_edges(input_edges), []
    while not edges.isEmpty():
        leaders = _select_representatives(edges, len(passes))
        # Only neighbours merge into a leader, so vertex degree also identifies which leaders are hot keys.
        hot_keys = find_hot_keys(leaders.select("vertex", "degree"))
        passes.append((leaders := leaders.drop("degree"), hot_keys))
        edges = salted_join(
            edges, leaders.toDF("a", "leader_a"), "a", hot_keys, salt_by="b"
        )
        edges = salted_join(
            edges, leaders.toDF("b", "leader_b"), "b", hot_keys, salt_by="a"
        )
        edges = _simplify_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))

    roots = passes.pop()[0] if passes else edges.toDF("vertex", "leader")
    for leaders, hot_keys in reversed(passes):
        joined = salted_join(
            leaders,
            roots.toDF("leader", "next"),
            "leader",
            hot_keys,
            salt_by="vertex",
            how="left",
        )
        roots = joined.select("vertex", F.coalesce("next", "leader").alias("leader"))
    return roots


def _simplify_edges(edges: DataFrame) -> DataFrame:
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return checkpoint_and_cleanup(
        distinct_edges.mapInArrow(_to_star_edges, "a long, b long")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each bounded chunk of edges as star graphs centred on the smallest vertex of each local component."""
    for edges in map(pa.Table.from_batches, batched(batches, BATCHES_PER_FOREST)):
        vertices, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = vertices[
            union_find(np.arange(len(vertices)), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch({"a": roots, "b": vertices}).filter(roots != vertices)


def _select_representatives(edges: DataFrame, pass_index: int) -> DataFrame:
    rank_a, rank_b = (
        F.xxhash64(F.lit(pass_index), column) if pass_index % 2 else F.col(column)
        for column in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    leaders = candidates.groupBy("vertex").agg(
        F.min_by("leader", "rank").alias("leader"), F.count("*").alias("degree")
    )
    return checkpoint_and_cleanup(leaders)
