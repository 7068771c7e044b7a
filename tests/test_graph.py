"""Compare the graph algorithms with Python reference implementations on long chains, nested cycles, diamonds and hubs."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from feedtrace.operators import graph
from feedtrace.operators.graph import Graph
from feedtrace.operators.lineage import estimate_impact_sizes, lineage_closure
from feedtrace.operators.model_graph import resolve_selectors
from feedtrace.plans import lineage, lineage_sql
from feedtrace.runtime import create_literal_df
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    table,
    collect_tuples,
)


def make_chain(start, length):
    return [(vertex, vertex + 1) for vertex in range(start, start + length)]


def make_cycle(start, length):
    return [*make_chain(start, length - 1), (start + length - 1, start)]


def make_sparse_graph(seed, num_vertices, num_edges):
    rng = random.Random(seed)
    return sorted(
        {
            (rng.randrange(num_vertices), rng.randrange(num_vertices))
            for _ in range(num_edges)
        }
    )


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TEST_GRAPHS = {
    "long chain": make_chain(0, 41),
    "linked rings": [
        *make_cycle(0, 3),
        *make_chain(2, 8),
        *make_cycle(10, 21),
        (15, 40),
        *make_cycle(40, 2),
        (41, 50),
        (50, 50),
        (-1, 0),
    ],
    "diamonds": [
        (3 * layer + a, 3 * layer + 3 + b)
        for layer in range(12)
        for a in range(3)
        for b in range(3)
    ],
    "random": make_sparse_graph(1, 150, 190),
}


def make_edges_df(spark, edges):
    return create_literal_df(
        spark, [{"src": src, "dst": dst} for src, dst in edges], "src int, dst int"
    )


def make_vertices_df(spark, vertices, *expressions):
    return create_literal_df(
        spark, [{"vertex": vertex} for vertex in vertices], "vertex int"
    ).selectExpr("vertex", *expressions)


def shortest_path_lengths(edges):
    """Return the shortest path length from each vertex to every reachable vertex, using breadth-first search."""
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    result = {}
    for start in {vertex for edge in edges for vertex in edge}:
        depths, queue = {start: 0}, [start]
        for vertex in queue:
            for successor in successors[vertex]:
                if successor not in depths:
                    depths[successor] = depths[vertex] + 1
                    queue.append(successor)
        result[start] = depths
    return result


@pytest.fixture(params=["broadcast", "shuffled"])
def edges(request, spark):
    """Yield the disjoint union of the test graphs, with broadcast joins enabled or disabled."""
    with settings(spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}):
        yield [
            (src + 1000 * n, dst + 1000 * n)
            for n, edge_list in enumerate(TEST_GRAPHS.values(), 2)
            for src, dst in edge_list
        ]


def test_only_small_edge_tables_are_broadcast(spark):
    def make_wide_edges_df(count):
        return spark.range(count).selectExpr(
            "repeat('a', 1000) || id AS src", "repeat('b', 1000) || id AS dst"
        )

    assert Graph(make_wide_edges_df(100)).is_broadcast
    assert not Graph(
        make_wide_edges_df(graph.BROADCAST_THRESHOLD_BYTES // 2000)
    ).is_broadcast


def test_shared_closure_equals_closure(spark, edges):
    full_graph = Graph(make_edges_df(spark, edges))
    seeds_df = make_vertices_df(
        spark, range(5000, 5040), "explode(array(vertex % 7, 9)) AS key"
    )
    assert collect_tuples(graph.shared_closure(full_graph, seeds_df)) == collect_tuples(
        graph.closure(full_graph, seeds_df)
    )


def test_reach_matches_bfs(spark, edges):
    distances = shortest_path_lengths(edges)
    result_df = graph.reach(
        Graph(make_edges_df(spark, edges)),
        make_vertices_df(spark, [*distances, 999, 999]),
    )
    expected = [
        (start, *vertex_depth)
        for start, depths in distances.items()
        for vertex_depth in depths.items()
    ]
    assert_same_rows(
        collect_tuples(result_df, "start", "vertex", "depth"),
        [*expected, (999, 999, 0)],
    )


def test_closure_with_sharded_hubs_matches_bfs(spark):
    edges = [
        *((src, 0) for src in range(1, 20)),
        *((0, dst) for dst in range(20, 90)),
        (20, 1),
        (21, 100),
    ]
    distances = shortest_path_lengths(edges)
    with settings(spark, NO_BROADCAST_CONF):
        sharded_graph = Graph(make_edges_df(spark, edges), hub_edges=8)
    assert (
        "shard"
        in sharded_graph.step(make_vertices_df(spark, [0]))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    result_df = graph.closure(
        sharded_graph, make_vertices_df(spark, distances, "vertex AS start")
    )
    expected = [
        (start, *vertex_depth)
        for start, depths in distances.items()
        for vertex_depth in depths.items()
    ]
    assert_same_rows(collect_tuples(result_df, "start", "vertex", "depth"), expected)


def test_step_through_hub_avoids_partition_skew(spark):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        hub_graph = Graph(make_edges_df(spark, [(0, dst) for dst in range(1, 1001)]))
        frontier_df = hub_graph.step(
            make_vertices_df(spark, [0], "explode(sequence(1, 500)) AS start")
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                frontier_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
    assert (
        sum(partition_sizes) == 500 * 1000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_reach_respects_max_depth_with_shuffle_joins(spark):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = graph.reach(
            Graph(make_edges_df(spark, make_cycle(0, 20))),
            make_vertices_df(spark, [0]),
            max_depth=6,
        )
        assert collect_tuples(result_df, "vertex", "depth") == [
            (depth, depth) for depth in range(7)
        ]


def test_page_rank(spark, edges):
    scores = dict.fromkeys({vertex for edge in edges for vertex in edge}, 1.0)
    out_degrees = Counter(src for src, _ in edges)
    for _ in range(9):
        previous_scores = scores
        scores = dict.fromkeys(scores, 0.15)
        for src, dst in edges:
            scores[dst] += 0.85 * previous_scores[src] / out_degrees[src]
    assert_same_rows(
        collect_tuples(graph.page_rank(make_edges_df(spark, edges), 9)), scores.items()
    )


def test_reach_estimates(spark, edges):
    reach_counts = Counter(
        vertex for depths in shortest_path_lengths(edges).values() for vertex in depths
    )
    expected = [(vertex, count - 1) for vertex, count in reach_counts.items()]
    assert_same_rows(
        collect_tuples(graph.estimate_reach(Graph(make_edges_df(spark, edges)))),
        expected,
    )


@pytest.mark.parametrize("max_depth", [0, 1, 6])
def test_upstream_closure_respects_max_depth(spark, max_depth):
    result_df = lineage_closure(
        make_edges_df(spark, make_chain(0, 20)),
        make_vertices_df(spark, [10, 10]),
        "upstream",
        max_depth,
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(10 - depth, depth) for depth in range(max_depth + 1)],
    )


def test_closure_rejects_unknown_direction(spark):
    with pytest.raises(ValueError, match="direction"):
        lineage_closure(
            make_edges_df(spark, []), make_vertices_df(spark, []), "sideways"
        )


def test_nearest_seeds(spark, edges):
    distances = shortest_path_lengths(edges)
    seeds = sorted(distances)[::9]
    nearest = {}
    for depth, seed, vertex in sorted(
        (depth, seed, vertex)
        for seed in seeds
        for vertex, depth in distances[seed].items()
    ):
        nearest.setdefault(vertex, (vertex, depth, seed))
    assert_same_rows(
        collect_tuples(
            graph.find_nearest_seeds(
                Graph(make_edges_df(spark, edges)), make_vertices_df(spark, seeds)
            )
        ),
        nearest.values(),
    )


def test_connected_components(spark, edges):
    components = shortest_path_lengths([*edges, *((dst, src) for src, dst in edges)])
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
    ]
    result_df = graph.connected_components(
        make_edges_df(spark, edges), make_vertices_df(spark, [999, 999, edges[0][0]])
    )
    assert_same_rows(
        collect_tuples(result_df, "vertex", "component", "size"),
        [*expected, (999, 999, 1)],
    )


def test_strongly_connected_components(spark, edges):
    distances = shortest_path_lengths(edges)
    components = {
        vertex: [other for other in reachable if vertex in distances[other]]
        for vertex, reachable in distances.items()
    }
    expected = [
        (vertex, min(component), len(component))
        for vertex, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        collect_tuples(
            graph.strong_components(make_edges_df(spark, edges)),
            "vertex",
            "component",
            "size",
        ),
        expected,
    )


def test_longest_paths(spark, edges):
    distances = shortest_path_lengths(edges)
    reachable_from_cycle = {
        vertex
        for src, dst in edges
        if src in distances[dst]
        for vertex in distances[src]
    }

    @cache
    def compute_longest_path(vertex):
        parent_paths = [
            compute_longest_path(src) for src, dst in edges if dst == vertex
        ]
        levels, totals = zip(*parent_paths) if parent_paths else ([-1], [0])
        return max(levels) + 1, max(totals) + abs(vertex) % 7 - 2

    expected = [
        (
            (vertex, None, None)
            if vertex in reachable_from_cycle
            else (vertex, *compute_longest_path(vertex))
        )
        for vertex in [*distances, 999]
    ]
    weights_df = make_vertices_df(
        spark, [*distances, 999], "abs(vertex) % 7 - 2 AS weight"
    )
    assert_same_rows(
        collect_tuples(
            graph.longest_paths(make_edges_df(spark, edges), weights_df),
            "vertex",
            "level",
            "total",
        ),
        expected,
    )


def test_impact_estimates_are_exact_at_low_cardinality(spark, data_dir):
    edge_rows = run_sql(data_dir, lineage_sql.LINEAGE_GRAPH_STREAM).to_pylist()
    distances = shortest_path_lengths([(row["src"], row["dst"]) for row in edge_rows])
    expected = [
        (urn, list(depths.values()).count(1), len(depths) - 1)
        for urn, depths in distances.items()
    ]
    assert_same_rows(
        collect_dicts(lineage.impact_size_estimates(spark, data_dir)), expected
    )


def test_impact_estimates_are_within_tolerance_at_high_cardinality(spark):
    leaf_edges = [(leaf % 20, 100 + leaf) for leaf in range(30_000)]
    edges = [
        *leaf_edges,
        *((branch, branch + 4) for branch in range(16)),
        *make_cycle(0, 4),
    ]
    distances = shortest_path_lengths(edges)
    estimates = collect_tuples(
        estimate_impact_sizes(make_edges_df(spark, edges)), "urn", "descendant_estimate"
    )
    assert len(estimates) == len(distances)
    assert all(
        estimate == pytest.approx(len(distances[vertex]) - 1, rel=0.1)
        for vertex, estimate in estimates
    )


def test_selectors_by_name_and_in_both_directions(spark):
    def make_model(name, *parents):
        return dict(
            node_id=name,
            kind="model",
            name=name,
            path=f"models/{name}.sql",
            depends_on=list(parents),
        )

    nodes_df = table(
        spark,
        "build_nodes",
        [
            make_model("a"),
            make_model("b", "a"),
            make_model("c", "b", "d"),
            make_model("d"),
            make_model("e", "a"),
        ],
    )
    assert collect_tuples(resolve_selectors(nodes_df, ["+b+", "d"])) == [
        ("+b+", "a", 1),
        ("+b+", "b", 0),
        ("+b+", "c", 1),
        ("d", "d", 0),
    ]
