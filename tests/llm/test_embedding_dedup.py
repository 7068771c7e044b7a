import math

import numpy as np
import pytest

from feedtrace.llm.embedding_dedup import SubspaceGrid, find_embedding_duplicates
from feedtrace.llm.queries import query_embedding_duplicates
from tests.llm.corpus import make_df, read_rows, collect_tuples
from tests.llm.test_components import reference_components

SCHEMA = "vec_id long, embedding array<double>, vertex string, copies string"


def reference_duplicate_groups(rows, threshold=0.95):
    rows, edges, neighbour_counts = [row for row in rows if row[0] is not None], [], {}
    valid_indices = [
        i
        for i, (_, v) in enumerate(rows)
        if v and None not in v and any(v) and all(map(math.isfinite, v))
    ]
    for dim in {len(rows[i][1]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(rows[i][1]) == dim]
        unit_vectors = np.array(
            [np.divide(rows[i][1], math.hypot(*rows[i][1])) for i in indices]
        )
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        neighbour_counts |= dict(zip(indices, (is_similar.sum(axis=1) - 1).tolist()))
        edges += [
            (rows[indices[a]][0], rows[indices[b]][0])
            for a, b in zip(*np.nonzero(np.triu(is_similar)))
        ]
    component_ids = reference_components([vec_id for vec_id, _ in rows], edges)
    results = [
        (
            vec_id,
            neighbour_counts.get(i, 0),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for i, (vec_id, _) in enumerate(rows)
    ]
    return sorted(results, key=repr)


def make_clustered_vectors(rng, dim, num_clusters, cluster_size, noise):
    points = rng.normal(size=(num_clusters, 1, dim)) + noise * rng.normal(
        size=(num_clusters, cluster_size, dim)
    )
    return (
        points.reshape(-1, dim) * rng.uniform(0.1, 9, (num_clusters * cluster_size, 1))
    ).tolist()


@pytest.mark.parametrize(
    ("tile_values", "passes"), [(1 << 20, None), (3000, None), (3000, 7)]
)
def test_edge_cases_match_brute_force(spark, tile_values, passes):
    rng = np.random.default_rng(7)
    near_threshold = make_clustered_vectors(rng, 36, 60, 8, 0.23)
    dense = make_clustered_vectors(rng, 36, 1, 300, 0.1)
    edge_cases = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1e300],
    ]
    low_dim = [*make_clustered_vectors(rng, 2, 9, 1, 0), [1e-300] * 2, [3.0], [4.0]]
    vectors = [*near_threshold, *dense, *[dense[0]] * 200, *low_dim, *edge_cases]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, dense[0]),
        (5000, dense[1]),
        (5000, dense[1]),
    ]
    actual_df = find_embedding_duplicates(
        make_df(spark, rows, SCHEMA), tile_values=tile_values, passes=passes
    )
    assert collect_tuples(actual_df) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("halvings", [2, 8, 13])
def test_similar_pairs_share_exactly_one_home_cell_per_matching_block(halvings):
    unit_vectors = np.array(
        make_clustered_vectors(np.random.default_rng(8), 20, 100, 2, 0.15)
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    grid = SubspaceGrid(unit_vectors.mean(axis=0), 0.95, 8, halvings)
    points, matched = grid.rotate(unit_vectors), set()
    for block_index, block in enumerate(grid.blocks):
        row_indices, cells, is_home_cell = grid.cells(points, block_index)
        assert row_indices[is_home_cell].tolist() == list(range(200))
        squared_distances = ((points[::2, block] - points[1::2, block]) ** 2).sum(
            axis=1
        )
        for i in 2 * np.flatnonzero(squared_distances <= grid.budget(block)):
            shared_cells = (
                set(cells[row_indices == i])
                & set(cells[row_indices == i + 1])
                & set(cells[is_home_cell][i : i + 2])
            )
            assert len(shared_cells) == 1
            matched.add(i)
    assert (
        matched
        >= set(
            2
            * np.flatnonzero(
                (unit_vectors[::2] * unit_vectors[1::2]).sum(axis=1) >= 0.95
            )
        )
        and len(matched) > 50
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(make_df(spark, [], SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert collect_tuples(query_embedding_duplicates(spark, sample_dir)) == expected
