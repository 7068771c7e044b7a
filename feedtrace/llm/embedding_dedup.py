"""Find near-duplicate vectors with an exact similarity join based on the pigeonhole principle over subspaces.

Unit vectors with cosine similarity at least ``t`` have squared distance at most ``2 - 2t``. Once rotated and split into
blocks, such a pair is within its proportional share of that bound in at least one block. Each block is therefore
range-joined independently over a grid, and the candidates are verified on the original vectors in double precision.

Vectors that are null, empty, zero or have a null or non-finite component never match, and neither do vectors of
different dimensions. Rows with a null id are dropped, and duplicate rows count as additional copies of their vector.
Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.batches import expand_counts, sizes_to_offsets
from feedtrace.llm.components import union_find, with_connected_components
from feedtrace.llm.frames import (
    find_hot_keys,
    cast_id,
    quoted,
    salted_join,
    checkpoint_and_cleanup,
)
from feedtrace.runtime import collect_aggregates, union_all

BLOCK_WIDTH = 8
MAX_VALUES_PER_TILE = 1 << 20
COPIES_PER_PASS = 2
MIN_PASS_VALUES = 1 << 22
MAX_SPLIT_DEPTH = 16
PROBES_PER_LEAF = 128
ROWS_PER_SLICE = 2048
# Rotated coordinates are quantized to multiples of 1 / UNIT. Their dot products are then exact in double precision, so
# all tasks agree on which block is the first to find a pair.
UNIT = 2.0**24


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    block_width: int = BLOCK_WIDTH,
    tile_values: int = MAX_VALUES_PER_TILE,
    passes: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Rows match when their cosine similarity is at least ``threshold``. Identical vectors are deduplicated before the
    join. Oversized grid cells are split into tiles of about ``tile_values`` vector elements per side. Each tile emits
    only match counts and a spanning forest, so a dense cluster is never materialized as a list of pairs.

    Vectors are replicated to many tiles, so the join runs in ``passes``, each checkpointed before the next begins. By
    default, each pass shuffles about ``COPIES_PER_PASS`` times the vector data, or ``MIN_PASS_VALUES`` elements if
    that is larger. This bounds disk usage and recomputation after executor loss without affecting the result.
    """
    if passes is not None and passes < 1:
        raise ValueError("The join needs at least one pass.")
    vector = F.col(quoted(vector_column))
    max_abs = F.array_max(
        F.transform(vector, lambda value: F.coalesce(F.abs(value), F.lit(math.nan)))
    )
    valid_vector = F.when((max_abs > 0) & (max_abs < math.inf), vector)
    df = vectors.select(
        cast_id(id_column).alias("vec_id"), valid_vector.alias("vector")
    ).filter("vec_id IS NOT NULL")
    df = df.withColumn("digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256)))
    deduped = df.filter("vector IS NOT NULL").groupBy("digest", "vector")
    deduped = deduped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    # Checkpoint before use so that task retries cannot change vertex ids that other tasks have already read.
    deduped = checkpoint_and_cleanup(
        deduped.withColumn("vertex", F.monotonically_increasing_id())
    )

    grids = _build_grids(deduped, threshold, block_width, tile_values)
    matches = _similarity_join(
        deduped.select("vertex", "copies", "vector"), grids, tile_values, passes
    )
    match_counts = matches.groupBy("vertex").agg(F.sum("links").alias("links"))
    components = with_connected_components(
        deduped.drop("vector"), matches.selectExpr("vertex AS a", "root AS b")
    )
    component_lookup = components.join(match_counts, "vertex", "left").selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    valid_rows = df.filter("vector IS NOT NULL").drop("vector")
    digest_counts = deduped.select("digest", "copies")
    valid_results = salted_join(
        valid_rows,
        component_lookup,
        "digest",
        find_hot_keys(digest_counts),
        salt_by="vec_id",
    ).drop("digest")
    invalid_results = df.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


@dataclass
class SubspaceGrid:
    """Rotation, blocks and grid cells for vectors of the same dimension, whose unit vectors average to ``mean``.

    Every block has ``2 ** halvings`` cells. ``mean`` and ``halvings`` affect only the load balance across cells.
    """

    mean: np.ndarray
    threshold: float
    block_width: int
    halvings: int

    @cached_property
    def blocks(self) -> list[slice]:
        dim = len(self.mean)
        return [
            slice(start, min(start + self.block_width, dim))
            for start in range(0, dim, self.block_width)
        ]

    @cached_property
    def rotation(self) -> np.ndarray:
        """Random sign flips and an orthogonal discrete cosine transform, which spread any direction over all blocks."""
        midpoints = np.arange(len(self.mean)) + 0.5
        dct = np.cos(
            np.pi / len(midpoints) * np.outer(midpoints, midpoints)
        ) * math.sqrt(2 / len(midpoints))
        return np.rint(
            UNIT * np.random.default_rng(0).choice([-1, 1], (len(midpoints), 1)) * dct
        )

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.rint(np.rint(unit_vectors * UNIT) @ self.rotation / UNIT)

    def budget(self, block: slice) -> int:
        """Return the block's share of the squared distance bound, padded for worst-case rounding error."""
        dim = len(self.mean)
        radius = (
            UNIT * math.sqrt(max(2 - 2 * self.threshold, 0))
            + dim
            + 2 * math.sqrt(dim)
            + 8
        )
        return math.ceil(radius**2 * (block.stop - block.start) / dim)

    def cells(
        self, points: np.ndarray, block_index: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one block's cell assignments as parallel arrays of row indices, cell ids and home-cell flags.

        Each row probes its home cell (the one containing it) and any higher-numbered cells within the block's distance
        bound, so every close pair is compared in the higher of its two home cells.
        """
        block = self.blocks[block_index]
        centre = self.rotate(self.mean)
        stddev = UNIT * math.sqrt(
            max(1 - self.mean @ self.mean, 1e-12) / len(self.mean)
        )
        rows = np.arange(len(points))
        sq_dists = np.zeros(len(points))
        cells = home_cells = np.zeros(len(points), np.int64)
        for offset, axis in enumerate(range(block.start, block.stop)):
            num_bins = 1 << len(range(offset, self.halvings, block.stop - block.start))
            quantiles = [
                round(NormalDist(centre[axis], stddev).inv_cdf(i / num_bins))
                for i in range(1, num_bins)
            ]
            bin_edges = np.array([-np.inf, *quantiles, np.inf])
            home_cells = home_cells * num_bins + np.searchsorted(
                quantiles, points[:, axis], "right"
            )
            parent, bins = expand_counts(np.full(len(rows), num_bins))
            coords = points[rows[parent], axis]
            sq_dists = (
                sq_dists[parent]
                + (coords - np.clip(coords, bin_edges[bins], bin_edges[bins + 1])) ** 2
            )
            in_range = sq_dists <= self.budget(block)
            rows = rows[parent][in_range]
            cells = (cells[parent] * num_bins + bins)[in_range]
            sq_dists = sq_dists[in_range]
        should_probe = cells >= home_cells[rows]
        return (
            rows[should_probe],
            cells[should_probe],
            (cells == home_cells[rows])[should_probe],
        )

    def link(self, tile: pa.Table, block_index: int) -> pa.Table:
        """Return ``vertex``, ``links`` and ``root`` for a tile's matches, excluding pairs found by an earlier block."""
        vectors, norms = _scale_vectors(tile["vector"], len(self.mean))
        points = self.rotate(vectors / norms[:, None])
        vertex, copies, is_home = (
            tile[name].to_numpy() for name in ("vertex", "copies", "home")
        )
        match_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        block = self.blocks[block_index]
        probes = np.flatnonzero(tile["probe"])
        candidates = np.flatnonzero(tile["resident"])
        for left, right in _find_leaf_candidates(
            points[:, block].copy(), probes, candidates, self.budget(block)
        ):
            left, right, is_match = _drop_unmatched(
                left, right, self._within(points, left, right, block)
            )
            is_match &= ~is_home[left, None] | (vertex[left, None] < vertex[right])
            for prev_block in self.blocks[:block_index]:
                left, right, is_match = _drop_unmatched(
                    left,
                    right,
                    is_match & ~self._within(points, left, right, prev_block),
                )
            is_match &= (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= self.threshold
            )
            match_counts[left] += is_match @ copies[right]
            match_counts[right] += copies[left] @ is_match
            rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
            roots = union_find(roots, left[rows], right[columns])
        return pa.table(
            {"vertex": vertex, "links": match_counts, "root": vertex[roots]}
        ).filter(match_counts > 0)

    def _within(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray, block: slice
    ) -> np.ndarray:
        a, b = points[left, block], points[right, block]
        products = (
            np.column_stack([2 * a, np.ones(len(a))])
            @ np.column_stack([b, -(b * b).sum(axis=1)]).T
        )
        return products >= (a * a).sum(axis=1, keepdims=True) - self.budget(block)


def _build_grids(
    vectors: DataFrame, threshold: float, block_width: int, tile_values: int
) -> dict[int, SubspaceGrid]:
    """Build a grid for each vector length, sized by vector count. Only counts and means are collected to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dim, batch, unit_vectors in _batch_by_dimension(batches):
            yield pa.record_batch(
                {
                    "length": [dim],
                    "rows": [len(batch)],
                    "sums": [unit_vectors.sum(axis=0)],
                }
            )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "length long, rows long, sums array<double>"
    )
    axis_stats = partial_sums.selectExpr("length", "rows", "posexplode(sums)").groupBy(
        "length", "pos"
    )
    axis_stats = axis_stats.agg(
        F.sum("rows").alias("rows"),
        F.round(F.sum("col") / F.sum("rows"), 6).alias("mean"),
    )
    means = axis_stats.groupBy("length", "rows").agg(
        F.expr("sort_array(collect_list(struct(pos, mean))).mean")
    )
    grids = {}
    for dim, num_rows, mean in means.collect():
        split_depth = min(
            max((num_rows * dim // tile_values).bit_length(), 2), MAX_SPLIT_DEPTH
        )
        grids[dim] = SubspaceGrid(np.array(mean), threshold, block_width, split_depth)
    return grids


def _similarity_join(
    vectors: DataFrame,
    grids: dict[int, SubspaceGrid],
    tile_values: int,
    passes: int | None,
) -> DataFrame:
    """Return the match count (``links``) and spanning tree ``root`` for each matched ``vertex`` in each tile."""

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return grids[key[0]["length"].as_py()].link(
            tile.sort_by("vertex"), key[0]["block"].as_py()
        )

    tile_size = 2 * tile_values / F.col("cell.length")
    probe_count = F.count("*")
    home_count = F.count_if("home")
    cell_stats = (
        _assign_cells(vectors, grids)
        .groupBy("cell")
        .agg(probe_count.alias("visitors"), home_count.alias("residents"))
    )
    tile_counts = {
        "rows": F.ceil(F.col("visitors") / tile_size),
        "columns": F.ceil((F.col("residents") + 1) / tile_size),
    }
    cell_stats = checkpoint_and_cleanup(cell_stats.withColumns(tile_counts))
    # Safe to broadcast: a block has at most 2 ** MAX_SPLIT_DEPTH cells, regardless of the number of vectors.
    oversized_cells = F.broadcast(
        cell_stats.filter("rows > 1").select("cell", *tile_counts)
    )

    passes = passes or _compute_num_passes(cell_stats)
    results = []
    # Each pass covers a contiguous range of blocks, or part of one, so it can skip cell assignment for the others.
    assigned_pass = F.expr(
        f"(cell.block * {passes} + pmod(xxhash64(cell, i, j), {passes})) DIV cell.blocks"
    )
    for pass_index in range(passes):
        tiles = _assign_tiles(
            _assign_cells(vectors, grids, pass_index, passes), oversized_cells
        ).filter(assigned_pass == pass_index)
        results.append(
            checkpoint_and_cleanup(
                tiles.groupBy("cell", "i", "j").applyInArrow(
                    join_tile, "vertex long, links long, root long"
                )
            )
        )
    return union_all(results)


def _compute_num_passes(cell_stats: DataFrame) -> int:
    """Return the number of passes needed to keep each pass near its target shuffle size."""
    input_size = F.expr(
        "coalesce(sum(if(cell.block = 0, residents * cell.length, 0)), 0)"
    )
    shuffle_size = F.expr(
        "coalesce(sum(double(visitors * columns + residents * (rows - 1)) * cell.length), 0)"
    )
    totals = collect_aggregates(cell_stats, stored=input_size, sent=shuffle_size)
    return max(
        round(
            totals["sent"] / max(COPIES_PER_PASS * totals["stored"], MIN_PASS_VALUES)
        ),
        1,
    )


def _assign_cells(
    vectors: DataFrame,
    grids: dict[int, SubspaceGrid],
    pass_index: int = 0,
    passes: int = 1,
) -> DataFrame:
    """Replicate each vector to every ``cell`` it probes in this pass's blocks, flagging its ``home`` cells."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, batch, unit_vectors in _batch_by_dimension(batches):
            grid = grids[dim]
            points = grid.rotate(unit_vectors)
            num_blocks = len(grid.blocks)
            batch = batch.append_column("blocks", pa.repeat(num_blocks, len(batch)))
            for block in range(
                pass_index * num_blocks // passes,
                ((pass_index + 1) * num_blocks - 1) // passes + 1,
            ):
                row_indices, cells, is_home = grid.cells(points, block)
                offsets = pa.array(
                    sizes_to_offsets(np.bincount(row_indices)), pa.int32()
                )
                cell_lists = pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays([cells, is_home], ["cell", "home"]),
                )
                yield batch.append_column(
                    "block", pa.repeat(block, len(batch))
                ).append_column("visits", cell_lists)

    extra_fields = (
        "blocks long, block long, visits array<struct<cell: long, home: boolean>>"
    )
    assignments = vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, {extra_fields}"
    ).selectExpr("*", "inline(visits)")
    return assignments.selectExpr(
        *vectors.columns,
        "home",
        "struct(size(vector) AS length, blocks, block, cell) AS cell",
    )


def _assign_tiles(assignments: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Assign vectors to tiles. Tile ``(i, j)`` compares bucket i of a cell's probes with bucket j of its home vectors."""
    num_rows = F.coalesce("rows", F.lit(1))
    num_columns = F.coalesce("columns", F.lit(1))
    row_salt = F.pmod(F.xxhash64("vertex"), num_rows)
    column_salt = F.pmod(F.xxhash64("vertex"), num_columns)
    return (
        assignments.join(oversized_cells, "cell", "left")
        .withColumn("i", _explode_salts(F.col("home"), num_rows, row_salt))
        .withColumn("probe", F.col("i") == row_salt)
        .withColumn("j", _explode_salts(F.col("probe"), num_columns, column_salt))
        .withColumn("resident", F.col("home") & (F.col("j") == column_salt))
        .drop("rows", "columns")
    )


def _explode_salts(replicate: Column, num_salts: Column, salt: Column) -> Column:
    return F.explode(
        F.when(replicate, F.sequence(F.lit(0), num_salts - 1)).otherwise(F.array(salt))
    )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield ``(dimension, batch, unit vectors)`` for small batches of vectors with the same dimension."""
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique().to_pylist():
            rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(rows), ROWS_PER_SLICE):
                chunk = rows.slice(start, ROWS_PER_SLICE)
                vectors, norms = _scale_vectors(chunk["vector"], dim)
                yield dim, chunk, vectors / norms[:, None]


def _scale_vectors(
    list_array: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, each scaled by a power of two to avoid overflow when squared, and their norms."""
    vectors = pc.list_flatten(list_array).to_numpy().astype(np.float64).reshape(-1, dim)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _find_leaf_candidates(
    points: np.ndarray, probes: np.ndarray, candidates: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf of a k-d tree over ``probes`` with the candidates within ``max_sq_dist`` of its bounding box."""
    if not len(probes) or not len(candidates):
        return
    low = points[probes].min(axis=0)
    high = points[probes].max(axis=0)
    candidate_points = points[candidates]
    candidates = candidates[
        ((candidate_points - np.clip(candidate_points, low, high)) ** 2).sum(axis=1)
        <= max_sq_dist
    ]
    if len(probes) <= PROBES_PER_LEAF:
        yield probes, candidates
        return
    for half in np.array_split(
        probes[np.argsort(points[probes, np.argmax(high - low)])], 2
    ):
        yield from _find_leaf_candidates(points, half, candidates, max_sq_dist)


def _drop_unmatched(
    left: np.ndarray, right: np.ndarray, is_match: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = is_match.any(axis=1)
    column_mask = is_match.any(axis=0)
    return left[row_mask], right[column_mask], is_match[row_mask][:, column_mask]
