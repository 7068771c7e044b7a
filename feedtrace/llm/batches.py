"""Shared Arrow and NumPy helpers that keep per-task memory usage low, regardless of batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 256

Row = dict[str, Any]


def iter_slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges whose totals exceed ``limit`` by at most their last item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        for start, end in iter_slice_bounds(pc.binary_length(batch[column]).to_numpy()):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position within its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[Row]], Iterable[tuple]],
    schema: str,
    prepare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``prepare`` to each partition's batches, then stream the rows through ``transform`` in small chunks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in prepare(batches)
            for chunk in pa.table(batch).to_batches(ROWS_PER_BATCH)
        )
        for output_rows in batched(
            transform(row for chunk in chunks for row in chunk.to_pylist()),
            ROWS_PER_BATCH,
        ):
            yield pa.record_batch(
                [list(values) for values in zip(*output_rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
