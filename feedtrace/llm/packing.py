"""Pack tokenized documents into training sequences with first-fit decreasing bin packing over hash-partitioned groups."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.batches import (
    expand_counts,
    sizes_to_offsets,
    get_bytes_and_offsets,
    rebatch_by_text_size,
)
from feedtrace.llm.frames import select_id_and_text, numbered_groups
from feedtrace.llm.tokenizing import library_encoder, broadcast_tokenizer
from feedtrace.runtime import collect_aggregates

TOKEN_ID_BYTES = 4
GROUP_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"
_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, tokens binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``tokens`` and ``pieces``. ``tokens`` holds
    unpadded little-endian uint32 token ids. Each document is terminated with ``end_id`` and is split into chunks
    only if it exceeds the capacity. ``pieces`` lists the sequence's chunks in order: each is stored at ``offset`` and
    holds ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total.

    Chunks are partitioned by a seeded hash into groups of about ``group_bytes`` of text, and each group is packed
    independently. This avoids skew from a single source, duplicates or a very long document, and makes the result
    independent of the input partitioning.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are packed like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = select_id_and_text(docs, id_column, text_column)
    total_bytes = (
        collect_aggregates(
            texts, size=F.sum(F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
        )["size"]
        or 0
    )
    get_encoder = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, library_encoder
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    def pack_group(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        return _pack_sequences(chunks, capacity, first_id=key[0].as_py() << 32)

    n_groups = total_bytes // group_bytes + 1
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "tokens"), F.lit(n_groups)
    ).cast("int")
    chunks = texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA).withColumn(
        "group", group_id
    )
    return numbered_groups(chunks, "group", n_groups).applyInArrow(
        pack_group, _SEQUENCE_SCHEMA
    )


def pad_tokens(capacity: int, pad_id: int) -> Column:
    """Right-pad the ``tokens`` column to ``capacity`` token ids with ``pad_id``."""
    return F.rpad(
        "tokens",
        capacity * TOKEN_ID_BYTES,
        F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )


def explode_sequence_chunks(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per chunk, with its ``sequence_id`` and its slice of the sequence's ``tokens``."""
    slice_sql = f"substring(tokens, CAST(piece.offset * {TOKEN_ID_BYTES} + 1 AS int), CAST(piece.length * {TOKEN_ID_BYTES} AS int))"
    chunks = F.inline(
        F.expr(f"transform(pieces, piece -> struct(piece, {slice_sql} AS tokens))")
    )
    return sequences.select("sequence_id", chunks).select(
        "sequence_id", "piece.*", "tokens"
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the first bin with enough free space and return the bin indices.

    The bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree,
    so finding a bin and updating it each take O(log n) time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bin_ids = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bin_ids.append(node - n_leaves)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bin_ids


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_indices, chunk_indices = expand_counts(-(-doc_lengths // capacity))
    starts = chunk_indices * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
    }
    return pa.record_batch(
        columns | {"tokens": _token_ids_to_binary(token_ids, sizes_to_offsets(lengths))}
    )


def _pack_sequences(chunks: pa.Table, capacity: int, first_id: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "tokens")
    ]
    chunks = chunks.sort_by([("length", "descending"), *tie_breakers])
    bin_ids = np.array(first_fit(chunks["length"].to_pylist(), capacity))
    chunks = (
        chunks.take(np.argsort(bin_ids, kind="stable")).combine_chunks().to_batches()[0]
    )
    bin_offsets = sizes_to_offsets(np.bincount(bin_ids))
    token_offsets = sizes_to_offsets(chunks["length"].to_numpy())
    metadata = chunks.select(["doc_id", "start", "length", "doc_tokens"])
    metadata = metadata.append_column(
        "offset",
        pa.array(token_offsets[:-1] - token_offsets[bin_offsets[np.sort(bin_ids)]]),
    )
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(bin_offsets) - 1),
            "n_tokens": np.diff(token_offsets[bin_offsets]),
            "tokens": _token_ids_to_binary(
                get_bytes_and_offsets(chunks["tokens"])[0], token_offsets[bin_offsets]
            ),
            "pieces": pa.ListArray.from_arrays(
                pa.array(bin_offsets, pa.int32()), metadata.to_struct_array()
            ),
        }
    )


def _token_ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * TOKEN_ID_BYTES), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
