"""Batch tokenization that encodes each distinct word only once."""

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path
from struct import pack
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedtrace.llm.batches import sizes_to_offsets, get_bytes_and_offsets

CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 48
CHUNKS_PER_CALL = 4096

_SPACE, _COMMA, _STOP, _NEWLINE = b" ,.\n"
# Configs of the two public tokenizer families whose words are known never to cross a ``_chunk_start_mask`` boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWER_CASE_WORDS = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_SPLIT_WORDS, _BYTE_LEVEL | {"use_regex": False}],
    },
)
_CHUNKABLE_CONFIGS = ((None, _BYTE_LEVEL | {"use_regex": True}), _LOWER_CASE_WORDS)


def ascii_word_pattern(config: dict[str, Any]) -> re.Pattern[str] | None:
    """Return a regex equivalent to the pre-tokenizer on lowercase printable ASCII, or None for unsupported configs."""
    if (config["normalizer"], config["pre_tokenizer"]) != _LOWER_CASE_WORDS:
        return None
    return re.compile(_WORD_PATTERN.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def broadcast_tokenizer[T](
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file, and return a getter for tasks that lazily applies ``factory`` to its contents.

    Executors do not need access to the file. Each worker process builds the tokenizer once and reuses it, along with
    its cache, for the lifetime of the broadcast.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_tokenizer() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_tokenizer


class ChunkEncoder:
    """Splits texts into chunks at boundaries that no token can cross, and calls ``encode_chunks`` on cache misses.

    Short chunks are cached in two Arrow arrays, which take a fraction of the memory of Python objects. If the
    tokenizer config is not recognized, each text is a single chunk.
    """

    def __init__(
        self,
        config: dict[str, Any],
        encode_chunks: Callable[[Sequence[str]], Iterable[Sequence[int]]],
    ):
        self._encode_chunks = encode_chunks
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self._cuttable = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _CHUNKABLE_CONFIGS and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" ,.\n")
            for token in config["added_tokens"]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat int32 array, and the offsets of each text in it."""
        data, offsets = get_bytes_and_offsets(texts)
        is_start = (
            _chunk_start_mask(data) if self._cuttable else np.zeros(len(data) + 1, bool)
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        chunks = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        dict_array = chunks.dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return id_bytes.view("<i4"), id_offsets[np.searchsorted(bounds, offsets)] // 4

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk. The chunks must be distinct."""
        # Build the hash table on the small side (the input chunks) and probe it with the much larger cache.
        matches = pc.index_in(self._known, chunks)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        hit_ids = self._known_ids.filter(matches.is_valid())
        return pa.concat_arrays([hit_ids, self._learn(chunks.take(misses))]).take(
            np.argsort(np.append(hits, misses))
        )

    def _learn(self, chunks: pa.Array) -> pa.Array:
        """Encode new chunks and cache the short ones. There is no eviction, since frequent words appear early."""
        batches = map(
            list, batched(chunks.to_numpy(zero_copy_only=False), CHUNKS_PER_CALL)
        )
        packed = [
            pack(f"<{len(ids)}I", *ids)
            for batch in batches
            for ids in self._encode_chunks(batch)
        ]
        ids = pa.array(packed, pa.large_binary())
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        )
        if len(to_cache := cacheable[: CACHED_CHUNKS - len(self._known)]):
            self._known = pa.concat_arrays([self._known, chunks.take(to_cache)])
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])
        return ids


def _chunk_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a chunk.

    A chunk starts at a space next to visible ASCII, a newline after it, or a comma or period after an ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_visible = (data > _SPACE) & (data < 127)
    is_letter = (data | 32) - ord("a") < 26
    is_space = data == _SPACE
    is_start[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == _NEWLINE))
    is_start[1:-1] |= is_letter[:-1] & ((data[1:] == _COMMA) | (data[1:] == _STOP))
    is_start[:-2] |= is_space[:-1] & is_visible[1:]
    return is_start


def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder backed by the ``tokenizers`` library, without special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return ChunkEncoder(
        json.loads(definition),
        lambda chunks: (encoding.ids for encoding in encode(chunks)),
    )


def to_list_array(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert a flat array of ids to an Arrow list array with the given list ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(ids)
    )
