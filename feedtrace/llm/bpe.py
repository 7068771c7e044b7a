"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` JSON file.

This module implements merging and decoding. Only normalization and pre-tokenization are delegated to the library, so
that they use the same Unicode tables; printable ASCII does not need those tables. No shuffle is required.

Each input row produces one output row, including duplicates and rows with a null id. A null text or id list is
treated as empty, texts are never truncated, and other columns are ignored.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedtrace.llm.batches import iter_slice_bounds, rebatch_by_text_size
from feedtrace.llm.frames import cast_id, select_id_and_text, quoted
from feedtrace.llm.tokenizing import (
    ChunkEncoder,
    ascii_word_pattern,
    to_list_array,
    broadcast_tokenizer,
)

Merges = Mapping[tuple[int, int], tuple[int, int]]

_REMOVED_SYMBOL = -1


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``, optionally adding the ``decoded`` text in the same pass.

    No special tokens are added, but any that appear in the text are encoded as their ids, matching the library.
    """
    get_codec = broadcast_tokenizer(docs.sparkSession, tokenizer_path, BytePairCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids = get_codec().encode(batch["text"])
            decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids} | decoded
            )

    schema = "doc_id long, token_ids array<int>" + ", decoded binary" * with_decoded
    encoded = select_id_and_text(docs, id_column, text_column).mapInArrow(
        encode_batches, schema
    )
    return (
        encoded.withColumn("decoded", _to_valid_utf8("decoded"))
        if with_decoded
        else encoded
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` text. Special tokens are kept; null and unknown ids are skipped."""
    get_codec = broadcast_tokenizer(df.sparkSession, tokenizer_path, BytePairCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                batch["ids"].value_lengths().to_numpy()
            ):
                chunk = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": get_codec().decode(chunk["ids"]),
                    }
                )

    ids = F.coalesce(F.col(quoted(ids_column)).cast("array<long>"), F.array())
    decoded = (
        df.select(cast_id(id_column), ids)
        .toDF("doc_id", "ids")
        .mapInArrow(decode_batches, "doc_id long, decoded binary")
    )
    return decoded.withColumn("decoded", _to_valid_utf8("decoded"))


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply ``merges``, which map a pair of ids to its rank and merged id, lowest rank first and then left to right.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale entries are skipped
    when popped, so a word of n symbols takes O(n log n) time.
    """
    # A single sentinel marks both ends: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*symbols, _REMOVED_SYMBOL]
    size = len(symbols)
    candidates = [*map(merges.get, pairwise(symbols)), None]
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    # Pack the rank and the left symbol's index into one integer for fast comparisons.
    queue = [merge[0] * size + left for left, merge in enumerate(candidates) if merge]
    heapify(queue)
    while queue:
        left = (entry := heappop(queue)) % size
        if not (merge := candidates[left]) or merge[0] != entry // size:
            continue
        merged_id = merge[1]
        previous = prev_index[left]
        right = next_index[left]
        symbols[left], symbols[right], candidates[right] = (
            merged_id,
            _REMOVED_SYMBOL,
            None,
        )
        next_index[left] = right = next_index[right]
        prev_index[right] = left
        candidates[left] = next_merge = merges.get((merged_id, symbols[right]))
        candidates[previous] = prev_merge = merges.get((symbols[previous], merged_id))
        if next_merge:
            heappush(queue, next_merge[0] * size + left)
        if prev_merge:
            heappush(queue, prev_merge[0] * size + previous)
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class BytePairCodec:
    """BPE encoder and decoder for one tokenizer file. Raises ``ValueError`` for unsupported settings."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(
                "Only plain byte-pair models with a byte-level decoder or none are supported."
            )
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        ):
            raise ValueError("Added tokens must match literally.")

        self._ids = vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._ascii_word = ascii_word_pattern(config)
        self._chunks = ChunkEncoder(
            config, lambda chunks: map(self.encode_text, chunks)
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        to_bytes = _build_byte_level_decoder() if decoder else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array([*token_bytes, None], pa.binary())
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._chunks.encode(texts)
        return to_list_array(ids, np.diff(offsets))

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text as token ids, dropping out-of-vocabulary characters."""
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word in self._words(part):
                symbols = [
                    *map(self._ids.get, word[:-1]),
                    self._ids.get(word[-1] + self._word_end),
                ]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids += merge_symbols(symbols, self._merges)
        return ids

    def _words(self, text: str) -> list[str]:
        if self._ascii_word and text.isascii() and text.isprintable():
            return self._ascii_word.findall(text.lower())
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        words = (
            self._pre_tokenizer.pre_tokenize_str(text)
            if self._pre_tokenizer
            else [(text, None)]
        )
        return [word for word, _ in words if word]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Tokens are space-separated if no decoder is configured."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_index = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_index), unknown_index, ids)
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        if tokens.null_count:
            valid_indices = np.flatnonzero(tokens.is_valid())
            tokens = tokens.take(valid_indices)
            offsets = np.searchsorted(valid_indices, offsets)
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens),
            self._separator,
        )


def _build_byte_level_decoder() -> Callable[[str], bytes]:
    """Build a token-to-bytes decoder: visible Latin-1 maps to itself, and U+0100 onward to the remaining bytes."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    alphabet = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
    return lambda token: (
        bytes(map(alphabet.get, token))
        if alphabet.keys() >= set(token)
        else token.encode()
    )
