"""Flat per-word arrays for computing vectorized statistics and features over a batch of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedtrace.llm.batches import expand_counts, sizes_to_offsets, get_bytes_and_offsets

# Character class bit flags. Letters of caseless scripts count as lowercase.
LOWER, UPPER, DIGIT, STOP, PAUSE, JOINER, SYMBOL = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER

_PUNCTUATION_BY_CLASS = {STOP: ".!?…。！？।؟", PAUSE: ",;:、，；：،", JOINER: "'\"¿¡"}
_CLASS_BY_CHARACTER = {
    char: char_class
    for char_class, chars in _PUNCTUATION_BY_CLASS.items()
    for char in chars
}
_CLASS_BY_CATEGORY = {
    "Lu": UPPER,
    "Lt": UPPER,
    "Po": SYMBOL,
    "Pc": SYMBOL,
    "L": LOWER,
    "M": LOWER,
    "N": DIGIT,
    "P": JOINER,
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Feature arrays with one entry per whitespace-separated word of each text, in order.

    ``row`` is the index of the word's text and ``code`` is its dictionary index. ``first``, ``last`` and ``inner`` are
    the classes of its first, last and interior characters, and ``classes`` is their union. ``counts`` holds the word
    count of each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        self.row = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        self.code = encoded.indices.to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))

        code_points = np.frombuffer(
            get_bytes_and_offsets(encoded.dictionary)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            np.uint32,
        )
        lookup = np.bincount(code_points)
        lookup[np.flatnonzero(lookup)] = [
            _classify_character(chr(code_point))
            for code_point in np.flatnonzero(lookup)
        ]
        classes = lookup[code_points].astype(np.uint8)
        offsets = sizes_to_offsets(pc.utf8_length(encoded.dictionary).to_numpy())
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        lengths = np.diff(offsets)
        self.length, self.first, self.last = (
            lengths[self.code],
            classes[starts][self.code],
            classes[ends][self.code],
        )
        self.marks = np.add.reduceat(classes >= STOP, starts, dtype=np.int32)[self.code]
        classes[starts] = classes[ends] = 0
        self.inner = np.bitwise_or.reduceat(classes, starts)[self.code]
        self.classes = self.first | self.inner | self.last
        self.hash = np.add.reduceat(
            hash_rows(code_points, expand_counts(lengths)[1]), starts
        )[self.code]
        self.repeats = self.previous(self.code + 1) == self.code + 1

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        return np.where(np.diff(self.row, prepend=-1) == 0, np.roll(values, 1), 0)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.row, values, len(self.counts))

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words where ``mask`` is true, or 0 for texts with no words."""
        return self.total(mask) / np.maximum(self.counts, 1)

    def variety(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's count of distinct hashed ``keys`` and of its most frequent key, divided by word count."""
        row_keys, key_counts = np.unique(
            self.row << 32 | (keys >> 32).astype(np.int64), return_counts=True
        )
        max_counts = np.zeros(len(self.counts), np.int64)
        word_counts = np.maximum(self.counts, 1)
        np.maximum.at(max_counts, row_keys >> 32, key_counts)
        return (
            np.bincount(row_keys >> 32, minlength=len(max_counts)) / word_counts,
            max_counts / word_counts,
        )


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes = (
            hashes * _HASH_MULTIPLIER ^ column.astype(np.uint64)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)
    return (
        _CLASS_BY_CHARACTER.get(char)
        or _CLASS_BY_CATEGORY.get(category)
        or _CLASS_BY_CATEGORY.get(category[0], SYMBOL)
    )
