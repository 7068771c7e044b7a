"""Vectorised XXH64 hashing of many short slices of a byte buffer."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each slice. Short slices are batched by length, as per-call overhead would dominate."""
    hashes = np.empty(len(starts), np.uint64)
    capped_lengths = np.minimum(lengths, _STRIPE_BYTES).astype(np.uint8)
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    for length in range(_STRIPE_BYTES):
        indices = np.flatnonzero(capped_lengths == length)
        hashes[indices] = _hash_short_slices(words, starts[indices], length, seed)
    indices = np.flatnonzero(capped_lengths == _STRIPE_BYTES)
    view = data.data
    spans = zip(starts[indices].tolist(), lengths[indices].tolist())
    hashes[indices] = np.fromiter(
        (
            xxh64_intdigest(view[start : start + length], seed)
            for start, length in spans
        ),
        np.uint64,
    )
    return hashes


def _hash_short_slices(
    words: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), seed + _P5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ _rotate_left(words[starts + offset] * _P2, 31) * _P1, 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        state = (
            _rotate_left(state ^ (words[starts + (length & ~7)] & 0xFFFFFFFF) * _P1, 23)
            * _P2
            + _P3
        )
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ (words[starts + offset] & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
