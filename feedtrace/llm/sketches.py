"""Mergeable k-minimum values (KMV) sketches for counting distinct texts (Beyer et al., 2007).

A sketch is a sorted list of the smallest text hashes. Counts below ``SKETCH_SIZE`` are exact. All others are
estimates with a standard error of 4.4%, regardless of cardinality.
"""

from bisect import bisect_left
from collections.abc import Sequence

from xxhash import xxh64_intdigest

SKETCH_SIZE = 512

Sketch = Sequence[int]


def build_sketch(text: str) -> Sketch:
    """Build a sketch for a single text. Hashes are truncated to 63 bits to fit in a ``long``."""
    return [xxh64_intdigest(text.encode()) >> 1]


def union(first: Sketch, second: Sketch) -> Sketch:
    """Merge two sketches into a sketch of their union."""
    smaller, larger = (first, second) if len(first) < len(second) else (second, first)
    new_hashes = [
        value
        for value in smaller
        if (index := bisect_left(larger, value)) < SKETCH_SIZE
        and (index == len(larger) or larger[index] != value)
    ]
    return sorted([*larger, *new_hashes])[:SKETCH_SIZE] if new_hashes else larger


def distinct(sketch: Sketch) -> float:
    """Estimate the number of distinct texts represented by a sketch."""
    return (
        len(sketch)
        if len(sketch) < SKETCH_SIZE
        else (SKETCH_SIZE - 1) * (1 << 63) / sketch[-1]
    )
