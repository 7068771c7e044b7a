"""Per-task steps of the distributed suffix sort: select suffixes, sort, front-code, merge and find duplicates.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is the start of its *seed*
(minimizer), the short substring with the smallest hash. Equal windows have their anchors at the same offset, so only
the suffixes at anchors need sorting, and about 40 adjacent 100-byte windows share one anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from feedtrace.llm.batches import expand_counts, sizes_to_offsets, get_bytes_and_offsets
from feedtrace.llm.loser_tree import decode_front_coded, merge_runs

SENTINEL = 0xFF  # Never occurs in valid UTF-8.
OFFSET_BITS = 31
SEED_SLOTS = 1 << 26
STEP_BYTES = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Columnar metadata for a set of suffixes.

    An anchor's windows cover ``ahead`` bytes starting at the anchor and ``behind`` bytes before it. ``place`` packs
    the anchor's offset into the low bits and a text checksum into the high bits, which distinguishes texts that share
    a ``doc``. The first ``depth`` bytes of the suffix are its partition key.
    """

    doc: np.ndarray
    place: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    depth: np.ndarray


class Run(NamedTuple):
    """A run of suffixes, with sort keys in ``keys`` and anchor metadata in ``numbers``.

    Each key holds the bytes ahead of the anchor, then those behind it in reverse, both padded with ``SENTINEL``.
    """

    keys: np.ndarray
    numbers: np.ndarray

    @property
    def anchors(self) -> Anchors:
        return Anchors(*self.numbers.T)

    def take(self, indices: np.ndarray) -> "Run":
        return Run(self.keys[indices], self.numbers[indices])


@dataclass(frozen=True)
class SuffixSorter:
    """Suffix sort steps for a fixed window length. Spans are rows of (doc, start position, exclusive end position)."""

    window: int

    @property
    def seed(self) -> int:
        return max(8, self.window // 5)

    @property
    def reach(self) -> int:
        """The number of candidate seeds per window."""
        return self.window - self.seed + 1

    def pick(
        self,
        batch: pa.RecordBatch,
        hot_seeds: np.ndarray | None = None,
        stride: int = 1,
    ) -> Iterator[Run]:
        """Yield the suffixes at a batch's anchors in unsorted runs of bounded size, sampling one in ``stride``.

        For seeds in the ``hot_seeds`` bitmap, each window becomes a separate suffix, partitioned by all its bytes.
        """
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        checksums = batch["checksum"].to_numpy()
        for base in range(0, len(data) - self.window + 1, STEP_BYTES):
            chunk = data[base : base + STEP_BYTES + self.window - 1]
            hashes = self.seed_hashes(chunk)
            anchor, first, last = self._minimizers(hashes)
            row = np.searchsorted(offsets, base + anchor, "right") - 1
            first = np.maximum(first, offsets[row] - base)
            last = np.minimum(last, offsets[row + 1] - base - self.window)
            suffixes = np.stack(
                [row, anchor, first, last, np.full(len(row), self.seed)]
            )[:, first <= last]
            if hot_seeds is not None:
                suffixes = self._split_hot(
                    suffixes, hot_seeds, seed_slots(hashes[suffixes[1]])
                )
            if stride > 1:
                suffixes = suffixes[
                    :,
                    np.random.default_rng([base, checksums[row[0]]]).random(
                        suffixes.shape[1]
                    )
                    * stride
                    < 1,
                ]
            row, anchor, first, last, depth = suffixes
            position = (checksums[row] << OFFSET_BITS) + base + anchor - offsets[row]
            anchors = Anchors(
                doc_ids[row],
                position,
                last + self.window - anchor,
                anchor - first,
                depth,
            )
            yield Run(self._keys(chunk, anchor, anchors), np.stack(anchors, axis=1))

    def seed_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of the seed starting at each byte offset."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        num_seeds = len(data) - self.seed + 1
        hashes = np.zeros(num_seeds, np.uint64)
        for start in (*range(0, self.seed - 8, 8), self.seed - 8):
            hashes = (
                hashes ^ hashes >> 29 ^ words[start : start + num_seeds]
            ) * _HASH_MULTIPLIER
        return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER

    def sort(self, runs: Sequence[Run]) -> tuple[Run, np.ndarray]:
        """Combine runs into one sorted, deduplicated run, and return it with the spans of the duplicates."""
        run = Run(*map(np.concatenate, zip(*runs)))
        run = run.take(np.argsort(_as_strings(run.keys), kind="stable"))
        sorted_keys = _as_strings(run.keys)
        return _drop_duplicate_keys(
            run, np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        )

    def front_code(
        self, run: Run, splitters: np.ndarray
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Range-partition a sorted run by ``splitters`` and front-code each partition.

        Yields (partition id, compressed metadata, compressed key tails) for each non-empty partition.
        """
        partition_keys = run.keys[:, : self.window] * _prefix_mask(
            self.window, run.anchors.depth
        )
        partition_ids = np.searchsorted(splitters, _as_strings(partition_keys), "right")
        run = run.take(np.argsort(partition_ids, kind="stable"))
        partition_ids = np.sort(partition_ids)
        partition_starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        padded_lcp = _common_prefix_lengths(run.keys)
        padded_lcp[partition_starts] = 0
        lcp = np.where(
            padded_lcp > self.window,
            padded_lcp - self.window + run.anchors.ahead,
            padded_lcp,
        )
        tails = run.keys[
            self._in_use(run.anchors, 1) & ~_prefix_mask(run.keys.shape[1], padded_lcp)
        ]
        metadata = np.column_stack([lcp, run.numbers])
        offsets = sizes_to_offsets(_key_lengths(run.anchors) - lcp)
        compress = zstandard.ZstdCompressor(level=1).compress
        for start, end in pairwise([*partition_starts, len(partition_ids)]):
            byte_planes = metadata[start:end].view(np.uint8).T.tobytes()
            yield int(partition_ids[start]), compress(byte_planes), compress(
                tails[offsets[start] : offsets[end]]
            )

    def merge(
        self, blocks: Iterable[tuple[bytes, bytes]]
    ) -> tuple[Run, np.ndarray, np.ndarray]:
        """Merge front-coded blocks.

        Returns the deduplicated run, its longest common prefix (LCP) array, and the spans of the duplicates.
        """
        decompress = zstandard.ZstdDecompressor().decompress
        streams = []
        tables = []
        for byte_planes, tails in blocks:
            table = np.frombuffer(decompress(byte_planes), np.uint8).reshape(
                8 + 8 * len(Anchors._fields), -1
            )
            tables.append(table := table.T.copy().view(np.int64))
            tail_ends = np.cumsum(_key_lengths(Anchors(*table.T[1:])) - table[:, 0])
            streams.append(
                decode_front_coded(
                    table[:, 0].tolist(), tail_ends.tolist(), decompress(tails)
                )
            )

        stream_ids, lcp, key_bytes = [], [], bytearray()
        for stream_id, prefix_length, key in merge_runs(streams):
            stream_ids.append(stream_id)
            lcp.append(prefix_length)
            key_bytes += key
        keys = np.full((len(lcp), self.window + 1 + self.reach), SENTINEL, np.uint8)
        run = Run(keys, np.empty((len(lcp), len(Anchors._fields)), np.int64))
        lcp = np.array(lcp)
        run.numbers[np.argsort(stream_ids, kind="stable")] = np.concatenate(tables)[
            :, 1:
        ]
        run.keys[self._in_use(run.anchors, 1)] = np.frombuffer(key_bytes, np.uint8)
        is_new_key = lcp < _key_lengths(run.anchors)
        run, spans = _drop_duplicate_keys(run, is_new_key)
        return run, np.minimum(lcp[is_new_key], run.anchors.ahead), spans

    def repeats(self, run: Run, lcp: np.ndarray) -> np.ndarray:
        """Return the spans of the windows in a fully merged run that duplicate an earlier window.

        Windows that start ``offset`` bytes before their anchors are equal if they match for that many bytes behind the
        anchors and for the remaining bytes ahead. Anchors that match ahead are adjacent in the run, and those that
        match behind are adjacent once each seed's anchors are sorted by their reversed preceding bytes.
        """
        rows = _matches_neighbour(lcp >= self.seed)
        if not rows.any():
            return np.empty((0, 3), np.int64)
        run, lcp = run.take(rows), lcp[rows]
        anchors, num_anchors = run.anchors, len(lcp)
        reverse_keys = np.hstack(
            [run.keys[:, : self.seed], run.keys[:, self.window + 1 :]]
        )
        order = np.argsort(_as_strings(reverse_keys))
        lcp_behind = np.minimum(
            _common_prefix_lengths(reverse_keys[order]) - self.seed,
            anchors.behind[order],
        )
        rank = np.argsort(order)
        by_position = np.lexsort([anchors.place, anchors.doc])

        min_offset = np.full(num_anchors, self.reach)
        max_offset = np.full(num_anchors, -1)
        for offset in range(self.reach):
            same_ahead = lcp >= self.window - offset
            same_behind = lcp_behind >= offset
            rows = by_position[
                (
                    _matches_neighbour(same_ahead)
                    & _matches_neighbour(same_behind)[rank]
                )[by_position]
            ]
            window_ids = (
                np.cumsum(~same_ahead)[rows] * num_anchors
                + np.cumsum(~same_behind)[rank[rows]]
            )
            _, first_indices, inverse = np.unique(
                window_ids, return_index=True, return_inverse=True
            )
            duplicates = rows[
                _positions_differ(anchors, rows, rows[first_indices[inverse]])
            ]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
        spans = np.column_stack(
            [
                anchors.doc,
                anchors.place - max_offset,
                anchors.place - min_offset + self.window,
            ]
        )
        return spans[max_offset >= 0]

    def _minimizers(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor with the start offsets of its first and last window. Ties go to the leftmost seed."""
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while shift := min(width, self.reach - width):
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        first = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        return (
            (minima[first] & 0xFFFFFFFF).astype(np.int64),
            first,
            np.append(first[1:], len(minima)) - 1,
        )

    def _split_hot(
        self, suffixes: np.ndarray, hot_seeds: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        is_hot = hot_seeds[slots >> 6] >> (slots & 63) & 1 == 1
        row, _, first, last, _ = suffixes[:, is_hot]
        parent, window_index = expand_counts(last - first + 1)
        start = first[parent] + window_index
        return np.hstack(
            [
                suffixes[:, ~is_hot],
                [row[parent], start, start, start, np.full(len(start), self.window)],
            ]
        )

    def _keys(
        self, data: np.ndarray, starts: np.ndarray, anchors: Anchors
    ) -> np.ndarray:
        ahead = sliding_window_view(
            np.pad(data, (0, self.window + 1)), self.window + 1
        )[starts]
        behind = sliding_window_view(np.pad(data[::-1], (0, self.reach)), self.reach)[
            len(data) - starts
        ]
        return np.hstack([ahead, behind]) | ~self._in_use(anchors, 0) * np.uint8(
            SENTINEL
        )

    def _in_use(self, anchors: Anchors, num_sentinels: int) -> np.ndarray:
        """Return a mask of the key columns that hold text or the first ``num_sentinels`` padding bytes after it."""
        ahead = anchors.ahead + num_sentinels
        behind = anchors.behind + num_sentinels
        return np.hstack(
            [_prefix_mask(self.window + 1, ahead), _prefix_mask(self.reach, behind)]
        )


def seed_slots(hashes: np.ndarray) -> np.ndarray:
    """Map seed hashes to indices in a bitmap of ``SEED_SLOTS`` bits.

    The top hash bits are skipped because minimizer selection biases them towards zero.
    """
    return (hashes >> 16 & SEED_SLOTS - 1).astype(np.int64)


def merge_spans(span_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document."""
    doc, start, end = np.concatenate(list(span_arrays)).T
    doc, start, end = (
        np.sort(doc),
        start[np.lexsort([start, doc])],
        end[np.lexsort([end, doc])],
    )
    is_boundary = np.ones(len(doc) + 1, bool)
    is_boundary[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    return np.column_stack(
        [doc[is_boundary[:-1]], start[is_boundary[:-1]], end[is_boundary[1:]]]
    )


def _drop_duplicate_keys(run: Run, is_new_key: np.ndarray) -> tuple[Run, np.ndarray]:
    """Keep each key's earliest occurrence. Also return the spans of the others, whose windows are all duplicates."""
    anchors = run.anchors
    group_ids = np.cumsum(is_new_key) - 1
    earliest = np.flatnonzero(is_new_key)
    tied_rows = np.flatnonzero(_matches_neighbour(~is_new_key))
    sorted_rows = tied_rows[
        np.lexsort(
            [anchors.place[tied_rows], anchors.doc[tied_rows], group_ids[tied_rows]]
        )
    ]
    earliest[group_ids[tied_rows[is_new_key[tied_rows]]]] = sorted_rows[
        is_new_key[tied_rows]
    ]
    dups = Anchors(
        *run.numbers[
            tied_rows[
                _positions_differ(anchors, tied_rows, earliest[group_ids[tied_rows]])
            ]
        ].T
    )
    return run.take(earliest), np.column_stack(
        [dups.doc, dups.place - dups.behind, dups.place + dups.ahead]
    )


def _positions_differ(
    anchors: Anchors, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    return (anchors.doc[rows] != anchors.doc[other_rows]) | (
        anchors.place[rows] != anchors.place[other_rows]
    )


def _matches_neighbour(matches_previous: np.ndarray) -> np.ndarray:
    return matches_previous | np.append(matches_previous[1:], False)


def _key_lengths(anchors: Anchors) -> np.ndarray:
    """Return the serialized key lengths, where each of a key's two parts ends with a single ``SENTINEL``."""
    return anchors.ahead + anchors.behind + 2


def _prefix_mask(width: int, lengths: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.arange(2 * width) < width, width)[width - lengths]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()
