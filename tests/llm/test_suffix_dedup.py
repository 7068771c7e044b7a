import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtrace.llm.frames import numbered_groups
from feedtrace.llm.loser_tree import merge_runs
from feedtrace.llm.queries import query_repeated_spans
from feedtrace.llm.suffix_dedup import (
    find_repeats,
    remove_repeated_spans,
    find_repeated_spans,
)
from feedtrace.llm.suffix_runs import SEED_SLOTS, SuffixSorter, merge_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    collect_tuples,
)
from tests.support import settings as session_settings

HALF_SEEDS_BITMAP = np.full(SEED_SLOTS // 64, 0x5555555555555555)


def reference_duplicate_spans(rows, window):
    """Return (doc_id, length, spans, kept bytes) for each row by brute force, tracking every window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row for row in rows if row[0] is not None}, key=lambda row: row[0]
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
        )
    return [
        (key, *(results.get(key) or (len(text.encode()), [], text.encode())))
        for key, text in rows
    ]


def with_lcp_lengths(strings):
    return [(len(commonprefix(pair)), pair[1]) for pair in pairwise([b"", *strings])]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    passage = prose(rng, 70)
    line = prose(rng, 9)
    long_text = prose(rng, 25_000)
    padded = [
        prose(rng, 12) + middle + prose(rng, 12)
        for middle in [passage, line, passage[:99], passage[7:107]] * 40
    ]
    periodic = ["a" * 99, "a" * 100, "a" * 5000, "é😀" * 300]
    texts = [
        *EDGE_CASE_TEXTS,
        *padded,
        long_text,
        long_text[60_000:70_000],
        *periodic,
        *[passage] * 200,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -20),
        (None, passage),
        (1000, padded[0] + "!"),
        (1000, padded[0] + "!"),
    ]


@given(
    st.lists(
        st.lists(
            st.text("ab", max_size=6).map(lambda text: text.encode() + b"\xff")
        ).map(sorted),
        max_size=9,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_loser_tree_merges_runs_and_reports_lcp_lengths(runs):
    merged = list(merge_runs([iter(with_lcp_lengths(run)) for run in runs]))
    assert [item[1:] for item in merged] == with_lcp_lengths(
        sorted(string for run in runs for string in run)
    )
    assert [
        [string for source, _, string in merged if source == run_index]
        for run_index in range(len(runs))
    ] == runs


def test_loser_tree_does_not_rescan_known_prefixes():
    reads = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    strings = [b"x" * 500 + b"%04d" % i for i in range(800)]
    runs = [
        [
            (lcp, TrackedBytes(string))
            for lcp, string in with_lcp_lengths(strings[start::8])
        ]
        for start in range(8)
    ]
    assert [string for _, _, string in merge_runs(list(map(iter, runs)))] == strings
    assert sum(index < 500 for index in reads) == 7 * 2 * 500


@given(
    st.lists(st.text("ab\0", min_size=20, max_size=150), min_size=1, max_size=5),
    st.integers(8, 14),
    st.booleans(),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_anchored_suffixes_find_every_repeated_window(texts, window, split_seeds):
    sorter = SuffixSorter(window)
    blocks = {}
    spans = []
    texts += [text[3:17] + "b" + text for text in texts]
    for doc_id, text in enumerate(texts):
        batch = pa.record_batch({"doc_id": [doc_id], "checksum": [0], "text": [text]})
        run, duplicate_spans = sorter.sort(
            list(sorter.pick(batch, HALF_SEEDS_BITMAP if split_seeds else None))
        )
        spans.append(duplicate_spans)
        for range_id, *block in sorter.front_code(
            run, np.array([b"aaaaaaaab", b"ab", b"b\0a"], f"S{window}")
        ):
            blocks.setdefault(range_id, []).append(block)
    for run, lcp_lengths, duplicate_spans in map(sorter.merge, blocks.values()):
        spans += [duplicate_spans, sorter.repeats(run, lcp_lengths)]
    expected = reference_duplicate_spans(list(enumerate(texts)), window)
    assert merge_spans(spans).tolist() == [
        [doc_id, *span] for doc_id, _, doc_spans, _ in expected for span in doc_spans
    ]


@pytest.mark.parametrize("tuning", [{}, {"run_suffixes": 100, "max_fan_in": 5}])
def test_edge_case_rows_match_brute_force_reference(spark, rows, tuning):
    actual = find_repeated_spans(make_documents_df(spark, rows), **tuning).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_duplicate_spans(rows, 100), key=repr
    )


def test_ranges_are_balanced_with_repeated_line_and_many_shuffle_partitions(spark):
    rng, range_sizes = random.Random(12), []
    line = prose(rng, 10)

    def record_range_sizes(blocks_df, column, count):
        range_sizes.extend(
            size
            for _, size in blocks_df.groupBy(column)
            .agg(F.sum(F.length("tails")))
            .collect()
        )
        return numbered_groups(blocks_df, column, count)

    docs_df = make_documents_df(
        spark, [(i, f"{prose(rng, 30)} {line} {prose(rng, 30)}") for i in range(1000)]
    )
    conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, conf), mock.patch(
        "feedtrace.llm.suffix_dedup.numbered_groups", record_range_sizes
    ):
        find_repeats(
            docs_df.selectExpr("doc_id", "text", "0L AS checksum"),
            100,
            run_suffixes=2048,
        )
    assert len(range_sizes) > 10 and max(range_sizes) < sum(range_sizes) / 8


def test_removal_preserves_character_boundaries_nulls_and_other_columns(spark):
    # In UTF-8, é and © share their last byte, and ü and ö share their first byte.
    rows = [
        (1, "é0123456789ü"),
        (2, "<©0123456789ö>"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (5, "other"),
    ]
    expected = [(1, "é0123456789ü"), (2, "<>"), (4, None), (5, ""), (5, "other")]
    assert collect_tuples(
        remove_repeated_spans(make_documents_df(spark, rows), window=10)
    ) == [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_reference(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_duplicate_spans(
            read_rows(tiny_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert collect_tuples(query_repeated_spans(spark, tiny_dir)) == sorted(
        expected, key=repr
    )
