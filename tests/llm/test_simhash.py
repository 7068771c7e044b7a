import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedtrace.llm.hashing import xxh64_slices
from feedtrace.llm.queries import query_near_duplicates
from feedtrace.llm.simhash import (
    find_hamming_pairs,
    build_covering_masks,
    drop_simhash_duplicates,
    find_simhash_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    read_rows,
    collect_tuples,
)
from tests.llm.test_components import reference_components

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= 2
    ]
    component_ids = reference_components([doc_id for doc_id, _ in fingerprints], edges)
    return sorted(
        (doc_id, fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base_text = prose(rng, 3000)
    near_dups = [base_text.replace(" the ", " a ", count) for count in range(12)]
    unrelated = [prose(rng, rng.randint(1, 80)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\x0bwords",
        "É",
        "é",
        *near_dups,
        *unrelated,
        prose(rng, 300_000),
    ]
    return [
        *enumerate(texts),
        (9, texts[9]),
        (8, texts[8]),
        (None, base_text),
        *((200 + n, unrelated[0]) for n in range(300)),
    ]


def test_slice_hashes_match_xxhash_across_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    lengths = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[length : 2 * length].tobytes(), 42)
        for length in lengths
    ]
    assert xxh64_slices(data, lengths, lengths, 42).tolist() == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_set_of_flipped_bits_has_a_disjoint_mask(radius):
    top_level_masks = build_covering_masks(radius)
    assert len(top_level_masks) == 2 ** (radius + 1) - 1
    for fixed_bits in (0, top_level_masks[0], top_level_masks[-1]):
        masks = build_covering_masks(radius, fixed_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "limit"), [(2, 4), (3, 64)])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, radius, limit):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_positions = [0, 63, *rng.sample(range(1, 63), 22)]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 3)))
        for _ in range(500)
    }
    signed_df = make_df(
        spark, [(value - (value >> 63 << 64),) for value in fingerprints], "value long"
    )
    actual = {
        frozenset((a & UINT64_MASK, b & UINT64_MASK))
        for a, b in find_hamming_pairs(signed_df, radius, limit).collect()
    }
    assert actual == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    }


def test_edge_cases_match_brute_force(spark, rows):
    actual = find_simhash_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in actual
    ) == reference_duplicate_groups(rows)


def test_deduplication_keeps_smallest_id_per_component(spark, rows):
    canonical_ids = {
        component_id for _, _, component_id in reference_duplicate_groups(rows)
    }
    expected = sorted(
        {(*row, *CONFLICTING_COLUMN_NAMES) for row in rows if row[0] in canonical_ids},
        key=repr,
    )
    assert (
        collect_tuples(drop_simhash_duplicates(make_documents_df(spark, rows)))
        == expected
    )


def test_empty_input(spark):
    assert drop_simhash_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sorted(collect_tuples(query_near_duplicates(spark, sample_dir))) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
