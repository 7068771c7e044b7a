import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtrace.llm.packing import (
    first_fit,
    pack_documents,
    pad_tokens,
    explode_sequence_chunks,
)
from feedtrace.llm.queries import BYTE_TOKENIZER, query_packed_chunks
from feedtrace.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    collect_tuples,
)


def reference_chunks(rows, capacity):
    """Yield (doc_id, start, length, doc_tokens, tokens) for each expected chunk."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    short_texts = [prose(rng, rng.randint(1, 60)) for _ in range(400)]
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, prose(rng, 20_000), *short_texts]
    return [*enumerate(texts), (None, "no id"), (4, "x"), (4, "other")]


def run_packing(docs_df):
    return pack_documents(
        docs_df,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=1,
        capacity=64,
        group_bytes=100_000,
    )


@given(st.lists(st.integers(1, 20), max_size=70))
@settings(deadline=None, database=None, derandomize=True)
def test_first_fit_matches_linear_scan(lengths):
    free_space, expected = [20] * len(lengths), []
    for length in lengths:
        expected.append(
            next(
                bin_index
                for bin_index, remaining in enumerate(free_space)
                if remaining >= length
            )
        )
        free_space[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_every_token_of_edge_case_rows_is_in_exactly_one_chunk(spark, rows):
    chunks = explode_sequence_chunks(
        run_packing(make_documents_df(spark, rows))
    ).collect()
    actual = [
        (c.doc_id, c.start, c.length, c.doc_tokens, bytes(c.tokens)) for c in chunks
    ]
    assert sorted(actual, key=repr) == sorted(reference_chunks(rows, 64), key=repr)
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 64 and sum(lengths) > 0.98 * 64 * len(lengths)
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 1


def test_sequences_do_not_depend_on_partitioning_and_can_be_padded(spark, rows):
    single_partition_df, multi_partition_df = (
        run_packing(make_documents_df(spark, rows, n)).withColumn(
            "padded", pad_tokens(64, 7)
        )
        for n in (1, 4)
    )
    actual = collect_tuples(single_partition_df)
    assert actual == collect_tuples(multi_partition_df)
    assert all(
        padded == tokens + b"\x07\0\0\0" * (64 - num_tokens)
        for _, num_tokens, tokens, _, padded in actual
    )


def test_empty_input(spark):
    assert run_packing(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_with_high_packing_efficiency(spark, sample_dir):
    chunks = query_packed_chunks(spark, sample_dir).collect()
    expected = reference_chunks(
        read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    actual = [(c.doc_id, c.start, c.length, c.doc_tokens, c.ids_crc32) for c in chunks]
    assert sorted(actual) == sorted(
        (*metadata, zlib.crc32(tokens)) for *metadata, tokens in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
