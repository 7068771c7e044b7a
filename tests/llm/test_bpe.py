import json
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtrace.llm.bpe import BytePairCodec, decode_ids, encode_texts, merge_symbols
from feedtrace.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    query_token_round_trips,
)
from feedtrace.llm.tokenizing import library_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    read_rows,
    collect_tuples,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x85",
    "\x1f",
    "'",
    "'s",
    "'LL",
    ".",
    ",",
    "a",
    "Σ",
    "é",
    "́",
    "12",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|startoftext|>"])
    | st.text(max_size=4)
).map("".join)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def encoders(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        BytePairCodec(tokenizer_json),
        library_encoder(tokenizer_json),
    )


def reference_encode_decode(name, text):
    tokenizer = encoders(name)[0]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    merges = {(1, 2): (1, 12), (2, 3): (0, 23), (1, 23): (2, 123), (7, 7): (3, 77)}
    assert merge_symbols([1, 2, 3, 1, 2], merges) == [123, 12]
    assert merge_symbols([7, 7, 7, 7, 7], merges) == [77, 77, 7]
    assert merge_symbols([], merges) == []


@parametrize_tokenizers
@given(texts=st.lists(TEXTS, max_size=4))
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    _, codec, chunked_encoder = encoders(name)
    array = pa.array(texts, pa.string())
    expected = [reference_encode_decode(name, text) for text in texts]
    ids = codec.encode(array)
    assert (
        list(zip(ids.to_pylist(), codec.decode(ids).cast(pa.string()).to_pylist()))
        == expected
    )
    assert chunked_encoder.encode(array)[0].tolist() == [
        token_id for token_ids, _ in expected for token_id in token_ids
    ]


@parametrize_tokenizers
def test_edge_case_round_trips_match_reference_tokenizer(spark, name):
    long_texts = ["ab" * 40_000, prose(random.Random(1), 100_000)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        (4, "x"),
        (4, "other"),
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), with_decoded=True
    )
    assert collect_tuples(encoded_df) == sorted(
        ((doc_id, *reference_encode_decode(name, text)) for doc_id, text in rows),
        key=repr,
    )
    assert collect_tuples(
        decode_ids(encoded_df, resolve_tokenizer_path(name))
    ) == collect_tuples(encoded_df, "doc_id", "decoded")


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_ids = reference_encode_decode(BYTE_TOKENIZER, "😀")[0][:1]
    rows = [(1, None), (2, []), (3, [64, None, -5, 10**12, 65]), (4, partial_char_ids)]
    decoded_df = decode_ids(
        make_df(spark, rows, "doc_id long, token_ids array<long>"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert collect_tuples(decoded_df) == [(1, ""), (2, ""), (3, "ab"), (4, "�")]


def test_nonstandard_config_falls_back_to_whole_text_encoding_or_raises():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("One, two.\nThree").ids
    assert BytePairCodec(json.dumps(config)).encode(
        pa.array(["One, two.\nThree"])
    ).to_pylist() == [expected]
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        BytePairCodec(json.dumps(config))


def test_printable_ascii_pretokenization_matches_reference_tokenizer():
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(path)
    codec = BytePairCodec(Path(path).read_text(encoding="utf-8"))
    fragments = [
        *map(chr, range(32, 127)),
        " ",
        "  ",
        "'S",
        "'re",
        "'LL",
        "'d",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ):
        assert (
            codec.encode_text(text)
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_encoder_returns_same_ids_before_and_after_cache_fills(monkeypatch):
    monkeypatch.setattr("feedtrace.llm.tokenizing.CACHED_CHUNKS", 150)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    rng = random.Random(4)
    encoder = library_encoder(tokenizer.to_str())
    for texts in (
        [],
        [""],
        *([prose(rng, 80), "", "z" * 99, prose(rng, 20)] for _ in range(6)),
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_empty_input(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    expected = []
    for doc_id, text in read_rows(tiny_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_encode_decode(WORD_TOKENIZER, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(query_token_round_trips(spark, tiny_dir)) == sorted(
        expected, key=repr
    )
