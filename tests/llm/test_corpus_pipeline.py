import random

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import PIPELINE_STAGES, main
from feedtrace.llm.frames import checkpoint_and_cleanup
from feedtrace.llm.queries import BYTE_TOKENIZER
from feedtrace.llm.tables import SCHEMAS
from feedtrace.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_documents_df, make_df, prose


def test_each_stage_removes_only_targeted_content(spark):
    rng = random.Random(11)
    clean, shared_passage = {doc_id: prose(rng, 150) for doc_id in range(40)}, prose(
        rng, 60
    )
    clean |= {40: f"{prose(rng, 30_000)} ({shared_passage})"}
    substring_dups = {41: f"{(unique_text := prose(rng, 150))} [{shared_passage}]"}
    near_dups = {50: clean[0].replace(" ", "  ")}
    exact_dups = {60: clean[1], 61: clean[1], None: clean[2]}
    low_quality = {
        70: None,
        71: "",
        **{
            72 + n: f"{word} " * 200
            for n, word in enumerate(["buy", "WIN!!", "a | b |"] * 3)
        },
    }
    docs_df = make_documents_df(
        spark,
        [
            *(clean | substring_dups | near_dups | exact_dups | low_quality).items(),
            (3, clean[3]),
        ],
    )
    docs_df, remaining_ids = (
        docs_df.selectExpr("*", "CAST(length(text) AS long) AS n_chars"),
        [],
    )
    schema = docs_df.dtypes
    for _, stage in PIPELINE_STAGES[:-1]:
        docs_df = checkpoint_and_cleanup(stage(spark, docs_df, ""))
        assert docs_df.dtypes == schema
        remaining_ids.append({row.doc_id for row in docs_df.collect()})
    assert remaining_ids == [
        set(clean | substring_dups | extra)
        for extra in (near_dups | exact_dups, near_dups, {}, {})
    ]

    expected = clean | {41: f"{unique_text} []"}
    assert sorted(map(tuple, docs_df.collect())) == [
        (doc_id, text, *CONFLICTING_COLUMN_NAMES, len(text))
        for doc_id, text in expected.items()
    ]
    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in sorted(
        PIPELINE_STAGES[-1][1](spark, docs_df, "").collect(),
        key=lambda chunk: chunk.start,
    ):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.tokens, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_input(spark, folder):
    make_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    main(["--data", folder, "--output", f"{folder}/packed"])
    assert spark.read.parquet(f"{folder}/packed").count() == 0
