from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from feedtrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from feedtrace.llm.queries import EXACT_DEDUP_SQL, query_exact_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_tuples,
)

LONG_TEXT = "long " * 200_000
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "Same",
            "same",
            "same ",
            "é",
            "é",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + "!",
        ]
    ),
    *((100 + i, "hot") for i in range(600)),
    (50, "twice"),
    (50, "twice"),
    (50, "same id, other text"),
    (None, "hot"),
]


def colliding(content):
    return (F.length(content) % 2).cast("string").cast("binary")


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[text or ""].append((doc_id, text))
    return groups.values()


@pytest.mark.parametrize(
    ("keep", "pick", "digest"),
    [("smallest", min, md5_bytes), ("largest", max, colliding)],
)
def test_groups_match_reference_despite_hash_collisions(spark, keep, pick, digest):
    expected = []
    for group in group_duplicates(ROWS):
        canonical_id = pick(doc_id for doc_id, _ in group)
        expected += [
            (doc_id, canonical_id, len(group), doc_id == canonical_id)
            for doc_id, _ in group
        ]
    assert collect_tuples(
        find_exact_duplicates(make_documents_df(spark, ROWS), keep=keep, digest=digest)
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("digest", [md5_bytes, colliding])
def test_deduplication_keeps_one_unchanged_row_per_text(spark, digest):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, digest=digest)
    expected = [
        (*min(group, key=lambda row: row[0]), *CONFLICTING_COLUMN_NAMES)
        for group in group_duplicates(ROWS)
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, sample_dir
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    report_df = query_exact_duplicates(spark, sample_dir)
    assert collect_tuples(report_df) == sorted(
        connection.sql(EXACT_DEDUP_SQL).fetchall(), key=repr
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
