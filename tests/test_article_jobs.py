"""Tests for the scheduled run, the model build and the jobs that maintain article tables."""

import json
import os

import pytest

from feedtrace.jobs import article_tables
from feedtrace.jobs.article_package import BuildTarget
from feedtrace.jobs.model_build import build_models
from feedtrace.jobs.scheduled_run import run_feeds_to_articles
from feedtrace.operators.articles import (
    ARTICLE_COLUMNS,
    build_article_models,
    landed_versions,
)
from feedtrace.operators.lineage import find_descendants, lineage_edges
from feedtrace.operators.quality import (
    Check,
    check_not_null,
    check_unique,
    quality_report,
)
from feedtrace.operators.warehouse import column_lineage
from feedtrace.plans import articles, feeds
from feedtrace.runtime import create_literal_df
from feedtrace.sources.builder_files import (
    read_builder_folders,
    scan_builder_files,
    find_unreadable_files,
)
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.raw import RawDataset
from feedtrace.sources.store import read_stored_table
from feedtrace.sources.tables import read_table
from feedtrace.sources.warehouse import create_dataset, materialize_table
from tests.odd_tables import dataset, job
from tests.small_loader import make_binding, make_loader_snapshot
from tests.support import (
    Stopped,
    timestamp_at,
    read_rows,
    make_rss,
    stop_at_write,
    table,
    collect_tuples,
    write_rows,
)

VALID_FETCHES = {
    "s-frontpage": make_rss("a"),
    "s-newest": make_rss("a", "b"),
    "s-newcomments": make_rss("c"),
    "s-jobs": make_rss("j"),
    "x-newest": "",
}


@pytest.fixture
def run(spark, folder):
    """Return a pipeline runner that takes one fetch per feed; the loader connection writes the front-page table."""

    def run_pipeline(fetches, run_id="2026-03-02T00:00"):
        rows = [
            dict(fetch_id=n, feed_name=feed, fetched_at=timestamp_at(), xml=xml)
            for n, (feed, xml) in enumerate(fetches.items())
        ]
        return run_feeds_to_articles(
            table(spark, "feed_docs", rows),
            table(spark, "sync_bindings", [make_binding(1)]),
            make_loader_snapshot(spark, "run_raw", c="frontpage_items"),
            BuildTarget("run_raw", "run_news", "prod", project="p"),
            folder,
            ChangeLog(spark, f"{folder}/log"),
            run_id,
        )

    return run_pipeline


def read_step_statuses(spark, folder):
    return [
        row[1:]
        for row in collect_tuples(
            read_stored_table(spark, f"{folder}/steps"), "finished_at", "step", "status"
        )
    ]


def test_successful_run_publishes_lineage_from_task_to_article_table(
    spark, folder, run
):
    result = run(VALID_FETCHES)

    assert collect_tuples(result.rows, "url", "checks_passed") == [
        ("a", True),
        ("b", True),
    ]
    raw = RawDataset(spark, f"{folder}/raw")
    assert collect_tuples(raw.read().select("table_name").distinct()) == [
        ("frontpage_items",),
        ("newcomments_items",),
        ("newest_items",),
    ]
    assert collect_tuples(raw.quarantine.read(), "feed_name") == [("x-newest",)]
    assert (
        collect_tuples(read_stored_table(spark, f"{folder}/models/checks"), "status")
        == [("pass",)] * 15
    )
    assert [step for step, _ in read_step_statuses(spark, folder)] == [
        "sync_feeds",
        "build_models",
        "publish_models",
        "publish_sync_lineage",
    ]

    task_df = create_literal_df(spark, [{"urn": job("dag", "task")}], "urn string")
    descendants_df = find_descendants(
        lineage_edges(ChangeLog(spark, f"{folder}/log").read()), task_df
    )
    assert collect_tuples(descendants_df.filter("depth > 1"), "depth", "urn") == [
        (2, dataset("p.run_raw.frontpage_items")),
        (3, dataset("p.stg_run_news.stg_hot_articles")),
        (4, dataset("p.run_news.dim_articles")),
    ]
    info_by_urn = dict(
        collect_tuples(
            ChangeLog(spark, f"{folder}/log").read().filter("aspect = 'info'"),
            "urn",
            "payload",
        )
    )
    assert json.loads(info_by_urn[dataset("p.run_news.dim_articles")])["url"].endswith(
        "/models/core/dim_articles.sql"
    )


def test_run_without_id_resumes_after_crash_then_ingests_new_fetches(spark, folder):
    for name in ("sync_bindings", "sync_connections", "sync_resources"):
        write_rows(f"{folder}/in/{name}.parquet", name, [])

    def write_fetch_and_run(fetch_id, guid):
        row = dict(
            fetch_id=fetch_id,
            feed_name="s-newest",
            fetched_at=timestamp_at(hours=-fetch_id),
            xml=make_rss(guid, guid),
        )
        write_rows(
            f"{folder}/in/feed_docs.parquet/{fetch_id}.parquet", "feed_docs", [row]
        )
        return collect_tuples(
            feeds.feeds_to_articles_run(spark, f"{folder}/in", folder), "url"
        )

    with stop_at_write("dim_articles"), pytest.raises(Stopped):
        write_fetch_and_run(1, "a")
    assert write_fetch_and_run(1, "a") == [("a",)]
    assert read_step_statuses(spark, folder).count(("sync_feeds", "success")) == 1
    assert write_fetch_and_run(2, "late") == [("a",), ("late",)]


def test_failed_checks_skip_publishing(spark, folder, run):
    result = run({"s-newest": make_rss("a", "a")})
    assert collect_tuples(result.rows, "url", "checks_passed") == [("a", False)]
    assert read_step_statuses(spark, folder)[2:] == [
        ("publish_models", "skipped"),
        ("publish_sync_lineage", "skipped"),
    ]
    assert ChangeLog(spark, f"{folder}/log").live_parts() == []


def test_run_resumes_from_failed_step(spark, folder, run):
    for failing_table in ("tables", "checks", "edges"):
        with stop_at_write(failing_table), pytest.raises(Stopped):
            run(VALID_FETCHES)
    result = run(VALID_FETCHES)

    assert collect_tuples(result.rows, "url", "checks_passed") == [
        ("a", True),
        ("b", True),
    ]
    assert read_step_statuses(spark, folder) == [
        ("sync_feeds", "failed"),
        ("sync_feeds", "success"),
        ("build_models", "failed"),
        ("build_models", "success"),
        ("publish_models", "success"),
        ("publish_sync_lineage", "failed"),
        ("publish_sync_lineage", "success"),
    ]
    assert RawDataset(spark, f"{folder}/raw").read().count() == 4
    assert len(ChangeLog(spark, f"{folder}/log").live_parts()) == 2


@pytest.mark.parametrize(
    ("target", "staging", "core"),
    [
        (BuildTarget("built_raw", "built", "prod"), "stg_built", "built"),
        (
            BuildTarget("built_raw", "built", "dev", staging_dataset="prep"),
            "tmp_prep",
            "tmp_built",
        ),
    ],
)
def test_build_populates_catalog_and_writes_artifacts(
    spark, folder, target, staging, core
):
    def write_raw_table(name, *guids):
        schema = "extra int, guid string, title string, author string, link string, published string"
        items_df = create_literal_df(
            spark, [dict(guid=guid, title="t", author="a") for guid in guids], schema
        )
        materialize_table(items_df, "built_raw", name, f"{folder}/{name}")

    create_dataset(spark, "built_raw", f"{folder}/raw")
    write_raw_table("frontpage_items", "old")
    write_raw_table("newest_items")
    build_models(spark, target, folder)
    write_raw_table("frontpage_items", "new")
    assert collect_tuples(spark.table(f"{staging}.stg_hot_articles"), "url") == [
        ("new",)
    ]
    assert collect_tuples(spark.table(f"{core}.dim_articles"), "url") == [("old",)]
    report = build_models(spark, target, folder).report
    assert collect_tuples(spark.table(f"{core}.dim_articles"), "url") == [("new",)]

    expected_tables = [
        (core, "dim_articles", "EXTERNAL"),
        (staging, "stg_hot_articles", "VIEW"),
        (staging, "stg_newest_articles", "VIEW"),
    ]
    catalog_tables = [
        (name, entry)
        for name in (staging, core)
        for entry in spark.catalog.listTables(name)
    ]
    assert (
        sorted(
            (name, entry.name, entry.tableType)
            for name, entry in catalog_tables
            if not entry.isTemporary
        )
        == expected_tables
    )
    files_df = read_builder_folders(spark, [report["artifacts"]])
    nodes_df = scan_builder_files(files_df)
    assert find_unreadable_files(files_df).isEmpty()
    assert collect_tuples(nodes_df.groupBy("kind", "status").count()) == [
        ("model", "success", 3),
        ("source", None, 3),
        ("test", "pass", 15),
    ]
    edges_df = column_lineage(nodes_df.withColumnRenamed("relation", "table_id"))
    assert edges_df.count() == 24
    assert collect_tuples(
        edges_df.filter("src_column = 'guid'").select("dst_column").distinct()
    ) == [("uid",), ("url",)]


def test_staging_models_are_registered_as_views(spark, tiny_dir):
    staging_df = articles.staging_articles(spark, tiny_dir)
    for model in ("stg_hot_articles", "stg_newest_articles"):
        assert collect_tuples(spark.table(model)) == collect_tuples(
            staging_df.filter(staging_df.model == model).drop("model")
        )


def test_incremental_backfill_resumes_and_matches_full_rebuild(spark, odd_dir, folder):
    items_df = read_table(spark, odd_dir, "raw_items")
    cutoffs = [timestamp_at(days=7), timestamp_at(days=14)]
    target_table = article_tables.incremental_article_table(spark, f"{folder}/articles")
    article_tables.apply_increment(
        target_table, items_df.filter(items_df.extracted_at < cutoffs[0]), 1
    )
    with stop_at_write("articles"), pytest.raises(Stopped):
        article_tables.backfill_articles(target_table, items_df, cutoffs)
    result_df = article_tables.backfill_articles(target_table, items_df, cutoffs)

    assert [part.label for part in target_table.live_parts()] == [
        "increment-1",
        "increment-2",
        "increment-3",
    ]
    assert collect_tuples(result_df, *ARTICLE_COLUMNS) == collect_tuples(
        build_article_models(items_df)["dim_articles"]
    )
    article_tables.apply_increment(target_table, items_df, 4)
    assert collect_tuples(target_table.read()) == collect_tuples(result_df)


def test_incremental_run_ingests_new_and_late_arriving_rows(spark, odd_dir, folder):
    rows = read_rows(odd_dir, "raw_items")
    for batch_id in range(2):
        write_rows(
            f"{folder}/raw_items.parquet/{batch_id}.parquet",
            "raw_items",
            rows[batch_id::2],
        )
        result_df = articles.dim_articles_incremental(spark, folder, f"{folder}/out")
        assert collect_tuples(result_df, *ARTICLE_COLUMNS) == collect_tuples(
            articles.dim_articles(spark, folder)
        )


def test_merge_articles_is_atomic_and_idempotent(spark, odd_dir, folder):
    versions_df = landed_versions(read_table(spark, odd_dir, "raw_items"))
    target_table = article_tables.latest_article_table(spark, f"{folder}/articles")
    initial_rows = collect_tuples(
        target_table.upsert(
            versions_df.filter(versions_df.seen_at < timestamp_at(days=7))
        )
    )
    with stop_at_write("articles"), pytest.raises(Stopped):
        article_tables.merge_articles(target_table, versions_df)
    assert collect_tuples(target_table.read()) == initial_rows

    merged_rows = collect_tuples(
        article_tables.merge_articles(target_table, versions_df), *ARTICLE_COLUMNS
    )
    assert collect_tuples(article_tables.merge_articles(target_table, versions_df)) == [
        (*row, "kept") for row in merged_rows
    ]
    assert collect_tuples(target_table.read(), *ARTICLE_COLUMNS) == merged_rows


def test_quality_checks_apply_to_any_model(spark):
    rows = [dict(a=1), dict(a=1, b=""), dict(a=1, b="x"), dict(b="x"), dict(b="y")]
    df = create_literal_df(spark, rows, "a int, b string")
    assert collect_tuples(check_not_null(df, "b")) == [(1, None)]
    assert collect_tuples(check_unique(df, "a")) == [(1, 3)]
    checks = [
        Check("m", column, test) for column in "ab" for test in ("not_null", "unique")
    ]
    assert collect_tuples(
        quality_report({"m": df}, checks), "column_name", "test", "failures"
    ) == [
        ("a", "not_null", 2),
        ("a", "unique", 1),
        ("b", "not_null", 1),
        ("b", "unique", 1),
    ]
    with pytest.raises(ValueError, match="Unknown test"):
        Check("m", "a", "positive")


def test_table_is_not_overwritten_on_schema_mismatch(spark, folder):
    create_dataset(spark, "occupied", folder)
    materialize_table(spark.range(1), "occupied", "numbers", f"{folder}/numbers")
    with pytest.raises(ValueError, match="other columns"):
        materialize_table(
            spark.range(2).toDF("renamed"), "occupied", "numbers", f"{folder}/numbers"
        )
    assert collect_tuples(spark.table("occupied.numbers")) == [(0,)]


def test_catalog_resolves_table_at_relative_path(spark, folder):
    relative_path = os.path.relpath(f"{folder}/with space")
    create_dataset(spark, "nearby", f"{relative_path}/dataset")
    materialize_table(spark.range(1), "nearby", "numbers", f"{relative_path}/numbers")
    assert collect_tuples(spark.table("nearby.numbers")) == [(0,)]
    assert sorted(os.listdir(relative_path)) == ["dataset", "numbers"]
