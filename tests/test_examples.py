"""Test the most error-prone rules on small inputs with hand-computed expected results."""

import json

from feedtrace.operators import (
    article_analytics,
    catalog,
    connections,
    dags,
    lineage,
    models,
    runs,
)
from feedtrace.operators.articles import build_article_models
from feedtrace.operators.quality import ARTICLE_CHECKS, quality_report
from feedtrace.runtime import create_literal_df
from feedtrace.sources.snapshots import LoaderSnapshot
from tests.small_loader import make_loader_snapshot
from tests.support import assert_same_rows, timestamp_at, table, collect_tuples


def items(spark, *rows):
    """Build a raw_items DataFrame from (feed, hour, guid, title) tuples."""
    records = [
        dict(
            raw_id=i,
            table_name=f"{feed}_items",
            extracted_at=timestamp_at(hours=hour),
            guid=guid,
            title=title,
            author="a",
        )
        for i, (feed, hour, guid, title) in enumerate(rows)
    ]
    return table(spark, "raw_items", records)


def events(spark, *rows):
    """Build a run_events DataFrame for one DAG run from (task_id, try_number, state, minute) tuples."""
    records = [
        dict(
            event_id=i,
            dag_id="d",
            run_id="r",
            task_id=task_id,
            try_number=try_number,
            state=state,
            event_ts=timestamp_at(minutes=minute),
        )
        for i, (task_id, try_number, state, minute) in enumerate(rows)
    ]
    return table(spark, "run_events", records)


def test_edited_article_keeps_both_rows_and_fails_uniqueness_check(spark):
    unchanged_rows = [("frontpage", 0, "same", "t"), ("newest", 0, "same", "t")]
    edited_rows = [("frontpage", 0, "edited", "new"), ("newest", 0, "edited", "old")]
    article_models = build_article_models(
        items(spark, *unchanged_rows, *edited_rows, ("newest", 0, None, "t"))
    )
    assert collect_tuples(article_models["dim_articles"], "url") == [
        (None,),
        ("edited",),
        ("edited",),
        ("same",),
    ]
    assert collect_tuples(
        quality_report(article_models, ARTICLE_CHECKS)
        .filter("status = 'fail'")
        .drop("status")
    ) == [
        ("dim_articles", "uid", "unique", 1),
        ("dim_articles", "url", "not_null", 1),
        ("stg_newest_articles", "url", "not_null", 1),
    ]


def test_reverted_title_creates_new_version(spark):
    items_df = items(
        spark,
        *(
            ("newest", hour, "g", title)
            for hour, title in enumerate(["a", "a", None, "a"])
        ),
    )
    assert collect_tuples(
        article_analytics.build_article_history(items_df),
        "version_no",
        "title",
        "valid_from",
        "valid_to",
    ) == [
        (1, "a", timestamp_at(), timestamp_at(hours=2)),
        (2, None, timestamp_at(hours=2), timestamp_at(hours=3)),
        (3, "a", timestamp_at(hours=3), None),
    ]


def test_gap_of_exactly_one_day_continues_session(spark):
    items_df = items(
        spark,
        ("newest", 1, "g", "t"),
        *(("frontpage", hour, "g", "t") for hour in (0, 24, 24, 49)),
    )
    sessions_df = article_analytics.sessionize_frontpage_items(items_df)
    assert collect_tuples(sessions_df, "stay_no", "sightings", "wait_seconds") == [
        (1, 2, -3600.0),
        (2, 1, 48 * 3600.0),
    ]


def test_stream_name_takes_precedence_over_destination_object_name(spark):
    streams = [
        dict(name="items", destination_object_name="x"),
        None,
        dict(name="", destination_object_name="x"),
        {},
    ]
    rows = [dict(connection_id="c", destination_id="d", prefix="a_", streams=streams)]
    snapshot = LoaderSnapshot(
        table(spark, "sync_connections", rows),
        make_loader_snapshot(spark, "raw").resources,
    )
    assert collect_tuples(
        connections.stream_tables(snapshot), "stream_no", "table_id", "error"
    ) == [
        (1, "p.raw.a_items", None),
        (3, "p.raw.a_x", None),
        (4, None, "nameless"),
    ]


def test_resolves_schema_name_from_layer_and_target(spark):
    cases = {
        "news": dict(layer="core", target_name="prod"),
        "stg_news": dict(layer="staging", target_name="prod"),
        "tmp_news": dict(layer="core", target_name="dev"),
        "tmp_stg_news": dict(layer="anything", target_name="PROD"),
        "tmp_prep": dict(layer="staging", target_name="dev", staging_dataset="prep"),
        "own": dict(target_name="dev", custom_schema=" own\t"),
    }
    rows = [
        dict(fields, node_id=schema, kind="model", dataset="news")
        for schema, fields in cases.items()
    ]
    resolved = collect_tuples(
        models.with_schema_name(table(spark, "build_nodes", rows)),
        "node_id",
        "schema_name",
    )
    assert resolved == [(schema, schema) for schema in sorted(cases)]


def test_sharded_join_of_wide_stages_preserves_all_edges(spark):
    stages = {0: "abcde", 1: "fgh", 2: "i", 4: "j"}
    tasks = [
        dict(task_id=task_id, stage=stage)
        for stage, task_ids in stages.items()
        for task_id in task_ids
    ]
    edges_df = dags.task_edges(
        table(spark, "dag_defs", [dict(dag_id="d", tasks=tasks)]), tasks_per_shard=3
    )
    assert collect_tuples(edges_df) == [
        ("d", src, dst)
        for stage in (0, 1)
        for src in stages[stage]
        for dst in stages[stage + 1]
    ]


def test_out_of_order_events_produce_one_run_instance(spark):
    result_df = runs.run_instances(
        events(spark, (None, 0, "failed", 5), (None, 0, "running", 3))
    )
    assert collect_tuples(result_df) == [
        (
            "d",
            "r",
            None,
            0,
            timestamp_at(minutes=3),
            timestamp_at(minutes=5),
            "failed",
            120_000,
        )
    ]


def test_successfully_retried_task_is_not_a_root_cause(spark):
    recovered_events = [("a", 1, "failed", 1), ("a", 2, "success", 2)]
    failed_events = [
        ("b", 1, "failed", 3),
        ("b", 2, "failed", 4),
        ("c", 1, "upstream_failed", 5),
        (None, 0, "failed", 6),
    ]
    assert collect_tuples(
        runs.find_failed_run_causes(events(spark, *recovered_events, *failed_events))
    ) == [("d", "r", timestamp_at(minutes=6), 1, 1, "b", 2)]


def test_schema_drift_ignores_column_order_and_duplicate_versions(spark):
    versions = [
        dict(a="INT", b="INT"),
        dict(b="INT", a="INT"),
        dict(a="TEXT", c=None),
        dict(a="TEXT", c=None),
    ]
    payloads = [
        {
            "fields": [
                dict(name=name, type=data_type) for name, data_type in fields.items()
            ]
        }
        for fields in versions
    ]
    rows = [
        dict(
            seq=seq,
            urn="u",
            aspect="schema",
            payload=json.dumps(payload),
            emitted_at=timestamp_at(days=seq),
        )
        for seq, payload in enumerate(payloads)
    ]
    assert collect_tuples(
        catalog.schema_drift(table(spark, "change_log", rows)).drop("urn", "emitted_at")
    ) == [
        (2, "a", "retyped", "INT", "TEXT"),
        (2, "b", "dropped", "INT", None),
        (2, "c", "added", None, None),
    ]


def test_pagerank_propagates_to_upstream_entities(spark):
    pairs = [("raw", "report"), ("calendar", "report"), ("report", "report")]
    edges_df = create_literal_df(
        spark, [dict(src=src, dst=dst) for src, dst in pairs], "src string, dst string"
    )
    upstream_rank = 0.15 + 0.85 * 0.15 / 2
    expected = [
        ("raw", upstream_rank, 1),
        ("calendar", upstream_rank, 1),
        ("report", 0.15, 0),
    ]
    assert_same_rows(
        collect_tuples(lineage.rank_entities(edges_df, iterations=3)), expected
    )
