"""Tests that streaming jobs produce the same result regardless of batching, input order or interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedtrace.operators.runs import CaptureConfig
from feedtrace.plans.registry import discover_plans
from feedtrace.sources import store
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.tables import stream_table
from feedtrace.streaming.changes import (
    ChangeConsumer,
    LineageGraphUpdater,
    stream_changes,
)
from feedtrace.streaming.runs import FailureWindows, RunListener, TimeoutAlerts
from tests.support import (
    Stopped,
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    read_rows,
    stop_at_write,
    table,
    collect_tuples,
    write_rows,
)

# Maps each streaming plan to its source table and output tables.
STREAMS = {
    "dag_run_listener": ("run_events", ["records"]),
    "run_instances_stream": ("run_events", ["executions"]),
    "sync_timeout_alerts": ("run_events", ["executions", "clock", "alerts", "running"]),
    "run_failure_windows": ("run_events", ["seen", "windows"]),
    "change_stream_publish": ("change_log", []),
    "change_stream_consume": ("change_log", ["current", "quarantine"]),
    "lineage_graph_stream": ("change_log", ["edges", "versions"]),
    "feed_articles_stream": ("feed_docs", ["articles", "quarantine"]),
    "quality_monitor_stream": ("raw_items", ["seen", "days"]),
}


def make_run_event(event_id, state, minute, dag_id="d", run_id="r", task_id=None):
    return dict(
        event_id=event_id,
        dag_id=dag_id,
        run_id=run_id,
        task_id=task_id,
        try_number=1,
        state=state,
        event_ts=timestamp_at(minutes=minute),
    )


def make_change_record(seq, payload, minute=0, aspect="lineage"):
    return dict(
        seq=seq,
        urn="u",
        aspect=aspect,
        payload=payload,
        emitted_at=timestamp_at(minutes=minute),
        producer="p",
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unchanged_by_out_of_order_batches_and_restarts(
    spark, odd_dir, folder, name
):
    plan, (source_table, output_tables) = discover_plans()[name], STREAMS[name]
    landing_dir = f"{folder}/in"
    output_dir = f"{folder}/out"
    write_rows(
        f"{landing_dir}/dag_defs.parquet", "dag_defs", read_rows(odd_dir, "dag_defs")
    )
    rows = read_rows(odd_dir, source_table)
    random.Random(2).shuffle(rows)

    failure_points = [None, *output_tables, None]
    for batch_id, failing_table in enumerate(failure_points):
        write_rows(
            f"{landing_dir}/{source_table}.parquet/{batch_id}.parquet",
            source_table,
            rows[batch_id :: len(failure_points)],
        )
        if failing_table:
            with stop_at_write(failing_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                plan(spark, landing_dir, output_dir)
        plan(spark, landing_dir, output_dir)

    # Delete the last commit file so Spark replays the batch, simulating a crash between the writes and the commit.
    for commit_file in Path(output_dir, "checkpoint", "commits").glob(
        f"*{len(failure_points) - 1}*"
    ):
        commit_file.unlink()
    assert_same_rows(
        collect_dicts(plan(spark, landing_dir, output_dir)),
        collect_dicts(plan(spark, odd_dir)),
    )


def test_processes_multiple_micro_batches_in_one_run(spark, folder):
    for batch_id, event_ids in enumerate([(1, 2), (2, 3), (1,)]):
        write_rows(
            f"{folder}/run_events.parquet/{batch_id}.parquet",
            "run_events",
            [make_run_event(n, "failed", 30) for n in event_ids],
        )
    job = FailureWindows(spark, f"{folder}/out", hours=2)
    result_df = job.catch_up(
        stream_table(spark, folder, "run_events", files_per_batch=1)
    )
    assert collect_tuples(result_df) == [
        (timestamp_at(hours=-1), "dag", 3, 3, 1.0),
        (timestamp_at(), "dag", 3, 3, 1.0),
    ]
    assert (
        len({part.label for part in job.seen.live_parts() if "None" not in part.label})
        == 3
    )


@pytest.mark.parametrize(
    ("capture", "expected"),
    [
        (CaptureConfig(), []),
        (CaptureConfig(True), [1, 2, 3]),
        (CaptureConfig(True, allow=["news"]), [1, 2]),
        (CaptureConfig(True, allow=["news"], deny=[".*_TRIAL"]), [1]),
    ],
)
def test_listener_respects_enabled_flag_and_allow_deny_patterns(
    spark, folder, capture, expected
):
    dag_ids = ["news", "News_trial", "shop", "", None]
    listener = RunListener(spark, folder, capture)
    listener.apply(
        table(
            spark,
            "run_events",
            [
                make_run_event(n, "running", 0, dag_id)
                for n, dag_id in enumerate(dag_ids, 1)
            ],
        ),
        "1",
    )
    assert [
        event_id for (event_id,) in collect_tuples(listener.read(), "event_id")
    ] == expected


def test_consumer_fails_on_undecodable_record_unless_configured_to_quarantine(
    spark, folder
):
    # The second payload is intentionally truncated.
    write_rows(
        f"{folder}/change_log.parquet/0.parquet",
        "change_log",
        [make_change_record(1, "{}"), make_change_record(2, '{"a', 1)],
    )
    stream_df = stream_table(spark, folder, "change_log")
    output_dir = f"{folder}/out"
    with pytest.raises(StreamingQueryException, match="Record 2"):
        ChangeConsumer(spark, output_dir).catch_up(stream_df)
    permissive_consumer = ChangeConsumer(spark, output_dir, stop_on_undecodable=False)
    assert collect_tuples(permissive_consumer.read()) == []
    assert collect_tuples(permissive_consumer.catch_up(stream_df), "seq") == [(1,)]
    assert collect_tuples(permissive_consumer.quarantine.read(), "seq", "payload") == [
        (2, '{"a')
    ]


def test_change_log_stream_reads_only_committed_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_SHELF", 3)
    log = ChangeLog(spark, f"{folder}/log")
    consumer = ChangeConsumer(spark, f"{folder}/out", stop_on_undecodable=False)

    def publish(aspect):
        log.publish(
            table(spark, "change_log", [make_change_record(1, "{}", aspect=aspect)]),
            "p",
        )

    publish("first")
    stream_df = log.read_stream()
    with stop_at_write("log"), pytest.raises(Stopped):
        publish("stopped")
    assert collect_tuples(consumer.catch_up(stream_df), "aspect") == [("first",)]
    publish("unmarked")
    Path(log.path, log.live_parts()[-1].folder, "_SUCCESS").unlink()
    publish("last")
    assert collect_tuples(consumer.catch_up(log.read_stream()), "aspect") == [
        ("first",),
        ("last",),
    ]
    assert consumer.quarantine.live_parts() == []


def test_sink_errors_are_raised(spark, odd_dir, folder):
    changes_df = stream_table(spark, odd_dir, "change_log")
    with pytest.raises(StreamingQueryException, match="no_such_codec"):
        options = {"path": f"{folder}/topic", "compression": "no_such_codec"}
        stream_changes(
            changes_df, f"{folder}/checkpoint", "parquet", options
        ).awaitTermination()


def test_graph_updater_writes_only_changed_edges(spark, folder):
    updater = LineageGraphUpdater(spark, folder)

    def apply_and_collect_edges(label, record):
        updater.apply(table(spark, "change_log", [record]), label)
        return collect_tuples(updater.edges.read_labelled(label), "src", "withdrawn")

    assert apply_and_collect_edges(
        "first", make_change_record(1, '{"upstreams": ["a", "b"]}', 1)
    ) == [("a", False), ("b", False)]
    assert apply_and_collect_edges(
        "swap", make_change_record(2, '{"upstreams": ["b", "c"]}', 2)
    ) == [("a", True), ("c", False)]
    assert apply_and_collect_edges("clear", make_change_record(3, "{}", 9)) == [
        ("b", True),
        ("c", True),
    ]
    assert (
        apply_and_collect_edges(
            "late", make_change_record(4, '{"upstreams": ["z"]}', 5)
        )
        == []
    )
    assert collect_tuples(updater.read()) == []


def test_timeout_alerts_fire_on_event_time_and_are_retracted_by_late_events(
    spark, folder
):
    dag_defs_df = table(
        spark,
        "dag_defs",
        [dict(dag_id="d", tasks=[dict(task_id="sync", task_type="sync")])],
    )
    alerts = TimeoutAlerts(spark, folder, dag_defs_df)

    def apply_and_collect_alerts(*events):
        alerts.apply(
            table(spark, "run_events", events), f"batch{events[0]['event_id']}"
        )
        return collect_tuples(alerts.read(), "run_id", "reason")

    def make_sync_event(event_id, state, minute, run_id):
        return make_run_event(event_id, state, minute, run_id=run_id, task_id="sync")

    assert (
        apply_and_collect_alerts(
            make_sync_event(1, "running", 0, "a"),
            make_sync_event(2, "running", 0, "b"),
            make_run_event(3, "running", 0, task_id="build"),
        )
        == []
    )
    assert apply_and_collect_alerts(make_run_event(4, "queued", 60, "other")) == []
    assert apply_and_collect_alerts(make_run_event(5, "queued", 61, "other")) == [
        ("a", "no_end"),
        ("b", "no_end"),
    ]
    assert apply_and_collect_alerts(
        make_sync_event(6, "success", 60, "a"), make_sync_event(7, "failed", 61, "b")
    ) == [("b", "overran")]
    assert apply_and_collect_alerts(make_sync_event(8, "running", -1, "a")) == [
        ("a", "overran"),
        ("b", "overran"),
    ]
