"""Tests for stored tables and the runtime helpers that checkpoint intermediate results."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from feedtrace import runtime
from feedtrace.runtime import create_literal_df
from feedtrace.sources import store
from feedtrace.sources.store import (
    BucketedTable,
    UpsertTable,
    StoredTable,
    read_stored_table,
)
from tests.support import Stopped, count_scanned_rows, stop_at_write, collect_tuples

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(
        spark, [dict(key=key, value=value) for key, value in values.items()], SCHEMA
    )


def test_append_adds_rows_and_replace_overwrites_them(spark, folder, rows):
    table = StoredTable(spark, folder, SCHEMA)
    assert collect_tuples(table.read()) == []
    table.append(rows(a=1))
    table.append(rows(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.distinct().union(rows(b=2)))
    table.append(rows(c=3))
    assert collect_tuples(snapshot_df) == [("a", 1), ("a", 1)]
    assert (
        collect_tuples(table.read())
        == collect_tuples(read_stored_table(spark, folder))
        == [("a", 1), ("b", 2), ("c", 3)]
    )


@pytest.mark.parametrize("label", ["batch-1", "manual__2026-03-02T00:00:00+00:00/a.*"])
def test_labelled_append_is_idempotent(spark, folder, rows, label):
    table = StoredTable(spark, folder, SCHEMA)
    table.append(rows(a=1), label)
    assert (
        collect_tuples(table.append(rows(b=2), label))
        == collect_tuples(table.read())
        == [("a", 1)]
    )


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_interrupted_write_preserves_previous_state(spark, folder, rows, write):
    table = StoredTable(spark, f"{folder}/numbers", SCHEMA)
    table.append(rows(a=1))
    with stop_at_write("numbers"), pytest.raises(Stopped):
        write(table, rows(b=2))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.append(rows(c=3))
    assert collect_tuples(table.read()) == [("a", 1), ("c", 3)]


def test_replace_does_not_delete_existing_files(spark, folder, rows):
    Path(folder, "notes.txt").write_text("keep me")
    table = StoredTable(spark, folder, SCHEMA)
    table.replace(rows(a=1))
    existing_paths = set(Path(folder).rglob("*"))
    assert collect_tuples(table.replace(rows(b=2))) == [("b", 2)]
    assert existing_paths < set(Path(folder).rglob("*"))


def test_upserts_use_tiered_compaction_and_stay_idempotent(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(store, "PARTS_PER_FOLD", 3)
    totals = UpsertTable.totals(spark, folder, SCHEMA, ["key"])
    live_part_counts = []
    for label in "12334567891":
        totals.upsert(rows(all=1, **{label: 5}), label)
        live_part_counts.append(len(totals.live_parts()))
    assert live_part_counts == [1, 2, 1, 1, 2, 3, 2, 3, 4, 3, 1]
    assert collect_tuples(totals.read()) == [
        *((label, 5) for label in "123456789"),
        ("all", 9),
    ]

    live_dirs = {str(Path(path).parent.name) for path in totals.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in totals.superseded_paths()}
    assert superseded_dirs == {path.name for path in Path(folder).iterdir()} - live_dirs


def test_file_listing_stays_bounded_as_history_grows(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_FOLD", 3)
    monkeypatch.setattr(store, "PARTS_PER_SHELF", 3)
    totals = UpsertTable.totals(spark, folder, SCHEMA, ["key"])
    listed_paths = []
    for batch_id in range(10):
        totals.upsert(rows(all=1), f"batch-{batch_id}")
        assert totals.read_labelled(f"batch-{batch_id}") is not None

    def list_paths_spy(*args):
        listed_paths.extend(paths := runtime.list_paths(*args))
        return paths

    with mock.patch.object(store, "list_paths", list_paths_spy):
        assert collect_tuples(totals.read()) == [("all", 10)]
    assert (
        sum("part=" in path for path in listed_paths) <= 3
        and len(totals.superseded_paths()) == 13
    )


def test_bucketed_lookup_scans_small_fraction_of_rows(spark, folder, rows):
    table = BucketedTable(
        spark,
        folder,
        SCHEMA,
        lambda df: df.groupBy("key").max().toDF("key", "value"),
        ["key"],
    )
    table.upsert(spark.range(20_000).selectExpr("'k' || id AS key", "id AS value"))
    table.upsert(rows(k7=100))
    matched_df = table.read_matching(rows(k7=0))
    assert collect_tuples(matched_df) == [("k7", 100)]
    assert 0 < count_scanned_rows(matched_df) < 20_000 / 12
    assert collect_tuples(table.read_matching(rows())) == []


def test_concurrent_appends_keep_all_rows(spark, folder, rows):
    table = StoredTable(spark, folder, SCHEMA)
    runtime.run_concurrently(
        spark, *(partial(table.append, rows(a=value)) for value in range(4))
    )
    assert collect_tuples(table.read()) == [("a", value) for value in range(4)]


def test_read_stored_table_raises_for_missing_table(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, folder)


def test_intermediate_results_use_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in runtime.new_scratch_path(spark, "anything")
    assert all(
        checkpoint_dir in path
        for path in runtime.checkpoint_to_parquet(rows(a=1)).inputFiles()
    )


def test_config_overrides_existing_checkpoint_dir(spark, folder):
    spark.sparkContext.setCheckpointDir(folder)
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in runtime.get_shared_dir(spark)
    assert runtime.get_shared_dir(spark) == runtime.get_shared_dir(spark)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    runtime.get_shared_dir(
        SimpleNamespace(
            sparkContext=spark_context,
            conf={runtime.CHECKPOINT_DIR_KEY: "hdfs:///shared"},
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
