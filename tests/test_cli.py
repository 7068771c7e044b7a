"""Test that each CLI command dispatches to its job with the given options."""

import json
import re
from pathlib import Path

import pytest

from feedtrace.cli import STREAM_INPUTS, main
from feedtrace.plans.registry import discover_plans
from feedtrace.sources.store import read_stored_table
from tests.support import make_rss, collect_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(command, exit_code=0):
        assert main(command.split()) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_feed_files_to_catalog_end_to_end(spark, run, folder):
    Path(folder, "feeds", "site-newest").mkdir(parents=True)
    Path(folder, "feeds", "site-newest", "1.xml").write_text(make_rss("a", "b"))
    assert (
        run(
            f"sync-feeds --files {folder}/feeds --output {folder}/raw --mode overwrite"
        )["items"]
        == 2
    )

    dataset_args = "--source-dataset cli_raw --target-dataset cli"
    build_report = run(
        f"build-models --raw {folder}/raw {dataset_args} --output {folder}/models --change-log {folder}/log"
    )
    assert collect_tuples(spark.table("tmp_cli.dim_articles"), "url") == [
        ("a",),
        ("b",),
    ]

    run(f"stream lineage --change-log {folder}/log --output {folder}/graph")
    assert read_stored_table(spark, f"{folder}/graph/edges").count() == 4
    ingest_report = run(
        f"ingest-models --artifacts {build_report['artifacts']} --output {folder}/again --no-test-results"
    )
    assert ingest_report["total_records"] == build_report["total_records"] - 15


def test_run_exits_nonzero_when_checks_fail(run, tiny_dir, folder):
    command = f"run --data {tiny_dir} --output {folder} --run-id 1 --source-dataset cli_run_raw --target-dataset cli_run"
    assert run(command, exit_code=1)["build_models"]["failed_checks"] > 0


def test_ingest_commands_report_counts(run, tiny_dir, folder):
    common_args = f"--data {tiny_dir} --output {folder}"
    assert (
        run(f"ingest-sync-lineage {common_args} --binding-id 10000000001")["bindings"]
        == 1
    )
    assert run(f"emit-manifests {common_args}")["job_records"] > 0
    scheduler_report = run(
        f"ingest-scheduler {common_args} --no-executions --deny tmp_"
    )
    assert scheduler_report["job_records"] > scheduler_report["run_records"] == 0
    full_report = run(f"crawl-warehouse {common_args} --projects wh-prod wh-labs")
    no_views_report = run(
        f"crawl-warehouse {common_args} --projects wh-prod wh-labs --no-views"
    )
    assert 0 < no_views_report["kept_tables"] < full_report["kept_tables"]


def test_refresh_catalog_accepts_loader_exports(run, tiny_dir, folder):
    Path(folder, "none.json").touch()
    export_args = f"--loader-exports {folder}/none.json {folder}/none.json"
    report = run(
        f"refresh-catalog --data {tiny_dir} --output {folder} --projects wh-prod {export_args}"
    )
    assert report["loader"]["failures"] == report["loader"]["bindings"] > 0
    assert all(
        report[name]["total_records"] > 0
        for name in ("scheduler", "builder", "crawler")
    )


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_stream_processes_available_data_and_terminates(run, tiny_dir, folder, job):
    assert run(
        f"stream {job} --data {tiny_dir} --output {folder} --capture --quarantine"
    ) == {"last_batch": 0}


def test_stream_raises_on_missing_table(run, folder):
    with pytest.raises(FileNotFoundError):
        run(f"stream executions --data {folder}/mistyped --output {folder}")


def test_query_accepts_plan_parameters_as_options(spark, run, tiny_dir, folder):
    run(f"query top_authors --data {tiny_dir} --places 1 --save {folder}/top")
    assert set(collect_tuples(spark.read.parquet(f"{folder}/top"), "place")) == {(1,)}
    run(
        f"query dim_articles_incremental --data {tiny_dir} --cutoffs 2026-03-12 --save {folder}/articles"
    )
    assert set(
        collect_tuples(spark.read.parquet(f"{folder}/articles"), "increment_no")
    ) == {(1,), (2,)}


def test_every_plan_is_documented():
    documented_plans = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs" / "plans.md").read_text(),
        re.MULTILINE,
    )
    assert documented_plans == list(discover_plans())
