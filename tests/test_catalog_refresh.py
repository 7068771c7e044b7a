"""Test scheduler ingestion and the catalog refresh, which runs all four ingest jobs against one change log."""

from dataclasses import replace

import pytest

from feedtrace.jobs.catalog_refresh import ToolSnapshots, refresh_catalog
from feedtrace.jobs.scheduler_ingest import SchedulerOptions, ingest_scheduler_metadata
from feedtrace.jobs.warehouse_crawl import CrawlScope
from feedtrace.operators.lineage import find_descendants
from feedtrace.runtime import create_literal_df
from feedtrace.sources.artifacts import BuildArtifacts
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.store import read_stored_table
from tests.odd_tables import dataset, job
from tests.small_loader import make_binding, make_loader_snapshot
from tests.support import Stopped, stop_at_write, table, collect_tuples
from tests.test_ingest_jobs import get_current_payloads, sync_job_urn
from tests.test_streams import make_run_event

DAG_URN = "urn:li:dataFlow:(airflow,dag,prod)"


@pytest.fixture
def tools(spark):
    def make_node(kind, name, *parents):
        return dict(
            node_id=name,
            kind=kind,
            name=name,
            project="p",
            dataset="d",
            depends_on=list(parents),
        )

    tasks = [dict(task_id="task", stage=1), dict(task_id="build", stage=2)]
    nodes = [
        make_node("source", "items"),
        make_node("model", "staged", "items"),
        make_node("model", "dim_articles", "staged"),
    ]
    crawled_view = dict(
        table_id="p.d.dim_articles",
        project="p",
        dataset="d",
        kind="view",
        view_sql="select 1 from `p.d.x`",
    )
    return ToolSnapshots(
        table(
            spark,
            "dag_defs",
            [
                dict(dag_id="dag", tags=["b", "a", "b", ""], tasks=tasks),
                dict(dag_id="TMP_dag"),
            ],
        ),
        table(
            spark,
            "run_events",
            [
                make_run_event(1, "running", 0, "dag"),
                make_run_event(2, "failed", 5, "dag", task_id="task"),
            ],
        ),
        table(spark, "sync_bindings", [make_binding(1)]),
        make_loader_snapshot(spark, "d", c="items"),
        BuildArtifacts(
            table(spark, "build_nodes", nodes),
            table(spark, "warehouse_tables", [crawled_view]),
            table(spark, "build_results", []),
        ),
    )


def test_scheduler_reingest_overwrites_aspects_and_preserves_run_history(
    spark, folder, tools
):
    change_log = ChangeLog(spark, folder)
    options = SchedulerOptions(deny=["tmp_"])
    report = ingest_scheduler_metadata(
        tools.dags, tools.events, change_log, options
    ).report
    assert report == dict(flow_records=2, job_records=4, run_records=2, total_records=8)
    assert get_current_payloads(change_log)[job("dag", "build")]["lineage"] == {
        "upstreams": [job("dag", "task")]
    }

    dags_df = table(
        spark, "dag_defs", [dict(dag_id="dag", tasks=[dict(task_id="build", stage=2)])]
    )
    events_df = table(
        spark, "run_events", [make_run_event(3, "success", 9, "dag", "next")]
    )
    ingest_scheduler_metadata(
        dags_df, events_df, change_log, replace(options, tags=False)
    )
    entities = get_current_payloads(change_log)
    assert entities[job("dag", "build")]["lineage"] == {"upstreams": []}
    assert entities[DAG_URN]["tags"] == {"tags": ["a", "b"]}
    assert [
        entities[DAG_URN][f"run/1/{run_id}"]["status"] for run_id in ("r", "next")
    ] == ["running", "success"]


def test_refresh_resumes_and_builds_lineage_from_task_to_article_table(
    spark, folder, tools
):
    change_log = ChangeLog(spark, f"{folder}/log")
    with stop_at_write("nodes"), pytest.raises(Stopped):
        refresh_catalog(tools, CrawlScope(["p"]), folder, change_log)
    entities = collect_tuples(
        refresh_catalog(tools, CrawlScope(["p"]), folder, change_log).rows
    )
    assert len(change_log.live_parts()) == 4

    merged_upstreams = f"{dataset('p.d.staged')};{dataset('p.d.x')}"
    assert (
        dataset("p.d.dim_articles"),
        "builder;crawler",
        merged_upstreams,
        0,
        0,
    ) in entities
    assert (dataset("p.d.items"), "builder;loader", sync_job_urn("c"), 1, 0) in entities
    assert (dataset("p.d.x"), "", "", 1, 0) in entities and (
        job("dag", "task"),
        "scheduler",
        "",
        2,
        1,
    ) in entities
    task_df = create_literal_df(spark, [{"urn": job("dag", "task")}], "urn string")
    descendants_df = find_descendants(
        read_stored_table(spark, f"{folder}/edges").select("src", "dst"), task_df
    )
    assert (dataset("p.d.dim_articles"), 4) in collect_tuples(
        descendants_df, "urn", "depth"
    )

    assert (
        collect_tuples(
            refresh_catalog(tools, CrawlScope(["p"]), folder, change_log).rows
        )
        == entities
    )
    assert len(change_log.live_parts()) == 8
