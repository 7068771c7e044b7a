"""Test the ingestion jobs' output tables, reports and published catalog metadata."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedtrace.jobs import catalog_tables
from feedtrace.jobs.model_ingest import (
    IngestOptions,
    ingest_model_metadata,
    load_artifacts,
)
from feedtrace.jobs.sync_lineage import (
    emit_manifest_lineage,
    ingest_sync_lineage,
    validate_and_store_bindings,
)
from feedtrace.jobs.warehouse_crawl import CrawlScope, crawl_warehouse
from feedtrace.operators.changes import current_metadata
from feedtrace.operators.lineage import lineage_edges
from feedtrace.operators.models import STANDARD_META_RULES, CodeLocation
from feedtrace.plans import lineage
from feedtrace.sources.artifacts import BuildArtifacts, write_build_artifacts
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.manifests import read_manifest_files
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.store import read_stored_table
from feedtrace.sources.tables import read_table
from feedtrace.streaming.changes import ChangeConsumer
from tests.odd_tables import dataset, job
from tests.small_loader import make_binding, make_loader_snapshot
from tests.support import (
    Stopped,
    timestamp_at,
    collect_dicts,
    stop_at_write,
    table,
    collect_tuples,
)

FLOW_URN = "urn:li:dataFlow:(airbyte,default-workspace,prod)"


@pytest.fixture
def log(spark, folder):
    return ChangeLog(spark, f"{folder}/log")


def get_current_payloads(log):
    """Return the current payloads, keyed by URN and then by aspect."""
    entities = {}
    for row in collect_dicts(current_metadata(log.read())):
        entities.setdefault(row["urn"], {})[row["aspect"]] = json.loads(row["payload"])
    return entities


def sync_job_urn(connection_id):
    return f"urn:li:dataJob:({FLOW_URN},{connection_id})"


def test_sync_ingest_deduplicates_entities_and_edges(spark, folder, log):
    bindings_df = table(
        spark,
        "sync_bindings",
        [
            make_binding(1),
            make_binding(2),
            make_binding(3, "gone"),
            make_binding(4, task=None),
        ],
    )
    report = ingest_sync_lineage(
        bindings_df, make_loader_snapshot(spark, "raw", c="items"), folder, log
    ).report

    assert report == dict(
        bindings=4,
        failures=2,
        flow_records=2,
        job_records=3,
        dataset_records=0,
        total_records=5,
    )
    assert collect_tuples(read_stored_table(spark, f"{folder}/failures")) == [
        (3, "no_connection", ""),
        (4, "invalid", "missing:airflow_task"),
    ]
    assert collect_tuples(
        read_stored_table(spark, f"{folder}/entities"), "urn", "parent_urn"
    ) == [
        (FLOW_URN, None),
        (sync_job_urn("c"), FLOW_URN),
    ]
    assert collect_tuples(
        read_stored_table(spark, f"{folder}/edges"), "kind", "src", "dst"
    ) == [
        ("consumes", job("dag", "task"), sync_job_urn("c")),
        ("produces", sync_job_urn("c"), dataset("p.raw.items")),
    ]
    assert get_current_payloads(log)[sync_job_urn("c")]["lineage"] == dict(
        upstreams=[job("dag", "task")], outlets=[dataset("p.raw.items")]
    )


def test_published_jobs_match_sync_ingest_output_tables(spark, data_dir, folder, log):
    bindings_df = read_table(spark, data_dir, "sync_bindings")
    loader = LoaderSnapshot.from_tables(spark, data_dir)
    jobs_df = ingest_sync_lineage(bindings_df, loader, folder, log).rows.filter(
        "status = 'ok'"
    )
    name_counts_df = (
        jobs_df.groupBy("job_urn")
        .agg(F.min("binding_id"), F.count_distinct("job_name"))
        .toDF("urn", "id", "names")
    )
    ingest_sync_lineage(
        bindings_df, loader, folder, log, name_counts_df.filter("names > 1").first().id
    )

    assert collect_tuples(lineage_edges(log.read())) == collect_tuples(
        read_stored_table(spark, f"{folder}/edges"), "src", "dst"
    )
    names = {
        urn: aspects["info"]["name"]
        for urn, aspects in get_current_payloads(log).items()
    }
    assert names == dict(
        collect_tuples(read_stored_table(spark, f"{folder}/entities"), "urn", "name")
    )


def test_sync_ingest_of_one_binding_leaves_others_unchanged(spark, folder, log):
    bindings_df = table(
        spark, "sync_bindings", [make_binding(1, "a"), make_binding(2, "b")]
    )
    ingest_sync_lineage(
        bindings_df, make_loader_snapshot(spark, "old", a="a", b="b"), folder, log
    )
    result = ingest_sync_lineage(
        bindings_df,
        make_loader_snapshot(spark, "new", a="a", b="b"),
        folder,
        log,
        binding_id=2,
    )

    assert (
        collect_tuples(result.rows, "binding_id") == [(2,)]
        and result.report["total_records"] == 5
    )
    outlets = [dataset("p.new.b"), dataset("p.old.a")]
    assert collect_tuples(
        read_stored_table(spark, f"{folder}/edges").filter("kind = 'produces'"), "dst"
    ) == [(urn,) for urn in outlets]
    consumed_df = (
        ChangeConsumer(spark, f"{folder}/catalog")
        .catch_up(log.read_stream())
        .filter("aspect = 'lineage'")
    )
    assert (
        sorted(
            json.loads(payload)["outlets"][0]
            for (payload,) in collect_tuples(consumed_df, "payload")
        )
        == outlets
    )


def test_bindings_are_split_into_accepted_and_rejected_tables(spark, folder):
    validate_and_store_bindings(
        table(
            spark,
            "sync_bindings",
            [make_binding(1), make_binding(2, "a,b") | {"extra_keys": ["x"]}],
        ),
        folder,
    )
    assert collect_tuples(
        read_stored_table(spark, f"{folder}/accepted"), "binding_id"
    ) == [(1,)]
    assert collect_tuples(read_stored_table(spark, f"{folder}/rejected"), "errors") == [
        ("bad:airbyte_connection_id;unknown:x",)
    ]


def test_loader_snapshots_are_read_from_json(spark, odd_dir, folder):
    loader = LoaderSnapshot.from_tables(spark, odd_dir)
    loader.connections.write.json(f"{folder}/connections")
    loader.resources.write.json(f"{folder}/resources")
    restored = LoaderSnapshot.from_json(
        spark, f"{folder}/connections", f"{folder}/resources"
    )
    assert collect_dicts(
        restored.connections.orderBy("connection_id")
    ) == collect_dicts(loader.connections.orderBy("connection_id"))
    assert collect_tuples(restored.destinations) == collect_tuples(loader.destinations)


def test_manifests_are_published_or_quarantined_per_file(spark, folder, log):
    connection = dict(
        id="c",
        name="n",
        upstream_datajob=job("dag", "task"),
        downstream_dataset=dataset("p.d.t"),
    )
    base_manifest = dict(
        workspace=dict(id="w", name="My Team", base_url="http://h/ui"),
        environment="prod",
    )
    bodies = [
        base_manifest,
        base_manifest | {"connections": [connection, connection | {"id": "e"}]},
        base_manifest | {"connections": [connection, connection | {"id": ""}]},
    ]
    Path(folder, "in").mkdir()
    for index, body in enumerate(bodies):
        Path(folder, "in", f"{index}.json").write_text(json.dumps(body, indent=2))
    report = emit_manifest_lineage(
        read_manifest_files(spark, f"{folder}/in"), folder, log
    ).report

    assert report == dict(
        manifests=3,
        invalid=1,
        flow_records=4,
        job_records=6,
        dataset_records=0,
        total_records=10,
    )
    ((body, reason),) = collect_tuples(
        read_stored_table(spark, f"{folder}/quarantine"), "body", "reason"
    )
    assert (json.loads(body), reason) == (bodies[2], "bad_connection_urn")
    published = get_current_payloads(log)[
        "urn:li:dataJob:(urn:li:dataFlow:(airbyte,My Team,prod),e)"
    ]
    assert published["info"] == dict(
        name="n", url="http://h/ui/workspaces/w/connections/e"
    )


def make_build_artifacts(spark, description="first", depends_on=("source.s",)):
    def make_node(node_id, **fields):
        kind, name = node_id.split(".")
        return dict(
            node_id=node_id,
            kind=kind,
            name=name,
            package="k",
            project="p",
            dataset="d",
            target_name="prod",
            **fields,
        )

    def make_result(node_id, invocation_id, status, hour):
        return dict(
            node_id=node_id,
            invocation_id=invocation_id,
            status=status,
            execution_ms=10,
            finished_at=timestamp_at(hours=hour),
        )

    meta = [dict(name="owner", value="ana"), dict(name="tier", value="1")]
    nodes = [
        make_node("source.s"),
        make_node(
            "model.m",
            description=description,
            depends_on=depends_on,
            path="models/m.sql",
            meta=meta,
        ),
        make_node(
            "test.t", depends_on=["model.m"], test_type="unique", test_column="id"
        ),
    ]
    column_map = [dict(dst_column="id", src_table="p.d.s", src_column="key")]
    tables = [
        dict(
            table_id="p.d.m",
            dataset="d",
            table_columns=[dict(name="id", data_type="INT64")],
            column_map=column_map,
        )
    ]
    results = [
        make_result("model.m", "b", "success", 1),
        make_result("test.t", "a", "fail", 2),
        make_result("test.t", "b", "pass", 1),
    ]
    return BuildArtifacts(
        table(spark, "build_nodes", nodes),
        table(spark, "warehouse_tables", tables),
        table(spark, "build_results", results),
    )


def test_model_ingest_publishes_all_aspects_and_overwrites_on_rerun(spark, folder, log):
    options = IngestOptions(
        meta_rules=STANDARD_META_RULES,
        code=CodeLocation("https://git.example/r", "main", ""),
    )
    ingest_model_metadata(make_build_artifacts(spark), folder, log, options)
    entities = get_current_payloads(log)
    model = entities[dataset("p.d.m")]
    assert model["info"] == dict(
        name="m",
        description="first",
        owner="ana",
        url="https://git.example/r/blob/main/models/m.sql",
    )
    assert model["tags"] == {"tags": ["tier_1"]}
    assert model["schema"] == {"fields": [dict(name="id", type="INT64")]}
    assert model["lineage"] == {"upstreams": [dataset("p.d.s")]}
    assert model["column_lineage"] == {
        "edges": [dict(dst_column="id", src_urn=dataset("p.d.s"), src_column="key")]
    }
    assert model["performance"]["total_ms"] == 10
    (test_aspects,) = (
        aspects for aspects in entities.values() if "test_definition" in aspects
    )
    assert test_aspects["test_definition"] == dict(
        name="t", type="unique", column="id", datasets=[dataset("p.d.m")]
    )
    assert test_aspects["test_result"] == dict(invocation_id="a", status="fail")

    updated_artifacts = make_build_artifacts(spark, "second", ())
    artifacts_without_lineage = BuildArtifacts(
        updated_artifacts.nodes,
        updated_artifacts.tables.withColumn("column_map", F.slice("column_map", 1, 0)),
        updated_artifacts.results,
    )
    ingest_model_metadata(artifacts_without_lineage, folder, log)
    model = get_current_payloads(log)[dataset("p.d.m")]
    assert (model["info"]["description"], model["tags"]) == ("second", {"tags": []})
    assert (model["lineage"], model["column_lineage"]) == (
        {"upstreams": []},
        {"edges": []},
    )


def test_model_ingest_clears_dropped_table_columns_and_skips_published_results(
    spark, folder, log
):
    artifacts = make_build_artifacts(spark)
    with stop_at_write("log"), pytest.raises(Stopped):
        ingest_model_metadata(artifacts, folder, log)
    failed_results_df = artifacts.results.filter("status = 'fail'")
    ingest_model_metadata(
        BuildArtifacts(artifacts.nodes, artifacts.tables, failed_results_df),
        folder,
        log,
    )
    ingest_model_metadata(
        BuildArtifacts(artifacts.nodes, artifacts.tables.limit(0), artifacts.results),
        folder,
        log,
    )
    model = get_current_payloads(log)[dataset("p.d.m")]
    assert (model["schema"], model["column_lineage"]) == ({"fields": []}, {"edges": []})
    assert collect_tuples(
        log.read().filter("aspect = 'test_result'"), "emitted_at"
    ) == [(timestamp_at(hours=1),), (timestamp_at(hours=2),)]


def test_model_ingest_respects_disabled_options(spark, folder, log):
    disabled_options = dict.fromkeys(
        (
            "sources",
            "test_definitions",
            "test_results",
            "model_performance",
            "column_lineage",
        ),
        False,
    )
    result = ingest_model_metadata(
        make_build_artifacts(spark), folder, log, IngestOptions(**disabled_options)
    )
    assert collect_tuples(result.rows, "node_id", "upstream_count") == [("model.m", 1)]
    aspects = {
        urn: sorted(payloads) for urn, payloads in get_current_payloads(log).items()
    }
    assert aspects == {
        dataset("p.d.m"): [
            "column_docs",
            "info",
            "lineage",
            "ownership",
            "schema",
            "tags",
        ]
    }


def test_artifacts_round_trip(spark, odd_dir, folder):
    original = BuildArtifacts.from_tables(spark, odd_dir)
    write_build_artifacts(original, folder)
    restored = load_artifacts(spark, folder, f"{folder}/quarantine")
    for attribute in ("nodes", "tables", "results"):
        assert sorted(map(repr, collect_dicts(getattr(restored, attribute)))) == sorted(
            map(repr, collect_dicts(getattr(original, attribute).distinct()))
        )
    assert spark.read.text(f"{folder}/manifest").count() == 3
    assert read_stored_table(spark, f"{folder}/quarantine").isEmpty()


def test_large_package_is_written_as_one_manifest(spark, folder):
    artifacts = make_build_artifacts(spark)
    nodes = [dict(node_id=f"model.m{index}", package="k") for index in range(6000)]
    write_build_artifacts(
        BuildArtifacts(
            table(spark, "build_nodes", nodes), artifacts.tables, artifacts.results
        ),
        folder,
    )
    ((manifest,),) = collect_tuples(spark.read.text(f"{folder}/manifest"))
    assert len(json.loads(manifest)["nodes"]) == 6000


def test_load_artifacts_ignores_unknown_keys_and_quarantines_malformed_files(
    spark, folder
):
    node = {
        "kind": "model",
        "name": "m",
        "depends_on": ["a", None, "a"],
        "unknown": {"x": 1},
    }
    result = {
        "node_id": "model.m",
        "status": "success",
        "execution_ms": 5,
        "finished_at": "2026-03-02T01:00:00+01:00",
    }
    # The last three documents are intentionally malformed.
    files = {
        "manifest/good.json": json.dumps(
            {"version": 12, "package": "k", "nodes": {"model.m": node}}, indent=2
        ),
        "run_results/good.json": json.dumps(
            {"invocation_id": "i", "results": [result]}, indent=2
        ),
        "manifest/cut.json": '{"package": "k", "nodes": {"model.x": {"kind": "model"}',
        "catalog/foreign.json": '{"hello": "world"}',
        "run_results/retyped.json": '{"invocation_id": "j", "results": "none"}',
    }
    for name, text in files.items():
        Path(folder, name).parent.mkdir(exist_ok=True)
        Path(folder, name).write_text(text)
    artifacts = load_artifacts(spark, folder, f"{folder}/quarantine", one_per_file=True)
    assert collect_tuples(artifacts.listing()) == [
        ("node", "k", "model.m", "m", "model", 2),
        ("result", "i", "model.m", None, "success", 5),
    ]
    assert collect_tuples(artifacts.results, "finished_at") == [(timestamp_at(),)]
    assert {
        text
        for (text,) in collect_tuples(
            read_stored_table(spark, f"{folder}/quarantine"), "text"
        )
    } == set(list(files.values())[2:])


@pytest.fixture
def small_warehouse(spark):
    def make_table_row(table_id, kind, **fields):
        name_parts = zip(("project", "dataset", "table_name"), table_id.split("."))
        return dict(
            name_parts,
            table_id=table_id,
            kind=kind,
            table_columns=[dict(name="id", data_type="INT64")],
            **fields,
        )

    rows = [
        make_table_row("p.other.s", "table"),
        make_table_row(
            "p.d.m",
            "table",
            column_map=[dict(dst_column="*", src_table="p.other.s", src_column="*")],
        ),
        make_table_row("p.d.v", "view", view_sql="select id + 1 as id from `p.d.m`"),
        make_table_row("p.d.x", "external"),
        make_table_row("q.d.m", "table"),
    ]
    return table(spark, "warehouse_tables", rows)


def test_crawl_publishes_tables_views_and_their_lineage(folder, log, small_warehouse):
    report = crawl_warehouse(
        small_warehouse, CrawlScope(["p"], ["D"]), folder, log
    ).report
    assert (
        report["kept_tables"],
        report["filtered_tables"],
        report["dataset_records"],
    ) == (2, 3, 7)
    entities = get_current_payloads(log)
    edge = dict(dst_column="id", src_urn=dataset("p.other.s"), src_column="id")
    assert entities[dataset("p.d.m")].pop("column_lineage") == {"edges": [edge]}
    for name, kind, source in (("m", "table", "p.other.s"), ("v", "view", "p.d.m")):
        assert entities[dataset(f"p.d.{name}")] == {
            "info": dict(name=name, kind=kind),
            "schema": {"fields": [dict(name="id", type="INT64")]},
            "lineage": {"upstreams": [dataset(source)]},
        }


def test_crawl_profiles_on_request_and_preserves_descriptions(
    spark, folder, log, small_warehouse
):
    ingest_model_metadata(make_build_artifacts(spark), folder, log)
    crawl_warehouse(
        small_warehouse,
        CrawlScope(["p"], ["d"], views=False),
        folder,
        log,
        lambda _: spark.range(3),
    )
    entities = get_current_payloads(log)
    assert dataset("p.d.v") not in entities
    assert entities[dataset("p.d.m")]["info"]["description"] == "first"
    (column,) = entities[dataset("p.d.m")]["profile"]["columns"]
    assert (
        column["column_name"],
        column["row_count"],
        column["distinct_estimate"],
    ) == ("id", 3, 3)


def test_rerun_overwrites_stored_graph(spark, odd_dir, tiny_dir, folder):
    lineage.end_to_end_lineage(spark, odd_dir, folder)
    edges = collect_tuples(lineage.end_to_end_lineage(spark, tiny_dir, folder))
    assert collect_tuples(read_stored_table(spark, f"{folder}/edges")) == edges
    assert collect_tuples(
        read_stored_table(spark, f"{folder}/entities"), "urn"
    ) == sorted({(urn,) for edge in edges for urn in edge[:2]})


def test_merge_metadata_is_atomic_and_idempotent(spark, odd_dir, folder):
    changes_df = read_table(spark, odd_dir, "change_log")
    target_table = catalog_tables.metadata_table(spark, f"{folder}/metadata")
    catalog_tables.merge_metadata(target_table, changes_df.filter("seq < 300"))
    initial_rows = collect_tuples(target_table.read())
    with stop_at_write("metadata"), pytest.raises(Stopped):
        catalog_tables.merge_metadata(target_table, changes_df)
    assert collect_tuples(target_table.read()) == initial_rows

    expected = collect_tuples(current_metadata(changes_df), *changes_df.columns)
    for _ in range(2):
        merged_df = catalog_tables.merge_metadata(
            target_table, changes_df.filter("seq >= 300")
        )
        assert (
            collect_tuples(merged_df, *changes_df.columns)
            == collect_tuples(target_table.read())
            == expected
        )


def test_log_compaction_is_idempotent(spark, odd_dir, folder):
    compacted_df = catalog_tables.compact_log(
        read_table(spark, odd_dir, "change_log"), folder, 2
    )
    assert collect_tuples(
        catalog_tables.compact_log(compacted_df, folder, 2)
    ) == collect_tuples(compacted_df)
    assert collect_tuples(compacted_df.select("version_no").distinct()) == [(1,), (2,)]
