"""Test build artifact ingestion against Python's JSON parser and hand-written cases. Malformed files are synthetic."""

import json
from pathlib import Path

from feedtrace.cli import main
from feedtrace.plans.models import build_artifact_ingest
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.store import read_stored_table
from tests.odd_tables import dataset
from tests.support import assert_same_rows, collect_dicts, read_rows, collect_tuples
from tests.test_ingest_jobs import get_current_payloads

CODE_BASE_URL = "https://git.example/data/models/blob/master/dbt/"


def get(obj, key, *types):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) in (types or (str,)) else None


def extract_entries(document):
    sections = (get(document, name, dict) or {} for name in ("sources", "nodes"))
    return {
        key: entry
        for section in sections
        for key, entry in section.items()
        if isinstance(entry, dict)
    }


def node_urn(node):
    names = [
        name
        for name in (get(node, key) for key in ("identifier", "alias", "name"))
        if name is not None
    ]
    parts = [get(node, "database"), get(node, "schema"), *(names[:1] or [None])]
    return (
        None
        if None in parts or node["resource_type"] == "test"
        else dataset(".".join(parts))
    )


def expected_rows(folder, artifacts):
    resource_types = ("model", "source", "seed", "snapshot", "test")
    manifest_entries = extract_entries(artifacts.get("manifest.json"))
    nodes = {
        key: node
        for key, node in manifest_entries.items()
        if get(node, "resource_type") in resource_types
    }
    results = {
        get(result, "unique_id"): result
        for result in get(artifacts.get("run_results.json"), "results", list) or []
    }
    tables = extract_entries(artifacts.get("catalog.json"))
    for key, node in nodes.items():
        parents = get(get(node, "depends_on", dict), "nodes", list) or []
        columns = [
            (
                get(column, "index", int) is None,
                get(column, "index", int),
                name,
                get(column, "type") or "",
            )
            for name, column in (get(tables.get(key), "columns", dict) or {}).items()
        ]
        path, result = get(node, "original_file_path"), results.get(key)
        yield (
            *(
                folder,
                key,
                node["resource_type"],
                node_urn(node),
                None if path is None else CODE_BASE_URL + path,
            ),
            ";".join(
                sorted(
                    {node_urn(nodes[parent]) for parent in parents if parent in nodes}
                    - {None}
                )
            ),
            ";".join(f"{name}:{data_type}" for *_, name, data_type in sorted(columns)),
            *(
                get(result, "status"),
                get(result, "failures", int),
                get(result, "execution_time", int, float),
            ),
        )


def test_ingests_all_nodes_from_latest_artifacts_per_folder(spark, data_dir):
    artifacts_by_folder = {}
    for row in sorted(
        read_rows(data_dir, "build_artifacts"),
        key=lambda row: (row["written_at"], row["artifact_id"]),
    ):
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            artifacts_by_folder.setdefault(row["folder"], {})[
                row["file_name"]
            ] = document
    expected = [
        row for entry in artifacts_by_folder.items() for row in expected_rows(*entry)
    ]
    assert len(expected) > 20
    assert_same_rows(collect_dicts(build_artifact_ingest(spark, data_dir)), expected)


def test_artifact_files_populate_catalog_and_reingest_clears_stale_schema(
    spark, folder
):
    common_fields = {"database": "p", "schema": "d", "unknown": [1]}
    model_node = common_fields | {
        "resource_type": "model",
        "name": "m",
        "alias": "built",
        "original_file_path": "models/m.sql",
    }
    test_node = {
        "resource_type": "test",
        "name": "t",
        "column_name": "id",
        "test_metadata": {"name": "unique"},
    }
    artifacts = {
        "manifest.json": {
            "sources": {
                "s": common_fields
                | {"resource_type": "source", "name": "s", "identifier": "landed"}
            },
            "nodes": {
                "m": model_node
                | {"depends_on": {"nodes": ["s"]}, "meta": {"has_pii": True}},
                "t": test_node | {"depends_on": {"nodes": ["m"]}},
            },
        },
        "catalog.json": {
            "nodes": {
                "m": {
                    "columns": {"at": {"index": 2}, "id": {"type": "INT64", "index": 1}}
                }
            }
        },
        "run_results.json": {
            "metadata": {"invocation_id": "i"},
            "results": [
                {"unique_id": "m", "status": "success", "execution_time": 1.5},
                {"unique_id": "t", "status": "fail", "failures": 2},
            ],
        },
    }

    def ingest():
        meta_rule = "--meta-rule has_pii true add_tag pii"
        assert (
            main(
                f"ingest-models --artifacts {folder}/target --output {folder}/out {meta_rule}".split()
            )
            == 0
        )
        return get_current_payloads(ChangeLog(spark, f"{folder}/out/change_log"))

    Path(folder, "target").mkdir()
    for name, content in artifacts.items():
        Path(folder, "target", name).write_text(json.dumps(content, indent=2))
    entities = ingest()
    model_aspects = entities[dataset("p.d.built")]
    assert (model_aspects["info"], model_aspects["tags"]) == (
        {"name": "m", "url": CODE_BASE_URL + "models/m.sql"},
        {"tags": ["pii"]},
    )
    assert model_aspects["schema"] == {
        "fields": [{"name": "id", "type": "INT64"}, {"name": "at"}]
    }
    assert (model_aspects["lineage"], model_aspects["performance"]["total_ms"]) == (
        {"upstreams": [dataset("p.d.landed")]},
        1500,
    )
    (test_aspects,) = (
        aspects for aspects in entities.values() if "test_definition" in aspects
    )
    assert test_aspects["test_definition"] == dict(
        name="t", type="unique", column="id", datasets=[dataset("p.d.built")]
    )
    assert test_aspects["test_result"] == dict(
        invocation_id="i", status="fail", failures=2
    )

    Path(folder, "target", "catalog.json").write_text('{"nodes": {')
    assert ingest()[dataset("p.d.built")]["schema"] == {"fields": []}
    quarantine_df = read_stored_table(spark, f"{folder}/out/quarantine")
    assert collect_tuples(quarantine_df, "file_name", "reason") == [
        ("catalog.json", "not_an_object")
    ]
