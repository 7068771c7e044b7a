"""Check the table, test, load and run reports against hand-computed expected results."""

import json

from feedtrace.operators import (
    builds,
    manifests,
    model_graph,
    models,
    quality,
    runs,
    warehouse,
)
from feedtrace.operators.catalog import schema_drift
from feedtrace.operators.cross_tool import column_impact
from feedtrace.sources.manifests import scan_manifests
from tests.odd_tables import dataset, job
from tests.small_loader import make_loader_snapshot
from tests.support import timestamp_at, table, collect_tuples
from tests.test_streams import make_run_event


def nodes(spark, **fields_by_id):
    """Create a build_nodes DataFrame for dataset p.d. Node IDs are ``<kind>_<name>``, e.g. ``model_m``."""
    rows = [
        dict(
            zip(("kind", "name"), node_id.split("_")),
            node_id=node_id,
            project="p",
            dataset="d",
            **fields,
        )
        for node_id, fields in fields_by_id.items()
    ]
    return table(spark, "build_nodes", rows)


def tables(spark, **fields_by_name):
    rows = [
        dict(table_id=f"p.d.{name}", **fields)
        for name, fields in fields_by_name.items()
    ]
    return table(spark, "warehouse_tables", rows)


def columns(**types_by_name):
    return [
        dict(name=name, data_type=data_type)
        for name, data_type in types_by_name.items()
    ]


def make_column_mappings(source_table, **source_columns):
    return [
        dict(dst_column=dst, src_table=f"p.d.{source_table}", src_column=src)
        for dst, src in source_columns.items()
    ]


def test_reconcile_tables_requires_match_in_all_three_tools(spark):
    loader = make_loader_snapshot(spark, "d", first="a", second="a", third="B")
    reconciled_df = warehouse.reconcile_tables(
        loader, nodes(spark, source_a={}, source_b={}, model_c={}), tables(spark, a={})
    )
    assert collect_tuples(reconciled_df) == [
        (dataset("p.d.B"), 1, 0, False, False),
        (dataset("p.d.a"), 2, 1, True, True),
        (dataset("p.d.b"), 0, 1, False, False),
    ]


def test_declared_and_physical_columns_match_case_insensitively(spark):
    nodes_df = nodes(
        spark,
        model_m=dict(declared_columns=columns(ID="int64", at="DATE", gone="STRING")),
    )
    tables_df = tables(
        spark, m=dict(table_columns=columns(id="INT64", at="STRING", new="BOOL"))
    )
    assert collect_tuples(
        models.document_columns(nodes_df, tables_df), "column_name", "status"
    ) == [
        ("at", "type_differs"),
        ("gone", "missing"),
        ("id", "ok"),
        ("new", "undeclared"),
    ]


def test_manifest_drift_compares_declared_and_actual_outlets(spark):
    connections = [
        dict(
            id=connection_id,
            name="n",
            upstream_datajob=job("dag", "task"),
            downstream_dataset=dataset(f"p.d.{name}"),
        )
        for connection_id, name in (("c", "items"), ("c", "old"), ("gone", "items"))
    ]
    body = dict(
        workspace=dict(id="w", name="n", base_url="u"),
        environment="prod",
        connections=connections,
    )
    manifests_df = scan_manifests(
        table(spark, "sync_manifests", [dict(manifest_id=1, body=json.dumps(body))])
    )
    drift_df = manifests.detect_manifest_drift(
        manifests_df, make_loader_snapshot(spark, "d", c="items")
    )
    assert collect_tuples(drift_df, "connection_no", "status", "other_outlets") == [
        (1, "confirmed", 0),
        (2, "stale", 1),
        (3, "unknown_connection", 0),
    ]


def test_key_coverage_requires_unique_and_not_null_on_same_column(spark):
    def make_test_fields(test_type, column, *model_ids):
        return dict(test_type=test_type, test_column=column, depends_on=list(model_ids))

    model_fields = dict(declared_columns=columns(id=None, name=None, at=None))
    nodes_df = nodes(
        spark,
        **dict.fromkeys(("model_keyed", "model_loose", "model_untested"), model_fields),
        test_a=make_test_fields("unique", "id", "model_keyed", "model_loose"),
        test_b=make_test_fields("not_null", "ID", "model_keyed"),
        test_c=make_test_fields("not_null", "name", "model_loose"),
    )
    assert collect_tuples(models.model_test_coverage(nodes_df)) == [
        ("model_keyed", 2, 3, 1, True),
        ("model_loose", 2, 3, 2, False),
        ("model_untested", 0, 3, 0, False),
    ]


def test_flaky_test_detection_ignores_errors_and_duplicate_results(spark):
    histories = {
        "test.flaky": "pass fail error fail pass",
        "test.broken": "pass fail fail",
        "m": "pass fail pass",
    }
    results = [
        dict(
            node_id=node_id,
            invocation_id=str(index),
            status=status,
            finished_at=timestamp_at(minutes=40 * index),
        )
        for node_id, history in histories.items()
        for index, status in enumerate(history.split())
    ]
    flaky_df = builds.find_flaky_tests(table(spark, "build_results", results * 2))
    assert collect_tuples(flaky_df) == [("test.flaky", 4, 2, 2, 2, "pass")]


def test_quality_is_checked_per_load(spark):
    raw_items = [
        (1, "frontpage", "t"),
        (1, "newest", "t"),
        (2, "frontpage", "t"),
        (2, "newest", None),
        (3, "jobs", None),
    ]
    rows = [
        dict(
            load_id=load_id,
            table_name=f"{feed}_items",
            guid="g",
            title=title,
            author="a",
        )
        for load_id, feed, title in raw_items
    ]
    # The second load has a null title in two models, and two versions of one article in the article table.
    assert collect_tuples(
        quality.check_load_quality(table(spark, "raw_items", rows))
    ) == [
        (1, 1, 1, 1, 0, True),
        (2, 1, 1, 2, 3, False),
        (3, 0, 0, 0, 0, True),
    ]


def test_dag_reliability_groups_runs_by_start_week(spark):
    week_minutes = 7 * 24 * 60
    transitions = [
        ("running", week_minutes - 1, "a"),
        ("success", week_minutes + 1, "a"),
        ("failed", 5, "b"),
        ("running", week_minutes, "c"),
    ]
    events = [
        make_run_event(index, state, minute, run_id=run_id)
        for index, (state, minute, run_id) in enumerate(transitions)
    ]
    assert collect_tuples(runs.dag_reliability(table(spark, "run_events", events))) == [
        ("d", timestamp_at().date(), 2, 1, 1, 0, 0.5, 120),
        ("d", timestamp_at(days=7).date(), 1, 0, 0, 1, None, None),
    ]


def test_upstream_rebuild_propagates_staleness_through_views(spark):
    nodes_df = nodes(
        spark,
        model_base=dict(materialization="table"),
        model_view=dict(materialization="view", depends_on=["model_base"]),
        model_stale=dict(materialization="table", depends_on=["model_view"]),
        model_fresh=dict(materialization="table", depends_on=["model_view"]),
    )
    build_history = [
        ("base", "success", 2),
        ("view", "success", 9),
        ("fresh", "success", 3),
    ]
    build_history += [("stale", "success", 1), ("stale", "error", 4)]
    results = [
        dict(
            node_id=f"model_{name}", status=status, finished_at=timestamp_at(hours=hour)
        )
        for name, status, hour in build_history
    ]
    outdated_df = model_graph.find_outdated_models(
        nodes_df, table(spark, "build_results", results)
    )
    assert collect_tuples(outdated_df) == [
        ("model_stale", timestamp_at(hours=1), "model_base", timestamp_at(hours=2))
    ]


def test_broken_column_lineage_reports_first_error_per_mapping(spark):
    mappings = make_column_mappings(
        "s", a="ID", b="dropped", renamed="id"
    ) + make_column_mappings("gone", renamed="id")
    tables_df = tables(
        spark,
        s=dict(table_columns=columns(id=None)),
        m=dict(table_columns=columns(a=None, b=None), column_map=mappings),
    )
    assert collect_tuples(
        warehouse.find_broken_column_lineage(
            warehouse.column_lineage(tables_df), tables_df
        ).drop("dst_table")
    ) == [
        ("p.d.gone", "id", "renamed", "no_source_table"),
        ("p.d.s", "dropped", "b", "no_source_column"),
        ("p.d.s", "id", "renamed", "no_target_column"),
    ]


def test_table_referenced_only_by_tests_is_unused(spark):
    loader = make_loader_snapshot(
        spark, "d", a="modelled", b="viewed", c="mapped", d="tested", e="tested"
    )
    downstream_nodes = dict(
        model_m=dict(depends_on=["source_modelled"]),
        test_t=dict(depends_on=["source_tested"]),
    )
    tables_df = tables(
        spark,
        v=dict(view_sql="`p.d.viewed` -- `p.d.tested`"),
        t=dict(column_map=make_column_mappings("mapped", a="a")),
    )
    unused_df = warehouse.find_unused_raw_tables(
        loader,
        nodes(spark, source_modelled={}, source_tested={}, **downstream_nodes),
        tables_df,
    )
    assert collect_tuples(unused_df) == [(dataset("p.d.tested"), 2)]


def test_dropped_column_has_downstream_impact_even_if_restored(spark):
    versions = [
        dict(
            seq=day,
            urn=dataset("p.d.s"),
            aspect="schema",
            emitted_at=timestamp_at(days=day),
            payload=json.dumps(payload),
        )
        for day, names in enumerate(("ab", "b", "abc"))
        for payload in [{"fields": [{"name": name} for name in names]}]
    ]
    tables_df = tables(
        spark,
        m=dict(kind="table", column_map=make_column_mappings("s", x="a", y="b")),
        v=dict(kind="view", view_sql="select y from `p.d.m` join `p.d.w`"),
        w=dict(kind="view", view_sql="select * from `p.d.v`"),
    )
    impact_df = column_impact(
        schema_drift(table(spark, "schema_log", versions)), tables_df
    )
    assert set(collect_tuples(impact_df, "field_name", "change", "emitted_at")) == {
        ("a", "dropped", timestamp_at(days=1))
    }
    assert collect_tuples(impact_df, "depth", "table_id", "column_name", "kind") == [
        (0, "p.d.s", "a", None),
        (1, "p.d.m", "x", "table"),
        (2, "p.d.v", None, "view"),
        (3, "p.d.w", None, "view"),
    ]
