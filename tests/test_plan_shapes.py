"""Test physical plan properties that affect performance at scale but are not visible in small test results."""

import re

import pytest

from feedtrace.operators.changes import retain_versions
from feedtrace.plans.registry import discover_plans
from feedtrace.sources.tables import read_table
from tests.support import settings

PLANS = discover_plans()


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_physical_plan(name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            PLANS[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("staging_articles", 0),
        ("rss_items", 0),
        ("model_relations", 0),
        ("apply_meta_mapping", 0),
        ("flow_tags", 0),
        ("dim_articles", 1),
        ("current_metadata", 1),
        ("run_instances", 1),
        ("noisy_entities", 1),
        ("raw_items_profile_approx", 1),
        ("schema_drift", 2),
        ("article_conflicts", 3),
        ("article_quality_report", 3),
    ],
)
def test_no_unnecessary_shuffles(explain, name, shuffles):
    assert count_nodes(explain(name), "Exchange") == shuffles


@pytest.mark.parametrize("name", ["article_conflicts", "article_quality_report"])
def test_reports_scan_the_raw_rows_once(explain, name):
    assert count_nodes(explain(name), "Scan parquet") == 1


def test_retention_applies_window_group_limit_before_single_shuffle(
    spark, tiny_dir, capsys
):
    retain_versions(read_table(spark, tiny_dir, "change_log")).explain("formatted")
    plan = capsys.readouterr().out
    assert count_nodes(plan, "Exchange") == 1 and re.search(
        r"dense_rank\(.*\), 3, Partial", plan
    )


def test_predicate_pushdown_and_column_pruning(explain):
    plan = explain("dim_articles")
    assert "PushedFilters: [In(table_name, [frontpage_items,newest_items])]" in plan
    assert count_nodes(plan, "Scan parquet") == 1 and "description" not in plan
    assert "EqualTo(aspect,schema)" in explain("schema_drift")
    assert "ReadSchema: struct<urn:string>" in explain("browse_counts")


@pytest.mark.parametrize("name", ["rss_items", "unreadable_documents"])
def test_documents_are_parsed_once(explain, name):
    assert explain(name).count("from_xml(") == 1


def test_rankings_apply_window_group_limit_before_shuffle(explain):
    assert re.search(r"row_number\(\), 10, Partial", explain("top_authors"))


@pytest.mark.parametrize(
    "name",
    [
        "raw_table_freshness",
        "task_edges",
        "similar_schemas",
        "column_lineage",
        "view_table_lineage",
    ],
)
def test_plans_use_equi_joins_without_broadcasts_or_python_udfs(explain, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", explain(name))
