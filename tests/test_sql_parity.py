"""Check that each plan with a DuckDB reference query returns the same rows, columns and types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedtrace.plans import (
    articles_sql,
    catalog_sql,
    lineage_sql,
    models_sql,
    quality_sql,
    refresh_sql,
    runs_sql,
    sync_sql,
    warehouse_sql,
)
from feedtrace.plans.registry import discover_plans
from tests.support import assert_same_rows, run_sql

PLANS = discover_plans()
MODULES = (articles_sql, catalog_sql, lineage_sql, models_sql, quality_sql)
MODULES += (refresh_sql, runs_sql, sync_sql, warehouse_sql)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in PLANS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a lookup function for plan results. Selected plans run concurrently, since each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_plan(name, tables):
        return PLANS[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {
        (case["name"], case["tables"]): pool.submit(run_plan, **case) for case in cases
    }
    yield lambda name, tables: futures[name, tables].result()
    pool.shutdown(cancel_futures=True)


def column_types(arrow_table):
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql(request, result_of, name, tables):
    actual = result_of(name, tables)
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    assert expected.num_rows > 0
    assert column_types(actual) == column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(result_of, empty_dir, name, tables):
    expected = (
        run_sql(empty_dir, STATEMENTS[name]).to_pylist() if name in STATEMENTS else []
    )
    assert_same_rows(result_of(name, tables).to_pylist(), expected)
