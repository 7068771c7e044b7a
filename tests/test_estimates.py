"""Test that sketches stay within their error bounds and predictions beat a random baseline on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedtrace.functions.dates import utc
from feedtrace.operators import changes, prediction, profiling
from feedtrace.plans import articles, catalog, quality, runs, runs_sql
from feedtrace.runtime import create_literal_df
from feedtrace.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    run_sql,
    collect_tuples,
)


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def assert_quantile(value, sorted_values, quantile):
    if not sorted_values:
        assert value is None
        return
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def area_under_curve(rows, label_col):
    negative_scores = sorted(row["score"] for row in rows if not row[label_col])
    doubled_ranks = [
        bisect_left(negative_scores, row["score"])
        + bisect_right(negative_scores, row["score"])
        for row in rows
        if row[label_col]
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negative_scores))


def test_approximate_profile(spark, data_dir):
    items = read_rows(data_dir, "raw_items")
    profile = collect_dicts(quality.raw_items_profile_approx(spark, data_dir))
    assert len(profile) == 6 * len({item["table_name"] for item in items})
    for row in profile:
        values = [
            item[row["column_name"]]
            for item in items
            if item["table_name"] == row["table_name"]
        ]
        non_null_values = [value for value in values if value is not None]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            len(values) - len(non_null_values),
        )
        assert_near(row["distinct_estimate"], len(set(non_null_values)))
        assert_quantile(row["length_p50"], sorted(map(len, non_null_values)), 0.5)
        assert_quantile(row["length_p99"], sorted(map(len, non_null_values)), 0.99)


def test_profiles_non_string_and_all_null_columns(spark):
    df = spark.range(300_000).selectExpr("id", "cast(NULL AS date) AS nothing")
    estimates = dict(
        collect_tuples(
            profiling.profile_table_approx(df, df.columns),
            "column_name",
            "distinct_estimate",
        )
    )
    assert_near(estimates["id"], 300_000)
    assert_near(estimates["nothing"], 0)
    assert collect_tuples(profiling.profile_table(df, ["nothing"])) == [
        ("nothing", 300_000, 300_000, 0, None, None)
    ]


def test_rolling_distinct_counts(spark, data_dir):
    items_by_table_day = defaultdict(list)
    for item in read_rows(data_dir, "raw_items"):
        items_by_table_day[item["table_name"], item["extracted_at"].date()].append(item)
    result = collect_dicts(quality.rolling_distinct_approx(spark, data_dir))
    assert sorted((row["table_name"], row["load_day"]) for row in result) == sorted(
        items_by_table_day
    )
    for row in result:
        window_items = [
            item
            for days_ago in range(7)
            for item in items_by_table_day.get(
                (row["table_name"], row["load_day"] - timedelta(days_ago)), []
            )
        ]
        assert row["row_count"] == len(window_items)
        for column in ("guid", "author"):
            assert_near(
                row[f"{column}_estimate"],
                len({item[column] for item in window_items} - {None}),
            )


def test_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for row in run_sql(data_dir, runs_sql.RUN_INSTANCES).to_pylist():
        if (
            row["task_id"] is not None
            and row["status"] == "success"
            and row["duration_ms"] is not None
        ):
            if row["duration_ms"] >= 0:
                durations[row["dag_id"], row["task_id"]].append(row["duration_ms"])
    result = collect_dicts(runs.task_duration_quantiles(spark, data_dir))
    assert len(result) == len(durations)
    for row in result:
        sorted_durations = sorted(durations[row["dag_id"], row["task_id"]])
        assert (row["executions"], row["max_ms"]) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert_quantile(row[column], sorted_durations, quantile)


def assert_finds_heavy_hitters(records, result):
    counts = Counter(records)
    totals = Counter(aspect for aspect, _ in records)
    heavy_hitters = {(row["aspect"], row["urn"]): row for row in result}
    assert len(heavy_hitters) == len(result)
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        total = totals[key[0]]
        assert row["aspect_records"] == total and counts[key] >= 0.005 * total
        assert abs(row["record_estimate"] - counts[key]) <= 0.005 * total


def test_finds_heavy_hitters(spark, data_dir):
    records = [(row["aspect"], row["urn"]) for row in read_rows(data_dir, "change_log")]
    assert_finds_heavy_hitters(
        records, collect_dicts(catalog.noisy_entities(spark, data_dir))
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    urn_expr = "if(id % 3 = 0, 'flood', if(id >= 295500, 'burst', if(id < 2200, 'calm', string(id))))"
    records_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "'info' AS aspect", f"{urn_expr} AS urn"
    )
    result = collect_dicts(changes.noisy_entities(records_df))
    assert {row["urn"] for row in result} == {"flood", "burst"}
    assert_finds_heavy_hitters(collect_tuples(records_df), result)


def test_frontpage_prediction_scores_all_held_out_articles(spark, data_dir):
    items = sorted(
        read_rows(data_dir, "raw_items"),
        key=lambda item: item["extracted_at"],
        reverse=True,
    )
    first_seen = {
        item["guid"]: item["extracted_at"]
        for item in items
        if item["table_name"] == "newest_items"
    }
    frontpage_guids = {
        item["guid"] for item in items if item["table_name"] == "frontpage_items"
    }
    expected = [
        (guid, guid in frontpage_guids)
        for guid, seen_at in first_seen.items()
        if guid is not None and seen_at >= utc("2026-03-19")
    ]
    result_df = articles.frontpage_prediction(spark, data_dir)
    assert_same_rows(
        collect_tuples(
            result_df.filter("score BETWEEN 0 AND 1"), "url", "reached_frontpage"
        ),
        expected,
    )


def test_failure_prediction_scores_all_held_out_attempts(spark, data_dir):
    holdout_sql = f"""
        SELECT dag_id, run_id, task_id, status = 'failed' FROM ({runs_sql.RUN_INSTANCES})
        WHERE task_id IS NOT NULL AND try_number = 1 AND ended_at IS NOT NULL
          AND started_at >= '2026-03-21 00:00:00+00'"""
    result_df = runs.task_failure_prediction(spark, data_dir)
    assert_same_rows(
        collect_dicts(result_df.filter("score BETWEEN 0 AND 1").drop("score")),
        run_sql(data_dir, holdout_sql).to_pylist(),
    )


@pytest.mark.parametrize(
    ("plan", "outcome"),
    [
        (articles.frontpage_prediction, "reached_frontpage"),
        (runs.task_failure_prediction, "failed"),
    ],
)
def test_predictions_meet_auc_threshold_and_are_calibrated(
    spark, sample_dir, plan, outcome
):
    rows = collect_dicts(plan(spark, sample_dir))
    assert area_under_curve(rows, outcome) >= 0.7
    assert sum(row["score"] for row in rows) == pytest.approx(
        sum(row[outcome] for row in rows), rel=0.25
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir):
    items_df = read_table(spark, tiny_dir, "raw_items")
    cutoff = utc("2026-03-19")
    scores = collect_tuples(
        prediction.predict_frontpage(items_df, cutoff), "url", "score"
    )
    is_holdout_label = (F.col("table_name") == "frontpage_items") & F.col("guid").isin(
        [url for url, _ in scores]
    )
    masked_predictions_df = prediction.predict_frontpage(
        items_df.filter(~is_holdout_label), cutoff
    )
    assert not masked_predictions_df.filter("reached_frontpage").count()
    assert dict(collect_tuples(masked_predictions_df, "url", "score")) == pytest.approx(
        dict(scores), abs=1e-6
    )


def test_single_class_training_data_falls_back_to_base_rate(spark):
    rows = [dict(id=i, won=False, is_past=i < 8, terms=["a"]) for i in range(9)]
    examples_df = create_literal_df(
        spark, rows, "id int, won boolean, is_past boolean, terms array<string>"
    )
    assert collect_tuples(prediction.train_and_score(examples_df, "won")) == [
        (8, False, 0.1)
    ]


def test_training_respects_num_features_and_warns_on_non_convergence(spark):
    df = spark.range(200).selectExpr(
        "id % 3 = 0 AS hit", "id < 150 AS is_past", "array(string(id % 3)) AS terms"
    )
    assert (
        prediction.train_and_score(df, "hit", num_features=1)
        .select("score")
        .distinct()
        .count()
        == 1
    )
    with pytest.warns(UserWarning, match="not converged"):
        prediction.train_and_score(df, "hit", max_iterations=1)
