"""Compare the skew-resistant group operations with Python reference implementations."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedtrace.operators.groups import (
    exact_median,
    join_summary,
    merge_with_actions,
    number_streaks,
    with_time_slices,
    with_previous,
)
from feedtrace.runtime import create_literal_df
from tests.support import assert_same_rows, timestamp_at, settings, collect_tuples

SLICE_SECONDS = [1, 600, 3600, 10**9]


@pytest.fixture(scope="module")
def history():
    """Return sorted rows for one hot key and several rare keys, with tied timestamps and long gaps."""
    choose = random.Random(3).choice
    minutes = [0, 0, 0, 1, 59, 60, 61, *range(100, 4000, 37)]
    rows = [
        dict(
            key=choose(["hot"] * 9 + [f"k{row_id % 9}"]),
            at=timestamp_at(minutes=choose(minutes)),
            id=row_id,
            value=choose([None, 1, 1, 2]),
        )
        for row_id in range(600)
    ]
    return sorted(rows, key=lambda row: (row["key"], row["at"], row["id"]))


def make_history_df(spark, history):
    return create_literal_df(
        spark, history, "key string, at timestamp, id int, value int"
    ).repartition(5)


@pytest.mark.parametrize("seconds", SLICE_SECONDS)
def test_previous_value(spark, history, seconds):
    expected = [
        (
            row["id"],
            (
                previous_row["value"]
                if previous_row and previous_row["key"] == row["key"]
                else None
            ),
        )
        for previous_row, row in zip([None, *history], history)
    ]
    result_df = with_previous(
        make_history_df(spark, history), ["key"], ["at", "id"], "value", seconds
    )
    assert_same_rows(collect_tuples(result_df, "id", "previous"), expected)


@pytest.mark.parametrize("seconds", SLICE_SECONDS)
def test_streaks(spark, history, seconds):
    expected = [
        (row["id"], streak_no, position == 0)
        for _, rows in groupby(history, lambda row: row["key"])
        for streak_no, (_, streak) in enumerate(
            groupby(rows, lambda row: row["value"]), 1
        )
        for position, row in enumerate(streak)
    ]
    result_df = number_streaks(
        make_history_df(spark, history),
        ["key"],
        ["at", "id"],
        "value",
        lambda a, b: ~a.eqNullSafe(b),
        seconds,
    )
    assert_same_rows(
        collect_tuples(result_df, "id", "streak_no", "opens_streak"), expected
    )


def test_time_slices_split_tied_timestamps_and_preserve_order(spark):
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 'burst', string(id)) AS key",
        "timestamp_seconds(1772400000) AS at",
        "id",
        "id DIV 30 AS value",
    )
    assert (
        max(
            with_time_slices(df, ["key"], ["at", "id"])
            .groupBy("key", "_slice")
            .count()
            .toPandas()["count"]
        )
        < 600
    )

    previous_df = with_previous(df, ["key"], ["at", "id"], "id").where(
        "previous IS NOT NULL"
    )
    assert_same_rows(
        collect_tuples(previous_df, "id", "previous"),
        [(row_id, row_id - 3) for row_id in range(3, 60_000, 3)],
    )
    streaks_df = number_streaks(
        df, ["key"], ["at", "id"], "value", lambda a, b: a != b
    ).where("key = 'burst'")
    expected = [
        (row_id, row_id // 30 + 1, row_id % 30 == 0) for row_id in range(0, 60_000, 3)
    ]
    assert_same_rows(
        collect_tuples(streaks_df, "id", "streak_no", "opens_streak"), expected
    )


def test_median_is_exact_for_groups_of_any_size(spark):
    rng = random.Random(5)
    sizes = [
        *range(1, 40),
        1249,
        1250,
        2500,
        4999,
        5000,
        5001,
        10_000,
        20_002,
        150_000,
        150_001,
    ]
    groups = {
        size: [int(rng.lognormvariate(14, 3)) for _ in range(size)] for size in sizes
    }
    rows = [
        {"key": size, "value": value}
        for size, values in groups.items()
        for value in [*values, None]
    ]
    medians_df = exact_median(
        create_literal_df(spark, rows, "key int, value bigint").repartition(7),
        ["key"],
        "value",
    )
    assert collect_tuples(medians_df) == [
        (size, statistics.median(values), size) for size, values in groups.items()
    ]


def test_merge_reports_action_per_key(spark):
    def make_df(*rows):
        return create_literal_df(
            spark, [dict(zip("kov", row)) for row in rows], "k string, o int, v string"
        )

    stored_df = make_df(
        ("kept", 1, "a"), ("late", 5, "a"), ("same", 1, None), ("nulled", 1, "a")
    )
    incoming_df = make_df(
        ("new", 1, "b"), ("late", 4, "b"), ("same", 2, None), ("nulled", 2, None)
    )
    assert collect_tuples(
        merge_with_actions(stored_df, incoming_df, ["k"], ["o"], ["v"])
    ) == [
        ("kept", 1, "a", "kept"),
        ("late", 5, "a", "kept"),
        ("new", 1, "b", "inserted"),
        ("nulled", 2, None, "updated"),
        ("same", 2, None, "unchanged"),
    ]


def test_join_summary_allows_aqe_skew_join(spark):
    df = spark.range(0, 200_000, 1, 8).select(
        F.expr("if(id % 2 = 0, NULL, id)").alias("key"), "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        result = joined_df.toArrow()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert result.num_rows == 200_000 and set(result["count"].to_pylist()) == {
        1,
        100_000,
    }
