"""Exact and sketch-based column profiling. ``by`` lists the grouping columns that identify each table in a union."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.dates import utc_day

ITEM_COLUMNS = ("guid", "title", "author", "link", "published", "description")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%. Quantile rank error is at most 0.1%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000


def profile_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact row, null and distinct counts and the min and max of each column, comparing values as strings.

    Counting by value first lets partial aggregation reduce frequent values before the shuffle, in a single scan.
    """
    return (
        _unpivot_columns(df, columns, by)
        .groupBy(*by, "column_name", "value")
        .count()
        .groupBy(*by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def profile_table_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact row and null counts, and approximate distinct counts and string length quantiles.

    Only sketches are shuffled.
    """
    return (
        _unpivot_columns(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.hll_sketch_estimate(_distinct_sketch("value")).alias("distinct_estimate"),
            F.percentile_approx(
                F.length("value"), [0.5, 0.99], QUANTILE_ACCURACY
            ).alias("lengths"),
        )
        .withColumns(
            {"length_p50": F.col("lengths")[0], "length_p99": F.col("lengths")[1]}
        )
        .drop("lengths")
    )


def rolling_distinct_approx(
    raw_items: DataFrame, columns: Sequence[str] = ("guid", "author"), days: int = 7
) -> DataFrame:
    """Compute row counts and approximate distinct counts per raw table over a trailing window of ``days`` days.

    Only days with data are returned. Each day is sketched once, and the sketches rather than the rows are replicated
    across the windows that include that day.
    """
    daily_sketches = raw_items.groupBy(
        "table_name", utc_day("extracted_at").alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        *(_distinct_sketch(column).alias(column) for column in columns),
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy("table_name", F.date_add("day", "age").alias("load_day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(column)).alias(
                    f"{column}_estimate"
                )
                for column in columns
            ),
        )
        .filter("age = 0")
        .drop("age")
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    string_columns = [F.col(column).cast("string").alias(column) for column in columns]
    return df.unpivot(list(by), string_columns, "column_name", "value")


def _distinct_sketch(column: str) -> Column:
    # The HLL sketch ignores empty strings, so hash values first to include them in the distinct count.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )
