"""Per-group operations that stay parallel on skewed data.

A window partitioned by key sends all of that key's rows through one task. These operations either aggregate rows
before the shuffle, or split a key's history into time slices and send only per-slice summaries through one task.
Bursts are split into further slices, even when their rows share a timestamp.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.functions.dates import SECONDS_PER_HOUR

SKETCH_ACCURACY = 10_000
BURST_SAMPLES = 10_000
SAMPLES_PER_SLICE = 32


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key, with any ``extra`` aggregates over all of the key's rows."""
    return _select_row_per_key(F.max_by, rows, keys, order, extra)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key, with any ``extra`` aggregates over all of the key's rows."""
    return _select_row_per_key(F.min_by, rows, keys, order, extra)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra: Sequence[Column],
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row"), *extra
    )
    return selected.select("*", "_row.*").drop("_row")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per key, using null-safe key equality.

    Adaptive query execution splits a skewed partition only when both sides of the join read directly from a shuffle,
    which an aggregate over the join keys does not. Packing the keys into a struct forces a shuffle after the aggregate.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(summary.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def with_time_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add ``_slice``, a per-key index that follows ``order`` and increases with each time bucket and within bursts.

    A sample of ``BURST_SAMPLES`` rows identifies time buckets in which one key has a large share of the data. These are
    split every ``SAMPLES_PER_SLICE`` samples, so at most a few hundred boundaries are collected and broadcast.
    The boundaries only balance load: no rows are dropped, and duplicate rows stay in the same slice.
    """
    sliced = rows.withColumn("_slice", _time_bucket(order[0], slice_seconds))
    key, sort_key = F.struct(*keys), F.struct(*order)
    positions = sliced.select(key.alias("_key"), "_slice", sort_key.alias("_at"))
    boundaries = (
        positions.orderBy(F.xxhash64("_key", "_at"))
        .limit(BURST_SAMPLES)
        .withColumn(
            "_no",
            F.row_number().over(Window.partitionBy("_key", "_slice").orderBy("_at")),
        )
        .filter(F.col("_no") % SAMPLES_PER_SLICE == 0)
        .groupBy("_key")
        .agg(F.collect_list("_at").alias("_cuts"))
    )
    if not len(arrow_boundaries := boundaries.toArrow()):
        return sliced
    broadcast_boundaries = F.broadcast(
        rows.sparkSession.createDataFrame(arrow_boundaries, boundaries.schema)
    )
    slice_offset = F.coalesce(
        F.array_size(F.filter("_cuts", lambda boundary: boundary < sort_key)), F.lit(0)
    )
    joined = sliced.join(broadcast_boundaries, key == F.col("_key"), "left")
    return joined.withColumn("_slice", F.col("_slice") + slice_offset).drop(
        "_key", "_cuts"
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add ``previous``: the value of ``column`` in the key's preceding row, or null for its first row.

    ``order`` must start with a timestamp, and only duplicate rows may tie. The lag is computed within each time slice.
    Only the first and last row of each slice then share a window partition, to carry values across slice boundaries.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    sliced = with_time_slices(rows, keys, order, slice_seconds).withColumns(
        {
            "_inside": F.lag(column).over(slice_window),
            "_opens": F.lag("_slice").over(slice_window).isNull(),
            "_closes": F.lead("_slice").over(slice_window).isNull(),
        }
    )
    interior_slice = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_slice"))
    boundary_lag = F.lag(column).over(
        Window.partitionBy(*keys, interior_slice).orderBy(*order, F.desc("_opens"))
    )
    return sliced.select(
        *rows.columns,
        F.when(F.col("_opens"), boundary_lag)
        .otherwise(F.col("_inside"))
        .alias("previous"),
    )


def number_streaks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    is_break: Callable[[Column, Column], Column],
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add ``streak_no``, which numbers each key's streaks from 1, and ``opens_streak``, true on a streak's first row.

    A new streak starts when ``is_break(previous, current)`` is true for consecutive values of ``column``.
    Keys must be non-null; ``order`` must start with a timestamp and have no ties within a key. Breaks are counted
    within each time slice, then offset by a running total computed over one summary row per slice.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_break_in_slice = F.when(
        F.row_number().over(slice_window) > 1,
        is_break(F.lag(column).over(slice_window), F.col(column)),
    )
    sliced = (
        with_time_slices(rows, keys, order, slice_seconds)
        .withColumn("_breaks", is_break_in_slice)
        .withColumn("_count", F.count_if("_breaks").over(running_window))
    )

    slice_summaries = sliced.select(
        *slice_keys,
        "_count",
        F.first(column).over(running_window).alias("_head"),
        F.col(column).alias("_tail"),
        F.lead("_slice").over(slice_window).isNull().alias("_closes"),
    ).filter("_closes")
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    starts_new_streak = (F.row_number().over(key_window) == 1) | is_break(
        F.lag("_tail").over(key_window), F.col("_head")
    )
    first_streak_no = F.sum(F.col("_head_breaks").cast("int") + F.col("_count")).over(
        key_window
    ) - F.col("_count")
    slice_offsets = slice_summaries.withColumn(
        "_head_breaks", starts_new_streak
    ).withColumn("_head_no", first_streak_no)

    return sliced.join(
        slice_offsets.select(*slice_keys, "_head_breaks", "_head_no"), slice_keys
    ).select(
        *rows.columns,
        (F.col("_head_no") + F.col("_count")).alias("streak_no"),
        F.coalesce("_breaks", "_head_breaks").alias("opens_streak"),
    )


def _time_bucket(timestamp_column: str, bucket_seconds: int) -> Column:
    # Keep this non-nullable: joining on a nullable key would add a filter to one side and prevent shuffle reuse.
    return F.coalesce(
        F.floor(F.unix_seconds(timestamp_column) / bucket_seconds), F.lit(0)
    )


def exact_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact ``median`` of ``column`` and the number of non-null ``samples`` for each key.

    Spark's median holds every distinct value of a group in one task. A quantile sketch first finds narrow bounds
    guaranteed to contain the middle values. Clamping to them preserves the median and leaves few distinct values.
    """
    rows = rows.select(*keys, column).filter(F.isnotnull(column))
    margin = 4 / SKETCH_ACCURACY
    bounds = rows.groupBy(*keys).agg(
        F.percentile_approx(
            column, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
        ).alias("_bracket")
    )
    clamped = F.least(
        F.greatest(F.col(column), F.col("_bracket")[0]), F.col("_bracket")[1]
    )
    return (
        join_summary(rows, bounds, keys)
        .groupBy(*keys)
        .agg(F.median(clamped).alias("median"), F.count("*").alias("samples"))
    )


def merge_with_actions(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, keeping the latest row by ``order`` and recording the outcome as ``action``.

    Both inputs must have one row per key. The action is ``inserted`` for a new key and ``kept`` if the existing row is
    retained. A replaced row is ``unchanged`` if its ``value_columns`` are the same as before, otherwise ``updated``.
    """
    row_struct = F.struct(
        *(column for column in existing.columns if column not in keys)
    )
    joined = existing.select(*keys, row_struct.alias("old")).join(
        incoming.select(*keys, row_struct.alias("new")), list(keys), "full"
    )

    def select_fields(side: str, names: Sequence[str]) -> Column:
        return F.struct(*(f"{side}.{name}" for name in names))

    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            F.col("new").isNull()
            | (select_fields("new", order) <= select_fields("old", order)),
            "kept",
        )
        .when(
            select_fields("new", value_columns) == select_fields("old", value_columns),
            "unchanged",
        )
        .otherwise("updated")
    )
    latest_row = F.when(F.col("action") == "kept", F.col("old")).otherwise(F.col("new"))
    return (
        joined.withColumn("action", action)
        .withColumn("winner", latest_row)
        .select(*keys, "winner.*", "action")
    )
