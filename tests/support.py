"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtrace.runtime import create_literal_df
from feedtrace.sources.tables import SCHEMAS

BASE_TIME = datetime(2026, 3, 2, tzinfo=UTC)


def timestamp_at(**offset):
    """Return the timestamp at the given offset from ``BASE_TIME`` (a Monday, 00:00 UTC)."""
    return BASE_TIME + timedelta(**offset)


def make_rss(*guids):
    """Build an RSS document with one complete item per guid."""
    items = "".join(
        f"<item><guid>{guid}</guid><title>t</title><author>a</author></item>"
        for guid in guids
    )
    return f"<rss><channel>{items}</channel></rss>"


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_write(table_name):
    """Make writes to the given stored table fail after the data files are written but before the commit."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path):
        original_write(writer, path)
        if Path(path).parent.name == table_name:
            Path(path, "_SUCCESS").unlink()
            raise Stopped(table_name)

    with mock.patch.object(DataFrameWriter, "parquet", failing_write):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def table(spark, name, rows):
    """Create a DataFrame from dicts with the schema of the input table ``name``; omitted columns are null."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def write_rows(path, name, rows):
    """Write dicts to a single Parquet file with the schema of the input table ``name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))),
        path,
    )


def read_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def count_scanned_rows(df):
    """Execute a DataFrame and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node):
        for wrapper, accessor in (
            ("AdaptiveSparkPlan", "executedPlan"),
            ("QueryStage", "plan"),
        ):
            if node.nodeName().endswith(wrapper):
                return sum_scan_rows(getattr(node, accessor)())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts or tuples match, ignoring row order and floating-point rounding."""
    actual, expected = (
        [_normalize_row(row) for row in rows] for rows in (actual, expected)
    )
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    all_close = len(extra) == len(missing) and all(
        all(map(_is_close, *pair)) for pair in zip(extra, missing)
    )
    assert (
        all_close
    ), f"{len(extra)} extra rows such as {extra[:3]}; {len(missing)} missing such as {missing[:3]}"


def _normalize_row(row):
    values = row.values() if isinstance(row, dict) else row
    return tuple(
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    )


def _sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
