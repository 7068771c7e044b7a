"""Spark runtime utilities: a shared working directory, checkpointing and concurrent actions."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtrace.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder that lasts as long as the process. On a
    cluster the setting is required, since a folder on one machine would vanish with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _temp_dir_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not current_dir.startswith(qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="feedtrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, on any Hadoop-compatible file system."""
    escaped = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so the catalog and other sessions resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move_path(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if ``target`` already exists or the rename fails."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {target}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as a Parquet table.

    This enables column pruning and gives the optimizer accurate size statistics. A regular checkpoint inherits
    the size estimate of its plan, which overflows in iterative self-joins.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the default parallelism, for small inputs that fan out downstream."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates over ``rows`` and return them as a dict keyed by name."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()[0]
        .asDict()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Errors are raised after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few config rows. They are embedded in the query plan and need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
