"""Base class and helpers for stateful streaming jobs.

Events can arrive days late and none may be dropped, which rules out watermarks. Without a watermark, Spark's state
store grows unbounded, so state is kept in stored tables instead. Each micro-batch writes with a label that acts as an
idempotency key, making it safe to replay a batch after a restart.
"""

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtrace.sources.store import StoredTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent for a given label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval such as ``"1 minute"``, or ``availableNow`` by default."""
        return start_writer(
            stream_df.writeStream.foreachBatch(self._apply_numbered),
            f"{self.output}/checkpoint",
            trigger_interval,
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint. The query ID, stored in the checkpoint, keeps labels unique.
        self.apply(
            batch_df,
            f"{self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}",
        )


def start_writer(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start ``writer`` with a processing-time trigger, or with ``availableNow`` if no interval is given."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


def append_new_rows(
    table: StoredTable, df: DataFrame, id_column: str, label: str
) -> DataFrame:
    """Append and return the deduplicated rows whose IDs are not in the table. Rows sharing an ID must be identical.

    IDs increase over time, so filtering on the batch's ID ranges lets Parquet statistics skip nearly all of the table.
    """
    new_rows_df = df.distinct()
    if table.live_parts():
        new_rows_df = new_rows_df.join(
            table.read().filter(_build_id_range_filter(df, id_column)),
            id_column,
            "left_anti",
        )
    appended_df = table.append(new_rows_df, label)
    table.fold()
    return appended_df


def _build_id_range_filter(df: DataFrame, id_column: str) -> Column:
    """Build a predicate covering the IDs in ``df``, with one range per power of two of distance from the maximum ID.

    This gives a late-arriving row its own narrow range instead of widening the range for the other rows.
    """
    id_expr, (max_id,) = F.col(id_column), df.agg(F.max(id_column)).first()
    ranges_df = df.groupBy(
        F.floor(F.log2(F.lit(max_id).cast("double") - id_expr + 1))
    ).agg(F.min(id_expr), F.max(id_expr))
    return reduce(
        or_,
        (id_expr.between(low, high) for _, low, high in ranges_df.collect()),
        F.lit(False),
    )
