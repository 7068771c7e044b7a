"""Streaming jobs for scheduler run events."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.dates import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_time
from feedtrace.operators import runs
from feedtrace.operators.dags import sync_tasks
from feedtrace.operators.groups import latest_per_key, join_summary
from feedtrace.operators.runs import (
    END_STATES,
    EXECUTION_KEY,
    SYNC_TIMEOUT_SECONDS,
    TASK_KEY,
    CaptureConfig,
)
from feedtrace.runtime import cached, run_concurrently
from feedtrace.sources.store import BucketedTable, UpsertTable, StoredTable
from feedtrace.streaming.job import StreamJob, append_new_rows

_RUN_RECORD_SCHEMA = "event_id bigint, flow_urn string, run_id string, record_type string, result string, event_ts timestamp"
_EXECUTION_SCHEMA = (
    "dag_id string, run_id string, task_id string, try_number int, started_at timestamp"
)
_EXECUTION_STATE_SCHEMA = f"{_EXECUTION_SCHEMA}, ending struct<event_ts: timestamp, event_id: bigint, state: string>"


class RunListener(StreamJob):
    """Appends exactly one start or completion record to the ``records`` table per run event of a captured DAG."""

    def __init__(
        self, spark: SparkSession, output: str, capture: CaptureConfig = CaptureConfig()
    ):
        super().__init__(spark, output)
        self.capture = capture
        self.records = StoredTable(spark, f"{output}/records", _RUN_RECORD_SCHEMA)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        append_new_rows(
            self.records,
            runs.run_records(runs.filter_run_events(batch_df, self.capture)),
            "event_id",
            label,
        )

    def read(self) -> DataFrame:
        return self.records.read()


class ExecutionTracker(StreamJob):
    """Maintains the ``executions`` table: the current state of each DAG run and task attempt."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.executions = UpsertTable(
            spark, f"{output}/executions", _EXECUTION_STATE_SCHEMA, runs.combine_facts
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.executions.upsert(runs.execution_facts(batch_df), label)

    def read(self) -> DataFrame:
        return runs.describe_executions(self.executions.read())


class TimeoutAlerts(StreamJob):
    """Maintains the ``alerts`` table: sync task attempts that exceeded their timeout, whether finished or not.

    Timeouts are evaluated against the latest event time seen, so a replay produces the same alerts. Each batch checks
    only the attempts it updates and those that just timed out, so a late end event clears or corrects an alert. The
    small ``running`` table tracks attempts still within their timeout, which avoids scanning the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dags_df: DataFrame,
        timeout_seconds: int = SYNC_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, output)
        self.dags = dags_df
        self.timeout_seconds = timeout_seconds
        self.executions = BucketedTable(
            spark,
            f"{output}/executions",
            _EXECUTION_STATE_SCHEMA,
            runs.combine_facts,
            EXECUTION_KEY,
        )
        self.running = StoredTable(spark, f"{output}/running", _EXECUTION_SCHEMA)
        self.clock = UpsertTable.latest(
            spark, f"{output}/clock", "tick bigint, now bigint", [], ["tick"]
        )
        alert_schema = (
            f"{_EXECUTION_SCHEMA}, ended_at timestamp, reason string, tick bigint"
        )
        keep_latest = partial(latest_per_key, keys=EXECUTION_KEY, order=["tick"])
        self.alerts = BucketedTable(
            spark, f"{output}/alerts", alert_schema, keep_latest, EXECUTION_KEY
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        facts_df = join_summary(
            runs.execution_facts(batch_df), sync_tasks(self.dags), TASK_KEY
        )
        updated_df, clock = run_concurrently(
            self.spark,
            lambda: self.executions.upsert(facts_df, label),
            lambda: self._advance_clock(batch_df, label),
        )
        running_df = self.running.read()
        now_micros = F.lit(clock.now).cast("bigint")
        timed_out_df = running_df.filter(
            F.unix_micros("started_at") + self.timeout_seconds * MICROS_PER_SECOND
            < now_micros
        )
        candidate_keys_df = updated_df.select(*EXECUTION_KEY).union(
            timed_out_df.select(*EXECUTION_KEY)
        )
        reason = runs.timeout_reason(
            F.timestamp_micros(now_micros), self.timeout_seconds
        )
        attempts_df = runs.describe_executions(
            self.executions.read_matching(candidate_keys_df)
        )
        alert_status_df = self.alerts.read_matching(updated_df).select(
            *EXECUTION_KEY, F.isnotnull("reason").alias("standing")
        )
        with cached(
            attempts_df.withColumns({"reason": reason, "tick": F.lit(clock.tick)})
        ) as checked_df:
            alert_updates_df = join_summary(
                checked_df, alert_status_df, EXECUTION_KEY, "left"
            ).filter("reason IS NOT NULL OR standing")
            self.alerts.upsert(alert_updates_df, label)
            # Update the running table last, so a replay after a failure still finds attempts with unwritten alerts.
            within_timeout_df = checked_df.filter(
                "ended_at IS NULL AND reason IS NULL"
            ).select(*running_df.columns)
            self.running.replace(
                join_summary(
                    running_df, checked_df, EXECUTION_KEY, "left_anti"
                ).unionByName(within_timeout_df)
            )

    def _advance_clock(self, batch_df: DataFrame, label: str) -> Row:
        """Update and return the batch sequence number and the maximum event time seen, in microseconds."""
        previous_clock = self.clock.read().first() or Row(tick=0, now=None)
        previous_micros = F.lit(previous_clock.now).cast("bigint")
        event_time_df = batch_df.agg(
            F.greatest(F.unix_micros(F.max("event_ts")), previous_micros).alias("now")
        )
        return self.clock.upsert(
            event_time_df.withColumn("tick", F.lit(previous_clock.tick + 1)), label
        ).first()

    def read(self) -> DataFrame:
        return self.alerts.read().filter("reason IS NOT NULL").drop("tick")


class FailureWindows(StreamJob):
    """Maintains the ``windows`` table: counts of finished and failed DAG runs and tasks in windows sliding hourly."""

    def __init__(self, spark: SparkSession, output: str, hours: int = 6):
        super().__init__(spark, output)
        self.hours = hours
        end_event_schema = (
            "event_id bigint, hour timestamp, level string, failed boolean"
        )
        self.seen = StoredTable(spark, f"{output}/seen", end_event_schema)
        window_schema = (
            "window_start timestamp, level string, finished bigint, failed bigint"
        )
        self.windows = UpsertTable.totals(
            spark, f"{output}/windows", window_schema, ["window_start", "level"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        end_events_df = batch_df.filter(
            (F.col("dag_id") != "") & F.col("state").isin(*END_STATES)
        ).select(
            "event_id",
            floor_time("event_ts", SECONDS_PER_HOUR).alias("hour"),
            F.when(F.isnull("task_id"), "dag").otherwise("task").alias("level"),
            (F.col("state") == "failed").alias("failed"),
        )
        # Pre-aggregate by hour so that the overlapping windows duplicate hourly counts rather than every event.
        hourly_counts_df = (
            append_new_rows(self.seen, end_events_df, "event_id", label)
            .groupBy("hour", "level")
            .agg(F.count("*").alias("finished"), F.count_if("failed").alias("failed"))
        )
        window = F.window("hour", f"{self.hours} hours", "1 hour")
        self.windows.upsert(
            hourly_counts_df.withColumn("window_start", window["start"]), label
        )

    def read(self) -> DataFrame:
        return self.windows.read().withColumn(
            "failure_rate", F.col("failed") / F.col("finished")
        )
