"""Streaming jobs that publish metadata change records and apply them to the catalog and lineage graph."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtrace.functions.json import is_json_object
from feedtrace.jobs.catalog_tables import metadata_table
from feedtrace.operators.changes import CHANGE_ORDER, get_current_aspect, decodable
from feedtrace.operators.groups import latest_per_key
from feedtrace.operators.lineage import declared_edges
from feedtrace.runtime import run_concurrently, union_all
from feedtrace.sources.change_log import encode_messages
from feedtrace.sources.store import BucketedTable, StoredTable
from feedtrace.sources.tables import SCHEMAS
from feedtrace.streaming.job import StreamJob, start_writer


class UndecodableRecordError(ValueError):
    """Raised when a change record's payload is not a JSON object."""


def stream_changes(
    changes_df: DataFrame,
    checkpoint_path: str,
    sink: str,
    options: Mapping[str, str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish every record as a keyed message, without validation. Sink errors fail the query and are propagated.

    ``sink`` is a Spark output format. File sinks, which need ``path`` in ``options``, give exactly-once delivery across
    restarts. ``kafka``, which needs bootstrap servers and a topic, gives at-least-once delivery.
    """
    return start_writer(
        encode_messages(changes_df).writeStream.format(sink).options(**options),
        checkpoint_path,
        trigger_interval,
    )


class ChangeConsumer(StreamJob):
    """Maintains the ``current`` table: the latest record per entity and aspect, regardless of arrival order.

    By default, an undecodable record fails the job before any of its batch is applied, to prevent silent data loss.
    If ``stop_on_undecodable`` is false, such records are written to the ``quarantine`` table instead.
    """

    def __init__(
        self, spark: SparkSession, output: str, stop_on_undecodable: bool = True
    ):
        super().__init__(spark, output)
        self.stop_on_undecodable = stop_on_undecodable
        self.current = metadata_table(spark, f"{output}/current")
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", SCHEMAS["change_log"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        undecodable_df = batch_df.filter(~is_json_object("payload"))
        writes = [lambda: self.current.upsert(decodable(batch_df), label)]
        if not self.stop_on_undecodable:
            writes.append(lambda: self.quarantine.append_if_any(undecodable_df, label))
        elif record := undecodable_df.select("seq", "urn", "aspect").first():
            raise UndecodableRecordError(
                f"Record {record.seq} ({record.aspect} of {record.urn}) cannot be decoded."
            )
        run_concurrently(self.spark, *writes)

    def read(self) -> DataFrame:
        return self.current.read()


class LineageGraphUpdater(StreamJob):
    """Keeps the ``edges`` table in sync with each entity's latest lineage record.

    Each batch writes only changed edges, using tombstones for deletes. The ``versions`` table stores each entity's
    latest record so that stale, late-arriving records are ignored. Reads of both tables are pruned to the entities
    in the batch.
    """

    EDGE = ("owner_urn", "src", "dst", "kind")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.versions = self._newest("versions", "urn string, payload string", ["urn"])
        edge_schema = (
            "owner_urn string, src string, dst string, kind string, withdrawn boolean"
        )
        self.edges = self._newest("edges", edge_schema, self.EDGE)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.edges.upsert(
            self._changed_edges(
                self.versions.upsert(self._newer_records(batch_df), label)
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.edges.read().filter("NOT withdrawn").select(*self.EDGE)

    def _newest(
        self, table_name: str, base_schema: str, keys: Sequence[str]
    ) -> BucketedTable:
        schema = f"{base_schema}, emitted_at timestamp, seq bigint"
        keep_latest = partial(latest_per_key, keys=keys, order=CHANGE_ORDER)
        return BucketedTable(
            self.spark,
            f"{self.output}/{table_name}",
            schema,
            keep_latest,
            lookup=keys[:1],
        )

    def _newer_records(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.versions.read_matching(batch_df.filter("aspect = 'lineage'"))
        return (
            get_current_aspect(batch_df, "lineage")
            .join(
                existing_df.select("urn", F.struct(*CHANGE_ORDER).alias("known")),
                "urn",
                "left",
            )
            .filter(F.isnull("known") | (F.struct(*CHANGE_ORDER) > F.col("known")))
        )

    def _changed_edges(self, records_df: DataFrame) -> DataFrame:
        owners_df = records_df.selectExpr("urn AS owner_urn", *CHANGE_ORDER)
        existing_df = self.edges.read_matching(owners_df).filter("NOT withdrawn")
        declared_df = declared_edges(records_df)
        return (
            union_all(
                [
                    existing_df.withColumn("withdrawn", F.lit(True)),
                    declared_df.withColumn("withdrawn", F.lit(False)),
                ]
            )
            .groupBy(*self.EDGE)
            .agg(F.max("withdrawn").alias("withdrawn"), F.count("*").alias("sides"))
            .filter("sides = 1")
            .join(owners_df, "owner_urn")
        )
