"""The change log sink shared by all ingestion jobs, and serialization of its records as keyed messages."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.json import TIMESTAMP_OPTIONS, STRICT_JSON_OPTIONS, json_object
from feedtrace.functions.urns import URN_PATTERNS, infer_urn_kind
from feedtrace.runtime import create_literal_df, move_path, collect_aggregates
from feedtrace.sources.store import UpsertTable, StoredTable, Transformation
from feedtrace.sources.tables import SCHEMAS, stream_files

RECORD_COLUMNS = ("seq", "urn", "aspect", "payload", "emitted_at", "producer")


class ChangeLog(StoredTable):
    """An append-only table with the ``change_log`` schema.

    Streaming readers discover files by name and cannot wait for a commit marker, so each batch is written to a staging
    directory and renamed when complete. The log therefore requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMAS["change_log"])

    def append_records(
        self, records: DataFrame, producer: str, label: str = ""
    ) -> DataFrame:
        """Append (``urn``, ``aspect``, ``payload``) records as one atomic batch, and return the written rows."""
        return self.append(
            to_change_log_rows(records, producer, datetime.now(UTC)), label
        )

    def publish(
        self, records: DataFrame, producer: str, label: str = ""
    ) -> dict[str, int]:
        """Append records with :meth:`append_records`, and return record counts by entity kind and in total."""
        written = self.append_records(records, producer, label)
        counts_by_kind = {
            f"{kind}_records": F.count_if(infer_urn_kind(F.col("urn")) == kind)
            for kind in URN_PATTERNS
        }
        return collect_aggregates(written, **counts_by_kind, total_records=F.count("*"))

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read all committed batches as a streaming DataFrame."""
        pattern = f"{self.path}/{{part=*,shelf-*/part=*}}/*.parquet"
        records = stream_files(
            self.spark, pattern, SCHEMAS["change_log"], files_per_batch
        )
        # Parts without a commit marker only come from external writes, such as an interrupted copy of the log.
        for uncommitted_part in set(self._all_parts()) - set(self.live_parts()):
            records = records.filter(
                ~F.col("_metadata.file_path").contains(f"/{uncommitted_part.folder}/")
            )
        return records

    def update(self, table: UpsertTable, transform: Transformation) -> DataFrame:
        """Transform and upsert the committed batches not yet applied to ``table``, and return the table's rows.

        A batch may be reapplied after an interruption, so the table's merge logic must be idempotent.
        """
        batch_log = StoredTable(self.spark, f"{table.path}_batches", "batch string")
        applied_batches = (
            {row.batch for row in batch_log.read().collect()}
            if batch_log.live_parts()
            else set()
        )
        if new_parts := [
            part for part in self.live_parts() if part.folder not in applied_batches
        ]:
            table.upsert(transform(self.read_parts(new_parts)))
            batch_log.append(
                create_literal_df(
                    self.spark,
                    [{"batch": part.folder} for part in new_parts],
                    batch_log.schema,
                )
            )
            batch_log.fold()
        return table.read()

    def _save(self, rows: DataFrame, folder: str) -> None:
        staging_dir = f"{folder.rpartition('/')[0]}/pending-{uuid.uuid4().hex}"
        super()._save(rows, staging_dir)
        move_path(self.spark, staging_dir, folder)


def to_change_log_rows(records: DataFrame, producer: str, now: datetime) -> DataFrame:
    """Convert (``urn``, ``aspect``, ``payload``) records to change log rows. ``emitted_at`` defaults to ``now``.

    ``seq`` is a hash of the record plus its timestamp. It needs no coordination between tasks, is stable across task
    retries, and breaks ties deterministically when two records in a batch write the same aspect.
    """
    emitted_at = (
        F.coalesce("emitted_at", F.lit(now))
        if "emitted_at" in records.columns
        else F.lit(now)
    )
    seq = F.shiftrightunsigned(
        F.xxhash64("urn", "aspect", "payload", F.lit(producer)), 2
    ) + F.unix_micros(emitted_at)
    return records.withColumns(
        {"seq": seq, "emitted_at": emitted_at, "producer": F.lit(producer)}
    ).select(*RECORD_COLUMNS)


def encode_messages(changes: DataFrame) -> DataFrame:
    """Serialize each record as a message keyed by URN, so an entity's records go to the same topic partition."""
    value = json_object(**{column: column for column in RECORD_COLUMNS})
    return changes.select(F.col("urn").alias("key"), value.alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize each message into its ``message_key`` and record. Record fields are null for malformed messages."""
    record = F.from_json(
        F.col("value").cast("string"),
        SCHEMAS["change_log"],
        {**STRICT_JSON_OPTIONS, **TIMESTAMP_OPTIONS},
    )
    return messages.select(
        F.col("key").cast("string").alias("message_key"), record.alias("record")
    ).select("message_key", "record.*")
