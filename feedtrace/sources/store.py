"""Parquet tables with atomic writes, so an interrupted job never exposes partial data.

Each write goes to a new subdirectory (a *part*) and is committed only when Spark writes its ``_SUCCESS`` marker.
Parts are never overwritten or deleted, so readers get snapshot isolation and a job can read the table it is
replacing. Concurrent appends are safe, but replacing or compacting (``fold``) a table requires a single writer.

Parts are grouped into numbered directories (*shelves*), the first of which is the table root. Only shelves with live
parts are listed, so resolving the current state of a compacted table does not slow down as its history grows.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedtrace.operators.groups import latest_per_key, join_summary
from feedtrace.runtime import list_paths, create_literal_df, union_all

PARTS_PER_FOLD = 16
PARTS_PER_SHELF = 256
# Keys are hashed into slots, and slots are grouped into buckets. Files are partitioned by bucket and sorted by slot.
KEY_SLOTS = 4096
KEY_BUCKETS = 16

Transformation = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """A single write to a table. It supersedes earlier parts numbered ``since`` or higher."""

    number: int
    since: int
    label: str

    @property
    def shelf(self) -> int:
        return self.number // PARTS_PER_SHELF

    @property
    def folder(self) -> str:
        return f"{_partition_prefix(self.shelf)}part={self.number:08d}.{self.since:08d}.{self.label}"


class StoredTable:
    """A table with atomic appends and overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partition_by = list(partition_by)
        self._file_schema = self.schema

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. It is empty if nothing has been written."""
        return self.read_parts(self.live_parts())

    def read_labelled(self, label: str) -> DataFrame | None:
        """Read the committed append with this label, if it is live or among the last ``PARTS_PER_SHELF`` parts."""
        last_shelf = self._last_shelf()
        safe_label = _sanitize_label(label)
        shelves = (
            {part.shelf for part in self.live_parts()} | {last_shelf - 1, last_shelf}
            if last_shelf
            else {0}
        )
        parts = [
            part
            for shelf in sorted(shelves)
            for part in self._parts(shelf, f"part=*.{safe_label}/_SUCCESS")
        ]
        return self.read_parts(parts) if parts else None

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given committed parts."""
        return self._scan(parts, F.lit(True))

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return them as read back from storage.

        ``label`` is an idempotency key: if an append with that label is already committed, the write is skipped and
        the previously written rows are returned.
        """
        existing_df = self.read_labelled(label) if label else None
        return self._write(rows, label=label) if existing_df is None else existing_df

    def append_if_any(self, rows: DataFrame, label: str = "") -> None:
        """Append and compact unless ``rows`` is empty, so usually empty outputs such as rejects keep few parts."""
        if not rows.isEmpty():
            self.append(rows, label)
            self.fold()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as read back from storage."""
        return self._write(rows, since=0)

    def fold(self, combine: Transformation = lambda rows: rows) -> None:
        """Compact the table by merging parts of similar age once ``PARTS_PER_FOLD`` of them have accumulated.

        Older, larger parts are not rewritten, so write amplification is logarithmic over the table's lifetime.
        """
        parts = self.live_parts()
        for index, part in enumerate(parts):
            if parts[-1].number - part.since + 1 >= PARTS_PER_FOLD * (
                part.number - part.since + 1
            ):
                self._write(combine(self.read_parts(parts[index:])), since=part.since)
                return

    def live_parts(self) -> list[Part]:
        """List the committed parts in the current snapshot, oldest first."""
        live, shelf = [], self._last_shelf()
        while shelf >= 0 and not (live and live[-1].since <= 1):
            for part in reversed(self._parts(shelf, "part=*/_SUCCESS")):
                # Concurrent appends share a part number and do not supersede each other.
                if (
                    not live
                    or part.number < live[-1].since
                    or part.since == live[-1].number
                ):
                    live.append(part)
            shelf = (
                min(shelf - 1, (live[-1].since - 1) // PARTS_PER_SHELF)
                if live
                else shelf - 1
            )
        return live[::-1]

    def superseded_paths(self) -> list[str]:
        """List the paths of superseded and aborted writes, which a retention policy can delete once no job uses them.

        Shelf directories must not be deleted, even when empty.
        """
        live = self.live_parts()
        older_parts = (
            part for part in self._all_parts() if live and part.number < live[-1].number
        )
        return [
            f"{self.path}/{part.folder}" for part in older_parts if part not in live
        ]

    def _scan(self, parts: Sequence[Part], predicate: Column) -> DataFrame:
        def scan_shelf(shelf: int, shelf_parts: Iterable[Part]) -> DataFrame:
            reader = self.spark.read.schema(self._file_schema).option(
                "basePath", f"{self.path}/{_partition_prefix(shelf)}"
            )
            df = reader.parquet(*(f"{self.path}/{part.folder}" for part in shelf_parts))
            return df.filter(predicate).select(*self.schema.names)

        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        return union_all(
            scan_shelf(*group) for group in groupby(parts, lambda part: part.shelf)
        )

    def _write(
        self, rows: DataFrame, since: int | None = None, label: str = ""
    ) -> DataFrame:
        shelf = self._last_shelf()
        part_number = (
            max(
                (part.number for part in self._parts(shelf, "part=*")),
                default=shelf * PARTS_PER_SHELF,
            )
            + 1
        )
        part = Part(
            part_number,
            part_number if since is None else since,
            _sanitize_label(label or uuid.uuid4().hex),
        )
        self._save(
            rows.select(*self.schema.names).to(self.schema),
            f"{self.path}/{part.folder}",
        )
        if not list_paths(self.spark, self.path, f"{part.folder}/_SUCCESS"):
            raise RuntimeError(
                f"No _SUCCESS marker under {self.path}: the output committer must write one."
            )
        return self.read_parts([part])

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy(self.partition_by).parquet(folder)

    def _last_shelf(self) -> int:
        """Find the highest shelf number by exponential search, relying on the numbers being contiguous."""
        last_shelf, stride = 0, 1
        while stride:
            if list_paths(
                self.spark, self.path, _partition_prefix(last_shelf + stride)
            ):
                last_shelf = last_shelf + stride
                stride = 2 * stride
            else:
                stride //= 2
        return last_shelf

    def _all_parts(self) -> list[Part]:
        return [
            part
            for shelf in range(self._last_shelf() + 1)
            for part in self._parts(shelf, "part=*")
        ]

    def _parts(self, shelf: int, pattern: str) -> list[Part]:
        paths = list_paths(self.spark, self.path, _partition_prefix(shelf) + pattern)
        part_fields = (
            path.removesuffix("/_SUCCESS").rpartition("/part=")[2].split(".")
            for path in paths
        )
        return sorted(
            Part(int(number), int(since), label) for number, since, label in part_fields
        )


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key, where the cost of an upsert is proportional to its size.

    ``combine`` reduces rows to one per key and must give the same result regardless of how they are batched. Upserts
    are stored as appends and merged at read time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, combine: Transformation
    ):
        super().__init__(spark, path, schema)
        self.combine = combine

    @classmethod
    def latest(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> Self:
        """Create a table that keeps the latest row per key, ordered by ``order``."""
        return cls(spark, path, schema, lambda rows: latest_per_key(rows, keys, order))

    @classmethod
    def totals(
        cls, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> Self:
        """Create a table that sums every non-key column. Upserts need labels to avoid double counting on retry."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in StructType.fromDDL(schema).names
            if name not in keys
        ]
        return cls(
            spark, path, schema, lambda rows: rows.groupBy(*keys).agg(*sum_exprs)
        )

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        parts = self.live_parts()
        return self._combined(self.read_parts(parts), parts)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Merge ``rows`` into the table and return the rows written, one per key."""
        written_df = self.append(self.combine(rows.select(*self.schema.names)), label)
        self.fold(self.combine)
        return written_df

    def _combined(self, rows: DataFrame, parts: Sequence[Part]) -> DataFrame:
        return (self.combine(rows) if len(parts) > 1 else rows).select(
            *self.schema.names
        )


class BucketedTable(UpsertTable):
    """An upsert table hash-partitioned on the ``lookup`` columns for efficient point lookups."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transformation,
        lookup: Sequence[str],
    ):
        super().__init__(spark, path, schema, combine)
        self.lookup = list(lookup)
        self._file_schema = (
            StructType(list(self.schema)).add("slot", "long").add("bucket", "long")
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows that match ``lookup_df`` on the ``lookup`` columns, pruning buckets and Parquet pages by slot."""
        if not (parts := self.live_parts()):
            return self.read()
        keys_df = lookup_df.select(*self.lookup)
        slots = [
            slot for (slot,) in keys_df.select(self._slot()).distinct().collect()
        ] or [-1]
        bucket_filter = F.col("bucket").isin(
            sorted({slot % KEY_BUCKETS for slot in slots})
        )
        candidates_df = self._scan(
            parts,
            bucket_filter
            & F.expr(f"slot IN ({', '.join(f'{slot}L' for slot in slots)})"),
        )
        return self._combined(
            join_summary(candidates_df, keys_df.distinct(), self.lookup, "left_semi"),
            parts,
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        bucketed_df = rows.withColumn("slot", self._slot()).withColumn(
            "bucket", F.col("slot") % KEY_BUCKETS
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "slot"
        )
        sorted_df.write.partitionBy("bucket").parquet(folder)

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(*self.lookup), F.lit(KEY_SLOTS))


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``rows`` and return them as read back from storage."""
    return StoredTable(rows.sparkSession, path, rows.schema).replace(rows)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table, inferring the schema from its files. Upserts are not merged."""
    parts = StoredTable(spark, path, StructType()).live_parts()
    if not parts:
        raise FileNotFoundError(f"No finished write under {path}.")
    return spark.read.parquet(
        *(f"{path}/{part.folder}" for part in parts), recursiveFileLookup=True
    )


def _partition_prefix(shelf: int) -> str:
    return f"shelf-{shelf}/" if shelf else ""


def _sanitize_label(label: str) -> str:
    return (
        label
        if re.fullmatch(r"[A-Za-z0-9_-]{1,100}", label)
        else hashlib.sha256(label.encode()).hexdigest()
    )
