"""The raw dataset: one item table per feed type, and a quarantine table for unparseable documents."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.conventions import SOURCE_TABLES
from feedtrace.functions.text import quote_sql_identifier
from feedtrace.runtime import qualify_path, list_paths, union_all
from feedtrace.sources.store import Part, StoredTable
from feedtrace.sources.tables import SCHEMAS
from feedtrace.sources.warehouse import create_dataset, materialize_view

ITEM_FIELDS = """
    item_no int, guid string, title string, author string, link string, published string, description string,
    categories array<string>"""
QUARANTINE_SCHEMA = f"{SCHEMAS['feed_docs']}, reason string"
FETCH_COLUMNS = ("fetch_id", "feed_name", "fetched_at")

_SAFE_NAME_PATTERN = "[a-z0-9_]{1,100}"
# Metadata partitions with one row per fetch. These names cannot collide with a raw table's partition name.
_LOADED = "loaded-fetches"
_RETIRED = "retired-fetches"


class RawDataset:
    """The raw tables under ``path``.

    The raw tables and the log of loaded and retired fetches are partitions of one stored table, so a sync commits to
    all of them atomically. Items from retired fetches are filtered out on read and deleted when their part is next
    compacted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.quarantine = StoredTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        columns = f"fetch_id bigint, feed_name string, fetched_at timestamp, table_name string, {ITEM_FIELDS}"
        self._tables = StoredTable(
            spark, f"{path}/tables", f"{columns}, raw_table string", ["raw_table"]
        )

    def commit(
        self, items: DataFrame, loaded: DataFrame, retired: DataFrame | None = None
    ) -> None:
        """Append the ``loaded`` fetches' ``items`` to their target tables, and soft-delete the ``retired`` fetches."""
        dfs = [items.withColumn("raw_table", _safe_partition_name(F.col("table_name")))]
        for partition, fetches in {_LOADED: loaded, _RETIRED: retired}.items():
            if fetches is not None:
                dfs.append(
                    fetches.select(*FETCH_COLUMNS, F.lit(partition).alias("raw_table"))
                )
        self._tables.append(union_all(dfs))
        self._tables.fold(_drop_retired_items)

    def fetches(self, with_retired: bool = False) -> DataFrame:
        """Return the ``FETCH_COLUMNS`` of all loaded fetches, even empty ones, optionally including retired fetches."""
        stored = self._tables.read()
        loaded = _filter_partition(stored, _LOADED).select(*FETCH_COLUMNS)
        return (
            loaded
            if with_retired
            else loaded.join(
                _filter_partition(stored, _RETIRED), "fetch_id", "left_anti"
            )
        )

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read one raw table, or the union of all raw tables if ``table_name`` is omitted."""
        parts = self._tables.live_parts()
        stored = self._tables.read_parts(parts)
        items = (
            _items(stored)
            if table_name is None
            else _filter_partition(stored, _safe_partition_name(F.lit(table_name)))
        )
        if self._source(parts, _RETIRED):
            items = items.join(
                _filter_partition(stored, _RETIRED), "fetch_id", "left_anti"
            )
        return items.drop("raw_table")

    def expose(self, dataset: str, table_names: Sequence[str] = SOURCE_TABLES) -> None:
        """Create ``dataset`` in the catalog if needed, and register a view over each given table's current rows."""
        if invalid_names := [
            name for name in table_names if not re.fullmatch(_SAFE_NAME_PATTERN, name)
        ]:
            raise ValueError(
                f"Only lowercase letters, digits and _ can name a view, unlike in {invalid_names}."
            )
        create_dataset(self.spark, dataset, self.path)
        parts = self._tables.live_parts()
        fields = self._tables.schema.fields[:-1]
        null_columns = ", ".join(
            f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        anti_join = (
            f" ANTI JOIN {retired} USING (fetch_id)"
            if (retired := self._source(parts, _RETIRED))
            else ""
        )
        for name in table_names:
            source = self._source(parts, name)
            query = (
                f"SELECT * FROM {source}{anti_join}"
                if source
                else f"SELECT {null_columns} WHERE false"
            )
            materialize_view(self.spark, dataset, name, query)

    def _source(self, parts: Sequence[Part], partition: str) -> str | None:
        """Return a SQL table reference to a partition's files in the given parts, or ``None`` if there are none."""
        pattern = (
            "{" + ",".join(part.folder for part in parts) + "}/raw_table=" + partition
        )
        if not (folders := list_paths(self.spark, self._tables.path, pattern)):
            return None
        source = (
            folders[0]
            if len(folders) == 1
            else qualify_path(self.spark, f"{self._tables.path}/{pattern}")
        )
        return f"parquet.{quote_sql_identifier(source)}"


def _filter_partition(stored: DataFrame, partition: Column | str) -> DataFrame:
    return stored.filter(F.col("raw_table") == partition)


def _items(stored: DataFrame) -> DataFrame:
    return stored.filter(~F.col("raw_table").isin(_LOADED, _RETIRED))


def _drop_retired_items(stored: DataFrame) -> DataFrame:
    """Drop retired items from the parts being compacted. Tombstones for fetches in older parts must be retained."""
    loaded = _filter_partition(stored, _LOADED)
    retired = _filter_partition(stored, _RETIRED)
    active_items = _items(stored).join(retired, "fetch_id", "left_anti")
    return union_all(
        [active_items, loaded, retired.join(loaded, "fetch_id", "left_anti")]
    )


def _safe_partition_name(table_name: Column) -> Column:
    """Return the table name if it is path-safe, otherwise its MD5 hash, since table names come from input data."""
    return F.when(table_name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), table_name).otherwise(
        F.md5(table_name)
    )
