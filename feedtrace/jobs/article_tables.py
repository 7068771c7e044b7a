"""Maintain article tables incrementally."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.operators.articles import (
    ARTICLE_COLUMNS,
    ARTICLE_SCHEMA,
    CONTENT_COLUMNS,
    VERSION_ORDER,
    VERSION_SCHEMA,
    filter_article_items,
    with_article_uid,
    latest_versions,
    stage_articles,
)
from feedtrace.operators.groups import merge_with_actions
from feedtrace.runtime import cached, union_all
from feedtrace.sources.store import UpsertTable, StoredTable


def latest_article_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores the latest version of each article."""
    return UpsertTable(spark, path, VERSION_SCHEMA, latest_versions)


def merge_articles(table: UpsertTable, versions: DataFrame) -> DataFrame:
    """Upsert article versions and return the merged table with each article's merge ``action``.

    The merge is idempotent because only a newer version replaces a stored one.
    """
    existing_df = table.read()
    merged_df = merge_with_actions(
        existing_df, table.upsert(versions), ["uid"], VERSION_ORDER, CONTENT_COLUMNS
    )
    return merged_df.select(*ARTICLE_COLUMNS, "action")


def incremental_article_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores each distinct article row with the increment that added it."""
    return StoredTable(spark, path, f"{ARTICLE_SCHEMA}, increment_no int")


def apply_increment(
    table: StoredTable, raw_items: DataFrame, increment_no: int
) -> None:
    """Idempotently append the distinct article rows from ``raw_items`` that are missing from the table."""
    if table.read_labelled(_format_increment_label(increment_no)) is None:
        table.append(
            _find_missing_rows(table, {increment_no: raw_items}),
            _format_increment_label(increment_no),
        )
    else:
        _append_late_rows(table, {increment_no: raw_items})


def backfill_articles(
    table: StoredTable, raw_items: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Load raw rows in increments split at ``cutoffs``, including a final open-ended one, and return the table.

    An interrupted run resumes at its first incomplete increment. Completed increments are rescanned in a single pass
    to pick up late-arriving rows, with no limit on lateness.
    """
    extracted_at = F.col("extracted_at")
    bounds = [None, *sorted(cutoffs), None]

    def filter_time_range(start: datetime | None, end: datetime | None) -> DataFrame:
        df = raw_items.filter(extracted_at >= F.lit(start)) if start else raw_items
        return df.filter(extracted_at < F.lit(end)) if end else df

    increments = {
        number: filter_time_range(*period)
        for number, period in enumerate(pairwise(bounds), 1)
    }
    completed = {
        number: df
        for number, df in increments.items()
        if table.read_labelled(_format_increment_label(number)) is not None
    }
    if completed:
        _append_late_rows(table, completed)
    for number in sorted(increments.keys() - completed.keys()):
        apply_increment(table, increments[number], number)
    return table.read()


def _format_increment_label(increment_no: int) -> str:
    return f"increment-{increment_no}"


def _append_late_rows(table: StoredTable, increments: Mapping[int, DataFrame]) -> None:
    with cached(_find_missing_rows(table, increments)) as late_df:
        table.append_if_any(late_df)


def _find_missing_rows(
    table: StoredTable, increments: Mapping[int, DataFrame]
) -> DataFrame:
    """Return article rows missing from the table, each with the earliest increment that contains it."""
    content_struct = F.struct(*CONTENT_COLUMNS).alias("row")
    incoming_df = union_all(
        stage_articles(filter_article_items(raw_items)).select(
            content_struct, F.lit(number).alias("increment_no")
        )
        for number, raw_items in increments.items()
    )
    deduplicated_df = incoming_df.groupBy("row").agg(
        F.min("increment_no").alias("increment_no")
    )
    return with_article_uid(
        deduplicated_df.join(
            table.read().select(content_struct), "row", "left_anti"
        ).select("row.*", "increment_no")
    )
