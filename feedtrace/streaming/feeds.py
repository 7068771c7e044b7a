"""Streaming jobs for fetched feed documents and the raw rows ingested from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.conventions import FRONTPAGE_TABLE
from feedtrace.functions.dates import utc_day
from feedtrace.operators.articles import (
    ARTICLE_COLUMNS,
    CONTENT_COLUMNS,
    VERSION_ORDER,
    VERSION_SCHEMA,
    filter_article_items,
    fetched_versions,
)
from feedtrace.operators.feeds import with_target_table, rss_items, unreadable_documents
from feedtrace.runtime import cached, union_all
from feedtrace.sources.raw import QUARANTINE_SCHEMA
from feedtrace.sources.rss import parse_documents
from feedtrace.sources.store import UpsertTable, StoredTable
from feedtrace.streaming.job import StreamJob, append_new_rows


class ArticleTracker(StreamJob):
    """Maintains the ``articles`` table: each article's latest version, first and last seen times and front page flag.

    Unparseable documents from article feeds are written to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{VERSION_SCHEMA}, first_seen_at timestamp, on_frontpage boolean"
        self.articles = UpsertTable(
            spark, f"{output}/articles", schema, _merge_article_versions
        )
        self.quarantine = StoredTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            parse_documents(filter_article_items(with_target_table(batch_df)))
        ) as parsed_df:
            versions_df = fetched_versions(
                rss_items(parsed_df),
                "fetched_at AS first_seen_at",
                f"table_name = '{FRONTPAGE_TABLE}' AS on_frontpage",
            )
            self.articles.upsert(versions_df, label)
            self.quarantine.append_if_any(unreadable_documents(parsed_df), label)

    def read(self) -> DataFrame:
        tracking_cols = ("first_seen_at", "seen_at AS last_seen_at", "on_frontpage")
        return self.articles.read().selectExpr(*ARTICLE_COLUMNS, *tracking_cols)


def _merge_article_versions(sightings: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct(*CONTENT_COLUMNS, *VERSION_ORDER), F.struct(*VERSION_ORDER)
    )
    merged_df = sightings.groupBy("uid").agg(
        latest_version.alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.bool_or("on_frontpage").alias("on_frontpage"),
    )
    return merged_df.select("uid", "latest.*", "first_seen_at", "on_frontpage")


class QualityMonitor(StreamJob):
    """Maintains the ``days`` table: daily row, duplicate and null counts for each raw table."""

    DAY_KEY = ("table_name", "load_day")
    NULL_COUNTS = {
        "null_guids": "guid",
        "null_titles": "title",
        "null_authors": "author",
    }

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = StoredTable(
            spark, f"{output}/seen", "raw_id bigint, table_name string, load_day date"
        )
        count_fields = ", ".join(
            f"{name} bigint"
            for name in ("row_count", "distinct_rows", *self.NULL_COUNTS)
        )
        schema = f"table_name string, load_day date, {count_fields}"
        self.days = UpsertTable.totals(spark, f"{output}/days", schema, self.DAY_KEY)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        raw_df = batch_df.withColumn("load_day", utc_day("extracted_at"))
        counts_df = raw_df.groupBy(*self.DAY_KEY).agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(column)).alias(name)
                for name, column in self.NULL_COUNTS.items()
            ),
        )
        new_rows_df = append_new_rows(
            self.seen, raw_df.select("raw_id", *self.DAY_KEY), "raw_id", label
        )
        distinct_counts_df = new_rows_df.groupBy(*self.DAY_KEY).agg(
            F.count("*").alias("distinct_rows")
        )
        self.days.upsert(union_all([counts_df, distinct_counts_df]), label)

    def read(self) -> DataFrame:
        status = F.when(
            F.greatest("repeated_rows", *self.NULL_COUNTS) == 0, "pass"
        ).otherwise("fail")
        return (
            self.days.read()
            .selectExpr(
                *self.DAY_KEY,
                "row_count",
                "row_count - distinct_rows AS repeated_rows",
                *self.NULL_COUNTS,
            )
            .withColumn("status", status)
        )
