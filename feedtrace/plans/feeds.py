"""Plans for feed ingestion, feed monitoring and the end-to-end feeds-to-articles pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.jobs.article_package import BuildTarget
from feedtrace.jobs.feed_sync import APPEND, OVERWRITE, sync_feeds
from feedtrace.jobs.scheduled_run import run_feeds_to_articles
from feedtrace.operators import feeds
from feedtrace.plans.folders import dataset_name, open_change_log, resolve_output_folder
from feedtrace.sources.rss import parse_documents
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.tables import read_table, read_tables, stream_table
from feedtrace.streaming.feeds import ArticleTracker

_ITEM = ("guid", "title", "author", "link", "published")


def feeds_to_articles_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Sync three feeds, build and validate the article table, and publish its lineage if all checks pass."""
    output = resolve_output_folder(spark, output)
    documents, bindings = read_tables(spark, data_dir, "feed_docs", "sync_bindings")
    loader = LoaderSnapshot.from_tables(spark, data_dir)
    target = BuildTarget(
        dataset_name(data_dir, "synced_raw"), dataset_name(data_dir, "synced"), "prod"
    )
    log = open_change_log(spark, output, change_log)
    return run_feeds_to_articles(
        documents, bindings, loader, target, output, log, run_id
    ).rows


def feed_sync_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the items from all readable documents to each feed's raw table and return the table contents."""
    result = sync_feeds(
        read_table(spark, data_dir, "feed_docs"),
        resolve_output_folder(spark, output),
        APPEND,
    )
    return result.rows.select("fetch_id", "item_no", "table_name", *_ITEM)


def feed_sync_overwrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each feed's raw rows with the items from its latest readable document and return the table contents."""
    result = sync_feeds(
        read_table(spark, data_dir, "feed_docs"),
        resolve_output_folder(spark, output),
        OVERWRITE,
    )
    return result.rows.select("feed_name", "item_no", "table_name", "fetch_id", *_ITEM)


def rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the items in all readable documents, including descriptions and categories, without loading them."""
    items = feeds.rss_items(parse_documents(read_table(spark, data_dir, "feed_docs")))
    return items.withColumn("categories", F.array_join("categories", ","))


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fetched documents that a sync would quarantine, with the failure reason for each."""
    return feeds.unreadable_documents(
        parse_documents(read_table(spark, data_dir, "feed_docs"))
    ).drop("xml")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's unreadable fetch count, item metrics for readable fetches, and current failure status."""
    return feeds.feed_health(parse_documents(read_table(spark, data_dir, "feed_docs")))


def feed_articles_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the fetched documents into a table with the latest version of each article."""
    return ArticleTracker(spark, resolve_output_folder(spark, output)).catch_up(
        stream_table(spark, data_dir, "feed_docs")
    )
