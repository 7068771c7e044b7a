"""Plans for article models and reports built from the raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.conventions import ARTICLE_TABLES
from feedtrace.functions.dates import utc
from feedtrace.jobs import article_tables
from feedtrace.jobs.article_package import BuildTarget
from feedtrace.jobs.model_build import build_models
from feedtrace.operators import article_analytics, articles, prediction
from feedtrace.operators.feeds import with_target_table, rss_items
from feedtrace.plans.folders import dataset_name, open_change_log, resolve_output_folder
from feedtrace.runtime import union_all
from feedtrace.sources.rss import parse_documents
from feedtrace.sources.tables import read_table, table_path
from feedtrace.sources.warehouse import create_dataset, create_raw_table_views


def _read_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_items")


def staging_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both staging models as temporary views and return their union, labeled by model name."""
    models = articles.build_article_models(_read_raw_items(spark, data_dir))
    for model in articles.STAGING_SOURCES:
        models[model].createOrReplaceTempView(model)
    return union_all(
        models[model].select(F.lit(model).alias("model"), "*")
        for model in articles.STAGING_SOURCES
    )


def dim_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct article rows from the front-page and newest feeds without materializing them."""
    return articles.build_article_models(_read_raw_items(spark, data_dir))[
        articles.DIM_MODEL
    ]


def article_model_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    change_log: str | None = None,
    target: str = "prod",
) -> DataFrame:
    """Build, test and document the staging views and article table in the catalog, and return the table."""
    output = resolve_output_folder(spark, output)
    build_target = BuildTarget(
        dataset_name(data_dir, "landed_raw"), dataset_name(data_dir, "landed"), target
    )
    create_dataset(
        spark,
        build_target.source_dataset,
        f"{output}/datasets/{build_target.source_dataset}",
    )
    create_raw_table_views(
        spark,
        table_path(data_dir, "raw_items"),
        build_target.source_dataset,
        ARTICLE_TABLES,
    )
    return build_models(
        spark, build_target, output, open_change_log(spark, output, change_log)
    ).rows


def article_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each article's latest landed version, upsert the newly fetched items, and report the changes."""
    table = article_tables.latest_article_table(
        spark, resolve_output_folder(spark, output)
    )
    table.upsert(articles.landed_versions(_read_raw_items(spark, data_dir)))
    documents = articles.filter_article_items(
        with_target_table(read_table(spark, data_dir, "feed_docs"))
    )
    return article_tables.merge_articles(
        table, articles.fetched_versions(rss_items(parse_documents(documents)))
    )


def dim_articles_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = (utc("2026-03-09"), utc("2026-03-16")),
) -> DataFrame:
    """Backfill the article table incrementally by load time, inserting only rows that are not already present."""
    table = article_tables.incremental_article_table(
        spark, resolve_output_folder(spark, output)
    )
    return article_tables.backfill_articles(
        table, _read_raw_items(spark, data_dir), cutoffs
    )


def article_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose a failing uniqueness check by listing articles with multiple versions and the columns that differ."""
    return article_analytics.article_conflicts(_read_raw_items(spark, data_dir))


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article version with its validity interval (SCD Type 2)."""
    return article_analytics.build_article_history(_read_raw_items(spark, data_dir))


def hourly_published_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and authors per hour of publication."""
    return article_analytics.hourly_published_articles(_read_raw_items(spark, data_dir))


def frontpage_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each article's front-page appearances and compute the time from first listing to each session."""
    return article_analytics.sessionize_frontpage_items(
        _read_raw_items(spark, data_dir)
    )


def top_authors(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each week's authors by front-page article count."""
    return article_analytics.top_authors(_read_raw_items(spark, data_dir), places)


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate articles by link host, including the share that reached the front page."""
    return article_analytics.summarize_link_hosts(_read_raw_items(spark, data_dir))


def article_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments and distinct commenters per article."""
    return article_analytics.article_comment_counts(_read_raw_items(spark, data_dir))


def frontpage_prediction(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = utc("2026-03-19"),
    num_features: int = prediction.NUM_FEATURES,
    max_iterations: int = prediction.MAX_ITERATIONS,
) -> DataFrame:
    """Train a front-page prediction model and score articles listed at or after ``train_before``."""
    hyperparams = {"num_features": num_features, "max_iterations": max_iterations}
    return prediction.predict_frontpage(
        _read_raw_items(spark, data_dir), train_before, **hyperparams
    )
