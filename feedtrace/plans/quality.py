"""Data quality checks for the article models and profiling of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from feedtrace.operators import profiling, quality
from feedtrace.operators.articles import build_article_models
from feedtrace.operators.profiling import ITEM_COLUMNS
from feedtrace.operators.quality import ARTICLE_CHECKS
from feedtrace.plans.folders import resolve_output_folder
from feedtrace.sources.tables import read_table, stream_table
from feedtrace.streaming.feeds import QualityMonitor


def _read_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_items")


def article_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each not-null and uniqueness check on the three article models."""
    return quality.article_quality_report(_read_raw_items(spark, data_dir))


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article rows that fail a not-null check, for inspection."""
    return quality.find_not_null_failures(
        build_article_models(_read_raw_items(spark, data_dir)), ARTICLE_CHECKS
    )


def unique_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article keys that fail a uniqueness check, with their row counts."""
    return quality.find_unique_key_failures(
        build_article_models(_read_raw_items(spark, data_dir)), ARTICLE_CHECKS
    )


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the article quality checks per load to determine which loads can be published."""
    return quality.check_load_quality(_read_raw_items(spark, data_dir))


def quality_monitor_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream incoming raw rows and maintain daily null and duplicate counts for each raw table."""
    return QualityMonitor(spark, resolve_output_folder(spark, output)).catch_up(
        stream_table(spark, data_dir, "raw_items")
    )


def raw_items_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every item column of each raw table."""
    return profiling.profile_table(
        _read_raw_items(spark, data_dir), ITEM_COLUMNS, by=["table_name"]
    )


def raw_items_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate statistics for every item column of each raw table, using sketches to reduce cost."""
    return profiling.profile_table_approx(
        _read_raw_items(spark, data_dir), ITEM_COLUMNS, by=["table_name"]
    )


def rolling_distinct_approx(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate distinct item and author counts for each raw table over rolling windows of ``days`` days."""
    return profiling.rolling_distinct_approx(
        _read_raw_items(spark, data_dir), days=days
    )
