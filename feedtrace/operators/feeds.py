"""Convert fetched feed documents to raw item rows. ``parsed_docs`` is always the output of ``rss.parse_documents``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null
from feedtrace.operators.groups import latest_per_key, join_summary
from feedtrace.runtime import checkpoint

FETCH_ORDER = ("fetched_at", "fetch_id")


def with_target_table(df: DataFrame) -> DataFrame:
    """Add the raw table that each row's feed loads into: ``site-rss-newest`` goes to ``newest_items``."""
    return df.withColumn(
        "table_name", F.concat(F.substring_index("feed_name", "-", -1), F.lit("_items"))
    )


def rss_items(parsed_docs: DataFrame) -> DataFrame:
    """Explode readable documents into one row per item, with its fetch metadata and target raw table."""
    return with_target_table(parsed_docs).select(
        "fetch_id", "feed_name", "fetched_at", "table_name", F.inline("items")
    )


def unreadable_documents(parsed_docs: DataFrame) -> DataFrame:
    """Return documents that failed to parse, with their original content and failure ``reason``."""
    return parsed_docs.filter(F.col("reason").isNotNull()).drop("items")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each feed."""
    return latest_per_key(documents, ["feed_name"], FETCH_ORDER)


def feed_health(parsed_docs: DataFrame) -> DataFrame:
    """Report each feed's fetch, failure, item and distinct guid counts, last successful fetch and failures since."""
    fetches = checkpoint(
        parsed_docs.select(
            "feed_name",
            "fetched_at",
            F.col("reason").isNull().alias("readable"),
            F.size("items").alias("item_count"),
            distinct_non_null("items.guid").alias("guids"),
        )
    )
    feed_stats = fetches.groupBy("feed_name").agg(
        F.count("*").alias("fetches"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.sum("item_count").alias("item_count"),
        F.max(F.when(F.col("readable"), F.col("fetched_at"))).alias("last_good_at"),
    )
    guid_counts = (
        fetches.select("feed_name", F.explode_outer("guids").alias("guid"))
        .groupBy("feed_name")
        .agg(F.count_distinct("guid").alias("distinct_guids"))
    )
    consecutive_failures = (
        join_summary(
            fetches.filter(~F.col("readable")).select("feed_name", "fetched_at"),
            feed_stats,
            ["feed_name"],
        )
        .filter("last_good_at IS NULL OR fetched_at > last_good_at")
        .groupBy("feed_name")
        .agg(F.count("*").alias("failures_since"))
    )
    return (
        feed_stats.join(guid_counts, "feed_name")
        .join(consecutive_failures, "feed_name", "left")
        .fillna({"failures_since": 0})
        .select(
            "feed_name",
            "fetches",
            "unreadable",
            "item_count",
            "distinct_guids",
            "last_good_at",
            "failures_since",
        )
    )
