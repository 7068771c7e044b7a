"""Article analytics over the raw tables: version history, front-page sessions, authors, links and comments.

Loads are append-only, so an article recurs across loads and feeds. Every function takes the union of the raw tables
and counts each article once, keyed by guid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.conventions import COMMENTS_TABLE, FRONTPAGE_TABLE, NEWEST_TABLE
from feedtrace.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    parse_feed_time,
    utc_week_start,
)
from feedtrace.functions.urls import extract_host
from feedtrace.operators.articles import filter_article_items
from feedtrace.operators.groups import earliest_per_key, latest_per_key, number_streaks

LOAD_ORDER = ("extracted_at", "raw_id")
NO_HOST = "(none)"


def filter_table_items(raw_items: DataFrame, table_name: str) -> DataFrame:
    """Return the rows of one raw table that have a non-null guid."""
    return raw_items.filter(
        (F.col("table_name") == table_name) & F.col("guid").isNotNull()
    )


def _select_articles(raw_items: DataFrame, *columns: str | Column) -> DataFrame:
    return (
        filter_article_items(raw_items)
        .filter(F.col("guid").isNotNull())
        .select("guid", *columns)
    )


def _ever_on_frontpage() -> Column:
    return F.bool_or(F.col("table_name") == FRONTPAGE_TABLE).alias("on_frontpage")


def article_conflicts(raw_items: DataFrame) -> DataFrame:
    """Find articles whose multiple versions violate the article table's unique key, with distinct counts per column.

    ``within_load`` flags articles with conflicting versions in a single load, which even a full refresh would not fix.
    """
    count_aliases = {
        "title": "titles",
        "author": "usernames",
        "link": "redirect_urls",
        "published": "published_values",
    }
    version_key = F.to_json(F.array(*count_aliases))
    # Unpivot to (kind, value) rows per article, so that one chain of aggregations computes all the distinct counts.
    values_by_kind = F.create_map(
        *(
            part
            for column, name in count_aliases.items()
            for part in (F.lit(name), column)
        ),
        *(
            F.lit("versions"),
            version_key,
            F.lit("loads"),
            F.col("load_id").cast("string"),
        ),
    )
    return (
        _select_articles(raw_items, "load_id", *count_aliases)
        .distinct()
        .select("guid", F.explode(values_by_kind).alias("kind", "value"))
        .groupBy("guid", "kind", "value")
        .count()
        .groupBy("guid")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(name)
                for name in ("versions", *count_aliases.values())
            ),
            F.expr("bool_or(kind = 'loads' AND count > 1) AS within_load"),
        )
        .filter("versions > 1")
        .withColumnRenamed("guid", "url")
    )


def build_article_history(raw_items: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with each version of an article's title, author and link, and its validity period."""
    content = F.struct(
        "title", F.col("author").alias("username"), F.col("link").alias("redirect_url")
    )
    snapshots = latest_per_key(
        _select_articles(raw_items, *LOAD_ORDER, content.alias("content")),
        ["guid", "extracted_at"],
        ["raw_id"],
    ).drop("raw_id")
    versioned = number_streaks(
        snapshots,
        ["guid"],
        ["extracted_at"],
        "content",
        lambda prev, curr: prev != curr,
    )

    # Each change opens its own version and closes the previous one, which avoids a window over all of an article's rows.
    opens_version = F.col("version_no") == F.col("streak_no")
    return (
        versioned.filter("opens_streak")
        .withColumn(
            "version_no", F.explode(F.array("streak_no", F.col("streak_no") - 1))
        )
        .filter("version_no > 0")
        .groupBy("guid", "version_no")
        .agg(
            F.max(F.when(opens_version, F.col("content"))).alias("content"),
            F.max(F.when(opens_version, F.col("extracted_at"))).alias("valid_from"),
            F.max(F.when(~opens_version, F.col("extracted_at"))).alias("valid_to"),
        )
        .selectExpr(
            "guid AS url",
            "int(version_no) AS version_no",
            "content.*",
            "valid_from",
            "valid_to",
        )
    )


def sessionize_frontpage_items(
    raw_items: DataFrame, max_gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each article's front-page sessions, with the delay from its first listing as new to each session start."""
    observations = (
        filter_table_items(raw_items, FRONTPAGE_TABLE)
        .select("guid", "extracted_at")
        .distinct()
    )

    def exceeds_max_gap(prev: Column, curr: Column) -> Column:
        return micros_between(prev, curr) > max_gap_seconds * MICROS_PER_SECOND

    sessions = (
        number_streaks(
            observations, ["guid"], ["extracted_at"], "extracted_at", exceeds_max_gap
        )
        .groupBy("guid", "streak_no")
        .agg(
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
            F.count("*").alias("sightings"),
        )
    )
    first_listed = (
        filter_table_items(raw_items, NEWEST_TABLE)
        .groupBy("guid")
        .agg(F.min("extracted_at").alias("listed_at"))
    )
    return sessions.join(first_listed, "guid", "left").select(
        F.col("guid").alias("url"),
        F.col("streak_no").cast("int").alias("stay_no"),
        "first_seen_at",
        "last_seen_at",
        "sightings",
        (micros_between("listed_at", "first_seen_at") / MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )


def hourly_published_articles(raw_items: DataFrame) -> DataFrame:
    """Count articles and distinct authors per UTC publication hour, using each article's latest record.

    Articles with unparseable dates are grouped under a null hour.
    """
    latest = latest_per_key(
        _select_articles(raw_items, *LOAD_ORDER, "author", "published"),
        ["guid"],
        LOAD_ORDER,
    )
    return (
        latest.select("author", parse_feed_time(F.col("published")).alias("published"))
        .groupBy(floor_time("published", SECONDS_PER_HOUR).alias("published_hour"))
        .agg(
            F.count("*").alias("articles"), F.count_distinct("author").alias("authors")
        )
    )


def top_authors(raw_items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` authors by number of front-page articles.

    An article is attributed to the week and author of its earliest record.
    """
    earliest = earliest_per_key(
        _select_articles(raw_items, *LOAD_ORDER, "author", "table_name"),
        ["guid"],
        LOAD_ORDER,
        _ever_on_frontpage(),
    )
    window = Window.partitionBy("week_start").orderBy(
        F.desc("frontpage_articles"), F.desc("articles"), "username"
    )
    return (
        earliest.filter(F.col("author") != "")
        .groupBy(
            utc_week_start("extracted_at").alias("week_start"),
            F.col("author").alias("username"),
        )
        .agg(
            F.count("*").alias("articles"),
            F.count_if("on_frontpage").alias("frontpage_articles"),
        )
        .select(
            "week_start",
            F.row_number().over(window).alias("place"),
            "username",
            "articles",
            "frontpage_articles",
        )
        .filter(F.col("place") <= top_n)
    )


def summarize_link_hosts(raw_items: DataFrame) -> DataFrame:
    """Return article and author counts per link host, and the fraction of articles that reached the front page."""
    latest = latest_per_key(
        _select_articles(raw_items, *LOAD_ORDER, "author", "link", "table_name"),
        ["guid"],
        LOAD_ORDER,
        _ever_on_frontpage(),
    )
    return (
        latest.groupBy(F.coalesce(extract_host("link"), F.lit(NO_HOST)).alias("host"))
        .agg(
            F.count("*").alias("articles"),
            F.count_distinct("author").alias("authors"),
            F.count_if("on_frontpage").alias("frontpage_articles"),
        )
        .withColumn("frontpage_share", F.col("frontpage_articles") / F.col("articles"))
    )


def article_comment_counts(raw_items: DataFrame) -> DataFrame:
    """Return each article's comment and commenter counts, and when its first and last comments were extracted."""
    comments = earliest_per_key(
        filter_table_items(raw_items, COMMENTS_TABLE).select(
            "guid", *LOAD_ORDER, "author", "link"
        ),
        ["guid"],
        LOAD_ORDER,
    )
    comment_stats = comments.groupBy(
        F.substring_index("link", "#", 1).alias("url")
    ).agg(
        F.count("*").alias("comments"),
        F.count_distinct("author").alias("commenters"),
        F.min("extracted_at").alias("first_comment_at"),
        F.max("extracted_at").alias("last_comment_at"),
    )
    articles = _select_articles(raw_items).withColumnRenamed("guid", "url").distinct()
    return articles.join(comment_stats, "url", "left").fillna(
        {"comments": 0, "commenters": 0}
    )
