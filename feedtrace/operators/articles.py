"""Article models: two staging projections, their deduplicated union, and the latest version of each article."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import (
    ARTICLE_TABLES,
    FRONTPAGE_TABLE,
    NEWEST_TABLE,
    NULL_KEY_TEXT,
)
from feedtrace.functions.text import surrogate_key_sql
from feedtrace.operators.groups import latest_per_key
from feedtrace.runtime import union_all

# Maps each article column to its raw source column. Both the models and their column lineage are derived from this.
RAW_COLUMN_MAPPING = {
    "uid": "guid",
    "title": "title",
    "username": "author",
    "url": "guid",
    "redirect_url": "link",
    "published_at": "published",
}
ARTICLE_COLUMNS = tuple(RAW_COLUMN_MAPPING)
CONTENT_COLUMNS = ARTICLE_COLUMNS[1:]
ARTICLE_SCHEMA = ", ".join(f"{column} string" for column in ARTICLE_COLUMNS)
STAGING_SELECT = tuple(
    f"{surrogate_key_sql([raw]) if column == 'uid' else raw} AS {column}"
    for column, raw in RAW_COLUMN_MAPPING.items()
)

# The raw source table of each staging model, and the dimension model built from both.
STAGING_SOURCES = {
    "stg_hot_articles": FRONTPAGE_TABLE,
    "stg_newest_articles": NEWEST_TABLE,
}
DIM_MODEL = "dim_articles"

# Sort order for article versions. On a timestamp tie, a landed row takes precedence over a newly fetched item.
VERSION_ORDER = ("seen_at", "landed", "record_id", "item_no")
VERSION_SCHEMA = f"{ARTICLE_SCHEMA}, seen_at timestamp, landed boolean, record_id bigint, item_no int"


def with_surrogate_key(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "uid",
    null_text: str = NULL_KEY_TEXT,
) -> DataFrame:
    """Add a deterministic string surrogate key computed from ``columns``. Rows with nulls also get a key."""
    return df.withColumn(name, F.expr(surrogate_key_sql(columns, null_text)))


def filter_article_items(items: DataFrame) -> DataFrame:
    """Filter the unioned raw tables to the two article feeds by ``table_name``."""
    return items.filter(F.col("table_name").isin(*ARTICLE_TABLES))


def stage_articles(items: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the surrogate key, renamed raw columns and any ``extra_exprs``. Rows are not filtered or cleaned."""
    return items.selectExpr(*STAGING_SELECT, *extra_exprs)


def dim_articles(*staging_dfs: DataFrame) -> DataFrame:
    """Union and deduplicate the staging models.

    Whole rows are compared, so an edited article keeps one row per version and the uniqueness check reports it.
    """
    return with_article_uid(union_all(staging_dfs).select(*CONTENT_COLUMNS).distinct())


def with_article_uid(articles: DataFrame) -> DataFrame:
    """Add ``uid`` as the first column. It is derived from ``url``, so it does not need to be shuffled."""
    return with_surrogate_key(articles, ["url"]).select("uid", *articles.columns)


def build_article_models(raw_items: DataFrame) -> dict[str, DataFrame]:
    """Return the three article models keyed by name. Each scans the unioned raw tables once."""
    staging_models = {
        model: stage_articles(raw_items.filter(F.col("table_name") == table))
        for model, table in STAGING_SOURCES.items()
    }
    return {
        **staging_models,
        DIM_MODEL: dim_articles(stage_articles(filter_article_items(raw_items))),
    }


def landed_versions(raw_items: DataFrame) -> DataFrame:
    """Convert raw article rows with a non-null guid to versions sortable by ``VERSION_ORDER``."""
    return stage_articles(
        filter_article_items(raw_items).filter("guid IS NOT NULL"),
        "extracted_at AS seen_at",
        "true AS landed",
        "raw_id AS record_id",
        "0 AS item_no",
    )


def fetched_versions(feed_items: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert fetched article items with a non-null guid to versions sortable by ``VERSION_ORDER``."""
    return stage_articles(
        filter_article_items(feed_items).filter("guid IS NOT NULL"),
        "fetched_at AS seen_at",
        "false AS landed",
        "fetch_id AS record_id",
        "item_no",
        *extra_exprs,
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each article."""
    return latest_per_key(versions, ["uid"], VERSION_ORDER)
