"""Infer table lineage from backtick-quoted SQL identifiers for manually created views, which have no declared lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null

# An unterminated comment, string literal or quoted identifier extends to the end of the SQL text.
_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|\z)"
_LITERAL = r"""'(?:[^'\\]++|\\.?)*+'?|"(?:[^"\\]++|\\.?)*+"?"""
_BACKQUOTED = rf"(?s){_COMMENT}|{_LITERAL}|`([^`]*+)`|`.*"
_TABLE_ID = r"\A[^.]+\.[^.]+\.[^.]+\z"


def extract_table_references() -> Column:
    """Extract the distinct backtick-quoted ``project.dataset.table`` identifiers from ``view_sql``."""
    identifiers = F.regexp_extract_all("view_sql", F.lit(_BACKQUOTED), 1)
    return F.filter(distinct_non_null(identifiers), lambda name: name.rlike(_TABLE_ID))


def view_dependencies(views: DataFrame) -> DataFrame:
    """Return one row per ``view_id`` and referenced ``src_table``, ignoring comments and string literals."""
    sql_views = views.filter("view_sql IS NOT NULL")
    return sql_views.select(
        F.col("table_id").alias("view_id"),
        F.explode(extract_table_references()).alias("src_table"),
    )


def view_table_lineage(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each view's source tables and whether they still exist in ``catalog``."""
    existing_tables = catalog.selectExpr("table_id AS src_table", "true AS src_exists")
    lineage = view_dependencies(views).join(existing_tables, "src_table", "left")
    return lineage.select("view_id", "src_table", "src_exists").fillna(
        {"src_exists": False}
    )
