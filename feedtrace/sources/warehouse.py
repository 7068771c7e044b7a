"""Manage datasets, views and tables in the session catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedtrace.functions.text import quote_sql_identifier, quote_sql_literal
from feedtrace.runtime import qualify_path
from feedtrace.sources.store import StoredTable


def create_dataset(spark: SparkSession, dataset: str, location: str) -> None:
    """Create the dataset (a Spark database) if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_sql_identifier(dataset)} LOCATION {quote_sql_literal(qualify_path(spark, location))}"
    )


def scan_source(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """Read a raw table or model from the catalog by name."""
    return spark.table(quote_sql_identifier(dataset, table))


def materialize_view(spark: SparkSession, dataset: str, name: str, query: str) -> None:
    """Create or replace a view defined by ``query``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_sql_identifier(dataset, name)} AS {query}"
    )


def materialize_table(
    df: DataFrame, dataset: str, name: str, location: str
) -> DataFrame:
    """Fully refresh a table and return its rows as read back from storage.

    Data is written to a new directory under ``location`` before the catalog location is updated, so readers see the
    old table until the write completes. If the table exists with a different schema, raise without modifying it.
    """
    spark = df.sparkSession
    qualified_name = quote_sql_identifier(dataset, name)
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.table(qualified_name).dtypes != df.dtypes
    ):
        raise ValueError(
            f"Table {qualified_name} exists with other columns; migrate or drop it first."
        )
    table = StoredTable(spark, location, df.schema)
    written_df = table.replace(df)
    quoted_path = quote_sql_literal(
        qualify_path(spark, f"{location}/{table.live_parts()[0].folder}")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({written_df.schema.toDDL()}) USING parquet LOCATION {quoted_path}"
    )
    spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {quoted_path}")
    return written_df


def create_raw_table_views(
    spark: SparkSession, path: str, dataset: str, names: Iterable[str]
) -> None:
    """Create one view per raw table by filtering the combined Parquet data at ``path`` on ``table_name``."""
    quoted_path = quote_sql_identifier(qualify_path(spark, path))
    for name in names:
        query = f"SELECT * EXCEPT (table_name) FROM parquet.{quoted_path} WHERE table_name = {quote_sql_literal(name)}"
        materialize_view(spark, dataset, name, query)
