"""The corpus tables and their expected schemas."""

from pyspark.sql import DataFrame, SparkSession

from feedtrace.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its stored schema, keeping extra columns and wider numeric types."""
    return spark.read.parquet(table_path(data_dir, table_name))
