"""Shared DataFrame helpers for the corpus operators: column selection, checkpointing and salted joins."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedtrace.runtime import checkpoint_to_parquet

MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
ROWS_PER_SALT = 128
MAX_TASKS = 1 << 17

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def cast_id(name: str) -> Column:
    """Cast an integer id column to ``long``."""
    return F.col(quoted(name)).cast("long")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with an operator's columns."""
    return docs.select(
        cast_id(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def numbered_groups(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by an ``int`` group id column, with one partition for each of ``num_groups`` similarly sized groups.

    Hash partitioning would put several groups in one partition and make task size depend on the session's number of
    shuffle partitions.
    """
    return df.repartitionById(min(num_groups, MAX_TASKS), column).groupBy(column)


def find_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the hot keys and the number of salts for each, or ``None`` if there are no hot keys.

    ``key_counts`` must have two columns: a unique key and its row count. At most ``MAX_HOT_KEYS`` keys are returned,
    so any key dropped by that limit accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    frequent_keys = key_counts.toDF("key", "rows").filter(F.col("rows") > ROWS_PER_SALT)
    num_salts = F.least(F.ceil(F.col("rows") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = (
        frequent_keys.orderBy(F.desc("rows"), "key")
        .limit(MAX_HOT_KEYS)
        .select("key", num_salts.alias("shares"))
        .toArrow()
    )
    return key_counts.sparkSession.createDataFrame(hot_keys) if len(hot_keys) else None


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    hot_keys: DataFrame | None,
    *,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``, salting the keys from :func:`find_hot_keys` to avoid skew.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching lookup rows are replicated for each salt.
    """
    if hot_keys is None:
        return df.join(lookup_df, join_key, how)
    salt_counts = F.broadcast(hot_keys.toDF(join_key, "_salts"))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(salt_counts, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(salt_counts, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
