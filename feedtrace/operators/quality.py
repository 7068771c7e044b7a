"""Declarative data quality checks: not-null and uniqueness tests, failing rows and summary reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import ARTICLE_TABLES
from feedtrace.operators.articles import (
    CONTENT_COLUMNS,
    DIM_MODEL,
    RAW_COLUMN_MAPPING,
    STAGING_SOURCES,
    filter_article_items,
    with_surrogate_key,
)
from feedtrace.runtime import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A data quality test on a single model column."""

    model: str
    column: str
    test: str

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE):
            raise ValueError(f"Unknown test {self.test!r}: use {NOT_NULL} or {UNIQUE}.")


_ARTICLE_TESTS = (
    ("uid", NOT_NULL),
    ("uid", UNIQUE),
    ("title", NOT_NULL),
    ("username", NOT_NULL),
    ("url", NOT_NULL),
)
ARTICLE_CHECKS = tuple(
    Check(model, column, test)
    for model in (*STAGING_SOURCES, DIM_MODEL)
    for column, test in _ARTICLE_TESTS
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null. Empty strings are not treated as null."""
    return df.filter(F.isnull(column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its row count, ``n_records``."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``.

    Each model is scanned once per uniqueness check, and its not-null checks share the first scan.
    """
    if not checks:
        raise ValueError("There are no checks to run.")
    not_null = _columns_by_model(checks, NOT_NULL)
    unique = _columns_by_model(checks, UNIQUE)
    failure_counts = [
        _count_check_failures(
            models[model], key, [] if index else not_null.get(model, [])
        ).withColumn("model", F.lit(model))
        for model in not_null | unique
        for index, key in enumerate(unique.get(model, [None]))
    ]
    return _with_status(union_all(failure_counts))


def article_quality_report(raw_items: DataFrame) -> DataFrame:
    """Compute the :func:`quality_report` for ``ARTICLE_CHECKS`` in one raw table scan, without building the models.

    Each distinct article row is weighted by its row count in each staging model and counted once in the article table.
    """
    content_columns = (
        F.col(RAW_COLUMN_MAPPING[column]).alias(column) for column in CONTENT_COLUMNS
    )
    row_counts = (
        F.count_if(F.col("table_name") == table).alias(model)
        for model, table in STAGING_SOURCES.items()
    )
    articles = (
        filter_article_items(raw_items)
        .groupBy(*content_columns)
        .agg(*row_counts, F.lit(1).alias(DIM_MODEL))
    )

    key_aggs, results = [], []
    for index, check in enumerate(ARTICLE_CHECKS):
        occurrences = F.col(check.model)
        key_count = F.col(f"check_{index}")
        row_weight = (
            occurrences
            if check.test == UNIQUE
            else F.when(F.isnull(check.column), occurrences)
        )
        key_aggs.append(F.sum(row_weight).alias(f"check_{index}"))
        failures = (
            F.count_if(key_count > 1)
            if check.test == UNIQUE
            else F.coalesce(F.sum(key_count), F.lit(0))
        )
        results.append(
            F.struct(
                F.lit(check.model), F.lit(check.column), F.lit(check.test), failures
            )
        )
    totals = (
        with_surrogate_key(articles, ["url"])
        .groupBy("uid")
        .agg(*key_aggs)
        .agg(F.array(*results).alias("outcomes"))
    )
    return _with_status(
        totals.select(F.inline("outcomes")).toDF(
            "model", "column_name", "test", "failures"
        )
    )


def _with_status(failure_counts: DataFrame) -> DataFrame:
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return failure_counts.select(
        "model", "column_name", "test", "failures", status.alias("status")
    )


def _count_check_failures(
    df: DataFrame, unique_key: str | None, not_null_columns: Sequence[str]
) -> DataFrame:
    """Count duplicated values of ``unique_key``, if given, and nulls in each of ``not_null_columns`` in one pass."""

    def build_result(column: str, test: str, failures: Column) -> Column:
        failure_count = F.coalesce(failures, F.lit(0)).alias("failures")
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(test).alias("test"), failure_count
        )

    aliases = {
        f"nulls_{index}": column for index, column in enumerate(not_null_columns)
    }
    value_counts = df.groupBy(
        (F.lit(None) if unique_key is None else F.col(unique_key)).alias("value")
    ).agg(
        F.count("*").alias("n_records"),
        *(F.count_if(F.isnull(column)).alias(name) for name, column in aliases.items()),
    )
    results = [
        build_result(column, NOT_NULL, F.sum(name)) for name, column in aliases.items()
    ]
    if unique_key is not None:
        results.append(
            build_result(
                unique_key, UNIQUE, F.expr("count(value) FILTER (WHERE n_records > 1)")
            )
        )
    return value_counts.agg(F.array(*results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_not_null_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the rows that fail a not-null check, once per failing column."""

    def find_failures(model: str, columns: Sequence[str]) -> DataFrame:
        null_columns = F.array_compact(
            F.array(*(F.when(F.isnull(column), column) for column in columns))
        )
        failing_rows = models[model].filter(
            " OR ".join(f"`{column}` IS NULL" for column in columns)
        )
        return failing_rows.select(
            F.lit(model).alias("model"),
            F.explode(null_columns).alias("column_name"),
            "*",
        )

    return union_all(
        find_failures(model, columns)
        for model, columns in _columns_by_model(checks, NOT_NULL).items()
    )


def find_unique_key_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each value that fails a uniqueness check, in its original column, with its row count."""
    return union_all(
        check_unique(models[model], column).select(F.lit(model).alias("model"), "*")
        for model, columns in _columns_by_model(checks, UNIQUE).items()
        for column in columns
    )


def check_load_quality(raw_items: DataFrame) -> DataFrame:
    """Run the article checks on each load independently to determine which loads can be published.

    All loads are checked in one pass, aggregating by distinct row, then guid, then load. The guid is a proxy for the
    uid, which is never null and is unique if and only if the guid is.
    """
    is_article = F.col("table_name").isin(*ARTICLE_TABLES)
    columns = [
        F.when(is_article, F.col(column)).alias(column)
        for column in dict.fromkeys(RAW_COLUMN_MAPPING.values())
    ]
    models = [*STAGING_SOURCES, DIM_MODEL]
    distinct_rows = raw_items.groupBy("load_id", *columns).agg(
        *(
            F.count_if(F.col("table_name") == table).alias(model)
            for model, table in STAGING_SOURCES.items()
        ),
        F.max(is_article.cast("bigint")).alias(DIM_MODEL),
    )

    def has_failures(check: Check) -> Column:
        if check.test == UNIQUE:
            return F.sum(check.model) > 1
        if check.column == "uid":
            return F.lit(False)
        return F.bool_or(
            F.isnull(RAW_COLUMN_MAPPING[check.column]) & (F.col(check.model) > 0)
        )

    failure_flags = {
        f"check_{index}": has_failures(check)
        for index, check in enumerate(ARTICLE_CHECKS)
    }
    guid_results = distinct_rows.groupBy("load_id", "guid").agg(
        *(F.sum(model).alias(model) for model in models),
        *(flag.alias(name) for name, flag in failure_flags.items()),
    )
    load_results = guid_results.groupBy("load_id").agg(
        *(
            F.sum(model).alias(name)
            for model, name in zip(models, ("hot_rows", "newest_rows", "dim_rows"))
        ),
        sum(F.bool_or(name).cast("int") for name in failure_flags).alias(
            "failed_checks"
        ),
    )
    return load_results.withColumn("passed", F.col("failed_checks") == 0)


def _columns_by_model(checks: Sequence[Check], test: str) -> dict[str, list[str]]:
    columns: dict[str, list[str]] = {}
    for check in dict.fromkeys(checks):
        if check.test == test:
            columns.setdefault(check.model, []).append(check.column)
    return columns
