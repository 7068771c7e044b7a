"""Build the article models in the session catalog, run data quality checks and write build artifacts."""

import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedtrace.functions.text import quote_sql_identifier
from feedtrace.jobs.article_package import ArticlePackage, BuildTarget
from feedtrace.jobs.model_ingest import ingest_builder_files
from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators.articles import (
    DIM_MODEL,
    STAGING_SELECT,
    STAGING_SOURCES,
    dim_articles,
)
from feedtrace.operators.quality import ARTICLE_CHECKS, Check, quality_report
from feedtrace.sources.builder_files import read_builder_folders
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.store import overwrite_table
from feedtrace.sources.warehouse import (
    create_dataset,
    materialize_table,
    materialize_view,
    scan_source,
)


def build_models(
    spark: SparkSession,
    target: BuildTarget,
    output: str,
    log: ChangeLog | None = None,
    checks: Sequence[Check] = ARTICLE_CHECKS,
) -> JobResult:
    """Create both staging views, rebuild the article table and run the data quality checks.

    Writes the ``dim_articles`` and ``checks`` tables and one ``artifacts`` subdirectory per build under ``output``. The
    article table is overwritten even if checks fail, but metadata is published to ``log`` only if all pass.
    """
    package = ArticlePackage(spark, target, checks)
    relations = {
        table: scan_source(spark, target.source_dataset, table)
        for table in STAGING_SOURCES.values()
    }
    for model in (*STAGING_SOURCES, DIM_MODEL):
        start_time = time.monotonic()
        dataset = package.dataset_of[model]
        create_dataset(spark, dataset, f"{output}/datasets/{dataset}")
        if model in STAGING_SOURCES:
            query = f"SELECT {', '.join(STAGING_SELECT)} FROM {quote_sql_identifier(target.source_dataset, STAGING_SOURCES[model])}"
            materialize_view(spark, dataset, model, query)
            relations[model] = scan_source(spark, dataset, model)
        else:
            articles_df = dim_articles(
                *(relations[staging_model] for staging_model in STAGING_SOURCES)
            )
            relations[model] = materialize_table(
                articles_df, dataset, model, f"{output}/{model}"
            )
        package.record_model(model, time.monotonic() - start_time)

    check_results = overwrite_table(
        quality_report(relations, checks), f"{output}/checks"
    ).collect()
    for result in check_results:
        package.record_check(
            Check(result.model, result.column_name, result.test),
            result.status,
            result.failures,
        )
    artifacts_dir = f"{output}/artifacts/{package.invocation_id}"
    package.write_artifacts(relations, artifacts_dir)

    report = {
        "artifacts": artifacts_dir,
        "failed_checks": sum(result.status != "pass" for result in check_results),
    }
    if log is not None and not report["failed_checks"]:
        report |= publish_build(spark, artifacts_dir, output, log)
    return finish("Model build", relations[DIM_MODEL], report)


def publish_build(
    spark: SparkSession,
    artifacts_dir: str,
    output: str,
    log: ChangeLog,
    label: str = "",
) -> dict[str, int]:
    """Publish build metadata from ``artifacts_dir`` and return the record counts."""
    return ingest_builder_files(
        read_builder_folders(spark, [artifacts_dir]), output, log, label=label
    ).report
