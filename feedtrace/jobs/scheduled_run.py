"""End-to-end pipeline: sync feeds, build and validate the article table, then publish build metadata and lineage."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import SOURCE_TABLES
from feedtrace.jobs.article_package import BuildTarget
from feedtrace.jobs.feed_sync import APPEND, sync_feeds
from feedtrace.jobs.model_build import build_models, publish_build
from feedtrace.jobs.result import JobResult, finish
from feedtrace.jobs.steps import StepLog
from feedtrace.jobs.sync_lineage import ingest_sync_lineage
from feedtrace.operators.articles import ARTICLE_SCHEMA, DIM_MODEL
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.raw import RawDataset
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.store import StoredTable


def run_feeds_to_articles(
    documents: DataFrame,
    bindings: DataFrame,
    loader: LoaderSnapshot,
    target: BuildTarget,
    output: str,
    log: ChangeLog,
    run_id: str | None = None,
    mode: str = APPEND,
) -> JobResult:
    """Run all steps in order and return the article table with a ``checks_passed`` column.

    An exception in any step aborts the run, so models are built only from complete raw tables. Nothing is published
    unless every check passes. Retrying with the same ``run_id`` resumes at the first step that has not succeeded.
    Without an ID, the call resumes the last unnamed run if it is incomplete and otherwise starts a new one. Writes
    ``raw``, ``models``, ``sync_lineage`` and the ``steps`` table under ``output``.
    """
    spark = documents.sparkSession
    raw_path = f"{output}/raw"
    models_path = f"{output}/models"
    step_log = StepLog(spark, f"{output}/steps", run_id)

    def run_sync(_: str) -> dict[str, Any]:
        return sync_feeds(documents, raw_path, mode, SOURCE_TABLES).report

    def run_build(_: str) -> dict[str, Any]:
        RawDataset(spark, raw_path).expose(target.source_dataset)
        return build_models(spark, target, models_path).report

    def publish_models(label: str) -> dict[str, Any]:
        return publish_build(
            spark, report["build_models"]["artifacts"], models_path, log, label
        )

    def publish_sync_lineage(label: str) -> dict[str, Any]:
        return ingest_sync_lineage(
            bindings, loader, f"{output}/sync_lineage", log, label=label
        ).report

    report = {
        "sync_feeds": step_log.once("sync_feeds", run_sync),
        "build_models": step_log.once("build_models", run_build),
    }
    checks_passed = not report["build_models"]["failed_checks"]
    publish_steps = {
        "publish_models": publish_models,
        "publish_sync_lineage": publish_sync_lineage,
    }
    if checks_passed:
        report |= {
            step: step_log.once(step, action) for step, action in publish_steps.items()
        }
    else:
        step_log.record(list(publish_steps), "skipped", {"reason": "checks failed"})
    step_log.close()

    articles_df = StoredTable(
        spark, f"{models_path}/{DIM_MODEL}", ARTICLE_SCHEMA
    ).read()
    report["checks_passed"] = checks_passed
    return finish(
        f"Run {step_log.run_id}",
        articles_df.withColumn("checks_passed", F.lit(checks_passed)),
        report,
    )
