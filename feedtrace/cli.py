"""Command-line interface: a subcommand per batch job, ``stream`` for streaming jobs, and ``query`` for named plans.

Jobs print their reports as JSON. A run or build with failed checks exits with status 1 so schedulers can detect it.
"""

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from feedtrace.functions.dates import utc
from feedtrace.functions.text import quote_sql_identifier
from feedtrace.jobs.article_package import BuildTarget
from feedtrace.jobs.catalog_refresh import ToolSnapshots, refresh_catalog
from feedtrace.jobs.feed_sync import APPEND, OVERWRITE, sync_feeds
from feedtrace.jobs.model_build import build_models
from feedtrace.jobs.model_ingest import (
    IngestOptions,
    ingest_builder_files,
    ingest_model_metadata,
    load_artifacts,
)
from feedtrace.jobs.scheduled_run import run_feeds_to_articles
from feedtrace.jobs.scheduler_ingest import SchedulerOptions, ingest_scheduler_metadata
from feedtrace.jobs.sync_lineage import emit_manifest_lineage, ingest_sync_lineage
from feedtrace.jobs.warehouse_crawl import CrawlScope, crawl_warehouse
from feedtrace.operators.models import CodeLocation, MetaRule
from feedtrace.operators.runs import CaptureConfig
from feedtrace.plans.folders import open_change_log
from feedtrace.plans.registry import discover_plans
from feedtrace.session import build_session
from feedtrace.sources.artifacts import BuildArtifacts
from feedtrace.sources.builder_files import read_builder_folders
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.manifests import read_manifest_files
from feedtrace.sources.raw import RawDataset
from feedtrace.sources.rss import read_feed_files
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.tables import read_table, read_tables, stream_table
from feedtrace.streaming.changes import (
    ChangeConsumer,
    LineageGraphUpdater,
    stream_changes,
)
from feedtrace.streaming.feeds import ArticleTracker, QualityMonitor
from feedtrace.streaming.runs import (
    ExecutionTracker,
    FailureWindows,
    RunListener,
    TimeoutAlerts,
)

Report = dict[str, Any] | None

# Source table for each streaming job.
STREAM_INPUTS = {
    "articles": "feed_docs",
    "quality": "raw_items",
    "run-listener": "run_events",
    "executions": "run_events",
    "timeouts": "run_events",
    "failure-windows": "run_events",
    "publish-changes": "change_log",
    "consume-changes": "change_log",
    "lineage": "change_log",
}

_DATA_HELP = "folder of input tables, each <name>.parquet"
_RUN_ID_HELP = "a stopped run resumes when given the same id; default: resume an unfinished run, or start a new one"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    report = args.handler(
        SparkSession.getActiveSession() or build_session(master=args.master), args
    )
    if report is None:
        return 0
    print(json.dumps(report))
    return (
        1 if report.get("failed_checks") or report.get("checks_passed") is False else 0
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="feedtrace", description="Feed analytics and data lineage on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], Report],
        with_change_log: bool = True,
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "--output",
            required=True,
            help="folder for the job's tables; use it again to resume",
        )
        if with_change_log:
            sub.add_argument(
                "--change-log",
                help="the catalog's change log (default: inside the output folder)",
            )
        return sub

    sub = add_command("run", _run_pipeline)
    sub.add_argument("--data", required=True, help=_DATA_HELP)
    sub.add_argument("--run-id", help=_RUN_ID_HELP)
    sub.add_argument("--mode", choices=(APPEND, OVERWRITE), default=APPEND)
    _add_build_target_args(sub)
    _add_loader_export_args(sub)

    sub = add_command("refresh-catalog", _refresh_catalog)
    sub.add_argument("--run-id", help=_RUN_ID_HELP)
    _add_crawl_scope_args(sub)
    _add_loader_export_args(sub)

    sub = add_command("sync-feeds", _sync_feeds, with_change_log=False)
    _add_input_args(
        sub, "--files", "documents saved as <folder>/<feed name>/<any name>"
    )
    sub.add_argument("--mode", choices=(APPEND, OVERWRITE), default=APPEND)
    sub.add_argument(
        "--dataset",
        help="also publish the raw tables in the Spark catalog under this name",
    )

    sub = add_command("build-models", _build_models)
    sub.add_argument(
        "--raw", help="output of sync-feeds, to publish as the source dataset first"
    )
    _add_build_target_args(sub)

    sub = add_command("ingest-sync-lineage", _ingest_sync_lineage)
    sub.add_argument("--data", required=True, help=_DATA_HELP)
    sub.add_argument("--binding-id", type=int, help="register only this binding")
    _add_loader_export_args(sub)

    sub = add_command("ingest-scheduler", _ingest_scheduler)
    sub.add_argument("--data", required=True, help=_DATA_HELP)
    sub.add_argument(
        "--allow",
        nargs="+",
        default=SchedulerOptions.allow,
        help="DAG id patterns to publish",
    )
    sub.add_argument(
        "--deny",
        nargs="+",
        default=SchedulerOptions.deny,
        help="DAG id patterns to leave out",
    )
    _add_boolean_flags(sub, SchedulerOptions)

    _add_input_args(
        add_command("emit-manifests", _emit_manifests),
        "--files",
        "folder with one JSON manifest per file",
    )

    sub = add_command("ingest-models", _ingest_models)
    input_group = sub.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--artifacts",
        nargs="+",
        help="folders with manifest.json, catalog.json and run_results.json",
    )
    input_group.add_argument(
        "--artifact-table",
        help="folder with the table build_artifacts, one such file to a row",
    )
    input_group.add_argument(
        "--data",
        help="folder with the tables build_nodes, warehouse_tables and build_results",
    )
    input_group.add_argument(
        "--export",
        help="those tables as JSON, in the subfolders manifest, catalog and run_results",
    )
    sub.add_argument(
        "--one-per-file",
        action="store_true",
        help="each exported file is one document, not one per line",
    )
    sub.add_argument(
        "--meta-rule",
        nargs=4,
        action="append",
        default=[],
        metavar=("NAME", "PATTERN", "ACTION", "TARGET"),
    )
    sub.add_argument(
        "--code", nargs=3, default=[], metavar=("REPOSITORY", "BRANCH", "FOLDER")
    )
    _add_boolean_flags(sub, IngestOptions)

    sub = add_command("crawl-warehouse", _crawl_warehouse)
    sub.add_argument(
        "--profile",
        action="store_true",
        help="read every table through the Spark catalog and profile it",
    )
    _add_crawl_scope_args(sub)

    sub = add_command("stream", _run_stream, with_change_log=False)
    sub.add_argument("job", choices=STREAM_INPUTS)
    _add_input_args(sub, "--change-log", "a change log that the ingest commands wrote")
    sub.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: stop when caught up",
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--capture", action="store_true", help="run-listener: switch capturing on"
    )
    sub.add_argument(
        "--allow",
        nargs="+",
        default=CaptureConfig.allow,
        help="run-listener: DAG id patterns to capture",
    )
    sub.add_argument(
        "--deny",
        nargs="+",
        default=CaptureConfig.deny,
        help="run-listener: DAG id patterns to ignore",
    )
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="consume-changes: set undecodable records aside",
    )
    sub.add_argument(
        "--sink", default="parquet", help="publish-changes: Spark output format"
    )
    sub.add_argument(
        "--sink-option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )

    plan_parsers = commands.add_parser("query", help=_run_query.__doc__).add_subparsers(
        required=True, metavar="name"
    )
    for name, plan in discover_plans().items():
        _add_plan_args(
            plan_parsers.add_parser(name, help=plan.__doc__, description=plan.__doc__),
            plan,
        )
    return parser


def _add_input_args(
    parser: ArgumentParser, alternative_flag: str, help_text: str
) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", help=_DATA_HELP)
    input_group.add_argument(alternative_flag, help=help_text)


def _add_build_target_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-dataset", required=True, help="dataset of the raw tables"
    )
    parser.add_argument(
        "--target-dataset", required=True, help="dataset of the article table"
    )
    parser.add_argument(
        "--staging-dataset",
        help="dataset of the staging views (default: stg_<target dataset>)",
    )
    parser.add_argument(
        "--target",
        default=BuildTarget.target,
        help="any target but prod builds into tmp_ datasets",
    )
    parser.add_argument(
        "--project",
        default=BuildTarget.project,
        help="first part of the published table names",
    )


def _add_loader_export_args(parser: ArgumentParser) -> None:
    help_text = (
        "the loader's exports, one JSON object to a line, in place of its two tables"
    )
    parser.add_argument(
        "--loader-exports",
        nargs=2,
        metavar=("CONNECTIONS", "RESOURCES"),
        help=help_text,
    )


def _add_crawl_scope_args(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--projects", nargs="+", required=True, help="the warehouse projects to crawl"
    )
    parser.add_argument(
        "--allow",
        nargs="+",
        default=CrawlScope.allow,
        help="patterns for the start of a dataset name",
    )
    _add_boolean_flags(parser, CrawlScope)


def _add_boolean_flags(parser: ArgumentParser, options_cls: type) -> None:
    for field in fields(options_cls):
        if field.type is bool:
            parser.add_argument(
                _to_flag_name(field.name),
                action=BooleanOptionalAction,
                default=field.default,
            )


def _get_boolean_flags(args: Namespace, options_cls: type) -> dict[str, bool]:
    return {
        field.name: getattr(args, field.name)
        for field in fields(options_cls)
        if field.type is bool
    }


def _add_plan_args(parser: ArgumentParser, plan: Callable) -> None:
    type_converters = {
        int: int,
        int | None: int,
        float: float,
        datetime: utc,
        Sequence[datetime]: utc,
    }
    parameters = list(inspect.signature(plan).parameters.values())[2:]
    parser.set_defaults(
        handler=_run_query,
        plan=plan,
        parameters=[parameter.name for parameter in parameters],
    )
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )
    for parameter in parameters:
        parser.add_argument(
            _to_flag_name(parameter.name),
            type=type_converters.get(parameter.annotation, str),
            nargs="+" if isinstance(parameter.default, tuple) else None,
            default=parameter.default,
        )


def _to_flag_name(name: str) -> str:
    return "--" + name.replace("_", "-")


def _open_change_log(spark: SparkSession, args: Namespace) -> ChangeLog:
    return open_change_log(spark, args.output, args.change_log)


def _get_build_target(args: Namespace) -> BuildTarget:
    return BuildTarget(
        **{field.name: getattr(args, field.name) for field in fields(BuildTarget)}
    )


def _load_loader_snapshot(spark: SparkSession, args: Namespace) -> LoaderSnapshot:
    if args.loader_exports:
        return LoaderSnapshot.from_json(spark, *args.loader_exports)
    return LoaderSnapshot.from_tables(spark, args.data)


def _get_crawl_scope(args: Namespace) -> CrawlScope:
    return CrawlScope(args.projects, args.allow, **_get_boolean_flags(args, CrawlScope))


def _run_pipeline(spark: SparkSession, args: Namespace) -> Report:
    """Sync the feeds, build and check the article table, then publish lineage."""
    documents, bindings = read_tables(spark, args.data, "feed_docs", "sync_bindings")
    loader = _load_loader_snapshot(spark, args)
    return run_feeds_to_articles(
        documents,
        bindings,
        loader,
        _get_build_target(args),
        args.output,
        _open_change_log(spark, args),
        args.run_id,
        args.mode,
    ).report


def _refresh_catalog(spark: SparkSession, args: Namespace) -> Report:
    """Run the scheduler, loader, model and warehouse ingests, and store the catalog's entities and edges."""
    snapshots = ToolSnapshots.from_tables(
        spark, args.data, _load_loader_snapshot(spark, args)
    )
    return refresh_catalog(
        snapshots,
        _get_crawl_scope(args),
        args.output,
        _open_change_log(spark, args),
        args.run_id,
    ).report


def _sync_feeds(spark: SparkSession, args: Namespace) -> Report:
    """Load fetched RSS documents into raw tables."""
    documents = (
        read_feed_files(spark, args.files)
        if args.files
        else read_table(spark, args.data, "feed_docs")
    )
    return sync_feeds(documents, args.output, args.mode, dataset=args.dataset).report


def _build_models(spark: SparkSession, args: Namespace) -> Report:
    """Build, check and document the article models."""
    if args.raw:
        RawDataset(spark, args.raw).expose(args.source_dataset)
    return build_models(
        spark, _get_build_target(args), args.output, _open_change_log(spark, args)
    ).report


def _ingest_sync_lineage(spark: SparkSession, args: Namespace) -> Report:
    """Register the loader's bound connections in the catalog."""
    bindings = read_table(spark, args.data, "sync_bindings")
    loader = _load_loader_snapshot(spark, args)
    return ingest_sync_lineage(
        bindings, loader, args.output, _open_change_log(spark, args), args.binding_id
    ).report


def _ingest_scheduler(spark: SparkSession, args: Namespace) -> Report:
    """Publish the scheduler's DAGs, tasks, tags, task order and runs."""
    options = SchedulerOptions(
        **_get_boolean_flags(args, SchedulerOptions), allow=args.allow, deny=args.deny
    )
    dags, events = read_tables(spark, args.data, "dag_defs", "run_events")
    return ingest_scheduler_metadata(
        dags, events, _open_change_log(spark, args), options
    ).report


def _emit_manifests(spark: SparkSession, args: Namespace) -> Report:
    """Publish the lineage that hand-written manifests declare."""
    manifests = (
        read_manifest_files(spark, args.files)
        if args.files
        else read_table(spark, args.data, "sync_manifests")
    )
    return emit_manifest_lineage(
        manifests, args.output, _open_change_log(spark, args)
    ).report


def _ingest_models(spark: SparkSession, args: Namespace) -> Report:
    """Publish the model builder's nodes, lineage, tests and run times."""
    rules = [MetaRule(*rule) for rule in args.meta_rule]
    options = IngestOptions(
        **_get_boolean_flags(args, IngestOptions),
        meta_rules=rules,
        code=CodeLocation(*args.code),
    )
    if args.data or args.export:
        return ingest_model_metadata(
            _load_build_artifacts(spark, args),
            args.output,
            _open_change_log(spark, args),
            options,
        ).report
    if args.artifacts:
        files = read_builder_folders(spark, args.artifacts)
    else:
        files = read_table(spark, args.artifact_table, "build_artifacts")
    return ingest_builder_files(
        files, args.output, _open_change_log(spark, args), options
    ).report


def _load_build_artifacts(spark: SparkSession, args: Namespace) -> BuildArtifacts:
    if args.export:
        return load_artifacts(
            spark, args.export, f"{args.output}/unreadable_artifacts", args.one_per_file
        )
    return BuildArtifacts.from_tables(spark, args.data)


def _crawl_warehouse(spark: SparkSession, args: Namespace) -> Report:
    """Publish the tables, views, columns and lineage of chosen datasets."""
    table_reader = (
        (lambda table_id: spark.table(quote_sql_identifier(*table_id.split("."))))
        if args.profile
        else None
    )
    catalog = read_table(spark, args.data, "warehouse_tables")
    return crawl_warehouse(
        catalog,
        _get_crawl_scope(args),
        args.output,
        _open_change_log(spark, args),
        table_reader,
    ).report


def _run_stream(spark: SparkSession, args: Namespace) -> Report:
    """Start or resume a stream job."""
    if args.data:
        stream = stream_table(
            spark, args.data, STREAM_INPUTS[args.job], args.files_per_batch
        )
    elif STREAM_INPUTS[args.job] == "change_log":
        stream = ChangeLog(spark, args.change_log).read_stream(args.files_per_batch)
    else:
        raise SystemExit(
            f"The {args.job} stream follows the table {STREAM_INPUTS[args.job]}: give --data."
        )

    if args.job == "publish-changes":
        sink_options = dict(args.sink_option) or {"path": f"{args.output}/topic"}
        query = stream_changes(
            stream, f"{args.output}/checkpoint", args.sink, sink_options, args.every
        )
    else:
        job_factories = {
            "articles": ArticleTracker,
            "quality": QualityMonitor,
            "run-listener": lambda *job_args: RunListener(
                *job_args, CaptureConfig(args.capture, args.allow, args.deny)
            ),
            "executions": ExecutionTracker,
            "timeouts": lambda *job_args: TimeoutAlerts(
                *job_args, read_table(spark, args.data, "dag_defs")
            ),
            "failure-windows": FailureWindows,
            "consume-changes": lambda *job_args: ChangeConsumer(
                *job_args, stop_on_undecodable=not args.quarantine
            ),
            "lineage": LineageGraphUpdater,
        }
        query = job_factories[args.job](spark, args.output).start(stream, args.every)
    query.awaitTermination()
    return {"last_batch": query.lastProgress and query.lastProgress["batchId"]}


def _run_query(spark: SparkSession, args: Namespace) -> Report:
    """Run any job or report by name over a folder of tables."""
    result = args.plan(
        spark, args.data, **{name: getattr(args, name) for name in args.parameters}
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
    return None
