"""Publish model builder metadata to the catalog: datasets, lineage, tests and execution times."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators import dataset_records
from feedtrace.operators.changes import union_changes
from feedtrace.operators.groups import join_summary
from feedtrace.operators.models import (
    DATASET_KINDS,
    CodeLocation,
    MetaRule,
    filter_entity_kinds,
)
from feedtrace.operators.warehouse import column_lineage
from feedtrace.runtime import checkpoint_to_parquet, run_concurrently
from feedtrace.sources.artifacts import BuildArtifacts, scan_build_artifacts
from feedtrace.sources.builder_files import scan_builder_files, find_unreadable_files
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.store import StoredTable, overwrite_table

PRODUCER = "builder"

_TEST_RESULT_SCHEMA = "invocation_id string, node_id string, status string, failures bigint, finished_at timestamp"


@dataclass(frozen=True)
class IngestOptions:
    """Flags for the metadata types to publish, ``meta`` mapping rules and the source code location."""

    models: bool = True
    sources: bool = True
    seeds: bool = True
    snapshots: bool = True
    test_definitions: bool = True
    test_results: bool = True
    model_performance: bool = True
    column_lineage: bool = True
    meta_rules: Sequence[MetaRule] = ()
    code: CodeLocation = CodeLocation()

    @property
    def kinds(self) -> list[str]:
        """The enabled node kinds."""
        enabled_by_kind = {
            "model": self.models,
            "source": self.sources,
            "seed": self.seeds,
            "snapshot": self.snapshots,
            "test": self.test_definitions,
        }
        return [kind for kind, enabled in enabled_by_kind.items() if enabled]


def load_artifacts(
    spark: SparkSession,
    artifacts_dir: str,
    quarantine_path: str,
    one_per_file: bool = False,
) -> BuildArtifacts:
    """Read a directory of build artifacts, writing unreadable documents to the table at ``quarantine_path``."""
    artifacts, unreadable_df = scan_build_artifacts(spark, artifacts_dir, one_per_file)
    overwrite_table(unreadable_df, quarantine_path)
    return artifacts


def ingest_model_metadata(
    artifacts: BuildArtifacts,
    output: str,
    log: ChangeLog,
    options: IngestOptions = IngestOptions(),
    label: str = "",
) -> JobResult:
    """Publish the enabled nodes in one batch and write their metadata to ``<output>/nodes``.

    Each record contains the full value of its aspect, even if empty, so a later ingest overrides an earlier one.
    Test results already published by an ingest into the same ``output`` are skipped.
    """
    label = label or uuid.uuid4().hex
    enabled_nodes_df = filter_entity_kinds(
        dataset_records.describe_nodes(artifacts, options.code), options.kinds
    )
    test_results_df = artifacts.results.join(
        artifacts.nodes.filter("kind = 'test'"), "node_id", "left_semi"
    )
    nodes_df, new_results_df = _store_nodes_and_results(
        enabled_nodes_df, test_results_df, output, log, options, label
    )
    built_tables_df = artifacts.tables.join(
        _select_relations(nodes_df), "table_id", "left_semi"
    )
    records_df = _build_change_records(
        nodes_df,
        new_results_df,
        column_lineage(built_tables_df, artifacts.tables),
        options,
    )
    return finish("Model ingest", nodes_df, log.publish(records_df, PRODUCER, label))


def ingest_builder_files(
    files: DataFrame,
    output: str,
    log: ChangeLog,
    options: IngestOptions = IngestOptions(),
    label: str = "",
) -> JobResult:
    """Like :func:`ingest_model_metadata`, but read native model builder files in the ``build_artifacts`` schema.

    Unreadable files are written to the ``<output>/quarantine`` table and reported as ``failures``.
    """
    label = label or uuid.uuid4().hex
    scanned_df, failure_count = run_concurrently(
        log.spark,
        lambda: checkpoint_to_parquet(
            filter_entity_kinds(scan_builder_files(files), (*DATASET_KINDS, "test"))
        ),
        lambda: overwrite_table(
            find_unreadable_files(files), f"{output}/quarantine"
        ).count(),
    )
    enabled_nodes_df = filter_entity_kinds(
        dataset_records.describe_scanned_nodes(scanned_df, options.code), options.kinds
    )
    test_results_df = scanned_df.filter("kind = 'test' AND finished_at IS NOT NULL")
    nodes_df, new_results_df = _store_nodes_and_results(
        enabled_nodes_df, test_results_df, output, log, options, label
    )
    edges_df = column_lineage(
        _select_relations(nodes_df, "table_columns", "column_map")
    )
    published_counts = log.publish(
        _build_change_records(nodes_df, new_results_df, edges_df, options),
        PRODUCER,
        label,
    )
    return finish(
        "Builder file ingest", nodes_df, {"failures": failure_count, **published_counts}
    )


def _store_nodes_and_results(
    nodes: DataFrame,
    test_results: DataFrame,
    output: str,
    log: ChangeLog,
    options: IngestOptions,
    label: str,
) -> list[DataFrame]:
    """Store the node metadata and unpublished test results, and return both.

    Results are stored under their batch label and count as published only once that batch is committed to the log.
    """
    results_table = StoredTable(
        log.spark, f"{output}/published_results", _TEST_RESULT_SCHEMA
    )
    new_results_df = (
        test_results.filter(F.lit(options.test_results))
        .select(*results_table.schema.names)
        .distinct()
    )
    committed_labels = {part.label for part in log.live_parts()}
    if published_parts := [
        part for part in results_table.live_parts() if part.label in committed_labels
    ]:
        new_results_df = join_summary(
            new_results_df,
            results_table.read_parts(published_parts),
            results_table.schema.names,
            "left_anti",
        )
    writes = lambda: overwrite_table(
        nodes, f"{output}/nodes"
    ), lambda: results_table.append(new_results_df, label)
    return run_concurrently(log.spark, *writes)


def _build_change_records(
    nodes: DataFrame,
    test_results: DataFrame,
    column_edges: DataFrame,
    options: IngestOptions,
) -> DataFrame:
    batches = [
        dataset_records.model_records(nodes, options.meta_rules),
        dataset_records.assertion_result_records(test_results),
    ]
    if options.test_definitions:
        batches.append(dataset_records.assertion_records(nodes))
    if options.model_performance:
        batches.append(dataset_records.performance_records(nodes))
    if options.column_lineage:
        batches.append(
            dataset_records.column_lineage_records(
                _select_relations(nodes), column_edges
            )
        )
    return union_changes(*batches)


def _select_relations(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.filter("relation IS NOT NULL").selectExpr(
        "relation AS table_id", *columns
    )
