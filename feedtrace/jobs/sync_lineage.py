"""Register loader connections in the catalog to supply the otherwise missing lineage between tasks and their tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators.bindings import resolve_bindings, validate_bindings
from feedtrace.operators.manifests import declared_lineage, manifest_records
from feedtrace.operators.sync_jobs import (
    flow_entities,
    job_entities,
    merged_records,
    sync_edges,
)
from feedtrace.runtime import (
    checkpoint,
    run_concurrently,
    collect_aggregates,
    union_all,
)
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.manifests import scan_manifests
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.store import StoredTable, overwrite_table

PRODUCER = "loader"


def validate_and_store_bindings(
    bindings: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Validate bindings, split them into the ``accepted`` and ``rejected`` tables and return both."""
    validated_df = validate_bindings(bindings)
    accepted_df, rejected_df = run_concurrently(
        bindings.sparkSession,
        lambda: overwrite_table(validated_df.filter("is_valid"), f"{output}/accepted"),
        lambda: overwrite_table(
            validated_df.filter("NOT is_valid"), f"{output}/rejected"
        ),
    )
    return accepted_df, rejected_df


def ingest_sync_lineage(
    bindings: DataFrame,
    loader: LoaderSnapshot,
    output: str,
    log: ChangeLog,
    binding_id: int | None = None,
    label: str = "",
) -> JobResult:
    """Resolve all bindings, or only ``binding_id``, and publish a flow and a job for each resolved binding.

    Writes the ``bindings`` (with resolution status), ``failures``, ``entities`` and ``edges`` tables under ``output``.
    A single-binding run preserves earlier results for the other bindings. A ``label`` prevents a retry from
    publishing duplicates.
    """
    spark = bindings.sparkSession
    is_selected = (
        F.lit(True) if binding_id is None else F.col("binding_id") == binding_id
    )
    is_resolved = F.col("status") == "ok"
    resolution_df = resolve_bindings(bindings.filter(is_selected), loader)
    table = StoredTable(spark, f"{output}/bindings", resolution_df.schema)
    stored_df = table.replace(
        resolution_df.unionByName(table.read().filter(~is_selected))
    )

    jobs_df = stored_df.filter(is_resolved)
    counts, published_counts, *_ = run_concurrently(
        spark,
        lambda: collect_aggregates(
            stored_df.filter(is_selected),
            bindings=F.count("*"),
            failures=F.count_if(~is_resolved),
        ),
        lambda: log.publish(merged_records(jobs_df, is_selected), PRODUCER, label),
        lambda: overwrite_table(
            stored_df.filter(~is_resolved).select("binding_id", "status", "errors"),
            f"{output}/failures",
        ),
        lambda: overwrite_table(
            union_all([flow_entities(jobs_df), job_entities(jobs_df)]),
            f"{output}/entities",
        ),
        lambda: overwrite_table(sync_edges(jobs_df), f"{output}/edges"),
    )
    return finish(
        "Sync lineage ingest", stored_df.filter(is_selected), counts | published_counts
    )


def emit_manifest_lineage(
    manifests: DataFrame, output: str, log: ChangeLog
) -> JobResult:
    """Publish the flows and jobs declared in hand-written manifests.

    Writes the ``declared`` table and a ``quarantine`` table of invalid manifests and their reasons under ``output``.
    """
    is_invalid = F.isnotnull("reason")
    scanned_df = checkpoint(scan_manifests(manifests))
    lineage_df = declared_lineage(scanned_df)
    counts, stored_df, published_counts, _ = run_concurrently(
        manifests.sparkSession,
        lambda: collect_aggregates(
            scanned_df, manifests=F.count("*"), invalid=F.count_if(is_invalid)
        ),
        lambda: overwrite_table(lineage_df, f"{output}/declared"),
        lambda: log.publish(manifest_records(lineage_df), PRODUCER),
        lambda: overwrite_table(
            scanned_df.filter(is_invalid).select("manifest_id", "body", "reason"),
            f"{output}/quarantine",
        ),
    )
    return finish("Manifest ingest", stored_df, counts | published_counts)
