"""Refresh the catalog: run four ingests into a shared change log, then rebuild the entity and edge tables from it."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtrace.jobs.model_ingest import ingest_model_metadata
from feedtrace.jobs.result import JobResult, finish
from feedtrace.jobs.scheduler_ingest import ingest_scheduler_metadata
from feedtrace.jobs.steps import StepLog
from feedtrace.jobs.sync_lineage import ingest_sync_lineage
from feedtrace.jobs.warehouse_crawl import CrawlScope, crawl_warehouse
from feedtrace.operators.catalog import catalog_edges, catalog_entities
from feedtrace.operators.changes import ASPECT_KEY, CHANGE_ORDER, decodable
from feedtrace.runtime import run_concurrently
from feedtrace.sources.artifacts import BuildArtifacts
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.snapshots import LoaderSnapshot
from feedtrace.sources.store import UpsertTable, overwrite_table
from feedtrace.sources.tables import SCHEMAS, read_tables


@dataclass(frozen=True)
class ToolSnapshots:
    """Point-in-time metadata from the scheduler, loader, model builder and warehouse."""

    dags: DataFrame
    events: DataFrame
    bindings: DataFrame
    loader: LoaderSnapshot
    builds: BuildArtifacts

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, loader: LoaderSnapshot | None = None
    ) -> "ToolSnapshots":
        """Read a directory of Parquet tables. ``loader`` (e.g. from JSON exports) overrides the two loader tables."""
        tables = read_tables(spark, data_dir, "dag_defs", "run_events", "sync_bindings")
        loader = loader or LoaderSnapshot.from_tables(spark, data_dir)
        return cls(*tables, loader, BuildArtifacts.from_tables(spark, data_dir))


def refresh_catalog(
    snapshots: ToolSnapshots,
    scope: CrawlScope,
    output: str,
    log: ChangeLog,
    run_id: str | None = None,
) -> JobResult:
    """Run the four ingests concurrently and return the ``entities`` table with per-ingest record and failure counts.

    The ``current`` table stores the latest record per entity, aspect *and producer*, so producers cannot overwrite
    each other's metadata and ingest order does not matter. It is updated incrementally from the log's newly committed
    batches, and ``edges`` and ``entities`` are rebuilt from it. An interrupted refresh resumes without republishing
    completed ingests when retried with the same ``run_id``, or with none if it had none.
    """
    step_log = StepLog(log.spark, f"{output}/steps", run_id)
    ingests = {
        "scheduler": partial(
            ingest_scheduler_metadata, snapshots.dags, snapshots.events, log
        ),
        "loader": partial(
            ingest_sync_lineage,
            snapshots.bindings,
            snapshots.loader,
            f"{output}/loader",
            log,
        ),
        "builder": partial(
            ingest_model_metadata, snapshots.builds, f"{output}/builder", log
        ),
        "crawler": partial(
            crawl_warehouse, snapshots.builds.tables, scope, f"{output}/crawler", log
        ),
    }

    def run_ingest(name: str) -> dict[str, int]:
        return step_log.once(
            name, lambda label: {"failures": 0} | ingests[name](label=label).report
        )

    reports = run_concurrently(
        log.spark, *(partial(run_ingest, name) for name in ingests)
    )
    key_columns = (*ASPECT_KEY, "producer")
    table = UpsertTable.latest(
        log.spark, f"{output}/current", SCHEMAS["change_log"], key_columns, CHANGE_ORDER
    )
    current_df = log.update(table, decodable)
    edges_df = overwrite_table(catalog_edges(current_df), f"{output}/edges")
    entities_df = overwrite_table(
        catalog_entities(current_df, edges_df), f"{output}/entities"
    )
    step_log.close()
    return finish("Catalog refresh", entities_df, dict(zip(ingests, reports)))
