"""Publish the tables, views, columns and lineage of selected warehouse datasets to the catalog."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.json import json_object
from feedtrace.functions.urns import dataset_urn
from feedtrace.jobs.result import JobResult, finish
from feedtrace.operators.changes import union_changes, build_aspect_records
from feedtrace.operators.dataset_records import column_lineage_records, schema_payload
from feedtrace.operators.models import filter_entity_kinds
from feedtrace.operators.profiling import profile_table_approx
from feedtrace.operators.views import extract_table_references
from feedtrace.operators.warehouse import (
    column_lineage,
    describe_tables,
    filter_datasets,
    scan_warehouse_catalog,
)
from feedtrace.runtime import run_concurrently, new_scratch_path, union_all
from feedtrace.sources.change_log import ChangeLog
from feedtrace.sources.store import UpsertTable, StoredTable, overwrite_table

PRODUCER = "crawler"
TABLES_PER_PROFILE_BATCH = 50
MAX_CONCURRENT_PROFILE_BATCHES = 8


@dataclass(frozen=True)
class CrawlScope:
    """Crawl filters. A dataset is in scope if an ``allow`` pattern matches a prefix of its name, case-insensitively."""

    projects: Sequence[str]
    allow: Sequence[str] = (".*",)
    tables: bool = True
    views: bool = True
    view_lineage: bool = True

    def select(self, catalog: DataFrame) -> DataFrame:
        """Filter an information schema snapshot to the rows in scope."""
        kinds = [
            kind
            for kind, enabled in (("table", self.tables), ("view", self.views))
            if enabled
        ]
        return filter_entity_kinds(
            filter_datasets(catalog, self.projects, self.allow), kinds
        )


def crawl_warehouse(
    catalog: DataFrame,
    scope: CrawlScope,
    output: str,
    log: ChangeLog,
    profile_with: Callable[[str], DataFrame] | None = None,
    label: str = "",
) -> JobResult:
    """Publish the tables in scope and write their column metadata to ``<output>/columns``.

    Profiling requires full table scans, so it runs only if ``profile_with``, which reads a table by ID, is provided.
    """
    in_scope_df = scope.select(catalog)
    columns_df, published_counts, in_scope_count, total_count = run_concurrently(
        catalog.sparkSession,
        lambda: overwrite_table(
            scan_warehouse_catalog(in_scope_df), f"{output}/columns"
        ),
        lambda: log.publish(
            _build_table_records(
                in_scope_df, catalog, scope, _get_externally_authored_urns(log, output)
            ),
            PRODUCER,
            label,
        ),
        in_scope_df.count,
        catalog.count,
    )
    report = {
        "kept_tables": in_scope_count,
        "filtered_tables": total_count - in_scope_count,
        **published_counts,
    }
    if profile_with is not None:
        report["profiled_tables"] = _publish_profiles(in_scope_df, profile_with, log)
    return finish("Warehouse crawl", columns_df, report)


def _get_externally_authored_urns(log: ChangeLog, output: str) -> DataFrame:
    """Return URNs with an ``info`` aspect from another producer, reading only batches added since the last crawl."""
    table = UpsertTable(
        log.spark, f"{output}/authored", "urn string", lambda df: df.distinct()
    )
    return log.update(
        table,
        lambda records: records.filter(f"aspect = 'info' AND producer != '{PRODUCER}'"),
    )


def _build_table_records(
    tables: DataFrame, catalog: DataFrame, scope: CrawlScope, authored_urns: DataFrame
) -> DataFrame:
    upstream_tables = (
        F.array_union("upstream_tables", extract_table_references())
        if scope.view_lineage
        else F.col("upstream_tables")
    )
    upstream_urns = F.sort_array(
        F.transform(
            F.array_remove(upstream_tables, F.col("table_id")),
            lambda table_id: dataset_urn(table_id),
        )
    )
    # The crawler has no descriptions or owners, so it must not overwrite another producer's info aspect.
    metadata_df = describe_tables(tables).join(
        authored_urns.selectExpr("urn AS dataset_urn", "true AS authored"),
        "dataset_urn",
        "left",
    )
    records = build_aspect_records(
        "dataset_urn",
        info=F.when(F.isnull("authored"), json_object(name="table_name", kind="kind")),
        schema=schema_payload("columns"),
        lineage=F.when(
            _has_lineage(scope.view_lineage), json_object(upstreams=upstream_urns)
        ),
    )
    column_records_df = column_lineage_records(
        tables.filter(F.isnotnull("column_map")), column_lineage(tables, catalog)
    )
    return union_changes(metadata_df.select(F.inline(records)), column_records_df)


def _has_lineage(include_view_lineage: bool) -> Column:
    """Return whether a table's upstream lineage can be derived. If not, lineage from other producers is preserved."""
    return F.isnotnull("column_map") | (
        F.isnotnull("view_sql") & F.lit(include_view_lineage)
    )


def _publish_profiles(
    tables: DataFrame, read_table: Callable[[str], DataFrame], log: ChangeLog
) -> int:
    def build_profile(table_id: str) -> DataFrame:
        df = read_table(table_id)
        column_stats_df = profile_table_approx(df, df.columns).agg(
            F.collect_list(F.struct("*")).alias("columns")
        )
        payload = json_object(columns=F.sort_array("columns"))
        return column_stats_df.select(
            F.inline(
                build_aspect_records(dataset_urn(F.lit(table_id)), profile=payload)
            )
        )

    # Schemas differ, so each table needs its own query plan. Run batches concurrently and publish all results together.
    scratch_path = new_scratch_path(log.spark, "profiles")
    profiles_table = StoredTable(
        log.spark, scratch_path, "urn string, aspect string, payload string"
    )

    def append_profiles(table_ids: Sequence[str]) -> None:
        profiles_table.append(union_all(map(build_profile, table_ids)))

    table_ids = (
        row.table_id
        for row in tables.filter("kind = 'table'").select("table_id").toLocalIterator()
    )
    for batches in batched(
        batched(table_ids, TABLES_PER_PROFILE_BATCH), MAX_CONCURRENT_PROFILE_BATCHES
    ):
        run_concurrently(
            log.spark, *(partial(append_profiles, batch) for batch in batches)
        )
    return log.publish(profiles_table.read(), PRODUCER)["total_records"]
