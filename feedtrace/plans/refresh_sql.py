"""DuckDB SQL for the refreshed catalog, derived directly from the ingest results without a change log."""

from feedtrace.plans.lineage_sql import END_TO_END_LINEAGE
from feedtrace.plans.models_sql import MODEL_METADATA_INGEST
from feedtrace.plans.runs_sql import SCHEDULER_METADATA_INGEST
from feedtrace.plans.shared_sql import dataset_urn
from feedtrace.plans.sync_sql import SYNC_LINEAGE_INGEST
from feedtrace.plans.warehouse_sql import VIEW_TABLE_LINEAGE, WAREHOUSE_CATALOG_CRAWL

CATALOG_REFRESH_RUN = f"""
WITH scheduled AS MATERIALIZED ({SCHEDULER_METADATA_INGEST}),
crawled AS MATERIALIZED (SELECT DISTINCT dataset_urn FROM ({WAREHOUSE_CATALOG_CRAWL})),
namings AS MATERIALIZED (
    SELECT urn, 'scheduler' AS producer FROM scheduled
    UNION SELECT unnest([flow_urn, job_urn, outlet_urn]), 'loader' FROM ({SYNC_LINEAGE_INGEST})
    UNION SELECT dataset_urn, 'builder' FROM ({MODEL_METADATA_INGEST})
    UNION SELECT dataset_urn, 'crawler' FROM crawled),
table_reads AS (
    SELECT {dataset_urn("src_table")} AS src, {dataset_urn("table_id")} AS dst FROM (
        SELECT table_id, src_table FROM (SELECT table_id, unnest(column_map, recursive := true) FROM warehouse_tables)
        UNION SELECT view_id, src_table FROM ({VIEW_TABLE_LINEAGE}))),
links AS MATERIALIZED (
    SELECT src, dst FROM ({END_TO_END_LINEAGE})
    UNION SELECT src, dst FROM table_reads WHERE src <> dst AND dst IN (FROM crawled))
SELECT urn,
       (SELECT coalesce(string_agg(producer, ';' ORDER BY producer), '') FROM namings WHERE urn = e.urn) AS producers,
       (SELECT coalesce(string_agg(src, ';' ORDER BY src), '') FROM links WHERE dst = e.urn) AS upstreams,
       (SELECT count(*) FROM links WHERE src = e.urn) AS downstream_count,
       (SELECT count(*) FROM scheduled s WHERE s.urn = e.urn AND entity_kind = 'run') AS run_count
FROM (SELECT urn FROM namings UNION SELECT src FROM links UNION SELECT dst FROM links) e WHERE urn IS NOT NULL"""
