"""DuckDB SQL equivalents of the plans in :mod:`feedtrace.plans.warehouse`."""

from feedtrace.plans.catalog_sql import SCHEMA_DRIFT
from feedtrace.plans.shared_sql import RELATIONS_CTES, STREAM_TARGETS_CTES, dataset_urn

_COLUMNS = """
columns AS (
    SELECT table_id, column_no, c.name, c.data_type
    FROM (SELECT table_id, unnest(table_columns) AS c, generate_subscripts(table_columns, 1)::INT AS column_no
          FROM warehouse_tables)
    WHERE c.name IS NOT NULL),
mappings AS (SELECT table_id AS dst_table, unnest(column_map, recursive := true) FROM warehouse_tables),
starred AS (
    SELECT src_table, unnest(s.table_columns) AS source, dst_table, unnest(d.table_columns) AS target FROM mappings
    JOIN warehouse_tables s ON s.table_id = src_table JOIN warehouse_tables d ON d.table_id = dst_table
    WHERE src_column = '*' AND dst_column = '*'),
column_edges AS (
    SELECT src_table, src_column, dst_table, dst_column FROM mappings
    WHERE src_table || src_column || dst_column IS NOT NULL AND (src_column <> '*' OR dst_column <> '*')
    UNION
    SELECT src_table, source.name, dst_table, target.name FROM starred WHERE source.name || target.name IS NOT NULL)"""

WAREHOUSE_CATALOG_CRAWL = f"""
WITH {_COLUMNS}
SELECT {dataset_urn("table_id")} AS dataset_urn, coalesce(column_no, 0) AS column_no, kind, name AS column_name,
       data_type,
       (SELECT count(DISTINCT src_table) FROM mappings WHERE dst_table = t.table_id AND src_table <> dst_table)::INT
           AS upstream_tables
FROM warehouse_tables t LEFT JOIN columns USING (table_id)
WHERE project IN ('wh-prod', 'wh-labs') AND kind IN ('table', 'view')
  AND (starts_with(lower(dataset), 'news') OR starts_with(lower(dataset), 'stg_news'))"""

COLUMN_LINEAGE = f"WITH {_COLUMNS} SELECT * FROM column_edges"

COLUMN_PROVENANCE = f"""
WITH RECURSIVE {_COLUMNS},
edges AS (SELECT [src_table, src_column] AS src, [dst_table, dst_column] AS dst FROM column_edges WHERE src <> dst),
reached (root, vertex, depth) USING KEY (root, vertex) AS (
    SELECT src, dst, 1 FROM edges e WHERE NOT EXISTS (FROM edges WHERE dst = e.src)
    UNION ALL
    SELECT DISTINCT r.root, dst, r.depth + 1 FROM reached r JOIN edges ON src = r.vertex
    ANTI JOIN recurring.reached seen ON seen.root = r.root AND seen.vertex = dst)
SELECT vertex[1] AS table_id, vertex[2] AS column_name, root[1] AS root_table, root[2] AS root_column, depth
FROM reached"""

VIEW_TABLE_LINEAGE = r"""
WITH pieces AS (
    SELECT table_id AS view_id, unnest(regexp_extract_all(
        view_sql, '(?s)--[^\n]*|/\*.*?(\*/|$)|''(\\.|[^''])*(''|$)|"(\\.|[^"])*("|$)|`[^`]*(`|$)')) AS piece
    FROM warehouse_tables)
SELECT DISTINCT view_id, trim(piece, '`') AS src_table,
       src_table IN (SELECT table_id FROM warehouse_tables) AS src_exists
FROM pieces WHERE regexp_full_match(piece, '`[^.]+\.[^.]+\.[^.]+`')"""

COLUMN_IMPACT = f"""
WITH RECURSIVE {_COLUMNS},
causes AS MATERIALIZED (
    SELECT *, regexp_extract(urn, ',([^,()]+),', 1) AS table_id
    FROM (({SCHEMA_DRIFT}) UNION ALL ({SCHEMA_DRIFT.replace("change_log", "schema_log")}))
    WHERE change <> 'added' AND table_id <> '' AND urn = {dataset_urn("table_id")}
    QUALIFY row_number() OVER (PARTITION BY urn, field_name ORDER BY emitted_at DESC, seq DESC, change DESC) = 1),
links AS MATERIALIZED (
    SELECT src_table, src_column, [dst_table, dst_column] AS dst FROM column_edges
    UNION ALL SELECT src_table, NULL, [view_id] FROM ({VIEW_TABLE_LINEAGE})),
reached (urn, field_name, vertex, depth) USING KEY (urn, field_name, vertex) AS (
    SELECT urn, field_name, [table_id, field_name], 0 FROM causes
    UNION ALL
    SELECT DISTINCT r.urn, r.field_name, dst, r.depth + 1 FROM reached r
    JOIN links ON src_table = r.vertex[1] AND (src_column IS NULL OR src_column = r.vertex[2])
    ANTI JOIN recurring.reached seen ON seen.urn = r.urn AND seen.field_name = r.field_name AND seen.vertex = dst)
SELECT urn, field_name, change, emitted_at, vertex[1] AS table_id, vertex[2] AS column_name, kind, depth
FROM reached JOIN causes USING (urn, field_name) LEFT JOIN warehouse_tables t ON t.table_id = vertex[1]"""

MATCH_SIBLINGS = f"""
WITH {STREAM_TARGETS_CTES},
written AS (SELECT table_id, count(DISTINCT connection_id) AS n FROM stream_targets WHERE error IS NULL GROUP BY ALL),
sourced AS (
    SELECT project || '.' || dataset || '.' || name AS table_id, count(*) AS n
    FROM build_nodes WHERE kind = 'source' GROUP BY ALL)
SELECT {dataset_urn("table_id")} AS dataset_urn, coalesce(written.n, 0) AS connections,
       coalesce(sourced.n, 0) AS source_nodes, project IS NOT NULL AS in_warehouse,
       connections > 0 AND source_nodes > 0 AND in_warehouse AS matched
FROM written FULL JOIN sourced USING (table_id) FULL JOIN warehouse_tables USING (table_id)"""

SIMILAR_SCHEMAS = f"""
WITH {_COLUMNS},
sets AS (SELECT table_id, list_sort(list(DISTINCT lower(name))) AS names FROM columns GROUP BY table_id),
schemas AS (SELECT min(table_id) AS table_id, count(*) AS copies, names FROM sets GROUP BY names),
members AS (SELECT *, count(*) OVER (PARTITION BY name) AS holders FROM (SELECT *, unnest(names) AS name FROM schemas)),
rarest AS (FROM members QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY holders, name) <= len(names) / 5 + 1)
SELECT DISTINCT a.table_id AS left_table, b.table_id AS right_table,
       len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names)) AS similarity,
       a.copies AS left_tables, b.copies AS right_tables
FROM rarest a JOIN rarest b ON a.name = b.name AND a.table_id < b.table_id WHERE similarity >= 0.8"""

BROKEN_COLUMN_LINEAGE = f"""
WITH {_COLUMNS}
SELECT *, CASE
    WHEN src_table NOT IN (SELECT table_id FROM warehouse_tables) THEN 'no_source_table'
    WHEN NOT EXISTS (FROM columns WHERE table_id = src_table AND lower(name) = lower(src_column))
        THEN 'no_source_column'
    WHEN NOT EXISTS (FROM columns WHERE table_id = dst_table AND lower(name) = lower(dst_column))
        THEN 'no_target_column' END AS fault
FROM column_edges WHERE fault IS NOT NULL"""

UNUSED_RAW_TABLES = f"""
WITH {STREAM_TARGETS_CTES}, {RELATIONS_CTES}, {_COLUMNS},
used AS (
    SELECT relation AS table_id FROM relations r JOIN dependencies ON parent = r.node_id
    JOIN build_nodes reader ON reader.node_id = child WHERE reader.kind <> 'test'
    UNION SELECT src_table FROM mappings WHERE src_table <> dst_table
    UNION SELECT src_table FROM ({VIEW_TABLE_LINEAGE}))
SELECT {dataset_urn("table_id")} AS dataset_urn, count(DISTINCT connection_id) AS connections
FROM stream_targets ANTI JOIN used USING (table_id) WHERE status = 'active' AND error IS NULL GROUP BY table_id"""
