"""DuckDB reference queries for the exact results of :mod:`feedtrace.plans.catalog`."""

from feedtrace.plans.shared_sql import (
    CURRENT_RECORDS_CTES,
    dataset_urn,
    is_json_object,
    extract_json_string,
    extract_json_strings,
)

_FIELDS = "[^,()]+,[^,()]+,[^,()]+"
_IDENTITIES = rf"""
kinds AS (
    SELECT DISTINCT urn, CASE
        WHEN regexp_full_match(urn, 'urn:li:dataFlow:\({_FIELDS}\)') THEN 'flow'
        WHEN regexp_full_match(urn, 'urn:li:dataJob:\(urn:li:dataFlow:\({_FIELDS}\),[^,()]+\)') THEN 'job'
        WHEN regexp_full_match(urn, 'urn:li:dataset:\(urn:li:dataPlatform:{_FIELDS}\)') THEN 'dataset' END AS kind
    FROM change_log),
pieces AS (
    SELECT *, CASE WHEN kind IS NOT NULL THEN regexp_split_to_array(urn, '[,()]')[if(kind = 'job', 3, 2):] END AS fields
    FROM kinds),
identities AS (
    SELECT urn, kind IS NOT NULL AS is_valid, kind,
           if(kind = 'dataset', fields[1][len('urn:li:dataPlatform:') + 1:], fields[1]) AS platform,
           fields[2] AS name, fields[3] AS env, if(kind = 'job', fields[5], NULL) AS job_id,
           if(kind = 'job', regexp_extract(urn, 'urn:li:dataFlow:\([^)]*\)'), NULL) AS parent_urn
    FROM pieces)"""

_SCHEMA_FIELDS = f"""{CURRENT_RECORDS_CTES},
field_lists AS (
    SELECT urn, version_no, json_extract(payload, '$.fields[*]') AS entries FROM versions WHERE aspect = 'schema'),
schema_fields AS (
    SELECT urn, version_no, {extract_json_string("entry", "$.name")} AS field_name, {extract_json_string("entry", "$.type")} AS field_type
    FROM (SELECT urn, version_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM field_lists)
    WHERE field_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY urn, version_no, field_name ORDER BY place) = 1)"""

CHANGE_STREAM_PUBLISH = "SELECT urn AS message_key, seq, urn, aspect, payload, emitted_at, producer FROM change_log"

CURRENT_METADATA = f"WITH {CURRENT_RECORDS_CTES} SELECT urn, aspect, payload, emitted_at, seq, producer FROM current_records"

CHANGE_STREAM_CONSUME = CURRENT_METADATA

METADATA_UPSERT = f"""
WITH {CURRENT_RECORDS_CTES},
stored AS (
    SELECT urn, aspect, arg_min(payload, version_no) AS old_payload, min(version_no) AS old_version
    FROM versions WHERE emitted_at < '2026-03-16 00:00:00+00' GROUP BY urn, aspect)
SELECT urn, aspect, payload, emitted_at, seq,
       CASE WHEN old_version IS NULL THEN 'inserted' WHEN old_version = 1 THEN 'kept'
            WHEN old_payload = payload THEN 'unchanged' ELSE 'updated' END AS action
FROM current_records LEFT JOIN stored USING (urn, aspect)"""

RETAIN_VERSIONS = f"""
WITH {CURRENT_RECORDS_CTES}
SELECT urn, aspect, version_no, seq, emitted_at, payload FROM versions WHERE version_no <= 3"""

INGESTION_REPORT = f"""
WITH records AS (
    SELECT *, CASE WHEN starts_with(urn, 'urn:li:dataFlow:') THEN 'flow'
                   WHEN starts_with(urn, 'urn:li:dataJob:') THEN 'job'
                   WHEN starts_with(urn, 'urn:li:dataset:') THEN 'dataset' ELSE 'other' END AS kind
    FROM change_log)
SELECT producer, coalesce(kind, 'total') AS entity_kind, count(*) AS records, count(DISTINCT seq) AS distinct_records,
       count(DISTINCT urn) AS entities, count(*) FILTER (NOT {is_json_object("payload")}) AS undecodable
FROM records GROUP BY producer, ROLLUP (kind)"""

SPLIT_URNS = f"WITH {_IDENTITIES} SELECT * FROM identities"

BROWSE_COUNTS = f"""
WITH {_IDENTITIES},
paths AS (
    SELECT env, kind,
           [platform] || CASE kind WHEN 'dataset' THEN array_pop_back(string_split(name, '.')) WHEN 'job' THEN [name]
                         ELSE [] END AS folders
    FROM identities WHERE is_valid)
SELECT env, depth, array_to_string(folders[:depth], '/') AS browse_path, count(*) FILTER (kind = 'flow') AS flows,
       count(*) FILTER (kind = 'job') AS jobs, count(*) FILTER (kind = 'dataset') AS datasets
FROM (SELECT *, generate_subscripts(folders, 1)::INT AS depth FROM paths) GROUP BY ALL"""

ENTITY_PROFILES = f"""
WITH {_SCHEMA_FIELDS},
pages AS (
    SELECT urn, max(payload) FILTER (aspect = 'info') AS info, max(payload) FILTER (aspect = 'tags') AS labels,
           max(payload) FILTER (aspect = 'lineage') AS lineage, max(emitted_at) AS updated_at
    FROM current_records GROUP BY urn)
SELECT urn, {extract_json_string("info", "$.name")} AS name, {extract_json_string("info", "$.description")} AS description,
       {extract_json_string("info", "$.owner")} AS owner,
       coalesce(array_to_string(list_sort({extract_json_strings("labels", "$.tags")}), ','), '') AS tags,
       (SELECT count(*) FROM schema_fields f WHERE f.urn = pages.urn AND version_no = 1)::INT AS field_count,
       len({extract_json_strings("lineage", "$.upstreams")})::INT AS upstream_count,
       len({extract_json_strings("lineage", "$.outlets")})::INT AS outlet_count, updated_at
FROM pages"""

SCHEMA_DRIFT = f"""
WITH {_SCHEMA_FIELDS},
earlier AS (SELECT * REPLACE (version_no - 1 AS version_no) FROM schema_fields),
compared AS (
    SELECT urn, version_no, field_name, earlier.field_type AS old_type, later.field_type AS new_type,
           CASE WHEN earlier.urn IS NULL THEN 'added' WHEN later.urn IS NULL THEN 'dropped'
                WHEN old_type IS DISTINCT FROM new_type THEN 'retyped' END AS change
    FROM earlier FULL JOIN schema_fields later USING (urn, version_no, field_name)),
successors AS (FROM versions WHERE aspect = 'schema' QUALIFY version_no < max(version_no) OVER (PARTITION BY urn))
SELECT seq, field_name, urn, emitted_at, change, old_type, new_type
FROM compared JOIN successors USING (urn, version_no) WHERE change IS NOT NULL"""

CATALOG_COVERAGE = f"""
WITH {CURRENT_RECORDS_CTES}
SELECT project, dataset, count(*) AS table_count, count(urn) AS cataloged,
       count(nullif({extract_json_string("payload", "$.description")}, '')) AS described,
       count(nullif({extract_json_string("payload", "$.owner")}, '')) AS owned, cataloged / table_count AS cataloged_share
FROM warehouse_tables LEFT JOIN current_records ON urn = {dataset_urn("table_id")} AND aspect = 'info'
GROUP BY project, dataset"""
