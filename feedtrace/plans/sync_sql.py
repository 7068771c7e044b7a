"""DuckDB SQL equivalents of the plans in :mod:`feedtrace.plans.sync`."""

from feedtrace.plans.shared_sql import (
    REGISTRATIONS_CTES,
    STREAM_TARGETS_CTES,
    TASKS_CTES,
    flow_urn,
    is_json_object,
    job_urn,
    extract_json_string,
)

_FIELD = "[^,()]+"
_MANIFESTS = rf"""
documents AS (SELECT manifest_id, if({is_json_object("body")}, body, NULL) AS body FROM sync_manifests),
heads AS (
    SELECT manifest_id, {extract_json_string("body", "$.workspace.id")} AS workspace_id,
           {extract_json_string("body", "$.workspace.name")} AS flow_id,
           {extract_json_string("body", "$.workspace.base_url")} AS base_url, {extract_json_string("body", "$.environment")} AS environment,
           coalesce(json_type(body, '$.connections'), 'ARRAY') = 'ARRAY' AS is_list,
           json_extract(body, '$.connections[*]') AS entries
    FROM documents),
declarations AS (
    SELECT manifest_id, connection_no, {extract_json_string("entry", "$.id")} AS connection_id,
           {extract_json_string("entry", "$.name")} AS job_name,
           {extract_json_string("entry", "$.upstream_datajob")} AS upstream_urn,
           {extract_json_string("entry", "$.downstream_dataset")} AS outlet_urn
    FROM (SELECT manifest_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS connection_no
        FROM heads)),
valid AS (
    FROM heads
    WHERE is_list AND workspace_id IS NOT NULL AND base_url IS NOT NULL
      AND regexp_full_match(flow_id, '{_FIELD}') AND regexp_full_match(environment, '{_FIELD}')
      AND manifest_id NOT IN (
          SELECT manifest_id FROM declarations
          WHERE (job_name IS NOT NULL AND regexp_full_match(connection_id, '{_FIELD}')
                 AND regexp_full_match(
                     upstream_urn, 'urn:li:dataJob:\(urn:li:dataFlow:\({_FIELD},{_FIELD},{_FIELD}\),{_FIELD}\)')
                 AND regexp_full_match(outlet_urn, 'urn:li:dataset:\(urn:li:dataPlatform:{_FIELD},{_FIELD},{_FIELD}\)')
                ) IS NOT TRUE))"""

CONNECTION_INVENTORY = f"""
WITH {STREAM_TARGETS_CTES}
SELECT c.connection_id, coalesce(stream_no, 0) AS stream_no, c.name AS connection_name, c.status, c.prefix,
       entry.name AS stream_name, entry.sync_mode, entry.destination_object_name, entry.namespace AS stream_namespace,
       w.name AS workspace_name, s.name AS source_name, s.connector_type AS source_type,
       {extract_json_string("s.configuration", "$.url")} AS source_url, d.* EXCLUDE (destination_id)
FROM sync_connections c LEFT JOIN stream_entries e ON e.connection_id = c.connection_id
LEFT JOIN sync_resources w ON w.resource_id = c.workspace_id AND w.kind = 'workspace'
LEFT JOIN sync_resources s ON s.resource_id = c.source_id AND s.kind = 'source'
LEFT JOIN destinations d ON d.destination_id = c.destination_id"""

STREAM_TABLES = f"WITH {STREAM_TARGETS_CTES} SELECT connection_id, stream_no, table_id, error FROM stream_targets"

WORKSPACE_SLUGS = f"""
WITH {REGISTRATIONS_CTES}
SELECT *, count(*) OVER (PARTITION BY slug) AS workspaces,
       CASE WHEN slug = '' THEN 'empty' WHEN workspaces > 1 THEN 'collision' ELSE 'ok' END AS status
FROM slugs"""

TABLE_WRITE_CONFLICTS = f"""
WITH {STREAM_TARGETS_CTES}
SELECT table_id, count(*) AS streams, count(DISTINCT connection_id) AS connections,
       count(DISTINCT workspace_id) AS workspaces,
       count(*) FILTER (sync_mode = 'full_refresh_overwrite') AS overwriting_streams,
       min(connection_id) AS first_connection_id
FROM stream_targets WHERE status = 'active' AND table_id IS NOT NULL GROUP BY table_id HAVING count(*) > 1"""

VALIDATE_BINDINGS = f"""
WITH {REGISTRATIONS_CTES}
SELECT binding_id, server_url, environment, errors, errors = '' AS is_valid FROM checked"""

SYNC_LINEAGE_INGEST = f"""
WITH {REGISTRATIONS_CTES}
SELECT binding_id, status, flow_urn, job_urn, job_name, url, upstream_urn, outlet_urn
FROM jobs LEFT JOIN outlets USING (connection_id)
UNION ALL BY NAME
SELECT binding_id, status FROM resolved WHERE status <> 'ok'"""

SYNC_CHANGE_RECORDS = f"""
WITH {REGISTRATIONS_CTES},
written AS (SELECT connection_id, list(outlet_urn ORDER BY outlet_urn) AS urns FROM outlets GROUP BY connection_id)
SELECT binding_id, unnest([flow_urn, flow_urn, job_urn, job_urn, job_urn]) AS urn,
       unnest(['info', 'tags', 'info', 'lineage', 'tags']) AS aspect,
       unnest(['flow', 'flow', 'job', 'job', 'job']) AS entity_kind,
       unnest([json_object('name', slug), json_object('tags', []), json_object('name', job_name, 'url', url),
               json_object('upstreams', [upstream_urn], 'outlets', coalesce(urns, [])),
               json_object('tags', [])])::VARCHAR AS payload,
       unnest([0, 0, 0, 1 + coalesce(len(urns), 0), 0])::INT AS edge_count
FROM jobs LEFT JOIN written USING (connection_id)"""

FLOW_ENTITIES = f"WITH {REGISTRATIONS_CTES} SELECT DISTINCT flow_urn AS urn, 'flow' AS kind, slug AS name FROM jobs"

JOB_ENTITIES = f"""
WITH {REGISTRATIONS_CTES}
SELECT job_urn AS urn, 'job' AS kind, job_name AS name, flow_urn AS parent_urn, url
FROM jobs QUALIFY binding_id = max(binding_id) OVER (PARTITION BY job_urn)"""

MANIFEST_LINEAGE_EMIT = f"""
WITH {_MANIFESTS}
SELECT manifest_id, coalesce(connection_no, 0) AS connection_no, true AS is_valid,
       {flow_urn("airbyte", "flow_id", "environment")} AS flow_urn, {job_urn("flow_urn", "connection_id")} AS job_urn,
       job_name, base_url || '/workspaces/' || workspace_id || '/connections/' || connection_id AS url,
       upstream_urn, outlet_urn
FROM valid LEFT JOIN declarations USING (manifest_id)
UNION ALL BY NAME
SELECT manifest_id, 0 AS connection_no, false AS is_valid FROM documents ANTI JOIN valid USING (manifest_id)"""

MANIFEST_DRIFT = f"""
WITH {STREAM_TARGETS_CTES}, {_MANIFESTS}
SELECT manifest_id, connection_no, d.connection_id, d.outlet_urn AS declared_urn,
       CASE WHEN d.connection_id NOT IN (SELECT connection_id FROM sync_connections) THEN 'unknown_connection'
            WHEN bool_or(o.outlet_urn = d.outlet_urn) THEN 'confirmed' ELSE 'stale' END AS status,
       (count(*) FILTER (o.outlet_urn <> d.outlet_urn))::INT AS other_outlets
FROM valid JOIN declarations d USING (manifest_id) LEFT JOIN outlets o ON o.connection_id = d.connection_id
GROUP BY manifest_id, connection_no, d.connection_id, d.outlet_urn"""

SYNC_TASK_COVERAGE = f"""
WITH {TASKS_CTES},
named AS (
    SELECT airflow_dag AS dag_id, airflow_task AS task_id, binding_id, airbyte_connection_id
    FROM sync_bindings WHERE airflow_dag IS NOT NULL AND airflow_task IS NOT NULL)
SELECT dag_id, task_id, count(binding_id) AS bindings, count(DISTINCT airbyte_connection_id) AS connections,
       CASE WHEN bindings = 0 THEN 'unbound' WHEN count(sync_tasks.task_id) = 0 THEN 'dangling'
           ELSE 'linked' END AS status
FROM sync_tasks FULL JOIN named USING (dag_id, task_id) GROUP BY 1, 2"""

RAW_TABLE_FRESHNESS = f"""
WITH {REGISTRATIONS_CTES}
SELECT outlet_urn AS dataset_urn, count(DISTINCT [airflow_dag, airflow_task]) AS tasks,
       max(event_ts) AS last_success_at,
       CASE WHEN last_success_at IS NULL THEN 'never'
            WHEN (SELECT epoch_us(max(event_ts)) FROM run_events) - epoch_us(last_success_at) > 72 * 3600e6 THEN 'stale'
            ELSE 'fresh' END AS status
FROM jobs JOIN outlets USING (connection_id)
LEFT JOIN run_events ON dag_id = airflow_dag AND task_id = airflow_task AND state = 'success'
GROUP BY outlet_urn"""
