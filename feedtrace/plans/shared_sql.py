"""SQL expression builders and CTEs shared across the DuckDB query modules."""


def is_json_object(text: str) -> str:
    """Return SQL that checks whether ``text`` is a JSON object."""
    return f"(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END)"


def extract_json_string(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or null if there is none."""
    value_expr = f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"
    return f"(CASE WHEN json_valid({document}) THEN {value_expr} END)"


def extract_json_strings(document: str, path: str) -> str:
    """Return SQL that extracts the distinct strings from the JSON array at ``path``."""
    array_expr = f"coalesce(CASE WHEN json_valid({document}) THEN json_extract({document}, '{path}[*]') END, [])"
    return f"list_distinct(list_transform({array_expr}, lambda entry: {extract_json_string('entry', '$')}))"


def dataset_urn(table_id: str) -> str:
    """Return SQL that builds the URN of a warehouse table."""
    return (
        f"('urn:li:dataset:(urn:li:dataPlatform:bigquery,' || {table_id} || ',PROD)')"
    )


def flow_urn(platform: str, flow_id: str, environment: str = "'prod'") -> str:
    """Return SQL that builds the URN of a flow."""
    return (
        f"('urn:li:dataFlow:({platform},' || {flow_id} || ',' || {environment} || ')')"
    )


def job_urn(parent_urn: str, job_id: str) -> str:
    """Return SQL that builds the URN of a job from its parent flow's URN and the job ID."""
    return f"('urn:li:dataJob:(' || {parent_urn} || ',' || {job_id} || ')')"


def week_start(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to the Monday of its UTC week."""
    return f"date_trunc('week', {timestamp} AT TIME ZONE 'UTC')::DATE"


ARTICLE_MODELS_CTES = """
article_items AS (SELECT * FROM raw_items WHERE table_name IN ('frontpage_items', 'newest_items')),
staged AS (
    SELECT if(table_name = 'frontpage_items', 'stg_hot_articles', 'stg_newest_articles') AS model,
           md5(coalesce(guid, '_dbt_utils_surrogate_key_null_')) AS uid, title, author AS username, guid AS url,
           link AS redirect_url, published AS published_at, extracted_at
    FROM article_items),
dim AS (SELECT DISTINCT * EXCLUDE (model, extracted_at) FROM staged),
model_rows AS (SELECT * EXCLUDE (extracted_at) FROM staged UNION ALL SELECT 'dim_articles', * FROM dim)"""

CURRENT_RECORDS_CTES = f"""
versions AS (
    SELECT *, row_number() OVER (PARTITION BY urn, aspect ORDER BY emitted_at DESC, seq DESC)::INT AS version_no
    FROM (SELECT DISTINCT * FROM change_log WHERE {is_json_object("payload")})),
current_records AS (SELECT * EXCLUDE (version_no) FROM versions WHERE version_no = 1)"""

RELATIONS_CTES = f"""
node_schemas AS (
    SELECT *, CASE
        WHEN kind = 'source' OR (layer IS NULL AND custom_schema IS NULL) THEN dataset
        WHEN layer IS NULL THEN trim(custom_schema, E' \\t\\r\\n')
        ELSE trim(if(target_name = 'prod', '', 'tmp_')
                  || if(layer = 'core', dataset, coalesce(staging_dataset, 'stg_' || dataset)), E' \\t\\r\\n')
        END AS schema_name
    FROM build_nodes WHERE kind IN ('model', 'source', 'seed', 'snapshot')),
relations AS (
    SELECT *, project || '.' || schema_name || '.' || name AS relation, {dataset_urn("relation")} AS dataset_urn
    FROM node_schemas),
dependencies AS (
    SELECT DISTINCT * FROM (SELECT unnest(depends_on) AS parent, node_id AS child FROM build_nodes)
    WHERE parent IS NOT NULL),
table_edges AS (
    SELECT parent AS src_node, child AS dst_node, s.dataset_urn AS src_urn, d.dataset_urn AS dst_urn
    FROM dependencies JOIN relations s ON s.node_id = parent JOIN relations d ON d.node_id = child)"""

STREAM_TARGETS_CTES = f"""
destinations AS (
    SELECT resource_id AS destination_id, name AS destination_name, connector_type AS destination_type,
           {extract_json_string("configuration", "$.project_id")} AS project_id,
           {extract_json_string("configuration", "$.dataset_id")} AS dataset_id,
           {extract_json_string("configuration", "$.dataset_location")} AS dataset_location
    FROM sync_resources WHERE kind = 'destination'),
stream_entries AS (
    SELECT * FROM (SELECT *, unnest(streams) AS entry, generate_subscripts(streams, 1)::INT AS stream_no
                   FROM sync_connections)
    WHERE entry IS NOT NULL),
stream_names AS (
    SELECT *, coalesce(nullif(entry.name, ''), entry.destination_object_name, '') AS own_name,
           project_id || '.' || dataset_id || '.' || coalesce(prefix, '') || own_name AS full_name
    FROM stream_entries LEFT JOIN destinations USING (destination_id)),
stream_targets AS (
    SELECT connection_id, workspace_id, status, stream_no, entry.sync_mode,
           CASE WHEN full_name IS NULL THEN 'no_destination' WHEN own_name = '' THEN 'nameless'
                WHEN regexp_matches(full_name, '[,()]') THEN 'bad_name' END AS error,
           if(error IS NULL, full_name, NULL) AS table_id
    FROM stream_names),
outlets AS (
    SELECT DISTINCT connection_id, {dataset_urn("table_id")} AS outlet_urn
    FROM stream_targets WHERE table_id IS NOT NULL)"""

REGISTRATIONS_CTES = rf"""{STREAM_TARGETS_CTES},
slugs AS (
    SELECT resource_id AS workspace_id,
           trim(regexp_replace(lower(strip_accents(name)), '[^a-z0-9]+', '-', 'g'), '-') AS slug
    FROM sync_resources WHERE kind = 'workspace'),
defaulted AS (
    SELECT * REPLACE (coalesce(environment, 'prod') AS environment),
           coalesce(airbyte_server_url, 'https://api.airbyte.com/v1') AS server_url
    FROM sync_bindings),
faults AS (
    SELECT binding_id, if(value IS NULL, 'missing:', 'bad:') || key AS fault
    FROM defaulted
    UNPIVOT INCLUDE NULLS (value FOR key IN (airflow_dag, airflow_task, airbyte_connection_id, environment))
    WHERE value IS NULL OR value = '' OR regexp_matches(value, '[,()]')
    UNION SELECT binding_id, 'bad:airbyte_server_url' FROM defaulted WHERE NOT regexp_matches(server_url, '^https?://')
    UNION SELECT binding_id, 'unknown:' || unnest(extra_keys) FROM defaulted),
checked AS (
    SELECT *, (SELECT coalesce(string_agg(fault, ';' ORDER BY fault), '') FROM faults f
               WHERE f.binding_id = d.binding_id) AS errors
    FROM defaulted d),
resolved AS (
    SELECT b.*, c.connection_id, c.workspace_id, slug, CASE
        WHEN errors <> '' THEN 'invalid' WHEN c.connection_id IS NULL THEN 'no_connection'
        WHEN project_id IS NULL OR dataset_id IS NULL THEN 'no_destination'
        WHEN coalesce(slug, '') = '' THEN 'no_workspace' ELSE 'ok' END AS status
    FROM checked b LEFT JOIN sync_connections c ON c.connection_id = airbyte_connection_id
    LEFT JOIN destinations USING (destination_id) LEFT JOIN slugs USING (workspace_id)),
jobs AS (
    SELECT *, {flow_urn("airbyte", "slug", "environment")} AS flow_urn,
           {job_urn("flow_urn", "connection_id")} AS job_urn,
           airflow_task AS job_name,
           regexp_replace(regexp_extract(server_url, '^https?://[^/?#]*'), '//.*@', '//')
               || '/workspaces/' || workspace_id || '/connections/' || connection_id AS url,
           {job_urn(flow_urn("airflow", "airflow_dag", "environment"), "airflow_task")} AS upstream_urn
    FROM resolved WHERE status = 'ok')"""

TASKS_CTES = """
tasks AS (SELECT * FROM (SELECT dag_id, unnest(tasks, recursive := true) FROM dag_defs) WHERE task_id IS NOT NULL),
sync_tasks AS (SELECT DISTINCT dag_id, task_id FROM tasks WHERE task_type = 'sync'),
task_pairs AS (
    SELECT DISTINCT a.dag_id, a.task_id AS upstream_task, b.task_id AS downstream_task
    FROM tasks a JOIN tasks b ON a.dag_id = b.dag_id AND b.stage = a.stage::BIGINT + 1)"""
