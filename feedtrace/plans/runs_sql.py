"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`feedtrace.plans.runs`."""

from feedtrace.plans.shared_sql import TASKS_CTES, flow_urn, job_urn, week_start

_OUTCOME = """
    min(event_ts) FILTER (state = 'running') AS started_at, max(event_ts) FILTER (state <> 'running') AS ended_at,
    coalesce(last(state ORDER BY event_ts, event_id) FILTER (state <> 'running'), 'running') AS status"""
_EXECUTIONS = f"""
moves AS (SELECT DISTINCT * FROM run_events WHERE dag_id <> '' AND state IN ('running', 'success', 'failed')),
executions AS (
    SELECT dag_id, run_id, task_id, try_number, {_OUTCOME},
           floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms
    FROM moves GROUP BY dag_id, run_id, task_id, try_number)"""

TASK_EDGES = f"WITH {TASKS_CTES} SELECT * FROM task_pairs"

FLOW_TAGS = f"""
SELECT DISTINCT * FROM (SELECT {flow_urn("airflow", "dag_id")} AS flow_urn, unnest(tags) AS tag FROM dag_defs)
WHERE tag <> ''"""

_DAG = flow_urn("airflow", "dag_id")
SCHEDULER_METADATA_INGEST = f"""
WITH {TASKS_CTES}, {_EXECUTIONS}
SELECT entity_kind, urn, run_id, try_number, name, tags, upstreams, started_at, ended_at, status FROM (
    SELECT 'flow' AS entity_kind, {_DAG} AS urn, dag_id AS name,
           coalesce(array_to_string(list_sort(list_distinct(list_filter(tags, lambda t: t <> ''))), ';'), '') AS tags
    FROM dag_defs
    UNION ALL BY NAME
    SELECT 'job' AS entity_kind, {job_urn(_DAG, "task_id")} AS urn, task_id AS name,
           coalesce(string_agg(DISTINCT upstream, ';' ORDER BY upstream), '') AS upstreams
    FROM tasks
    LEFT JOIN (SELECT dag_id, downstream_task AS task_id, {job_urn(_DAG, "upstream_task")} AS upstream FROM task_pairs)
        USING (dag_id, task_id)
    GROUP BY dag_id, task_id
    UNION ALL BY NAME
    SELECT 'run' AS entity_kind, coalesce({job_urn(_DAG, "task_id")}, {_DAG}) AS urn, * FROM executions)"""

DAG_RUN_LISTENER = f"""
WITH {_EXECUTIONS}
SELECT event_id, {flow_urn("airflow", "dag_id")} AS flow_urn, run_id,
       if(state = 'running', 'START', 'COMPLETE') AS record_type,
       CASE state WHEN 'success' THEN 'SUCCESS' WHEN 'failed' THEN 'FAILURE' END AS result, event_ts
FROM moves WHERE task_id IS NULL AND NOT starts_with(lower(dag_id), 'tmp_')"""

RUN_INSTANCES = f"WITH {_EXECUTIONS} SELECT * FROM executions"

RUN_INSTANCES_STREAM = RUN_INSTANCES

SYNC_TIMEOUT_ALERTS = f"""
WITH {_EXECUTIONS}, {TASKS_CTES}
SELECT dag_id, run_id, task_id, try_number, started_at, ended_at, if(ended_at IS NULL, 'no_end', 'overran') AS reason
FROM executions JOIN sync_tasks USING (dag_id, task_id)
WHERE epoch_us(coalesce(ended_at, (SELECT max(event_ts) FROM run_events))) - epoch_us(started_at) > 3600e6"""

RUN_FAILURE_WINDOWS = f"""
WITH {_EXECUTIONS},
placed AS (SELECT *, epoch_us(event_ts) // 3600000000 - unnest(range(6)) AS hour FROM moves WHERE state <> 'running')
SELECT to_timestamp(hour * 3600) AS window_start, if(task_id IS NULL, 'dag', 'task') AS level, count(*) AS finished,
       count(*) FILTER (state = 'failed') AS failed, failed / finished AS failure_rate
FROM placed GROUP BY window_start, level"""

DAG_RELIABILITY = f"""
WITH {_EXECUTIONS},
dag_runs AS (
    SELECT dag_id, {week_start("min(event_ts)")} AS week_start, {_OUTCOME}
    FROM moves WHERE task_id IS NULL GROUP BY dag_id, run_id)
SELECT dag_id, week_start, count(*) AS runs, count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'running') AS unfinished,
       succeeded / nullif(succeeded + failed, 0) AS success_rate,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (ended_at >= started_at) AS mean_seconds
FROM dag_runs GROUP BY dag_id, week_start"""

FAILED_RUN_CAUSES = """
WITH run_ends AS (
    FROM run_events WHERE dag_id <> '' AND task_id IS NULL AND state IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY dag_id, run_id ORDER BY event_ts DESC, event_id DESC) = 1),
task_ends AS (
    FROM run_events WHERE task_id IS NOT NULL AND state IN ('success', 'failed', 'upstream_failed')
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id, task_id ORDER BY try_number DESC, event_ts DESC, event_id DESC) = 1)
SELECT dag_id, run_id, r.event_ts AS failed_at, count(*) FILTER (t.state = 'failed') AS failed_tasks,
       count(*) FILTER (t.state = 'upstream_failed') AS blocked_tasks,
       first(t.task_id ORDER BY t.event_ts, t.task_id) FILTER (t.state = 'failed') AS cause_task,
       first(t.try_number ORDER BY t.event_ts, t.task_id) FILTER (t.state = 'failed') AS cause_try
FROM run_ends r LEFT JOIN task_ends t USING (dag_id, run_id) WHERE r.state = 'failed' GROUP BY ALL"""

TASK_DURATION_ANOMALIES = f"""
WITH {_EXECUTIONS},
attempts AS (
    SELECT *, started_at < '2026-03-21 00:00:00+00' AS is_past FROM executions
    WHERE task_id IS NOT NULL AND status = 'success' AND ended_at >= started_at),
usual AS (
    SELECT dag_id, task_id, median(duration_ms::DOUBLE) AS median_ms, mad(duration_ms::DOUBLE) AS deviation
    FROM attempts WHERE is_past GROUP BY dag_id, task_id HAVING count(*) >= 5)
SELECT dag_id, run_id, task_id, try_number, duration_ms, median_ms,
       (duration_ms - median_ms) / (1.4826 * nullif(deviation, 0)) AS score,
       coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM attempts JOIN usual USING (dag_id, task_id) WHERE NOT is_past"""
