"""DuckDB reference queries for the exact results of :mod:`feedtrace.plans.lineage`."""

from feedtrace.plans.shared_sql import (
    CURRENT_RECORDS_CTES,
    REGISTRATIONS_CTES,
    RELATIONS_CTES,
    TASKS_CTES,
    flow_urn,
    job_urn,
    extract_json_strings,
)

_GRAPH = f"""{CURRENT_RECORDS_CTES},
declared AS (
    SELECT urn AS owner_urn, unnest({extract_json_strings("payload", "$.upstreams")}) AS src, urn AS dst, 'consumes' AS kind,
           version_no
    FROM versions WHERE aspect = 'lineage'
    UNION ALL
    SELECT urn, urn, unnest({extract_json_strings("payload", "$.outlets")}), 'produces', version_no FROM versions
    WHERE aspect = 'lineage'),
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM declared WHERE version_no = 1),
tagged AS (SELECT urn, unnest({extract_json_strings("payload", "$.tags")}) AS tag FROM current_records WHERE aspect = 'tags'),
vertices AS (SELECT urn FROM change_log UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

_DISTANCES = """
distances (origin, target, depth) USING KEY (origin, target) AS (
    SELECT urn, urn, 0 FROM vertices
    UNION ALL
    SELECT DISTINCT d.origin, dst, d.depth + 1 FROM distances d JOIN edges ON src = d.target
    ANTI JOIN recurring.distances seen ON seen.origin = d.origin AND seen.target = dst)"""

_TOOL_EDGES = f"""{REGISTRATIONS_CTES}, {RELATIONS_CTES},
edges AS MATERIALIZED (
    SELECT upstream_urn AS src, job_urn AS dst, 'consumes' AS kind FROM jobs
    UNION SELECT job_urn, outlet_urn, 'produces' FROM jobs JOIN outlets USING (connection_id)
    UNION SELECT src_urn, dst_urn, 'derives' FROM table_edges)"""

END_TO_END_LINEAGE = f"""
WITH {_TOOL_EDGES}, {TASKS_CTES}
SELECT * FROM edges
UNION
SELECT {job_urn(flow_urn("airflow", "dag_id"), "upstream_task")},
       {job_urn(flow_urn("airflow", "dag_id"), "downstream_task")}, 'precedes'
FROM task_pairs"""

TASK_DATASET_REACH = f"""
WITH RECURSIVE {_TOOL_EDGES}, vertices AS (SELECT DISTINCT src AS urn FROM edges WHERE kind = 'consumes'), {_DISTANCES}
SELECT origin AS task_urn, target AS dataset_urn, depth AS hops FROM distances
WHERE starts_with(target, 'urn:li:dataset:')"""

LINEAGE_GRAPH_STREAM = (
    f"WITH {_GRAPH} SELECT owner_urn, src, dst, kind FROM declared WHERE version_no = 1"
)

DIFF_EDGES = f"""
WITH {_GRAPH},
old_versions AS (
    SELECT urn AS owner_urn, min(version_no) AS version_no FROM versions
    WHERE aspect = 'lineage' AND emitted_at < '2026-03-16 00:00:00+00' GROUP BY urn),
old_edges AS (SELECT src, dst FROM declared JOIN old_versions USING (owner_urn, version_no))
SELECT *, 'added' AS change FROM (FROM edges EXCEPT FROM old_edges)
UNION ALL SELECT *, 'removed' FROM (FROM old_edges EXCEPT FROM edges)
UNION ALL SELECT *, 'kept' FROM (FROM old_edges INTERSECT FROM edges)"""

LINEAGE_DESCENDANTS = f"""
WITH RECURSIVE {_GRAPH}, {_DISTANCES}
SELECT origin AS start_urn, target AS urn, depth FROM distances JOIN tagged ON tagged.urn = origin
WHERE tag = 'deprecated'"""

LINEAGE_ANCESTORS = f"""
WITH RECURSIVE {_GRAPH}, {_DISTANCES}
SELECT target AS start_urn, origin AS urn, depth, origin NOT IN (SELECT dst FROM edges WHERE src <> dst) AS is_root
FROM distances JOIN tagged ON tagged.urn = target WHERE tag = 'certified'"""

TAG_PROPAGATION = f"""
WITH RECURSIVE {_GRAPH}, {_DISTANCES}
SELECT target AS urn, tag, depth, origin AS origin_urn FROM distances JOIN tagged ON tagged.urn = origin
WHERE tag <> '' QUALIFY row_number() OVER (PARTITION BY target, tag ORDER BY depth, origin) = 1"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
links AS (FROM edges UNION SELECT dst, src FROM edges),
islands (urn, component) USING KEY (urn) AS (
    SELECT urn, urn FROM vertices
    UNION ALL
    SELECT dst, min(i.component) FROM islands i JOIN links ON src = i.urn
    JOIN recurring.islands known ON known.urn = dst
    WHERE i.component < known.component GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM islands"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_GRAPH}, {_DISTANCES},
mutual AS (
    SELECT there.origin AS urn, min(there.target) AS cycle_id, count(*) AS cycle_size
    FROM distances there JOIN distances back ON back.origin = there.target AND back.target = there.origin GROUP BY urn),
marked AS (SELECT *, urn IN (SELECT src FROM edges WHERE src = dst) AS has_self_loop FROM mutual)
SELECT * FROM marked WHERE cycle_size > 1 OR has_self_loop"""

LINEAGE_RANK = f"""
WITH RECURSIVE {_GRAPH},
links AS (SELECT *, count(*) OVER (PARTITION BY dst) AS feeders FROM edges WHERE src <> dst),
ends AS (SELECT src AS urn FROM links UNION SELECT dst FROM links),
scores AS (
    SELECT urn, 1::DOUBLE AS score, 0::BIGINT AS consumers, 0 AS iteration FROM ends
    UNION ALL
    SELECT own.urn, 0.15 + 0.85 * coalesce(sum(fed.score / feeders), 0), count(dst), own.iteration + 1
    FROM scores own LEFT JOIN links ON src = own.urn LEFT JOIN scores fed ON fed.urn = dst
    WHERE own.iteration < 20 GROUP BY own.urn, own.iteration)
SELECT urn, score, consumers FROM scores WHERE iteration = 20"""
