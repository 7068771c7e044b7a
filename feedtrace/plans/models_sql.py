"""DuckDB SQL equivalents of the plans in :mod:`feedtrace.plans.models`."""

from feedtrace.plans.shared_sql import RELATIONS_CTES

_RESULTS = "results AS (SELECT DISTINCT * FROM build_results)"
_KNOWN = f"{RELATIONS_CTES}, known AS (FROM dependencies WHERE parent IN (SELECT node_id FROM build_nodes))"

MODEL_METADATA_INGEST = f"""
WITH {_KNOWN}, {_RESULTS},
runs AS (
    SELECT node_id, count(*) AS run_count, last(status ORDER BY finished_at, invocation_id) AS last_status,
           max(finished_at) AS last_finished_at
    FROM results GROUP BY node_id)
SELECT node_id, n.kind, n.description, dataset_urn,
       'https://git.example/data/models/blob/master/dbt/' || n.path AS code_url,
       (SELECT count(*) FROM known WHERE child = n.node_id)::INT AS upstream_count,
       if(table_id IS NULL, NULL, coalesce(list_count([c.name FOR c IN table_columns]), 0))::INT AS column_count,
       coalesce(run_count, 0) AS run_count, last_status, last_finished_at
FROM build_nodes n LEFT JOIN relations USING (node_id) LEFT JOIN runs USING (node_id)
LEFT JOIN warehouse_tables ON table_id = relation
WHERE n.kind IN ('model', 'source', 'seed', 'snapshot', 'test')"""

MODEL_RELATIONS = (
    f"WITH {RELATIONS_CTES} SELECT node_id, schema_name, relation FROM relations"
)

TABLE_LINEAGE = f"WITH {RELATIONS_CTES} SELECT * FROM table_edges"

DOCUMENT_COLUMNS = f"""
WITH {RELATIONS_CTES},
declared AS (
    SELECT node_id, lower(c.name) AS column_name, c.description, c.data_type AS declared_type
    FROM (SELECT node_id, unnest(declared_columns) AS c, generate_subscripts(declared_columns, 1) AS place
        FROM relations)
    WHERE c.name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY node_id, column_name ORDER BY place) = 1),
actual AS (
    SELECT node_id, lower(c.name) AS column_name, c.data_type AS actual_type
    FROM (SELECT node_id, unnest(table_columns) AS c, generate_subscripts(table_columns, 1) AS place
          FROM relations JOIN warehouse_tables ON table_id = relation)
    WHERE c.name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY node_id, column_name ORDER BY place) = 1)
SELECT node_id, column_name, description, declared_type, actual_type,
       CASE WHEN declared.node_id IS NULL THEN 'undeclared' WHEN actual.node_id IS NULL THEN 'missing'
            WHEN lower(declared_type) <> lower(actual_type) THEN 'type_differs' ELSE 'ok' END AS status
FROM declared FULL JOIN actual USING (node_id, column_name)"""

APPLY_META_MAPPING = f"""
WITH {RELATIONS_CTES}, entries AS (SELECT node_id, unnest(meta, recursive := true) FROM relations)
SELECT node_id, 'add_tag' AS action, 'pii' AS target FROM entries WHERE name = 'has_pii' AND lower(value) = 'true'
UNION SELECT node_id, 'add_tag', 'tier_' || value FROM entries WHERE name = 'tier' AND value IN ('1', '2', '3')
UNION SELECT node_id, 'add_owner', value FROM entries WHERE name = 'owner' AND value <> ''"""

MODEL_TEST_COVERAGE = f"""
WITH {RELATIONS_CTES},
checks AS (
    SELECT parent AS node_id, count(*) AS tests, list(lower(test_column)) AS tested,
           list(lower(test_column)) FILTER (test_type = 'unique') AS unique_columns,
           list(lower(test_column)) FILTER (test_type = 'not_null') AS filled_columns
    FROM dependencies JOIN build_nodes ON build_nodes.node_id = child WHERE kind = 'test' GROUP BY parent),
models AS (
    SELECT node_id, list_distinct([lower(c.name) FOR c IN coalesce(declared_columns, [])]) AS names
    FROM build_nodes WHERE kind = 'model')
SELECT node_id, coalesce(tests, 0) AS tests, len(names)::INT AS declared,
       len(list_intersect(names, coalesce(tested, [])))::INT AS covered,
       coalesce(list_has_any(unique_columns, filled_columns), false) AS has_tested_key
FROM models LEFT JOIN checks USING (node_id)"""

TEST_OUTCOMES = f"""
WITH {RELATIONS_CTES}, {_RESULTS}
SELECT invocation_id, r.node_id AS test_id, parent AS tested_node, t.test_type, t.test_column, dataset_urn,
       status, failures, finished_at
FROM results r LEFT JOIN build_nodes t ON t.node_id = r.node_id LEFT JOIN dependencies ON child = r.node_id
LEFT JOIN relations ON relations.node_id = parent
WHERE starts_with(r.node_id, 'test.')"""

MODEL_PERFORMANCE = f"""
WITH {_RESULTS}, timed AS (SELECT *, if(status = 'skipped', NULL, execution_ms) AS ms FROM results)
SELECT node_id, count(status) AS runs, count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'skipped') AS skips,
       sum(ms)::BIGINT AS total_ms, avg(ms) AS mean_ms, max(ms) AS max_ms,
       last(status ORDER BY finished_at, invocation_id) AS last_status
FROM build_nodes LEFT JOIN timed USING (node_id) WHERE kind = 'model' GROUP BY node_id"""

FLAKY_TESTS = f"""
WITH {_RESULTS},
verdicts AS (
    SELECT node_id, status, row_number() OVER (PARTITION BY node_id ORDER BY finished_at, invocation_id) AS place,
           place - row_number() OVER (PARTITION BY node_id, status ORDER BY finished_at, invocation_id) AS island
    FROM results WHERE starts_with(node_id, 'test.') AND status IN ('pass', 'fail')),
streaks AS (SELECT node_id, status, count(*) AS n, max(place) AS ends_at FROM verdicts GROUP BY node_id, status, island)
SELECT node_id, sum(n)::BIGINT AS runs, (sum(n) FILTER (status = 'fail'))::BIGINT AS fails, count(*) - 1 AS flips,
       max(n) FILTER (status = 'fail') AS longest_fail_streak, arg_max(status, ends_at) AS last_status
FROM streaks GROUP BY node_id HAVING flips >= 2"""

BUILD_TIME_MODEL = f"""
WITH {_RESULTS},
points AS (
    SELECT materialization, bytes_processed, ln(bytes_processed) AS x, ln(execution_ms) AS y
    FROM results JOIN build_nodes USING (node_id)
    WHERE status IN ('success', 'pass') AND execution_ms > 0 AND bytes_processed > 0),
lines AS (
    SELECT materialization, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY materialization HAVING count(DISTINCT bytes_processed) > 1)
SELECT materialization, count(*) AS samples, intercept, slope, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM points JOIN lines USING (materialization) GROUP BY materialization, intercept, slope"""

MODEL_SELECTION = f"""
WITH RECURSIVE {_KNOWN},
selectors (selector, folder, upward) AS (
    VALUES ('+models/staging', 'models/staging/', true), ('models/staging+', 'models/staging/', false),
           ('+models/core', 'models/core/', true)),
moves AS (
    SELECT true AS upward, child AS src, parent AS dst FROM known UNION ALL SELECT false, parent, child FROM known),
selected (selector, node_id, upward, depth) USING KEY (selector, node_id) AS (
    SELECT selector, node_id, upward, 0 FROM build_nodes JOIN selectors ON starts_with(path, folder)
    WHERE kind = 'model'
    UNION ALL
    SELECT DISTINCT s.selector, dst, s.upward, s.depth + 1 FROM selected s
    JOIN moves m ON src = s.node_id AND m.upward = s.upward
    ANTI JOIN recurring.selected seen ON seen.selector = s.selector AND seen.node_id = dst)
SELECT selector, node_id, depth FROM selected"""

BUILD_CRITICAL_PATH = f"""
WITH RECURSIVE {_KNOWN},
own AS (
    SELECT node_id, coalesce(last(execution_ms ORDER BY finished_at, invocation_id)
                             FILTER (status <> 'skipped' AND execution_ms IS NOT NULL), 0) AS own_ms
    FROM build_nodes LEFT JOIN build_results USING (node_id) GROUP BY node_id),
reach AS (FROM known UNION SELECT reach.parent, known.child FROM reach JOIN known ON known.parent = reach.child),
blocked AS (SELECT child FROM reach WHERE parent IN (SELECT parent FROM reach WHERE parent = child)),
chains AS (
    SELECT node_id, 0 AS level, own_ms AS chain_ms FROM own WHERE node_id NOT IN (SELECT child FROM known)
    UNION
    SELECT child, level + 1, chain_ms + own_ms FROM chains JOIN known ON parent = chains.node_id
    JOIN own ON own.node_id = child WHERE child NOT IN (FROM blocked))
SELECT node_id, own_ms, max(level) AS level, max(chain_ms) AS chain_ms
FROM own LEFT JOIN chains USING (node_id) GROUP BY node_id, own_ms"""

FAILED_TEST_IMPACT = f"""
WITH RECURSIVE {_KNOWN},
others AS (SELECT node_id, kind FROM build_nodes WHERE kind <> 'test'),
failing AS (
    SELECT node_id FROM build_results JOIN build_nodes USING (node_id) WHERE kind = 'test' AND status <> 'skipped'
    GROUP BY node_id HAVING last(status ORDER BY finished_at, invocation_id) IN ('fail', 'error')),
affected (test_id, node_id, depth) USING KEY (test_id, node_id) AS (
    SELECT child, parent, 0 FROM known WHERE child IN (FROM failing) AND parent IN (SELECT node_id FROM others)
    UNION ALL
    SELECT DISTINCT a.test_id, child, a.depth + 1 FROM affected a JOIN known ON parent = a.node_id
    JOIN others ON others.node_id = child
    ANTI JOIN recurring.affected seen ON seen.test_id = a.test_id AND seen.node_id = child)
SELECT test_id, node_id, kind, depth FROM affected JOIN others USING (node_id)"""

OUTDATED_MODELS = f"""
WITH RECURSIVE {_KNOWN},
built AS (
    SELECT node_id, kind, max(finished_at) AS built_at FROM build_results JOIN build_nodes USING (node_id)
    WHERE status = 'success' AND materialization IN ('table', 'incremental', 'seed', 'snapshot') GROUP BY ALL),
tests AS (SELECT node_id FROM build_nodes WHERE kind = 'test'),
feeds AS (FROM known WHERE parent NOT IN (FROM tests) AND child NOT IN (FROM tests)),
reach AS (FROM feeds UNION SELECT reach.parent, feeds.child FROM reach JOIN feeds ON feeds.parent = reach.child)
SELECT own.node_id, own.built_at, up.node_id AS upstream_node, up.built_at AS upstream_built_at
FROM built own JOIN reach ON child = own.node_id JOIN built up ON up.node_id = parent
WHERE own.kind = 'model' AND up.built_at > own.built_at
QUALIFY row_number() OVER (PARTITION BY own.node_id ORDER BY up.built_at DESC, up.node_id DESC) = 1"""
