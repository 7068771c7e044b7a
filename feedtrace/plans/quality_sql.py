"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`feedtrace.plans.quality`."""

from feedtrace.plans.shared_sql import ARTICLE_MODELS_CTES

_FAILURES = f"""{ARTICLE_MODELS_CTES},
null_failures AS (
    SELECT model, 'uid' AS column_name, * EXCLUDE (model) FROM model_rows WHERE uid IS NULL
    UNION ALL SELECT model, 'title', * EXCLUDE (model) FROM model_rows WHERE title IS NULL
    UNION ALL SELECT model, 'username', * EXCLUDE (model) FROM model_rows WHERE username IS NULL
    UNION ALL SELECT model, 'url', * EXCLUDE (model) FROM model_rows WHERE url IS NULL),
unique_failures AS (SELECT model, uid, count(*) AS n_records FROM model_rows GROUP BY ALL HAVING n_records > 1)"""

NOT_NULL_FAILURES = f"WITH {_FAILURES} SELECT * FROM null_failures"

UNIQUE_KEY_FAILURES = f"WITH {_FAILURES} SELECT * FROM unique_failures"

ARTICLE_QUALITY_REPORT = f"""
WITH {_FAILURES},
checks AS (
    SELECT model, unnest(['uid', 'uid', 'title', 'username', 'url']) AS column_name,
           unnest(['unique', 'not_null', 'not_null', 'not_null', 'not_null']) AS test
    FROM (VALUES ('stg_hot_articles'), ('stg_newest_articles'), ('dim_articles')) AS models (model)),
broken AS (
    SELECT model, column_name, 'not_null' AS test FROM null_failures
    UNION ALL SELECT model, 'uid', 'unique' FROM unique_failures)
SELECT model, column_name, test, count(broken.model) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM checks LEFT JOIN broken USING (model, column_name, test) GROUP BY model, column_name, test"""

LOAD_QUALITY_GATE = f"""
WITH {ARTICLE_MODELS_CTES},
load_rows AS (
    SELECT load_id, table_name AS model, guid, title, author, link, published FROM article_items
    UNION ALL SELECT DISTINCT load_id, 'dim', guid, title, author, link, published FROM article_items),
load_models AS (
    SELECT load_id, model, count(*) AS n,
           (count(title) < n)::INT + (count(author) < n)::INT + (count(guid) < n)::INT
               + (count(DISTINCT [guid]) < n)::INT AS failed
    FROM load_rows GROUP BY load_id, model)
SELECT load_id, max(if(model = 'frontpage_items', n, 0)) AS hot_rows,
       max(if(model = 'newest_items', n, 0)) AS newest_rows,
       max(if(model = 'dim', n, 0)) AS dim_rows, coalesce(sum(failed), 0)::INT AS failed_checks,
       failed_checks = 0 AS passed
FROM (SELECT DISTINCT load_id FROM raw_items) LEFT JOIN load_models USING (load_id) GROUP BY load_id"""

QUALITY_MONITOR_STREAM = """
SELECT table_name, (extracted_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS row_count,
       count(*) - count(DISTINCT raw_id) AS repeated_rows, count(*) - count(guid) AS null_guids,
       count(*) - count(title) AS null_titles, count(*) - count(author) AS null_authors,
       if(repeated_rows + null_guids + null_titles + null_authors = 0, 'pass', 'fail') AS status
FROM raw_items GROUP BY table_name, load_day"""

RAW_ITEMS_PROFILE = """
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM raw_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (guid, title, author, link, published, description))
GROUP BY ALL"""
