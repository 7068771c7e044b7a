"""DuckDB reference queries for :mod:`feedtrace.plans.articles`."""

from feedtrace.plans.shared_sql import ARTICLE_MODELS_CTES, week_start

_ARTICLES = f"""{ARTICLE_MODELS_CTES},
known AS (
    SELECT *, bool_or(table_name = 'frontpage_items') OVER (PARTITION BY guid) AS on_frontpage
    FROM article_items WHERE guid IS NOT NULL),
newest AS (FROM known QUALIFY row_number() OVER (PARTITION BY guid ORDER BY extracted_at DESC, raw_id DESC) = 1),
earliest AS (FROM known QUALIFY row_number() OVER (PARTITION BY guid ORDER BY extracted_at, raw_id) = 1)"""

STAGING_ARTICLES = (
    f"WITH {ARTICLE_MODELS_CTES} SELECT * EXCLUDE (extracted_at) FROM staged"
)

DIM_ARTICLES = f"WITH {ARTICLE_MODELS_CTES} SELECT * FROM dim"

ARTICLE_MODEL_BUILD = DIM_ARTICLES

DIM_ARTICLES_INCREMENTAL = f"""
WITH {ARTICLE_MODELS_CTES}
SELECT * EXCLUDE (model, extracted_at),
       min(CASE WHEN extracted_at < '2026-03-09 00:00:00+00' THEN 1
                WHEN extracted_at < '2026-03-16 00:00:00+00' THEN 2 ELSE 3 END) AS increment_no
FROM staged GROUP BY ALL"""

ARTICLE_CONFLICTS = f"""
WITH {_ARTICLES},
clashes AS (SELECT guid FROM known GROUP BY guid, load_id HAVING count(DISTINCT [title, author, link, published]) > 1)
SELECT guid AS url, count(DISTINCT [title, author, link, published]) AS versions, count(DISTINCT [title]) AS titles,
       count(DISTINCT [author]) AS usernames, count(DISTINCT [link]) AS redirect_urls,
       count(DISTINCT [published]) AS published_values, guid IN (FROM clashes) AS within_load
FROM known GROUP BY guid HAVING versions > 1"""

ARTICLE_HISTORY = f"""
WITH {_ARTICLES},
seen AS (FROM known QUALIFY row_number() OVER (PARTITION BY guid, extracted_at ORDER BY raw_id DESC) = 1),
starts AS (
    FROM seen
    QUALIFY [title, author, link]
        IS DISTINCT FROM lag([title, author, link]) OVER (PARTITION BY guid ORDER BY extracted_at))
SELECT guid AS url, (row_number() OVER history)::INT AS version_no, title, author AS username, link AS redirect_url,
       extracted_at AS valid_from, lead(extracted_at) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY guid ORDER BY extracted_at)"""

HOURLY_PUBLISHED_ARTICLES = rf"""
WITH {_ARTICLES},
dated AS (
    SELECT author, CASE
        WHEN regexp_full_match(
            published, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z][a-z] \d\d\d\d \d\d:\d\d:\d\d (GMT|[+-]\d\d\d\d)')
        THEN try_strptime(replace(published[6:], 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')
        WHEN regexp_full_match(published, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_strptime(replace(published, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS instant
    FROM newest)
SELECT date_trunc('hour', instant AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS published_hour,
       count(*) AS articles, count(DISTINCT author) AS authors
FROM dated GROUP BY ALL"""

FRONTPAGE_STAYS = """
WITH sightings AS (
    SELECT DISTINCT guid, extracted_at FROM raw_items WHERE table_name = 'frontpage_items' AND guid IS NOT NULL),
gaps AS (
    SELECT *, epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER (PARTITION BY guid ORDER BY extracted_at)) AS gap
    FROM sightings),
numbered AS (
    SELECT *, (sum(if(gap <= 86400000000, 0, 1)) OVER (PARTITION BY guid ORDER BY extracted_at))::INT AS stay_no
    FROM gaps),
listed AS (SELECT guid, min(extracted_at) AS listed_at FROM raw_items WHERE table_name = 'newest_items' GROUP BY guid)
SELECT guid AS url, stay_no, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
       count(*) AS sightings, (epoch_us(first_seen_at) - epoch_us(min(listed_at))) / 1e6 AS wait_seconds
FROM numbered LEFT JOIN listed USING (guid) GROUP BY guid, stay_no"""

TOP_AUTHORS = f"""
WITH {_ARTICLES},
authors AS (
    SELECT {week_start("extracted_at")} AS week_start, author AS username, count(*) AS articles,
           count(*) FILTER (on_frontpage) AS frontpage_articles
    FROM earliest WHERE author <> '' GROUP BY ALL)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY frontpage_articles DESC, articles DESC, username))::INT AS place,
       username, articles, frontpage_articles
FROM authors QUALIFY place <= 10"""

LINK_HOSTS = rf"""
WITH {_ARTICLES},
links AS (SELECT *, regexp_extract(lower(link), '^https?://([^/:?#]*)', 1) AS authority FROM newest)
SELECT coalesce(nullif(regexp_replace(authority, '^www\.', ''), ''), '(none)') AS host,
       count(*) AS articles, count(DISTINCT author) AS authors, count(*) FILTER (on_frontpage) AS frontpage_articles,
       frontpage_articles / articles AS frontpage_share
FROM links GROUP BY host"""

ARTICLE_COMMENT_COUNTS = f"""
WITH {_ARTICLES},
remarks AS (
    FROM raw_items WHERE table_name = 'newcomments_items' AND guid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY extracted_at, raw_id) = 1)
SELECT a.guid AS url, count(c.guid) AS comments, count(DISTINCT c.author) AS commenters,
       min(c.extracted_at) AS first_comment_at, max(c.extracted_at) AS last_comment_at
FROM newest a LEFT JOIN remarks c ON a.guid = string_split(c.link, '#')[1] GROUP BY a.guid"""
