"""Constants shared with external tools. Changing them breaks matching against entities and keys those tools wrote."""

# Platform and environment labels used in catalog URNs.
SCHEDULER_PLATFORM = "airflow"
LOADER_PLATFORM = "airbyte"
WAREHOUSE_PLATFORM = "bigquery"
DEFAULT_ENVIRONMENT = "prod"
DATASET_ENVIRONMENT = "PROD"

# Required binding keys mapped to their internal names, followed by the optional key for the
# loader's API URL and its default value.
BINDING_KEYS = {
    "airflow_dag": "dag_id",
    "airflow_task": "task_id",
    "airbyte_connection_id": "connection_id",
}
SERVER_KEY = "airbyte_server_url"
DEFAULT_SERVER_URL = "https://api.airbyte.com/v1"

# Default repository location for links to model source files. Can be overridden per ingestion run.
CODE_REPOSITORY = "https://git.example/data/models"
CODE_BRANCH = "master"
CODE_FOLDER = "dbt/"

# Placeholder for null values in surrogate keys.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# The raw tables that the article models declare as their sources.
FRONTPAGE_TABLE = "frontpage_items"
NEWEST_TABLE = "newest_items"
COMMENTS_TABLE = "newcomments_items"
ARTICLE_TABLES = (FRONTPAGE_TABLE, NEWEST_TABLE)
SOURCE_TABLES = (FRONTPAGE_TABLE, NEWEST_TABLE, COMMENTS_TABLE)
