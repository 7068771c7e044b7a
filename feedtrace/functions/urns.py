"""Build and parse catalog URNs for flows, jobs and datasets. A null field yields a null URN, not an incorrect one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtrace.conventions import (
    DATASET_ENVIRONMENT,
    DEFAULT_ENVIRONMENT,
    SCHEDULER_PLATFORM,
    WAREHOUSE_PLATFORM,
)

# URN prefixes by catalog entity type.
FLOW_PREFIX = "urn:li:dataFlow:"
JOB_PREFIX = "urn:li:dataJob:"
DATASET_PREFIX = "urn:li:dataset:"
PLATFORM_PREFIX = "urn:li:dataPlatform:"
ASSERTION_PREFIX = "urn:li:assertion:"

# In each pattern, capture groups 1 to 3 are platform, name and environment. Group 4 is the job ID in job URNs.
_FIELD = "([^,()]+)"
_FLOW = rf"{FLOW_PREFIX}\({_FIELD},{_FIELD},{_FIELD}\)"
URN_PATTERNS = {
    "flow": rf"\A{_FLOW}\z",
    "job": rf"\A{JOB_PREFIX}\({_FLOW},{_FIELD}\)\z",
    "dataset": rf"\A{DATASET_PREFIX}\({PLATFORM_PREFIX}{_FIELD},{_FIELD},{_FIELD}\)\z",
}


def flow_urn(platform: str, flow_id: Column | str, environment: Column | str) -> Column:
    """Build the URN of a flow (a scheduler DAG or a loader workspace)."""
    return F.concat(
        F.lit(f"{FLOW_PREFIX}({platform},"),
        flow_id,
        F.lit(","),
        environment,
        F.lit(")"),
    )


def job_urn(parent_flow_urn: Column | str, job_id: Column | str) -> Column:
    """Build the URN of a job within its parent flow."""
    return F.concat(
        F.lit(f"{JOB_PREFIX}("), parent_flow_urn, F.lit(","), job_id, F.lit(")")
    )


def dataset_urn(
    table_id: Column | str,
    platform: str = WAREHOUSE_PLATFORM,
    environment: str = DATASET_ENVIRONMENT,
) -> Column:
    """Build the dataset URN for a ``project.dataset.table`` ID.

    The URN is independent of the tool that references the table and of that tool's environment, so a
    loader's output and a model's source resolve to the same entity.
    """
    return F.concat(
        F.lit(f"{DATASET_PREFIX}({PLATFORM_PREFIX}{platform},"),
        table_id,
        F.lit(f",{environment})"),
    )


def extract_table_id(urn: Column | str) -> Column:
    """Extract the table ID from a :func:`dataset_urn` with the default platform and environment, or return null."""
    pattern = rf"\A{DATASET_PREFIX}\({PLATFORM_PREFIX}{WAREHOUSE_PLATFORM},{_FIELD},{DATASET_ENVIRONMENT}\)\z"
    return F.nullif(F.regexp_extract(urn, pattern, 1), F.lit(""))


def dag_urn(dag_id: Column | str, environment: str = DEFAULT_ENVIRONMENT) -> Column:
    """Build the flow URN of a scheduler DAG."""
    return flow_urn(SCHEDULER_PLATFORM, dag_id, F.lit(environment))


def assertion_urn(test_id: Column | str) -> Column:
    """Build the assertion URN of a data test."""
    return F.concat(F.lit(ASSERTION_PREFIX), F.md5(test_id))


def is_valid_urn_field(text: Column) -> Column:
    """Check whether ``text`` is a valid URN field. Commas and parentheses are invalid as they cannot be escaped."""
    return text.rlike(rf"\A{_FIELD}\z")


def is_urn(urn: Column, entity_type: str) -> Column:
    """Check whether ``urn`` is well-formed for ``entity_type`` (flow, job or dataset). Never returns null."""
    return F.coalesce(urn.rlike(URN_PATTERNS[entity_type]), F.lit(False))


def infer_urn_kind(urn: Column) -> Column:
    """Infer the entity type (flow, job, dataset or other) from the URN prefix without validating the rest."""
    return (
        F.when(urn.startswith(FLOW_PREFIX), "flow")
        .when(urn.startswith(JOB_PREFIX), "job")
        .when(urn.startswith(DATASET_PREFIX), "dataset")
        .otherwise("other")
    )
