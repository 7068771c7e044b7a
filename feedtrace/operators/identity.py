"""DataFrame operations for building and parsing catalog URNs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.urns import (
    DATASET_PREFIX,
    FLOW_PREFIX,
    PLATFORM_PREFIX,
    URN_PATTERNS,
    is_urn,
    job_urn,
)


def with_urns(df: DataFrame, column: str = "urn") -> DataFrame:
    """Add a URN built from ``kind``, ``platform``, ``name``, ``env`` and ``job_id``. Inverse of :func:`split_urns`."""
    urn = (
        F.when(F.col("kind") == "flow", _flow_urn())
        .when(F.col("kind") == "job", job_urn(_flow_urn(), "job_id"))
        .when(
            F.col("kind") == "dataset",
            _format_urn(f"{DATASET_PREFIX}({PLATFORM_PREFIX}"),
        )
    )
    return df.withColumn(column, urn)


def split_urns(df: DataFrame, column: str = "urn") -> DataFrame:
    """Parse the URN in ``column`` into its fields and add ``is_valid``. All fields are null for a malformed URN."""
    urn = F.col(column)

    def extract_field(group_index: int, *kinds: str) -> Column:
        return F.coalesce(
            *(
                F.when(
                    F.col("kind") == kind,
                    F.regexp_extract(urn, URN_PATTERNS[kind], group_index),
                )
                for kind in kinds
            )
        )

    return (
        df.withColumn(
            "kind",
            F.coalesce(*(F.when(is_urn(urn, kind), kind) for kind in URN_PATTERNS)),
        )
        .select(
            *df.columns,
            F.isnotnull("kind").alias("is_valid"),
            "kind",
            extract_field(1, *URN_PATTERNS).alias("platform"),
            extract_field(2, *URN_PATTERNS).alias("name"),
            extract_field(3, *URN_PATTERNS).alias("env"),
            extract_field(4, "job").alias("job_id"),
        )
        .withColumn("parent_urn", F.when(F.col("kind") == "job", _flow_urn()))
    )


def _flow_urn() -> Column:
    return _format_urn(f"{FLOW_PREFIX}(")


def _format_urn(prefix: str) -> Column:
    return F.concat(
        F.lit(prefix), "platform", F.lit(","), "name", F.lit(","), "env", F.lit(")")
    )


def browse_counts(entities: DataFrame) -> DataFrame:
    """Count the flows, jobs and datasets under each folder of the catalog's browse tree.

    The top level is the platform. Below it, datasets are grouped by dot-separated name prefix and jobs by flow.
    """
    name_parts = F.split("name", r"\.")
    subfolders = (
        F.when(
            F.col("kind") == "dataset", F.slice(name_parts, 1, F.size(name_parts) - 1)
        )
        .when(F.col("kind") == "job", F.array("name"))
        .otherwise(F.array())
    )
    return (
        split_urns(entities.select("urn").distinct())
        .filter("is_valid")
        .withColumn("folders", F.concat(F.array("platform"), subfolders))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("folders"))))
        .groupBy(
            "env",
            "depth",
            F.array_join(F.slice("folders", 1, F.col("depth")), "/").alias(
                "browse_path"
            ),
        )
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}s")
                for kind in URN_PATTERNS
            )
        )
    )
