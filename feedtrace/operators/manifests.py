"""Lineage declared in manifests. The ``manifests`` argument is always the output of ``scan_manifests``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrace.conventions import LOADER_PLATFORM
from feedtrace.functions.arrays import or_empty
from feedtrace.functions.urls import connection_url
from feedtrace.functions.urns import flow_urn, job_urn
from feedtrace.operators.connections import connection_targets
from feedtrace.operators.sync_jobs import flow_records, job_records
from feedtrace.sources.snapshots import LoaderSnapshot


def declared_lineage(manifests: DataFrame) -> DataFrame:
    """Return one job row per declared connection. Names and the base URL are not normalized.

    A manifest with no connections produces one row for its flow, with ``connection_no`` 0. An invalid manifest also
    produces one such row, with all lineage columns null.
    """
    is_valid = F.isnull("reason")
    return (
        manifests.withColumn(
            "flow_urn",
            F.when(is_valid, flow_urn(LOADER_PLATFORM, "flow_name", "environment")),
        )
        .select("*", F.inline_outer(F.when(is_valid, F.col("entries"))))
        .select(
            "manifest_id",
            F.coalesce("connection_no", F.lit(0)).alias("connection_no"),
            is_valid.alias("is_valid"),
            "flow_urn",
            F.when(is_valid, F.col("flow_name")).alias("flow_name"),
            job_urn("flow_urn", "connection_id").alias("job_urn"),
            "job_name",
            connection_url("base_url", "workspace_id", "connection_id").alias("url"),
            "upstream_urn",
            "outlet_urn",
        )
    )


def manifest_records(lineage: DataFrame) -> DataFrame:
    """Build change records from :func:`declared_lineage` output, emitting each manifest's flow once and every job."""
    flow_changes = or_empty(F.when(F.col("connection_no") <= 1, flow_records()))
    job_changes = or_empty(F.when(F.col("connection_no") >= 1, job_records()))
    return (
        lineage.filter("is_valid")
        .withColumn("outlets", F.array("outlet_urn"))
        .select(F.inline(F.concat(flow_changes, job_changes)))
    )


def detect_manifest_drift(manifests: DataFrame, loader: LoaderSnapshot) -> DataFrame:
    """Check each declared table against its connection's actual output tables, and count the other tables it writes."""
    declared = manifests.filter(F.isnull("reason")).select(
        "manifest_id", F.inline("entries")
    )
    actual = connection_targets(loader).select("connection_id", "outlets")
    status = (
        F.when(F.isnull("outlets"), "unknown_connection")
        .when(F.array_contains("outlets", F.col("outlet_urn")), "confirmed")
        .otherwise("stale")
    )
    return declared.join(actual, "connection_id", "left").select(
        "manifest_id",
        "connection_no",
        "connection_id",
        F.col("outlet_urn").alias("declared_urn"),
        status.alias("status"),
        F.size(F.array_remove(or_empty("outlets"), F.col("outlet_urn"))).alias(
            "other_outlets"
        ),
    )
