"""Catalog entities, edges and change records for the loader's sync jobs.

``jobs`` has a row per job with ``flow_urn``, ``flow_name``, ``job_urn``, ``job_name``, ``url``, ``upstream_urn`` and
the ``outlets`` array. Resolved bindings and hand-written manifests both produce this schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.json import json_object
from feedtrace.functions.urns import infer_urn_kind
from feedtrace.operators.changes import build_aspect_records
from feedtrace.operators.groups import latest_per_key


def flow_entities(jobs: DataFrame) -> DataFrame:
    """Return one row per flow. A flow groups the jobs of one workspace in one environment."""
    return jobs.selectExpr(
        "flow_urn AS urn", "'flow' AS kind", "flow_name AS name"
    ).distinct()


def job_entities(jobs: DataFrame, order: Sequence[str] = ("binding_id",)) -> DataFrame:
    """Return one row per job, deduplicating by URN and taking the name and URL from the last row by ``order``."""
    latest = latest_per_key(
        jobs.select("job_urn", "job_name", "flow_urn", "url", *order),
        ["job_urn"],
        order,
    )
    return latest.selectExpr(
        "job_urn AS urn",
        "'job' AS kind",
        "job_name AS name",
        "flow_urn AS parent_urn",
        "url",
    )


def sync_edges(jobs: DataFrame) -> DataFrame:
    """Return the distinct ``consumes`` edges from tasks to jobs and ``produces`` edges from jobs to tables."""
    input_edges = F.array(
        _edge_struct(F.col("upstream_urn"), F.col("job_urn"), "consumes")
    )
    output_edges = F.transform(
        "outlets", lambda outlet: _edge_struct(F.col("job_urn"), outlet, "produces")
    )
    return jobs.select(F.inline(F.concat(input_edges, output_edges))).distinct()


def _edge_struct(src: Column, dst: Column, kind: str) -> Column:
    return F.struct(src.alias("src"), dst.alias("dst"), F.lit(kind).alias("kind"))


def flow_records() -> Column:
    """Build the array of change records that registers a row's flow."""
    return build_aspect_records(
        "flow_urn", info=json_object(name="flow_name"), tags=_empty_tags_payload()
    )


def job_records(upstreams: Column | None = None) -> Column:
    """Build the array of change records that registers a row's job. ``upstreams`` defaults to its ``upstream_urn``."""
    return build_aspect_records(
        "job_urn",
        info=json_object(name="job_name", url="url"),
        lineage=json_object(
            upstreams=F.array("upstream_urn") if upstreams is None else upstreams,
            outlets="outlets",
        ),
        tags=_empty_tags_payload(),
    )


def _empty_tags_payload() -> Column:
    return json_object(tags=F.array().cast("array<string>"))


def change_records(jobs: DataFrame) -> DataFrame:
    """Explode each row of ``jobs`` into one row per change record for its flow and job.

    Adds the record's ``urn``, ``aspect``, ``payload``, ``entity_kind`` and ``edge_count`` (declared lineage edges).
    """
    edge_count = F.when(F.col("aspect") == "lineage", 1 + F.size("outlets")).otherwise(
        0
    )
    records = jobs.select("*", F.inline(F.concat(flow_records(), job_records())))
    return records.withColumns(
        {"entity_kind": infer_urn_kind(F.col("urn")), "edge_count": edge_count}
    )


def merged_records(jobs: DataFrame, predicate: Column) -> DataFrame:
    """Build one change record per aspect of each flow and job that has a binding matching ``predicate``.

    A record overwrites its entire aspect, so a job's lineage includes the upstreams of all its bindings, even those
    that do not match. The job's name and URL are the same as in :func:`job_entities`.
    """
    latest = F.max_by(F.struct("job_name", "url", "outlets"), "binding_id").alias(
        "last"
    )
    upstreams = F.sort_array(F.collect_set("upstream_urn")).alias("upstreams")
    merged = (
        jobs.groupBy("job_urn")
        .agg(latest, upstreams, F.bool_or(predicate).alias("chosen"))
        .filter("chosen")
    )
    records = merged.select("job_urn", "last.*", "upstreams").select(
        F.inline(job_records(F.col("upstreams")))
    )
    return records.union(
        jobs.filter(predicate)
        .select("flow_urn", "flow_name")
        .distinct()
        .select(F.inline(flow_records()))
    )
