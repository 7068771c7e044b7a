"""Loader connections: the streams they sync and the warehouse tables they write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null, with_position
from feedtrace.functions.text import empty_to_null, slug
from feedtrace.functions.urns import dataset_urn, is_valid_urn_field
from feedtrace.operators.groups import join_summary
from feedtrace.sources.snapshots import LoaderSnapshot

OVERWRITING_MODE = "full_refresh_overwrite"


def connection_inventory(loader: LoaderSnapshot) -> DataFrame:
    """Return one row per stream with its connection, source, destination and workspace.

    A connection without streams gets one row with ``stream_no`` 0. Columns from deleted resources are null.
    """
    return (
        loader.connections.join(loader.workspaces, "workspace_id", "left")
        .join(loader.sources, "source_id", "left")
        .join(loader.destinations, "destination_id", "left")
        .withColumn("entry", F.explode_outer(with_position("streams", "stream_no")))
        .selectExpr(
            "connection_id",
            "coalesce(entry.stream_no, 0) AS stream_no",
            "name AS connection_name",
            "status",
            "prefix",
            "entry.name AS stream_name",
            "entry.sync_mode",
            "entry.destination_object_name",
            "entry.namespace AS stream_namespace",
            "workspace_name",
            "source_name",
            "source_type",
            "source_url",
            "destination_name",
            "destination_type",
            "project_id",
            "dataset_id",
            "dataset_location",
        )
    )


def connection_targets(loader: LoaderSnapshot) -> DataFrame:
    """Return one row per connection with its target tables.

    ``targets`` has one entry per stream with its ``table_id``, or an ``error`` if the table cannot be resolved.
    ``outlets`` holds the sorted, distinct dataset URNs of those tables. Namespaces do not affect table names.
    """
    table_id_prefix = F.concat(
        "project_id",
        F.lit("."),
        "dataset_id",
        F.lit("."),
        F.coalesce("prefix", F.lit("")),
    )

    def resolve_target(stream: Column) -> Column:
        name = F.coalesce(
            empty_to_null(stream["name"]),
            empty_to_null(stream["destination_object_name"]),
        )
        table_id = F.concat("stem", name)
        error = (
            F.when(F.isnull("stem"), "no_destination")
            .when(name.isNull(), "nameless")
            .when(~is_valid_urn_field(table_id), "bad_name")
        )
        return F.struct(
            stream["stream_no"].alias("stream_no"),
            stream["sync_mode"].alias("sync_mode"),
            F.when(is_valid_urn_field(table_id), table_id).alias("table_id"),
            error.alias("error"),
        )

    outlets = F.sort_array(
        F.transform(
            distinct_non_null("targets.table_id"),
            lambda table_id: dataset_urn(table_id),
        )
    )
    return (
        loader.connections.join(loader.destinations, "destination_id", "left")
        .withColumn("stem", table_id_prefix)
        .select(
            "connection_id",
            "workspace_id",
            "status",
            F.isnotnull("stem").alias("has_destination"),
            F.transform(with_position("streams", "stream_no"), resolve_target).alias(
                "targets"
            ),
        )
        .withColumn("outlets", outlets)
    )


def stream_tables(loader: LoaderSnapshot) -> DataFrame:
    """Return one row per stream with its target warehouse table, or an error if it has none."""
    return connection_targets(loader).select(
        "connection_id", "workspace_id", "status", F.inline("targets")
    )


def workspace_slugs(workspaces: DataFrame) -> DataFrame:
    """Return the slug used as each workspace's flow ID, flagging empty slugs and collisions."""
    slugs = workspaces.select(
        "workspace_id", slug(F.col("workspace_name")).alias("slug")
    )
    counts = slugs.groupBy("slug").agg(F.count("*").alias("workspaces"))
    status = (
        F.when(F.col("slug") == "", "empty")
        .when(F.col("workspaces") > 1, "collision")
        .otherwise("ok")
    )
    return join_summary(slugs, counts, ["slug"]).select(
        "workspace_id", "slug", "workspaces", status.alias("status")
    )


def find_table_write_conflicts(loader: LoaderSnapshot) -> DataFrame:
    """Find tables written by multiple active streams. A stream in overwrite mode deletes the other streams' rows."""
    return (
        stream_tables(loader)
        .filter("status = 'active' AND table_id IS NOT NULL")
        .groupBy("table_id")
        .agg(
            F.count("*").alias("streams"),
            F.count_distinct("connection_id").alias("connections"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.count_if(F.col("sync_mode") == OVERWRITING_MODE).alias(
                "overwriting_streams"
            ),
            F.min("connection_id").alias("first_connection_id"),
        )
        .filter("streams > 1")
    )
