"""Catalog views derived from the change log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null, first_by_name, or_empty
from feedtrace.functions.aspects import fields_of, info_of, lineage_of, tags_of
from feedtrace.functions.urns import ASSERTION_PREFIX, dataset_urn
from feedtrace.operators.changes import (
    CHANGE_ORDER,
    get_current_aspect,
    current_metadata,
    decodable,
)
from feedtrace.operators.groups import with_previous
from feedtrace.operators.lineage import declared_edges
from feedtrace.operators.scheduler_records import is_run_record
from feedtrace.runtime import union_all


def get_current_tags(changes: DataFrame) -> DataFrame:
    """Return the current non-empty tags, one row per ``urn`` and ``tag``."""
    return get_current_aspect(changes, "tags").select(
        "urn", F.explode(F.array_remove(tags_of("payload"), "")).alias("tag")
    )


def catalog_edges(current_records: DataFrame) -> DataFrame:
    """Return each lineage edge with every ``producer`` that declares it in its current records."""
    return declared_edges(
        current_records.filter("aspect = 'lineage'"), "producer"
    ).drop("owner_urn")


def catalog_entities(current_records: DataFrame, edges: DataFrame) -> DataFrame:
    """Summarize the producers, neighbours and runs of each flow, job or dataset that has a record or an edge.

    A producer is listed for the entities it has records for, and for the tables it declares as job outputs.
    """
    is_test = F.col("urn").startswith(ASSERTION_PREFIX)
    entity_refs = [
        current_records.select("urn", "producer", is_run_record().alias("run")).filter(
            ~is_test
        ),
        edges.selectExpr(
            "dst AS urn",
            "if(kind = 'produces', producer, NULL) AS producer",
            "src AS upstream",
        ),
        edges.select("src", "dst").distinct().selectExpr("src AS urn", "true AS feeds"),
    ]
    return (
        union_all(entity_refs)
        .groupBy("urn")
        .agg(
            F.array_join(F.sort_array(F.collect_set("producer")), ";").alias(
                "producers"
            ),
            F.array_join(F.sort_array(F.collect_set("upstream")), ";").alias(
                "upstreams"
            ),
            F.count_if("feeds").alias("downstream_count"),
            F.count_if("run").alias("run_count"),
        )
    )


def build_entity_profiles(changes: DataFrame) -> DataFrame:
    """Build one profile per entity with its name, description, owner, tags, and field and lineage counts."""

    def pivot_aspect(name: str, parser: Callable[[Column], Column]) -> Column:
        return parser(F.max(F.when(F.col("aspect") == name, F.col("payload")))).alias(
            name
        )

    return (
        current_metadata(changes.drop("producer"))
        .groupBy("urn")
        .agg(
            pivot_aspect("info", info_of),
            pivot_aspect("tags", tags_of),
            pivot_aspect("schema", fields_of),
            pivot_aspect("lineage", lineage_of),
            F.max("emitted_at").alias("updated_at"),
        )
        .select(
            "urn",
            "info.*",
            F.array_join(F.sort_array("tags"), ",").alias("tags"),
            F.size(distinct_non_null("schema.name")).alias("field_count"),
            F.size(or_empty("lineage.upstreams")).alias("upstream_count"),
            F.size(or_empty("lineage.outlets")).alias("outlet_count"),
            "updated_at",
        )
    )


def schema_drift(changes: DataFrame) -> DataFrame:
    """Detect fields ``added``, ``dropped`` or ``retyped`` between consecutive versions of a dataset's schema."""
    versions = decodable(
        changes.filter("aspect = 'schema'").select("urn", "payload", *CHANGE_ORDER)
    )

    def diff_field(name: Column, old: Column, new: Column) -> Column:
        change = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .when(~old["type"].eqNullSafe(new["type"]), "retyped")
        )
        type_columns = old["type"].alias("old_type"), new["type"].alias("new_type")
        return F.struct(name.alias("field_name"), change.alias("change"), *type_columns)

    field_diffs = F.map_zip_with(
        first_by_name(fields_of("previous")),
        first_by_name(fields_of("payload")),
        diff_field,
    )
    return (
        with_previous(versions, ["urn"], CHANGE_ORDER, "payload")
        .filter("previous != payload")
        .select("urn", *CHANGE_ORDER, F.inline(F.map_values(field_diffs)))
        .filter("change IS NOT NULL")
        .select(
            "seq", "field_name", "urn", "emitted_at", "change", "old_type", "new_type"
        )
    )


def catalog_coverage(tables: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the cataloged, described and owned tables in each warehouse dataset."""
    catalog_info = get_current_aspect(changes, "info").select(
        "urn", info_of("payload").alias("info")
    )
    flags = catalog_info.selectExpr(
        "urn", "info.description != '' AS described", "info.owner != '' AS owned"
    )
    return (
        tables.join(flags, dataset_urn("table_id") == F.col("urn"), "left")
        .groupBy("project", "dataset")
        .agg(
            F.count("*").alias("table_count"),
            F.count("urn").alias("cataloged"),
            F.count_if("described").alias("described"),
            F.count_if("owned").alias("owned"),
        )
        .withColumn("cataloged_share", F.col("cataloged") / F.col("table_count"))
    )
