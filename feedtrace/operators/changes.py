"""The catalog's change log, in which each record replaces one aspect of one entity with a new JSON value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.functions.json import is_json_object
from feedtrace.functions.urns import infer_urn_kind
from feedtrace.operators.groups import latest_per_key
from feedtrace.runtime import union_all

ASPECT_KEY = ("urn", "aspect")
CHANGE_ORDER = ("emitted_at", "seq")


def build_aspect_records(urn: Column | str, **payloads: Column) -> Column:
    """Build an array of (``urn``, ``aspect``, ``payload``) structs, one per aspect with a non-null payload."""
    records = [
        F.named_struct(
            F.lit("urn"), urn, F.lit("aspect"), F.lit(aspect), F.lit("payload"), payload
        )
        for aspect, payload in payloads.items()
    ]
    return F.filter(F.array(*records), lambda record: record["payload"].isNotNull())


def union_changes(*batches: DataFrame) -> DataFrame:
    """Union batches of change records, keeping duplicates."""
    return union_all(batches)


def decodable(changes: DataFrame) -> DataFrame:
    """Filter to records whose payload is a JSON object. Only these may overwrite an aspect's value."""
    return changes.filter(is_json_object("payload"))


def newest_records(changes: DataFrame) -> DataFrame:
    """Return the latest record for each entity and aspect."""
    return latest_per_key(changes, ASPECT_KEY, CHANGE_ORDER)


def current_metadata(changes: DataFrame) -> DataFrame:
    """Return the current catalog state: the latest decodable record for each entity and aspect."""
    return newest_records(decodable(changes))


def get_current_aspect(changes: DataFrame, aspect: str) -> DataFrame:
    """Return the current ``payload`` of one aspect for each ``urn``, with its ``emitted_at`` and ``seq``."""
    records = changes.filter(F.col("aspect") == aspect).select(
        "urn", "payload", *CHANGE_ORDER
    )
    return latest_per_key(decodable(records), ["urn"], CHANGE_ORDER)


def retain_versions(changes: DataFrame, max_versions: int = 3) -> DataFrame:
    """Keep the latest ``max_versions`` decodable records per entity and aspect. ``version_no`` 1 is the latest.

    Spark applies the limit in every task before the shuffle, so a hot key sends few rows to its window partition.
    Redelivered records share a rank and are deduplicated afterwards, without another shuffle.
    """
    version_window = Window.partitionBy(*ASPECT_KEY).orderBy(
        *(F.desc(column) for column in CHANGE_ORDER)
    )
    ranked = decodable(changes).withColumn(
        "version_no", F.dense_rank().over(version_window)
    )
    return ranked.filter(F.col("version_no") <= max_versions).distinct()


def ingestion_report(changes: DataFrame) -> DataFrame:
    """Count records, distinct records, entities and undecodable records per producer, by entity kind and in total."""
    record_counts = changes.groupBy("producer", "urn", "seq").agg(
        F.count("*").alias("records"),
        F.count_if(~is_json_object("payload")).alias("undecodable"),
    )
    entity_counts = record_counts.groupBy("producer", "urn").agg(
        *_sum_columns(["records", "undecodable"]),
        F.count("*").alias("distinct_records"),
    )
    return (
        entity_counts.withColumn(
            "entity_kind",
            F.explode(F.array(infer_urn_kind(F.col("urn")), F.lit("total"))),
        )
        .groupBy("producer", "entity_kind")
        .agg(
            *_sum_columns(["records", "distinct_records"]),
            F.count("*").alias("entities"),
            *_sum_columns(["undecodable"]),
        )
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def noisy_entities(changes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all entities with at least ``min_share`` of an aspect's records, and none with under half that share.

    Uses a single-pass frequent-items sketch per aspect, sized to keep the count error below ``min_share / 20``
    of the aspect's records.
    """
    top_k = int(2 / min_share)
    max_tracked = int(100 / min_share)
    return (
        changes.groupBy("aspect")
        .agg(
            F.expr(f"approx_top_k(urn, {top_k}, {max_tracked})").alias("top"),
            F.count("*").alias("aspect_records"),
        )
        .select("aspect", "aspect_records", F.inline("top"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("aspect_records"))
        .selectExpr(
            "aspect", "item AS urn", "count AS record_estimate", "aspect_records"
        )
    )
