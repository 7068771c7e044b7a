"""Parse RSS 2.0 documents in the JVM using an explicit item schema."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.functions.arrays import or_empty
from feedtrace.functions.text import empty_to_null, strip
from feedtrace.functions.xml import (
    PROLOG,
    TAG_MARKER,
    expand_entities,
    mark_tags,
    strip_marked_tags,
)

ITEM_CHILDREN = (
    "guid",
    "title",
    "link",
    "pubDate",
    "author",
    "dc:creator",
    "description",
    "category",
)

# Declare every element as an array so that repeated elements are preserved and the first can be selected.
_ITEM_SCHEMA = (
    "struct<"
    + ", ".join(f"`{TAG_MARKER}{name}`: array<string>" for name in ITEM_CHILDREN)
    + ">"
)
_ROOT, _CHANNEL, _ITEM = (TAG_MARKER + name for name in ("rss", "channel", "item"))

# Spark neither validates the root element's name nor reads past its closing tag. Wrapping the document in a
# <frame> element exposes an unexpected or second root, text outside the root and a missing end marker as fields.
_DOCUMENT_SCHEMA = f"""
    {_ROOT} array<struct<{_CHANNEL}: array<struct<{_ITEM}: array<{_ITEM_SCHEMA}>>>>>,
    frame_end string, other_element string, stray_text string, malformed string"""
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "wildcardColName": "other_element",
    "valueTag": "stray_text",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse each fetched document's ``xml`` into ``items``. Only invalid documents keep ``xml`` and get a ``reason``.

    A document is valid if it is well-formed and its root is ``rss``. Otherwise it has no items, and the reason is
    ``empty``, ``malformed`` or ``not_rss``. Element names are matched exactly, regardless of session settings, and a
    child's text includes the text of its nested elements.

    Internal entities are expanded. A document that requires an external entity or exceeds the entity expansion limit
    is rejected with the reason ``unsafe_entity``.
    """
    expanded_xml, parsed_fields, reason, items = _build_parse_expressions()
    return (
        documents_df.select("*", expanded_xml)
        .select("*", parsed_fields)
        .withColumn("reason", reason)
        .withColumn("xml", F.when(F.isnotnull("reason"), F.col("xml")))
        .select(*documents_df.columns, "reason", items)
    )


@cache
def _build_parse_expressions() -> tuple[Column, Column, Column, Column]:
    """Build the large expressions used by :func:`parse_documents`, cached to avoid rebuilding them per micro-batch."""
    marked_xml = mark_tags(
        F.col("expanded"), ("rss", "channel", "item", *ITEM_CHILDREN)
    )
    wrapped_xml = F.concat(
        F.regexp_replace(marked_xml, PROLOG, "$0<frame>"), F.lit("<frame_end/></frame>")
    )
    reason = (
        F.when(F.col("xml").isNull() | (F.col("xml") == ""), "empty")
        .when(F.isnull("expanded"), "unsafe_entity")
        .when(
            F.expr(
                "malformed IS NOT NULL OR frame_end IS NULL OR stray_text IS NOT NULL"
            ),
            "malformed",
        )
        .when(F.isnull(_ROOT), "not_rss")
        .when((F.size(_ROOT) > 1) | F.col("other_element").isNotNull(), "malformed")
    )
    item_elements = F.flatten(F.array_compact(F.col(_ROOT)[0][_CHANNEL][_ITEM]))
    # Generators stop the optimizer from inlining the first two steps into downstream filters and projections.
    return (
        F.explode(F.array(expand_entities(F.col("xml")))).alias("expanded"),
        F.inline(F.array(F.from_xml(wrapped_xml, _DOCUMENT_SCHEMA, _XML_OPTIONS))),
        reason,
        or_empty(
            F.when(F.col("reason").isNull(), F.transform(item_elements, _parse_item))
        ).alias("items"),
    )


def _parse_item(element: Column, index: Column) -> Column:
    def get_child_text(name: str) -> Column:
        return empty_to_null(_extract_text(F.get(element[TAG_MARKER + name], 0)))

    return F.struct(
        (index + 1).alias("item_no"),
        get_child_text("guid").alias("guid"),
        get_child_text("title").alias("title"),
        F.coalesce(get_child_text("author"), get_child_text("dc:creator")).alias(
            "author"
        ),
        get_child_text("link").alias("link"),
        get_child_text("pubDate").alias("published"),
        get_child_text("description").alias("description"),
        F.array_remove(
            F.transform(or_empty(element[TAG_MARKER + "category"]), _extract_text), ""
        ).alias("categories"),
    )


def _extract_text(content: Column) -> Column:
    return strip(strip_marked_tags(content))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 documents from ``<path>/<feed name>/<any name>`` into the ``feed_docs`` schema.

    The fetch ID is a hash of the file's path and modification time, so a rewritten file counts as a new fetch.
    """
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/*")
        .select(
            F.xxhash64("path", "modificationTime").alias("fetch_id"),
            F.element_at(F.split("path", "/"), -2).alias("feed_name"),
            F.col("path").alias("feed_url"),
            F.col("modificationTime").alias("fetched_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("xml"),
        )
    )
