"""Payload parsers for the catalog's four standard aspects. Inputs must be valid JSON object strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null, or_empty, evaluate_once
from feedtrace.functions.json import (
    as_list,
    as_text,
    as_string_array,
    parse_fields,
    get_string_field,
)


def info_of(payload: Column | str) -> Column:
    """Extract ``name``, ``description`` and ``owner`` from an ``info`` payload."""
    return _parse_fields(payload, ("name", "description", "owner"), as_text)


def lineage_of(payload: Column | str) -> Column:
    """Extract the distinct ``upstreams`` and ``outlets`` from a ``lineage`` payload."""
    return _parse_fields(
        payload,
        ("upstreams", "outlets"),
        lambda value: distinct_non_null(as_string_array(value)),
    )


def tags_of(payload: Column | str) -> Column:
    """Extract the distinct tags from a ``tags`` payload."""
    return distinct_non_null(as_string_array(parse_fields(payload, "tags")["tags"]))


def fields_of(payload: Column | str) -> Column:
    """Extract an array of (``name``, ``type``) structs from a ``schema`` payload."""

    def parse_schema_field(value: Column) -> Column:
        return F.struct(
            get_string_field(value, "name").alias("name"),
            get_string_field(value, "type").alias("type"),
        )

    return or_empty(
        F.transform(
            as_list(parse_fields(payload, "fields")["fields"]), parse_schema_field
        )
    )


def _parse_fields(
    payload: Column | str, names: tuple[str, ...], convert: Callable[[Column], Column]
) -> Column:
    return evaluate_once(
        parse_fields(payload, *names),
        lambda parsed: F.struct(*(convert(parsed[n]).alias(n) for n in names)),
    )
