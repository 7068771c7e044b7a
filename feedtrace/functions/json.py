"""Strict JSON parsing without type coercion. Missing fields and type mismatches return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null.

    Spark stops parsing after the first value, so the text is wrapped in an array with a trailing sentinel.
    The sentinel is parsed as the second element only if the object is complete and has no trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"$end":true}]'))
    values = F.from_json(wrapped, "array<struct<`$end`: string>>", STRICT_JSON_OPTIONS)
    valid_flags = F.transform(
        values,
        lambda value, index: value.isNotNull()
        & ((index == 0) | (value["$end"] == "true")),
    )
    return valid_flags.eqNullSafe(F.expr("array(true, true)"))


def parse_fields(json_text: Column | str, *names: str) -> Column:
    """Parse the named fields of a JSON object into a struct of variants, preserving their JSON types."""
    return F.from_json(
        json_text, ", ".join(f"`{name}` variant" for name in names), STRICT_JSON_OPTIONS
    )


def try_parse_fields(text: Column | str, *names: str) -> Column:
    """Like :func:`parse_fields`, but return null if ``text`` is not a valid JSON object."""
    return F.when(is_json_object(text), parse_fields(text, *names))


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is any JSON number."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.cast("string").cast("double"),
    )


def as_object(value: Column) -> Column:
    """Convert a JSON object variant to an array of (``key``, ``value``) structs."""
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def as_list(value: Column) -> Column:
    """Convert a JSON array variant to an array of variants."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_string_array(value: Column) -> Column:
    """Convert a JSON array variant to an array of strings. Non-string elements become null."""
    return F.transform(as_list(value), as_text)


def member(value: Column, path: str) -> Column:
    """Extract a field from a JSON object variant by name, or by dotted path for nested fields."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def get_string_field(value: Column, path: str) -> Column:
    """Extract the field at ``path`` if it is a JSON string. See :func:`member` for the path syntax."""
    return as_text(member(value, path))


def json_object(**values: Column | str) -> Column:
    """Serialize the given fields as a JSON object, omitting null fields."""
    fields = [part for name, value in values.items() for part in (F.lit(name), value)]
    return F.to_json(F.named_struct(*fields), TIMESTAMP_OPTIONS)
