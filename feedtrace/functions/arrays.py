"""Helpers for metadata arrays. Null arrays are treated as empty and null elements are ignored."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(entries: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(entries, F.array())


def distinct_non_null(entries: Column | str) -> Column:
    """Return the distinct non-null elements of an array."""
    return F.array_except(or_empty(entries), F.array(F.lit(None)))


def with_position(entries: Column | str, field_name: str) -> Column:
    """Add each struct's 1-based position in the original array as ``field_name``, then drop null elements."""
    return F.array_compact(
        F.transform(
            or_empty(entries),
            lambda entry, index: entry.withField(field_name, index + 1),
        )
    )


def filter_named(entries: Column | str) -> Column:
    """Filter an array of structs to those with a non-null ``name``."""
    return F.filter(or_empty(entries), lambda entry: entry["name"].isNotNull())


def first_by_name(
    entries: Column | str, normalize: Callable[[Column], Column] = lambda name: name
) -> Column:
    """Map each name in an array of structs to the first matching struct, applying ``normalize`` to the names."""

    def build_map(structs: Column, names: Column) -> Column:
        keys = F.array_distinct(names)
        return F.map_from_arrays(
            keys,
            F.transform(keys, lambda key: structs[F.array_position(names, key) - 1]),
        )

    def index_by_name(structs: Column) -> Column:
        return evaluate_once(
            F.transform(structs["name"], lambda name: normalize(name)),
            lambda names: build_map(structs, names),
        )

    return evaluate_once(filter_named(entries), index_by_name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it multiple times."""
    return F.transform(F.array(value), lambda x: func(x))[0]
