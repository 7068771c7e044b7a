"""Find tables with near-duplicate schemas using an exact set-similarity join that prunes candidate pairs.

The algorithm is prefix filtering with compound keys. Column names are sorted by ascending global frequency. If a set
shares all but d of its names with another, the first k shared names lie within its prefix of length k + d. Each set
therefore emits every k-combination of that prefix as a join key, and only sets with a common key are compared. For
tables of typical width, k covers the whole overlap, so common names such as ``id`` do not pair up unrelated tables.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import distinct_non_null
from feedtrace.operators.graph import Graph
from feedtrace.operators.groups import join_summary
from feedtrace.runtime import checkpoint

# Pairs of (max unmatched names, max key length). Beyond the last limit, each key is a single name.
# This caps the keys of each length at about 150 per set. It affects performance only, never the result.
KEY_LENGTHS = ((1, 10), (2, 5), (6, 3), (16, 2))

# Approximate block size for comparing sets that share a join key.
SETS_PER_BLOCK = 1000


def group_tables_by_schema(tables: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of lowercased column ``names`` with its min ``table_id`` and table count."""
    names = F.sort_array(
        distinct_non_null(F.transform("table_columns.name", lambda name: F.lower(name)))
    )
    groups = tables.groupBy(names.alias("names")).agg(
        F.min("table_id").alias("table_id"), F.count("*").alias("tables")
    )
    return groups.filter(F.size("names") > 0)


def similar_schemas(
    tables: DataFrame, threshold: float = 0.8, sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return all pairs of distinct schema groups whose column names have Jaccard similarity >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    column_sets = checkpoint(_sort_names_by_frequency(group_tables_by_schema(tables)))
    overlap = F.size(F.array_intersect("wide_names", "narrow_names"))
    wide_is_left = F.col("wide") < F.col("narrow")
    return (
        _generate_candidate_pairs(column_sets, min_similarity, sets_per_block)
        .join(column_sets.toDF("wide", "wide_tables", "wide_names"), "wide")
        .join(column_sets.toDF("narrow", "narrow_tables", "narrow_names"), "narrow")
        .select(
            F.least("wide", "narrow").alias("left_table"),
            F.greatest("wide", "narrow").alias("right_table"),
            (overlap / (F.size("wide_names") + F.size("narrow_names") - overlap)).alias(
                "similarity"
            ),
            F.when(wide_is_left, F.col("wide_tables"))
            .otherwise(F.col("narrow_tables"))
            .alias("left_tables"),
            F.when(wide_is_left, F.col("narrow_tables"))
            .otherwise(F.col("wide_tables"))
            .alias("right_tables"),
        )
        .filter(F.col("similarity") >= float(min_similarity))
    )


def _sort_names_by_frequency(schema_groups: DataFrame) -> DataFrame:
    column_names = checkpoint(schema_groups).select(
        "table_id", "tables", F.explode("names").alias("name")
    )
    return (
        join_summary(column_names, column_names.groupBy("name").count(), ["name"])
        .groupBy("table_id", "tables")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "name")))["name"].alias(
                "names"
            )
        )
    )


def _generate_candidate_pairs(
    column_sets: DataFrame, min_similarity: Fraction, sets_per_block: int
) -> DataFrame:
    """Return the distinct pairs of sets that share a join key, where ``wide`` is at least as large as ``narrow``."""
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    size = F.size("names").cast("bigint")

    def get_min_overlap(narrow_size: Column) -> Column:
        return F.ceil(narrow_size * 2 * numerator / (numerator + denominator))

    def get_key_length(narrow_size: Column) -> Column:
        max_unmatched = F.floor(narrow_size * denominator / numerator) - narrow_size
        max_length = F.coalesce(
            *(F.when(max_unmatched <= limit, length) for limit, length in KEY_LENGTHS),
            F.lit(1),
        )
        return F.least(max_length, get_min_overlap(narrow_size))

    min_narrow_size = F.ceil(size * numerator / denominator)
    key_lengths = F.array_distinct(
        F.transform(F.sequence(min_narrow_size, size), get_key_length)
    )
    wide_keys = F.flatten(
        F.transform(key_lengths, lambda length: _keys(length, size - min_narrow_size))
    )
    narrow_keys = _keys(get_key_length(size), size - get_min_overlap(size))
    # Model the inverted index as a key-to-set graph, so a skewed key becomes a hub and is split across tasks.
    inverted_index = column_sets.select(F.explode(narrow_keys), "table_id", size).toDF(
        "src", "dst", "narrow_size"
    )
    probes = column_sets.select(F.explode(wide_keys), "table_id", size).toDF(
        "vertex", "wide", "wide_size"
    )
    return (
        Graph(inverted_index, hub_edges=sets_per_block)
        .step(probes)
        .withColumnRenamed("vertex", "narrow")
        .filter(
            f"(narrow_size, narrow) < (wide_size, wide) AND narrow_size * {denominator} >= wide_size * {numerator}"
        )
        .select("wide", "narrow")
        .distinct()
    )


def _keys(length: Column, max_unmatched: Column) -> Column:
    """Hash every combination of ``length`` names from the first ``length + max_unmatched`` entries of ``names``."""

    def extend_keys(partial_keys: Column, name: Column) -> Column:
        with_name = F.transform(
            F.filter(partial_keys, lambda state: state["wanted"] > 0),
            lambda state: _partial_key_struct(
                F.xxhash64(state["key"], name), state["wanted"] - 1, state["spare"]
            ),
        )
        without_name = F.transform(
            F.filter(partial_keys, lambda state: state["spare"] > 0),
            lambda state: _partial_key_struct(
                state["key"], state["wanted"], state["spare"] - 1
            ),
        )
        return F.concat(with_name, without_name)

    initial_keys = F.array(
        _partial_key_struct(F.lit(0).cast("bigint"), length, max_unmatched)
    )
    return F.aggregate(
        F.slice("names", 1, (length + max_unmatched).cast("int")),
        initial_keys,
        extend_keys,
    )["key"]


def _partial_key_struct(
    key: Column, remaining_names: Column, remaining_skips: Column
) -> Column:
    return F.struct(
        key.alias("key"),
        remaining_names.alias("wanted"),
        remaining_skips.alias("spare"),
    )
