"""Check that the Jaccard similarity join returns the same pairs as a brute-force comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from feedtrace.operators.similarity import similar_schemas
from tests.support import assert_same_rows, collect_dicts, table


@pytest.fixture(scope="module")
def schemas():
    """Generate near-duplicates of base schemas that have 1 to 300 columns and share a few column names."""
    rng = random.Random(7)
    variants = []
    for width in [*range(1, 36), 60, 64, 68, 72, 85, 130, 300]:
        base_columns = [
            f"common{n}" if n < 4 else f"w{width}c{n}" for n in range(width)
        ]
        for variant_index in range(9):
            sampled_columns = rng.sample(
                base_columns, width - rng.randint(0, width // 4)
            )
            variants.append(
                sampled_columns
                + [
                    f"extra{variant_index}_{n}"
                    for n in range(rng.randint(0, width // 8 + 1))
                ]
            )
    return {f"p.d.t{index}": names for index, names in enumerate(variants)}


@pytest.mark.parametrize(
    ("threshold", "sets_per_block"), [(0.8, 1000), (0.8, 2), (0.5, 1000), (0.95, 1000)]
)
def test_all_similar_pairs_are_found(spark, schemas, threshold, sets_per_block):
    groups = defaultdict(list)
    for table_id, names in sorted(schemas.items()):
        groups[frozenset(names)].append(table_id)
    expected = [
        (
            groups[a][0],
            groups[b][0],
            len(a & b) / len(a | b),
            len(groups[a]),
            len(groups[b]),
        )
        for a, b in combinations(groups, 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    rows = [
        dict(table_id=table_id, table_columns=[{"name": name} for name in names])
        for table_id, names in schemas.items()
    ]
    assert expected
    assert_same_rows(
        collect_dicts(
            similar_schemas(
                table(spark, "warehouse_tables", rows), threshold, sets_per_block
            )
        ),
        expected,
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_schemas(table(spark, "warehouse_tables", []), 0)
