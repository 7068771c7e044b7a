from functools import reduce

import pytest

from feedtrace.llm.sketches import SKETCH_SIZE, distinct, build_sketch, union


def sketch(numbers):
    return reduce(union, (build_sketch(str(number)) for number in numbers), [])


@pytest.mark.parametrize(
    "count", [0, 1, 3, SKETCH_SIZE - 1, SKETCH_SIZE, 5000, 100_000]
)
def test_union_of_overlapping_sketches_estimates_distinct_count(count):
    merged = union(sketch(range(count * 2 // 3)), sketch(range(count // 3, count)))
    assert merged == sketch(range(count))
    assert distinct(merged) == (
        count if count < SKETCH_SIZE else pytest.approx(count, rel=0.15)
    )
