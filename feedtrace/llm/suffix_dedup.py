"""Exact substring deduplication using a distributed, longest-common-prefix (LCP) aware merge sort of suffixes.

Tasks sort bounded runs of suffixes, range-partition them at shared splitters and shuffle them as front-coded blocks.
Each range of the resulting sparse suffix array is merged with a loser tree, whose LCP lengths identify the repeats.
The algorithm follows Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020). Matches are
based on byte comparison alone: hashing and sampling are used only for anchor selection and load balancing.

Null text is treated as empty, and text is never truncated. Rows with a null id have no bytes removed and do not count
as earlier occurrences. Duplicate rows are treated as one document and get the same result; different texts with the
same id are ordered by CRC-32. Other columns are ignored, and empty input produces empty output.
"""

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.functions.arrays import evaluate_once
from feedtrace.llm.frames import (
    cast_id,
    select_id_and_text,
    numbered_groups,
    quoted,
    checkpoint_and_cleanup,
    sanitize_text,
)
from feedtrace.llm.suffix_runs import (
    OFFSET_BITS,
    SEED_SLOTS,
    Run,
    SuffixSorter,
    seed_slots,
    merge_spans,
)

SUFFIXES_PER_RUN = 1 << 17
SAMPLES_PER_RUN = 128
SAMPLES_PER_TASK = 1 << 20
MAX_FAN_IN = 8192
MAX_SPLITTERS = 1 << 20

_BLOCK_SCHEMA = "range long, lane long, numbers binary, tails binary, spans binary"
_SPAN_SCHEMA = "doc_id long, checksum long, start long, end long"


def find_repeated_spans(
    docs: DataFrame,
    *,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    **sort_options: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes (``kept``) for each row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs earlier in the input, either in a
    document with a smaller id or at a lower offset in the same document. Spans are the maximal ``(start, end)``
    intervals of such bytes. ``sort_options`` are passed to :func:`find_repeats`.
    """
    annotated = _with_spans(
        docs, F.lit(None), window, id_column, text_column, sort_options
    )
    remaining = evaluate_once(
        F.col("content"), lambda content: _remove_spans(content, F.col("spans"))
    ).cast("binary")
    return annotated.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        remaining.alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    **sort_options: int,
) -> DataFrame:
    """Return the input rows with the spans from :func:`find_repeated_spans` removed from their text.

    Characters that partially overlap a span are removed entirely. A row is dropped if all of its text is removed.
    """
    row = F.struct("*").withField(
        quoted(text_column), F.left(docs[quoted(text_column)], F.lit(0))
    )
    annotated = _with_spans(docs, row, window, id_column, text_column, sort_options)
    remaining = evaluate_once(
        F.col("content"),
        lambda data: _remove_spans(
            data, _expand_to_char_boundaries(data, F.col("spans"))
        ),
    )
    cleaned = annotated.select(
        "row",
        F.size("spans").alias("cuts"),
        F.explode(F.array(remaining)).alias("rest"),
    )
    # The text field in ``row`` is a placeholder: null if the original was null, otherwise empty.
    restored = F.col("row").withField(
        quoted(text_column), F.concat(F.col("row")[text_column], "rest")
    )
    return (
        cleaned.filter("cuts = 0 OR rest != ''")
        .select(restored.alias("row"))
        .select("row.*")
    )


def find_repeats(
    texts: DataFrame,
    window: int,
    run_suffixes: int = SUFFIXES_PER_RUN,
    max_fan_in: int = MAX_FAN_IN,
) -> DataFrame:
    """Return ``(doc_id, checksum, start, end)`` spans covering the repeated bytes in ``(doc_id, checksum, text)`` rows.

    Each task holds about ``run_suffixes`` suffixes at a time and merges up to about ``max_fan_in`` runs. With more
    runs, the merge takes several levels, each over narrower ranges. Duplicate suffixes are reduced to the earliest
    occurrence in every run and after every merge, so even a passage found in a third of all documents causes no
    skew. Neither setting affects the result.
    """
    if window < 8 or max_fan_in < 2:
        raise ValueError(
            "A repeat must be at least 8 bytes long, and a merge must take at least two runs."
        )
    sorter = SuffixSorter(window)
    sc = texts.sparkSession.sparkContext
    hot_seeds, splitters = map(
        sc.broadcast, _plan_range_partitions(texts, sorter, run_suffixes, max_fan_in)
    )
    n_ranges = len(splitters.value) + 1
    n_levels = max(math.ceil(math.log(n_ranges, max_fan_in)), 1)
    fan_in = math.ceil(n_ranges ** (1 / n_levels))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_runs = (
            part for batch in batches for part in sorter.pick(batch, hot_seeds.value)
        )
        for run, spans in map(sorter.sort, _batch_runs(partial_runs, run_suffixes)):
            yield _partition_run(
                sorter,
                run,
                merge_spans([spans]),
                splitters,
                zlib.crc32(run.numbers),
                fan_in ** (n_levels - 1),
            )

    def merge_and_repartition(blocks: pa.Table) -> pa.Table:
        run, _, spans = _merge_blocks(sorter, blocks)
        lane = blocks["lane"][0].as_py()
        n_lanes = blocks["lanes"][0].as_py()
        return pa.table(
            _partition_run(sorter, run, merge_spans(spans), splitters, lane, n_lanes)
        )

    def merge_and_emit_spans(blocks: pa.Table) -> pa.Table:
        run, lcp_lengths, spans = _merge_blocks(sorter, blocks)
        doc_id, start, end = merge_spans([*spans, sorter.repeats(run, lcp_lengths)]).T
        checksum, offset = np.divmod(start, 1 << OFFSET_BITS)
        return pa.table(
            {
                "doc_id": doc_id,
                "checksum": checksum,
                "start": offset,
                "end": offset + end - start,
            }
        )

    # Sort for determinism: a retried task must produce the same runs, so its blocks match those already merged.
    blocks = texts.sortWithinPartitions("doc_id", "checksum").mapInArrow(
        sort_runs, _BLOCK_SCHEMA
    )
    for level in reversed(range(n_levels - 1)):
        groups = blocks.withColumn("lanes", F.lit(fan_in**level)).groupBy(
            "range", "lane"
        )
        blocks = groups.applyInArrow(merge_and_repartition, _BLOCK_SCHEMA)
    ranges = numbered_groups(
        blocks.withColumn("range", F.col("range").cast("int")), "range", n_ranges
    )
    return ranges.applyInArrow(merge_and_emit_spans, _SPAN_SCHEMA)


def _plan_range_partitions(
    texts: DataFrame, sorter: SuffixSorter, run_suffixes: int, fan_in: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the suffixes and return a bitmap of hot seeds and the splitters for balanced range partitions.

    A seed is hot if it is too frequent for a single range. The bitmap has ``SEED_SLOTS`` bits. The number of
    splitters is capped at about ``MAX_SPLITTERS``; beyond that, the ranges grow instead.
    """
    stride = max(run_suffixes // SAMPLES_PER_RUN, 1)
    samples_per_range = run_suffixes // stride
    window = sorter.window
    seed_length = sorter.seed

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_runs = (
            part for batch in batches for part in sorter.pick(batch, stride=stride)
        )
        for parts in _batch_runs(partial_runs, SAMPLES_PER_RUN):
            keys = np.concatenate([part.keys for part in parts])
            right_contexts = [key[:window].tobytes().rstrip(b"\xff") for key in keys]
            left_contexts = [key[:window:-1].tobytes().lstrip(b"\xff") for key in keys]
            slots = seed_slots(
                sorter.seed_hashes(keys[:, :seed_length].flatten())[::seed_length]
            )
            yield pa.record_batch(
                {"slot": slots, "ahead": right_contexts, "behind": left_contexts}
            )

    # Cap the weight: a merge sees at most one occurrence of a suffix per run, however frequent the suffix is.
    weight = (
        F.least(F.count("*"), F.lit(math.ceil(fan_in / stride)))
        .cast("int")
        .alias("weight")
    )
    sample = texts.mapInArrow(sample_suffixes, "slot long, ahead binary, behind binary")
    sample = checkpoint_and_cleanup(
        sample.groupBy("slot", "ahead", "behind").agg(weight)
    )
    hot_slots = (
        sample.groupBy("slot")
        .agg((F.sum("weight") * 4 > samples_per_range).alias("hot"))
        .filter("hot")
    )
    bitmap_words = (
        hot_slots.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int)))"))
        .toArrow()
    )
    bitmap = np.zeros(SEED_SLOTS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    starts_sql = f"sequence(1, length(behind) + length(ahead) - {window - 1})"
    windows_sql = (
        f"transform({starts_sql}, at -> substr(behind || ahead, at, {window}))"
    )
    partition_keys_sql = (
        f"if(hot, {windows_sql}, array(substr(ahead, 1, {seed_length})))"
    )
    keys = sample.join(hot_slots, "slot", "left").selectExpr(
        f"explode(flatten(array_repeat({partition_keys_sql}, weight))) AS key"
    )
    n_keys = (keys := checkpoint_and_cleanup(keys)).count()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    step = max(
        min(samples_per_range, n_keys // parallelism),
        math.ceil(n_keys / MAX_SPLITTERS),
        1,
    )
    # Row ids are consecutive only within a partition, so each partition needs many times ``step`` rows.
    sorted_keys = (
        keys.repartitionByRange("key")
        .coalesce(n_keys // SAMPLES_PER_TASK + 1)
        .sortWithinPartitions("key")
    )
    sorted_keys = sorted_keys.withColumn("number", F.monotonically_increasing_id())
    splitters = (
        sorted_keys.filter(F.col("number") % step == step - 1)
        .select("key")
        .toArrow()["key"]
    )
    return bitmap, np.unique(np.array(splitters.to_pylist(), f"S{window}"))


def _batch_runs(runs: Iterable[Run], min_suffixes: int) -> Iterator[list[Run]]:
    """Group consecutive runs into batches of at least ``min_suffixes`` suffixes. The last batch may be smaller."""
    batch, n_suffixes = [], 0
    for run in runs:
        batch.append(run)
        if (n_suffixes := n_suffixes + len(run.keys)) >= min_suffixes:
            yield batch
            batch, n_suffixes = [], 0
    if n_suffixes:
        yield batch


def _partition_run(
    sorter: SuffixSorter,
    run: Run,
    spans: np.ndarray,
    splitters: Broadcast,
    lane: int,
    n_lanes: int,
) -> pa.RecordBatch:
    """Range-partition a run into front-coded blocks for the next merge level.

    Each merge covers ``n_lanes`` final ranges and reads one lane, a hash bucket holding about ``1 / n_lanes`` of the
    runs. The spans found so far are attached to one of the blocks.
    """
    ranges, numbers, tails = map(
        list, zip(*sorter.front_code(run, splitters.value[n_lanes - 1 :: n_lanes]))
    )
    span_payloads = [b""] * len(ranges)
    span_payloads[zlib.crc32(numbers[0]) % len(ranges)] = spans.tobytes()
    columns = {
        "range": ranges,
        "lane": [lane % n_lanes] * len(ranges),
        "numbers": numbers,
        "tails": tails,
    }
    return pa.record_batch(columns | {"spans": span_payloads})


def _merge_blocks(
    sorter: SuffixSorter, blocks: pa.Table
) -> tuple[Run, np.ndarray, list[np.ndarray]]:
    run, lcp_lengths, new_spans = sorter.merge(
        zip(blocks["numbers"].to_pylist(), blocks["tails"].to_pylist())
    )
    upstream_spans = np.frombuffer(
        b"".join(blocks["spans"].to_pylist()), np.int64
    ).reshape(-1, 3)
    return run, lcp_lengths, [upstream_spans, new_spans]


def _with_spans(
    docs: DataFrame,
    row: Column,
    window: int,
    id_column: str,
    text_column: str,
    sort_options: dict[str, int],
) -> DataFrame:
    """Return each document's ``doc_id``, text bytes (``content``), ``row`` and merged, sorted repeated ``spans``."""
    join_keys = ["doc_id", "checksum"]
    content = sanitize_text(text_column).cast("binary")
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    raw_spans = find_repeats(
        texts.withColumn("checksum", F.crc32("text")), window, **sort_options
    )

    window_spec = Window.partitionBy(*join_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        raw_spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*join_keys, "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    keyed_docs = docs.select(cast_id(id_column), F.crc32(content), content, row).toDF(
        *join_keys, "content", "row"
    )
    return keyed_docs.join(
        checkpoint_and_cleanup(merged_spans), join_keys, "left"
    ).withColumn("spans", F.coalesce("spans", F.array()))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into one string, which may not be valid UTF-8."""

    def extract_gaps(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.concat_ws("", evaluate_once(spans, extract_gaps))


def _expand_to_char_boundaries(content: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * distance for distance in range(4)]
        return F.coalesce(
            *(
                F.when(~F.substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            )
        )

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
