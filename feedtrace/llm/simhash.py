"""Near-duplicate detection using 64-bit SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): any two fingerprints within the
Hamming radius collide under at least one mask, so no matching pair is missed.

Null or blank text has fingerprint zero and is matched like any other. Rows with a null id are dropped. Every other
row, including duplicates, gets a result based on its own text. Other columns are ignored, and empty input produces
empty output.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.llm.batches import (
    expand_counts,
    sizes_to_offsets,
    get_bytes_and_offsets,
    rebatch_by_text_size,
)
from feedtrace.llm.components import with_connected_components
from feedtrace.llm.frames import (
    find_hot_keys,
    cast_id,
    select_id_and_text,
    salted_join,
    checkpoint_and_cleanup,
    sanitize_text,
)
from feedtrace.llm.hashing import xxh64_slices
from feedtrace.runtime import union_all

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 512
HASH_SEED = 42


def find_simhash_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = MAX_BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``text_key`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in
    the connected component. ``text_key`` is a hash of the text that distinguishes rows with the same id. Fingerprints
    are deduplicated first, so exact duplicates add no search cost.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").append_column(
                "vertex", compute_fingerprints(batch["text"], shingle_words)
            )

    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))
    fingerprints = checkpoint_and_cleanup(
        keyed_texts.mapInArrow(hash_texts, "doc_id long, text_key long, vertex long")
    )
    vertices = checkpoint_and_cleanup(
        fingerprints.groupBy("vertex").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges = find_hamming_pairs(vertices.select("vertex"), max_distance, bucket_limit)
    components = with_connected_components(vertices, edges).select(
        "vertex", "component_id"
    )
    clustered = salted_join(
        fingerprints,
        components,
        "vertex",
        find_hot_keys(vertices.select("vertex", "copies")),
        salt_by="doc_id",
    )
    return clustered.select(
        "doc_id", F.col("vertex").alias("fingerprint"), "component_id", "text_key"
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **search_options: int,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns and dropping its duplicates."""
    clustered = find_simhash_duplicates(
        docs, id_column=id_column, text_column=text_column, **search_options
    )
    join_keys = ["doc_id", "text_key"]
    keyed_docs = docs.select(
        cast_id(id_column), F.xxhash64(sanitize_text(text_column)), F.struct("*")
    ).toDF(*join_keys, "row")
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    canonical_docs = keyed_docs.join(
        clustered.filter("doc_id = component_id"), join_keys, "semi"
    )
    return (
        canonical_docs.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates."""
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    fingerprints = np.zeros(len(texts), np.int64)
    nonempty_rows = np.flatnonzero(shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    for bit in range(FINGERPRINT_BITS // 2):
        # Count two bit positions at once, one in each 32-bit half of the sum.
        bit_counts = (
            np.add.reduceat(hashes >> bit & 0x1_0000_0001, offsets[nonempty_rows])
            .view("<u4")
            .reshape(-1, 2)
        )
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > shingle_counts[nonempty_rows, None]
        ).astype("<u4").view(np.int64).ravel() << bit
    return pa.array(fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text.

    Text is split into words on ASCII whitespace, and only A-Z are lower-cased. A non-blank text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    # Normalise to exactly one space after every word, so that each shingle is a slice of a single buffer.
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_word_end = is_space & np.append(False, ~is_space[:-1])
    normalised = np.where(is_space, np.uint8(ord(" ")), data)[~is_space | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalised == ord(" ")) + 1)
    text_word_offsets = np.searchsorted(np.flatnonzero(is_word_end), offsets)

    word_counts = np.diff(text_word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row_indices, shingle_indices = expand_counts(shingle_counts)
    first_words = text_word_offsets[row_indices] + shingle_indices
    lengths = (
        word_starts[first_words + np.minimum(word_counts[row_indices], shingle_words)]
        - 1
        - word_starts[first_words]
    )
    return (
        xxh64_slices(normalised, word_starts[first_words], lengths, HASH_SEED).view(
            np.int64
        ),
        shingle_counts,
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return supersets of ``base_mask`` such that any ``radius`` bits outside it are all unset in at least one.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. Each such vector also defines a mask, selecting
    the bits whose vector has an odd dot product with it. Coverage holds because any ``radius`` vectors have a common
    non-zero orthogonal vector over GF(2). Masks are signed longs.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        1 << bit if bit < FINGERPRINT_BITS - 1 else -1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not base_mask >> bit & 1
    ]
    return [
        base_mask
        | sum(
            bit
            for index, bit in enumerate(free_bits)
            if (vectors[index % len(vectors)] & selector).bit_count() % 2
        )
        for selector in vectors
    ]


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all pairs ``(a, b)`` within Hamming distance ``radius`` in a single column of distinct fingerprints.

    A pair may be returned more than once. Buckets with more than ``bucket_limit`` members are never collected into an
    array. Their members already match under the bucket's mask, so they are split using covering masks over the
    remaining bits. Each split halves the free bits without losing any pairs.
    """
    if radius < 0 or bucket_limit < 1 << radius:
        raise ValueError(
            "The radius cannot be negative, and a bucket must hold 2 ** radius fingerprints."
        )
    pending, masks, pair_dfs = (
        fingerprints.toDF("value").withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        members = _split_buckets(pending, masks, radius)
        pair_dfs.append(
            _find_pairs_in_buckets(
                members.filter(F.col("size") <= bucket_limit), radius
            )
        )
        pending = members.filter(F.col("size") > bucket_limit).select(
            "value", "bucket.mask"
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return union_all(pair_dfs)


def _split_buckets(members: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Assign fingerprints to sub-buckets, returning ``value``, ``bucket`` and ``size`` for non-singleton buckets."""
    mask_families = {
        mask: sorted(set(build_covering_masks(radius, mask))) for mask in masks
    }
    child_masks = F.from_json(
        F.lit(json.dumps(mask_families)), "map<string, array<long>>"
    )[F.col("mask").cast("string")]
    bucketed = members.select("value", F.explode(child_masks).alias("mask"))
    if len(mask_families) > 1:
        bucketed = bucketed.distinct()
    bucketed = bucketed.selectExpr(
        "value", "struct(mask, value & mask AS bits) AS bucket"
    )
    bucket_sizes = checkpoint_and_cleanup(
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return checkpoint_and_cleanup(
        salted_join(
            bucketed,
            bucket_sizes,
            "bucket",
            find_hot_keys(bucket_sizes),
            salt_by="value",
        )
    )


def _find_pairs_in_buckets(members: DataFrame, radius: int) -> DataFrame:
    buckets = members.groupBy("bucket").agg(F.collect_list("value").alias("members"))
    neighbours_sql = (
        f"filter(members, other -> other > a AND bit_count(other ^ a) <= {radius})"
    )
    return buckets.selectExpr("members", "explode(members) AS a").selectExpr(
        "a", f"explode({neighbours_sql}) AS b"
    )
