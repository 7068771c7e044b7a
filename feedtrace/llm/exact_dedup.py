"""Exact deduplication by a 128-bit content hash, verified byte by byte. Everything runs in the JVM.

Texts are compared as bytes, with null treated as empty. Rows with a null id are dropped because the output could not
identify them. Duplicate rows count as additional copies of their text. Other columns are ignored when comparing, and
empty input produces empty output.
"""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.frames import (
    find_hot_keys,
    cast_id,
    quoted,
    salted_join,
    checkpoint_and_cleanup,
)

KeepStrategy = Literal["smallest", "largest"]
HashFunction = Callable[[Column], Column]

COLLISION_SLOTS = 1 << 16


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as 16 bytes."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    carry: Mapping[str, Column] | None = None,
    digest: HashFunction = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the retained copy), ``group_size``, ``kept`` and ``carry`` columns.

    Texts are shuffled once, after map-side deduplication. Rows are then joined to their group on the digest alone.
    Their content is included in the join only if their hash slot contains a digest collision. The ids of those slots,
    at most ``COLLISION_SLOTS``, are broadcast.
    """
    carry = dict(carry or {})
    hashed = _hash_documents(
        docs,
        digest,
        id_column,
        text_column,
        F.struct(*(v.alias(k) for k, v in carry.items())),
    )
    keep_id = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    groups = hashed.groupBy("digest", "content").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = checkpoint_and_cleanup(groups.drop("content"))
    digest_counts = groups.groupBy("digest").agg(
        F.sum("group_size").alias("rows"), F.count("*").alias("texts")
    )
    duplicate_digests = checkpoint_and_cleanup(digest_counts.filter("rows > 1"))

    slot = F.pmod(F.xxhash64("digest"), F.lit(COLLISION_SLOTS))
    collision_slots = F.broadcast(
        duplicate_digests.filter("texts > 1").select(slot.alias("slot")).distinct()
    )
    matches_slot = slot == F.col("slot")
    collisions = hashed.join(collision_slots, matches_slot, "semi").select(
        "digest", "content", "doc_id"
    )
    collisions = collisions.groupBy("digest", "content").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    group_lookup = groups.join(collision_slots, matches_slot, "anti").unionByName(
        collisions, allowMissingColumns=True
    )
    keyed_docs = hashed.join(collision_slots, matches_slot, "left").select(
        "doc_id",
        "digest",
        "payload",
        F.when(F.col("slot").isNotNull(), F.col("content")).alias("own_content"),
    )
    return (
        salted_join(
            keyed_docs,
            group_lookup,
            "digest",
            find_hot_keys(duplicate_digests.select("digest", "rows")),
            salt_by="doc_id",
        )
        .filter("own_content <=> content")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.expr("doc_id = keep_id AS kept"),
            "payload.*",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    digest: HashFunction = md5_bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by text in a single shuffle, keeping one complete, unchanged row per distinct text.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    text = F.col(quoted(text_column))
    other_columns = [name for name in docs.columns if name != text_column]
    payload = F.struct(
        text.isNotNull().alias("has_text"),
        F.struct(*map(quoted, other_columns)).alias("others"),
    )
    sort_key = F.struct("doc_id", F.xxhash64(F.col("payload").cast("string")))
    selected_row = {"smallest": F.min_by, "largest": F.max_by}[keep](
        "payload", sort_key
    )
    deduped = (
        _hash_documents(docs, digest, id_column, text_column, payload)
        .groupBy("digest", "content")
        .agg(selected_row.alias("row"))
    )
    output_columns = {name: F.col("row.others")[name] for name in other_columns}
    output_columns[text_column] = F.when(
        F.col("row.has_text"), F.col("content").cast("string")
    )
    return deduped.select(*(output_columns[name].alias(name) for name in docs.columns))


def _hash_documents(
    docs: DataFrame,
    digest: HashFunction,
    id_column: str,
    text_column: str,
    payload: Column,
) -> DataFrame:
    content = F.coalesce(F.col(quoted(text_column)).cast("string"), F.lit("")).cast(
        "binary"
    )
    columns = {
        "doc_id": cast_id(id_column),
        "content": content,
        "digest": digest(content),
        "payload": payload,
    }
    return docs.select(*(value.alias(name) for name, value in columns.items())).filter(
        "doc_id IS NOT NULL"
    )
