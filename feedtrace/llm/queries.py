"""Report queries that run each corpus operator on a full table with production settings, hashing large outputs."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, repeat
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.llm.batches import Row, map_rows
from feedtrace.llm.bpe import encode_texts
from feedtrace.llm.chat import build_chat_windows, extract_loss_text, parse_new_turns
from feedtrace.llm.embedding_dedup import find_embedding_duplicates
from feedtrace.llm.exact_dedup import find_exact_duplicates
from feedtrace.llm.frames import checkpoint_and_cleanup, sanitize_text
from feedtrace.llm.html_extraction import extract_main_text
from feedtrace.llm.licences import scan_licences
from feedtrace.llm.packing import pack_documents, explode_sequence_chunks
from feedtrace.llm.quality import score_quality, train_quality_model
from feedtrace.llm.simhash import find_simhash_duplicates
from feedtrace.llm.suffix_dedup import find_repeated_spans
from feedtrace.llm.tables import read_corpus_table
from feedtrace.llm.tokenizing import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 1
MIN_COSINE_SIMILARITY = 0.95
MIN_REPEAT_BYTES = 100
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def query_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep (the largest in the group)."""
    digest_columns = {"text_sha256": F.sha2(sanitize_text("text"), 256)}
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        keep="largest",
        carry=digest_columns,
    )


def query_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of near-duplicates by cosine similarity and the smallest id in its group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"),
        threshold=MIN_COSINE_SIMILARITY,
    )


def query_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a digest of the remaining bytes."""
    deduplicated = find_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def query_packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=EOD_TOKEN_ID,
        capacity=MAX_SEQUENCE_LENGTH,
    )
    return explode_sequence_chunks(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then parse back and hash each conversation's turns and loss-span text.

    A conversation formatted entirely by one task is hashed in that task. Only the windows of multi-segment
    conversations are shuffled again.
    """
    windows = build_chat_windows(turns, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "conv_id",
        "segment",
        "whole",
        "part",
        parse_new_turns(F.col("text"), F.col("repeated_turns")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long, n_windows long"""
    first_pass = checkpoint_and_cleanup(
        map_rows(
            windows,
            _hash_single_segment_conversations,
            f"done struct<{schema}>, pending {windows.schema.simpleString()}",
        )
    )
    digests, pending = (
        first_pass.filter(F.isnotnull(name)).select(f"{name}.*")
        for name in first_pass.columns
    )
    pending = pending.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "part"
    )
    return digests.unionByName(map_rows(pending, _hash_conversations, schema))


def _hash_single_segment_conversations(
    windows: Iterable[Row],
) -> Iterator[tuple[tuple | None, Row | None]]:
    """Yield ``(digest, None)`` for each single-segment conversation and ``(None, window)`` for all other windows."""
    for is_single_segment, group in groupby(windows, itemgetter("whole")):
        yield from (
            zip(_hash_conversations(group), repeat(None))
            if is_single_segment
            else zip(repeat(None), group)
        )


def _hash_conversations(windows: Iterable[Row]) -> Iterator[tuple]:
    """Hash each conversation by streaming its windows in order, since partial SHA-256 digests cannot be merged."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        n_windows = 0
        for window in group:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in window["turns"]
                ).encode()
            )
            loss_hash.update(window["loss"].encode())
            n_turns = n_turns + len(window["turns"])
            loss_chars = loss_chars + len(window["loss"])
            formatted_chars = formatted_chars + window["chars"]
            n_windows = n_windows + 1
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being prose rather than junk, using a model trained on the same table."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs))


def query_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective licence, plus ';'-separated lists of its licences and matched sentence ids."""
    licences = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return licences.withColumns(
        {name: F.array_join(name, ";") for name in ("licenses", "sentence_ids")}
    )


def query_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clustered = find_simhash_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )
    return clustered.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def query_token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
