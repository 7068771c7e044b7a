"""Corpus preprocessing pipeline: quality filtering, exact, fuzzy and substring deduplication, and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
packing preserve the input columns. Null text is treated as empty, there is no limit on text length, extra columns
pass through, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtrace.llm import queries
from feedtrace.llm.exact_dedup import drop_exact_duplicates
from feedtrace.llm.frames import checkpoint_and_cleanup
from feedtrace.llm.packing import pack_documents, explode_sequence_chunks
from feedtrace.llm.quality import filter_by_quality, train_quality_model
from feedtrace.llm.simhash import drop_simhash_duplicates
from feedtrace.llm.suffix_dedup import remove_repeated_spans
from feedtrace.llm.tables import read_corpus_table
from feedtrace.llm.tokenizing import resolve_tokenizer_path
from feedtrace.session import build_session


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on them. Drops null and blank text but does not deduplicate."""
    return filter_by_quality(docs, train_quality_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest ID. Rows with a null ID are dropped."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest ID per cluster. Rows with a null ID are dropped."""
    return drop_simhash_duplicates(
        docs,
        shingle_words=queries.SHINGLE_WORDS,
        max_distance=queries.MAX_HAMMING_DISTANCE,
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen text spans and recompute ``n_chars``. Documents left empty are dropped."""
    return remove_repeated_spans(docs, window=queries.MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's ``tokens``, ``sequence_id`` and sequence ``offset``."""
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    sequences = pack_documents(
        docs,
        tokenizer_path,
        end_id=queries.EOD_TOKEN_ID,
        capacity=queries.MAX_SEQUENCE_LENGTH,
    )
    return explode_sequence_chunks(sequences)


PIPELINE_STAGES = [
    ("quality_classifier", drop_junk),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the table documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    run(
        SparkSession.getActiveSession() or build_session(master=args.master), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
