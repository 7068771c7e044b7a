"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every document, expectation-maximisation converts the votes into soft labels, and those
train a logistic regression on hashed features. Only that classifier is used for scoring, so it also handles texts on
which the labellers disagree or abstain. No text is shuffled except the training sample.

Scoring returns one row per input row, including duplicates and rows with a null id. Null or blank text scores 0, text
is never truncated, and other columns are ignored. If the training data has no words, all non-blank text scores 0.5.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.llm.batches import sizes_to_offsets, rebatch_by_text_size
from feedtrace.llm.frames import cast_id, sanitize_text
from feedtrace.llm.logistic import fit_logistic, sigmoid
from feedtrace.llm.weak_labels import (
    LABELLERS,
    LabelModel,
    fit_label_model,
    apply_labellers,
)
from feedtrace.llm.words import Words, hash_rows

MAX_TRAINING_ROWS = 20_000
NUM_FEATURES = 1 << 12
MAX_SHORT_WORD_LENGTH = 3
# Added to each text's word count so that very short texts provide only weak evidence.
SMOOTHING_WORDS = 2

_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLERS))


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and the label model (``labels``) that generated its training labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is prose. The text must not be null."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [self._scores(Words(batch["text"])) for batch in batches]
                )
            )

        return F.arrow_udf(score_batch, "double")(text)

    def _scores(self, words: Words) -> np.ndarray:
        weight_sums = words.total(
            self.weights[_hash_features(words, len(self.weights))].sum(axis=0)
        )
        return sigmoid(
            self.intercept + weight_sums / (words.counts + SMOOTHING_WORDS)
        ) * (words.counts > 0)


def train_quality_model(
    docs: DataFrame,
    *,
    training_rows: int = MAX_TRAINING_ROWS,
    n_features: int = NUM_FEATURES,
    max_iterations: int = 1000,
    text_column: str = "text",
) -> QualityModel:
    """Estimate labeller accuracies on all documents and fit the classifier on at most ``training_rows`` texts.

    The data collected to the driver is bounded: counts for at most 3 ** len(LABELLERS) vote patterns, and at most
    ``n_features`` feature values per training text. Training texts are deduplicated and sampled by hash. A warning
    is issued if the fit stops at ``max_iterations``.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    pattern_counts = (
        texts.mapInArrow(_encode_vote_patterns, "pattern long")
        .groupBy("pattern")
        .count()
        .sort("pattern")
        .toArrow()
    )
    counts = pattern_counts["count"].to_numpy()
    label_model = fit_label_model(
        pattern_counts["pattern"].to_numpy()[:, None] // _VOTE_PLACE_VALUES % 3 - 1,
        counts,
    )

    def build_training_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in (Words(batch["text"]) for batch in rebatch_by_text_size(batches)):
            columns = _compute_feature_frequencies(words, n_features) | {
                "prose": label_model.posterior(apply_labellers(words))
            }
            yield pa.record_batch(columns).filter(words.counts > 0)

    sampled_texts = _sample_texts(texts, training_rows, int(counts.sum()))
    examples = sampled_texts.mapInArrow(
        build_training_examples, "slots array<int>, values array<float>, prose double"
    ).toArrow()
    feature_indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )
    row_indices = pc.list_parent_indices(examples["slots"]).to_numpy()
    labels = examples["prose"].to_numpy()
    return QualityModel(
        label_model,
        *fit_logistic(
            row_indices,
            feature_indices.astype(np.intp),
            values,
            labels,
            n_features,
            max_iterations,
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``kept`` flag (true if the score is at least ``threshold``)."""
    scored = docs.select(
        cast_id(id_column).alias("doc_id"),
        model.score(sanitize_text(text_column)).alias("score"),
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(sanitize_text(text_column)) >= threshold)


def _encode_vote_patterns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words in (Words(batch["text"]) for batch in rebatch_by_text_size(batches)):
        yield pa.record_batch(
            {
                "pattern": (apply_labellers(words)[words.counts > 0] + 1)
                @ _VOTE_PLACE_VALUES
            }
        )


def _sample_texts(texts: DataFrame, sample_size: int, n_texts: int) -> DataFrame:
    """Hash texts into at least ``n_texts`` buckets and take at most one from each of the first ``sample_size``."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    sampled = hashed.withColumn(
        "slot", F.pmod("hash", F.lit(max(n_texts, sample_size)))
    ).filter(F.col("slot") < sample_size)
    return sampled.groupBy("slot").agg(F.min_by("text", "hash").alias("text"))


def _hash_features(words: Words, n_features: int) -> np.ndarray:
    """Hash three features per word: its shape, its shape bigram, and its spelling if short or else its capped length."""
    shape_hash = hash_rows(words.first, words.inner, words.last, words.repeats)
    word_hash = np.where(
        words.length <= MAX_SHORT_WORD_LENGTH,
        words.hash,
        hash_rows(np.minimum(words.length, 20)),
    )
    return (
        np.stack(
            [shape_hash, hash_rows(words.previous(shape_hash), shape_hash), word_hash]
        )
        % n_features
    ).astype(np.int64)


def _compute_feature_frequencies(words: Words, n_features: int) -> dict[str, pa.Array]:
    """Return a sparse vector per text: feature indices (``slots``) and smoothed per-word frequencies (``values``)."""
    flat_indices, counts = np.unique(
        words.row * n_features + _hash_features(words, n_features), return_counts=True
    )
    row_indices, feature_indices = np.divmod(flat_indices, n_features)
    offsets = pa.array(
        sizes_to_offsets(np.bincount(row_indices, minlength=len(words.counts))),
        pa.int32(),
    )
    frequencies = counts / (words.counts[row_indices] + SMOOTHING_WORDS)
    return {
        "slots": pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, frequencies.astype(np.float32)),
    }
