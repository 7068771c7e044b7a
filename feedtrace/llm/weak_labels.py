"""Heuristic text quality labellers, and a label model that estimates their accuracies from their agreement."""

import warnings
from dataclasses import dataclass

import numpy as np

from feedtrace.llm.logistic import sigmoid
from feedtrace.llm.words import (
    DIGIT,
    LETTER,
    LOWER,
    STOP,
    SYMBOL,
    UPPER,
    Words,
    hash_rows,
)

LABELLERS = (
    "plain_words",
    "sentences",
    "short_words",
    "symbols",
    "punctuation",
    "separators",
    "capitals",
    "stutter",
    "dominant_word",
    "repeated_pairs",
)
# Prior on each labeller's accuracy, and its weight as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MAX_EM_STEPS = 10_000


def apply_labellers(words: Words) -> np.ndarray:
    """Return the label matrix, with a row per text and a column per labeller: 1 for prose, -1 for junk, 0 to abstain.

    Columns follow the order of ``LABELLERS``. The labellers overlap on purpose, and use no word lists, so that they
    work for any language with whitespace-separated words.
    """
    has_lower = words.classes & LOWER > 0
    is_unusual = (words.inner | words.last) & (UPPER | DIGIT | SYMBOL) > 0
    plain_ratio = words.share(
        has_lower & ~is_unusual & (words.marks <= 2) & ~words.repeats
    )
    short_ratio = words.share(
        (words.classes == LOWER) & (words.length <= 3) & ~words.repeats
    )
    sentence_end_ratio = words.share(
        has_lower & (words.last == STOP) & (words.marks == 1) & ~words.repeats
    )
    separator_ratio = words.share(words.classes & (LETTER | DIGIT) == 0)
    repeat_ratio = words.share(words.repeats)
    punct_ratio = words.total(words.marks) / np.maximum(words.total(words.length), 1)
    top_word_ratio = words.variety(words.hash)[1]
    bigram_diversity = words.variety(hash_rows(words.previous(words.hash), words.hash))[
        0
    ]
    min_5_words = words.counts >= 5
    min_20_words = words.counts >= 20
    never = np.zeros(len(words.counts), bool)
    prose_and_junk_masks = {
        "plain_words": (plain_ratio > 0.8, min_5_words & (plain_ratio < 0.5)),
        "sentences": (
            (sentence_end_ratio > 0.02)
            & (separator_ratio < 0.1)
            & (punct_ratio < 0.1)
            & (bigram_diversity > 0.6),
            min_20_words & (sentence_end_ratio == 0),
        ),
        "short_words": (
            (short_ratio > 0.15) & (top_word_ratio < 0.25),
            min_20_words & (short_ratio < 0.05),
        ),
        "symbols": (never, words.share(words.classes & SYMBOL > 0) > 0.25),
        "punctuation": (never, min_5_words & (punct_ratio > 0.2)),
        "separators": (never, separator_ratio > 0.3),
        "capitals": (
            never,
            words.share(
                (words.classes & LETTER == UPPER) & (words.length > 1 + words.marks)
            )
            > 0.4,
        ),
        "stutter": (never, repeat_ratio > 0.3),
        "dominant_word": (never, min_20_words & (top_word_ratio > 0.3)),
        "repeated_pairs": (never, min_5_words & (bigram_diversity < 0.3)),
    }
    return np.column_stack(
        [np.subtract(*prose_and_junk_masks[name], dtype=np.int8) for name in LABELLERS]
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose, and each labeller's accuracy when it does not abstain."""

    prose_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is prose, given its row of votes."""
        return sigmoid(_log_odds(self.prose_share) + votes @ _log_odds(self.accuracies))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and their counts.

    Assumes that labellers make independent errors, as in Dawid and Skene (1979), and are no worse than chance.
    """
    model = LabelModel(0.5, np.full(patterns.shape[1], PRIOR_ACCURACY))
    for _ in range(MAX_EM_STEPS):
        prose_probs = model.posterior(patterns)
        expected_correct = (counts * prose_probs) @ (patterns > 0) + (
            counts * (1 - prose_probs)
        ) @ (patterns < 0)
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        model = LabelModel(
            (counts @ prose_probs + 1) / (counts.sum() + 2), np.maximum(accuracies, 0.5)
        )
        if np.allclose(model.posterior(patterns), prose_probs, rtol=0, atol=1e-7):
            return model
    warnings.warn(
        f"The labellers' accuracies were still changing after {MAX_EM_STEPS} steps.",
        stacklevel=2,
    )
    return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
