"""Finding licence statements by their sentences. Everything runs in the JVM, and nothing is shuffled.

The method is that of German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010): normalised sentences become identifiers, and ordered rules match runs of identifiers.

Every row gives one row, also a repeated one or one without an id. A null or empty text has no licence, texts of any
length are read whole, and other columns play no part.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtrace.functions.arrays import evaluate_once
from feedtrace.llm.frames import select_id_and_text
from feedtrace.llm.licence_rules import (
    NEGATION_PATTERN,
    LICENCE_KINDS,
    LEGAL_KEYWORDS,
    RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# A sentence ends at a stop before white space, unless that is the "v." of a version, or at a line without words. A
# line that starts with a licence tag starts a new one.
_SENTENCE_END = r"(?i)[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*+\n|\n(?=[ \t*#/;-]*+(?:spdx-)?licen[sc]e[\w-]*+:)"
_NORMALISATION_RULES = (
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"licenc", "licens"),
    (r"(?<= |gpl)v *(?=\d)", " version "),
    (r" +", " "),
    (NEGATION_PATTERN, " denied"),
)


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: ``doc_id``, the governing ``license`` and its ``kind``, all ``licenses``, and the ``sentence_ids``.

    The most restrictive licence governs. "All rights reserved" does so only when it stands alone, since it also
    heads many free licences. Without any, ``license`` and ``kind`` are null and the lists are empty. Each of
    ``sentences`` must hold one of ``legal_words``.
    """
    # As a generator's output, the identifiers are computed once however often the rules use them.
    identifiers = F.explode(
        F.array(_match_sentence_ids(F.col("text"), sentences, legal_words))
    )
    read = select_id_and_text(docs, id_column, text_column).select(
        "doc_id", identifiers.alias("sentence_ids")
    )
    matched = read.withColumn(
        "found", F.explode(F.array(_apply_rules(F.col("sentence_ids"), rules)))
    )
    first = F.get("found", 0)
    return matched.select(
        "doc_id",
        first["licence"].alias("license"),
        first["kind"].alias("kind"),
        F.array_distinct("found.licence").alias("licenses"),
        "sentence_ids",
    )


def _match_sentence_ids(
    text: Column, known: Mapping[str, str], legal_words: Sequence[str]
) -> Column:
    """The known sentences of a text in order. Where stops are missing, one stretch of text may hold several."""
    legal = "(?i)" + "|".join(legal_words)

    def identify(sentence: Column) -> Column:
        places = (
            F.struct(
                F.regexp_instr(sentence, F.lit(f"(?:^| ){pattern} ")).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in known.items()
        )
        return F.sort_array(
            F.filter(F.array(*places), lambda found: found["place"] > 0)
        )["name"]

    candidates = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(legal)
    )
    names = F.flatten(
        F.transform(
            candidates,
            lambda sentence: evaluate_once(_normalise_sentence(sentence), identify),
        )
    )
    return F.when(text.rlike(legal), names).otherwise(F.array())


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _apply_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """The ``licence`` and ``kind`` of each rule that matches, the most restrictive first."""

    def describe(rule: LicenceRule) -> Column:
        sequence = "".join(f"<{name}>" for name in rule.sentences)
        fields = {
            "rank": (*LICENCE_KINDS, RIGHTS_RESERVED).index(rule.kind),
            "licence": rule.licence,
            "kind": rule.kind,
        }
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in (fields | {"sequence": sequence}).items()
            )
        )

    def step(state: Column, rule: Column) -> Column:
        rest = F.replace(state["rest"], rule["sequence"], F.lit("<>"))
        used = F.struct(
            rest.alias("rest"), F.array_append(state["found"], rule).alias("found")
        )
        return F.when(state["rest"].contains(rule["sequence"]), used).otherwise(state)

    nothing = F.array().cast(
        "array<struct<rank: int, licence: string, kind: string, sequence: string>>"
    )
    start = F.struct(
        F.format_string("<%s>", F.array_join(identifiers, "><")).alias("rest"),
        nothing.alias("found"),
    )
    found = F.aggregate(F.array(*map(describe, rules)), start, step)["found"]
    return F.when(F.size(identifiers) > 0, F.sort_array(found)).otherwise(nothing)
