"""Text cleaning, surrogate keys, slugs and name pattern matching."""

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtrace.conventions import NULL_KEY_TEXT

WHITESPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def quote_sql_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(*parts: str) -> str:
    """Quote each part and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def surrogate_key_sql(
    columns: Sequence[str], null_placeholder: str = NULL_KEY_TEXT
) -> str:
    """Build a non-null surrogate key as the MD5 of the columns joined by ``-``. Returns SQL text for use in views."""
    parts = ", ".join(
        f"coalesce(cast({quote_sql_identifier(column)} AS string), {quote_sql_literal(null_placeholder)})"
        for column in columns
    )
    return f"md5(concat_ws('-', {parts}))"


def slug(name: Column) -> Column:
    """Slugify ``name``: lowercase it, strip accents and join runs of ASCII letters and digits with ``-``."""
    normalized = F.regexp_replace(
        F.translate(name, *_build_letter_translation()), r"\p{M}+", ""
    )
    return F.btrim(F.regexp_replace(normalized, "[^a-z0-9]+", "-"), F.lit("-"))


@cache
def _build_letter_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map uppercase and accented letters to their a-z base letters."""
    source_chars, target_chars = [], []
    for character in map(chr, range(0x10000)):
        base = unicodedata.normalize("NFD", character)[0]
        if base.isascii() and base.isalpha() and character != base.lower():
            source_chars.append(character)
            target_chars.append(base.lower())
    return "".join(source_chars), "".join(target_chars)


def matches_any_prefix(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether any regex in ``patterns`` matches at the start of ``text``, ignoring case."""
    if not patterns:
        return F.lit(False)
    return text.rlike(
        r"(?iu)\A(?:" + "|".join(f"(?:{pattern})" for pattern in patterns) + ")"
    )
