"""Preprocess XML for Spark's parser, which does not expand custom entities and matches tags like column names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtrace.functions.arrays import first_by_name, evaluate_once

# Limits that guard against exponential expansion of nested entities (XML bombs).
MAX_ENTITY_DEPTH = 32
MAX_ENTITY_EXPANSION_RATIO = 10
ENTITY_ALLOWANCE_BYTES = 1 << 20

# Prefix added to every element name to distinguish real tags from tag-like text, even after decoding.
TAG_MARKER = "_e9f3"

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_PI_OR_COMMENT = r"<\?.*?\?>|<!--.*?-->"
_NOT_MARKUP = rf"<!\[CDATA\[.*?\]\]>|{_PI_OR_COMMENT}"
_INTERNAL_SUBSET = rf"""\[(?:[^\]"'<]++|{_QUOTED}|{_PI_OR_COMMENT}|<)*+\]"""
PROLOG = rf"""(?s)\A\x{{FEFF}}?(?:\s++|{_PI_OR_COMMENT}|<!DOCTYPE(?:[^\[>"']++|{_QUOTED}|{_INTERNAL_SUBSET})*+>)*+"""

_ENTITY_DECLARATION = rf"(?s){_PI_OR_COMMENT}|<!ENTITY\s++(?!(?:lt|gt|amp|apos|quot)\s)([^\s%]++)\s++({_QUOTED})?|{_QUOTED}"
_ENTITY_REF_OR_TEXT = rf"(?s)&[^\s#;&<]++;|(?:[^<&]++|{_NOT_MARKUP}|<)++|&"


def mark_tags(xml: Column, tag_names: Sequence[str]) -> Column:
    """Prefix each element name with ``TAG_MARKER``.

    Names that differ from one of ``tag_names`` only by case are doubled to prevent a case-insensitive match.
    """
    known_names = rf"(?:{'|'.join(tag_names)})(?=[\s/>])"
    tag_pattern = rf"(?s)\G((?:{PROLOG})?+(?:[^<]++|{_NOT_MARKUP})*+</?+)(?![\s\d.!?/>-])((?!{known_names})(?iu:{known_names}))?"
    return F.regexp_replace(xml, tag_pattern, f"$1{TAG_MARKER}$2$2")


def strip_marked_tags(text: Column) -> Column:
    """Remove the marked tags of nested elements from an element's text."""
    tag_pattern = rf'</?{TAG_MARKER}(?:[^>"]++|"[^"]*+")*+>'
    return F.when(
        text.contains(TAG_MARKER), F.regexp_replace(text, tag_pattern, "")
    ).otherwise(text)


def expand_entities(xml: Column) -> Column:
    """Expand the internal entities declared in ``xml``.

    Returns null if the document references an external entity (never fetched), if nesting exceeds ``MAX_ENTITY_DEPTH``,
    or if the expanded size exceeds ``MAX_ENTITY_EXPANSION_RATIO`` times the input size plus ``ENTITY_ALLOWANCE_BYTES``.
    """
    max_bytes = (
        F.octet_length(xml).cast("long") * MAX_ENTITY_EXPANSION_RATIO
        + ENTITY_ALLOWANCE_BYTES
    )

    def expand(entities: Column) -> Column:
        def resolve_token(token: Column) -> Column:
            return F.when(
                F.map_contains_key(entities, token), entities[token]["value"]
            ).otherwise(token)

        def join_within_limit(tokens: Column) -> Column:
            total_bytes = F.aggregate(
                tokens,
                F.lit(0).cast("long"),
                lambda acc, token: acc + F.octet_length(token),
            )
            return F.when(total_bytes <= max_bytes, F.array_join(tokens, ""))

        def expand_one_level(state: Column, _: Column) -> Column:
            tokens = F.transform(
                F.regexp_extract_all(state["text"], F.lit(_ENTITY_REF_OR_TEXT), 0),
                resolve_token,
            )
            next_state = F.struct(
                evaluate_once(tokens, join_within_limit).alias("text"),
                state["text"].alias("before"),
            )
            return F.when(state["text"] != state["before"], next_state).otherwise(state)

        levels = F.sequence(F.lit(0), F.lit(MAX_ENTITY_DEPTH))
        initial_state = F.struct(xml.alias("text"), F.lit("").alias("before"))
        return F.aggregate(
            levels,
            initial_state,
            expand_one_level,
            lambda state: F.when(state["text"] == state["before"], state["text"]),
        )

    return F.when(
        xml.contains("<!ENTITY"), evaluate_once(_parse_entity_declarations(xml), expand)
    ).otherwise(xml)


def _parse_entity_declarations(xml: Column) -> Column:
    """Map each entity reference, such as ``&name;``, to its first declaration. External entities have a null ``value``."""

    def parse_entity(name: Column, literal: Column) -> Column:
        value = F.substring(literal, 2, F.length(literal) - 2)
        # Character references to < and & are resolved at declaration, so they become markup when the entity is used.
        value = F.regexp_replace(
            F.regexp_replace(value, "(?i)&#(?:0*60|x0*3c);", "<"),
            "&#(?:0*38|x0*26);",
            "&",
        )
        escaped_value = F.regexp_replace(
            F.regexp_replace(value, '"', "&quot;"), "'", "&apos;"
        )
        value = F.when(value.contains("<"), value).when(literal != "", escaped_value)
        return F.struct(
            F.when(name != "", F.format_string("&%s;", name)).alias("name"),
            value.alias("value"),
        )

    prolog = F.regexp_extract(xml, PROLOG, 0)
    return first_by_name(
        F.zip_with(
            *(
                F.regexp_extract_all(prolog, F.lit(_ENTITY_DECLARATION), n)
                for n in (1, 2)
            ),
            parse_entity,
        )
    )
