"""Format conversations into training windows that fit a token budget, with a loss mask over assistant messages.

A null text or role is treated as empty. Rows are sorted by turn (nulls last), then by role and text; duplicate rows
count as separate turns. Rows with a null conversation id form one conversation. Text is never truncated. Other
columns are ignored, and empty input produces empty output.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtrace.functions.arrays import evaluate_once
from feedtrace.llm.batches import Row, map_rows, rebatch_by_text_size
from feedtrace.llm.frames import cast_id, checkpoint_and_cleanup, sanitize_text
from feedtrace.llm.tokenizing import library_encoder, broadcast_tokenizer

# Opening and closing delimiters for each role. Any other role is formatted as: [ROLE]name[SAYS]text[/ROLE]
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
SEGMENT_TURNS = 1024

_OPENING_PATTERN = "|".join(
    re.escape(opening) for opening, _ in ROLE_DELIMITERS.values()
)
_CLOSING_PATTERN = "|".join(
    re.escape(closing) for _, closing in (*ROLE_DELIMITERS.values(), (ROLE, END_ROLE))
)
_CONTROL_TOKEN_PATTERN = "|".join(
    (_OPENING_PATTERN, _CLOSING_PATTERN, re.escape(ROLE), re.escape(SAYS), r"<\|\w+\|>")
)
_TURN_PATTERN = (
    rf"(?s)\A({_OPENING_PATTERN}|{re.escape(ROLE)}(.*?){re.escape(SAYS)})(.*)\z"
)
_MAX_TURN_INDEX = (1 << 63) - 1
_WINDOW_SCHEMA = """
    conv_id long, segment long, whole boolean, part long, n_tokens long, repeated_turns long, text string,
    loss_spans array<struct<start: int, end: int>>"""


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total ``tokens`` and on the number of turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def build_chat_windows(
    turns: DataFrame,
    tokenizer_path: str,
    budget: TokenBudget = TokenBudget(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build windows from ``(conv_id, turn, role, text)`` rows, sequenced by ``conv_id``, ``segment`` and ``part``.

    A window's ``text`` starts with ``repeated_turns`` context turns, where they fit: the conversation's first system
    turn and the most recent history. As many complete new turns follow as the budget allows. ``loss_spans`` holds the
    ``(start, end)`` code point offsets of the new assistant messages, so each contributes to the loss exactly once.
    ``n_tokens`` exceeds the budget only when a single turn does, in which case that turn gets its own window.

    Conversations are split into segments of ``segment_turns`` turn numbers, each with a copy of the context it needs.
    This distributes long conversations across tasks, and each task holds one window in memory at a time. A segment's
    windows are emitted contiguously and in order, with ``whole`` set if it is segment 0 and there are no others.
    """
    get_encoder = broadcast_tokenizer(
        turns.sparkSession, tokenizer_path, library_encoder
    )

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "marked"):
            yield batch.append_column(
                "tokens", pa.array(np.diff(get_encoder().encode(batch["marked"])[1]))
            )

    def generate_windows(rows: Iterator[Row]) -> Iterator[tuple]:
        for key, segment in groupby(rows, itemgetter("conv_id", "segment")):
            first_row = next(segment)
            is_continued = first_row["use"] == "continued"
            for part, (context, new_turns) in enumerate(
                _split_into_windows(
                    segment if is_continued else chain([first_row], segment), budget
                )
            ):
                yield *key, first_row[
                    "segment"
                ] == 0 and not is_continued, part, *_render_window(context, new_turns)

    segments = _assign_segments(turns, segment_turns, budget.history_turns).repartition(
        "conv_id", "segment"
    )
    sorted_turns = segments.sortWithinPartitions(
        "conv_id", "segment", "turn", "role", "text", "use"
    )
    formatted = _format_turn(F.col("role"), F.col("text")).alias("marked")
    return map_rows(
        sorted_turns.select("conv_id", "segment", "role", "use", formatted),
        generate_windows,
        _WINDOW_SCHEMA,
        prepare=add_token_counts,
    )


def escape(text: Column) -> Column:
    """Double each backslash and insert one into each control token, so message text cannot open or close a turn."""
    return F.regexp_replace(text, rf"\\|(?={_CONTROL_TOKEN_PATTERN}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_new_turns(text: Column, repeated_turns: Column) -> Column:
    """Parse a window's text into the ``role`` and ``text`` of each turn, skipping the repeated context turns."""

    def parse_turn(turn: Column) -> Column:
        role = unescape(F.regexp_extract(turn, _TURN_PATTERN, 2))
        for name, (opening, _) in ROLE_DELIMITERS.items():
            role = F.when(turn.startswith(opening), name).otherwise(role)
        return F.struct(
            role.alias("role"),
            unescape(F.regexp_extract(turn, _TURN_PATTERN, 3)).alias("text"),
        )

    turns = F.filter(
        F.split(text, f"(?:{_CLOSING_PATTERN})\n"),
        lambda turn, index: (index >= repeated_turns) & (turn != ""),
    )
    return F.transform(turns, parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by a window's loss mask."""

    def extract_spans(text: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substring(
                text, span["start"] + 1, span["end"] - span["start"]
            ),
        )

    return unescape(F.concat_ws("", evaluate_once(text, extract_spans)))


def _format_turn(role: Column, text: Column) -> Column:
    formatted = F.concat(
        F.lit(ROLE), escape(role), F.lit(SAYS), escape(text), F.lit(END_ROLE)
    )
    for name, (opening, closing) in ROLE_DELIMITERS.items():
        formatted = F.when(
            role == name, F.concat(F.lit(opening), escape(text), F.lit(closing))
        ).otherwise(formatted)
    return F.concat(formatted, F.lit("\n"))


def _assign_segments(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a ``segment`` and replicate context turns to later segments, tagged by ``use``.

    Conversations with segments other than 0 also get a ``continued`` marker row, with a null turn, in segment 0.
    """
    turn = F.coalesce(cast_id("turn"), F.lit(_MAX_TURN_INDEX))
    df = turns.select(
        cast_id("conv_id"), turn, sanitize_text("role"), sanitize_text("text")
    )
    df = df.toDF("conv_id", "turn", "role", "text").withColumn(
        "segment", F.expr(f"turn DIV {segment_turns}")
    )
    # Checkpoint so the optimizer sees how few conversations span multiple segments and avoids extra work on the rest.
    multi_segment_ids = checkpoint_and_cleanup(
        df.filter("segment != 0").selectExpr("conv_id AS owner").distinct()
    )
    multi_segment_turns = df.join(
        multi_segment_ids, F.expr("conv_id <=> owner"), "left_semi"
    )
    first_turn = F.min(F.struct("segment", "turn", "role", "text")).alias("first")
    system_prompts = (
        multi_segment_turns.filter("role = 'system'")
        .groupBy(F.col("conv_id").alias("owner"))
        .agg(first_turn)
    )
    replicated_prompts = (
        multi_segment_turns.select("conv_id", "segment")
        .distinct()
        .join(system_prompts, F.expr("conv_id <=> owner AND segment > first.segment"))
        .select("conv_id", "first.turn", "first.role", "first.text", "segment")
    )
    continuation_markers = multi_segment_ids.selectExpr(
        "owner AS conv_id", "0L AS segment", "'' AS role", "'' AS text"
    )
    return (
        df.withColumn("use", F.lit("new"))
        .unionByName(
            _get_segment_history(
                multi_segment_turns, system_prompts, history_turns
            ).withColumn("use", F.lit("history"))
        )
        .unionByName(replicated_prompts.withColumn("use", F.lit("first_system")))
        .unionByName(
            continuation_markers.withColumn("use", F.lit("continued")),
            allowMissingColumns=True,
        )
    )


def _get_segment_history(
    turns: DataFrame, system_prompts: DataFrame, history_turns: int
) -> DataFrame:
    """Return the last ``history_turns`` turns before each non-empty ``segment``, drawn from any earlier segments.

    Turns are numbered consecutively within a conversation. The first system turn and its duplicates are excluded, as
    they are never used as history. Only the tail of each segment can be needed by a later one.
    """
    matches_prompt = F.expr(
        "conv_id <=> owner AND role = first.role AND text = first.text"
    )
    flagged_turns = turns.join(system_prompts, matches_prompt, "left").select(
        *turns.columns, F.isnull("first").alias("counts")
    )
    segment_sizes = flagged_turns.groupBy("conv_id", "segment").agg(
        F.count_if("counts").alias("size")
    )
    segment_ends = segment_sizes.withColumn(
        "upto", F.sum("size").over(Window.partitionBy("conv_id").orderBy("segment"))
    )
    segment_ends = segment_ends.withColumnsRenamed(
        {"conv_id": "owner", "segment": "occupied"}
    )
    latest_first = Window.partitionBy("conv_id", "segment").orderBy(
        *map(F.desc, ("turn", "role", "text"))
    )
    tail_turns = (
        flagged_turns.filter("counts")
        .withColumn("back", F.row_number().over(latest_first))
        .filter(F.col("back") <= history_turns)
        .join(segment_ends, F.expr("conv_id <=> owner AND segment = occupied"))
        .selectExpr("conv_id", "turn", "role", "text", "upto - back AS place")
    )
    lookback_offsets = segment_ends.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), history_turns))
    )
    history_positions = lookback_offsets.selectExpr(
        "owner", "occupied AS segment", "upto - size - 1 - pos AS wanted"
    )
    return tail_turns.join(
        history_positions, F.expr("conv_id <=> owner AND place = wanted")
    ).select(*turns.columns)


def _split_into_windows(
    turns: Iterable[Row], budget: TokenBudget
) -> Iterator[tuple[list[Row], list[Row]]]:
    """Yield each window's context and new turns. A window ends when the running token total exceeds its limit."""
    system_prompt = []
    history = []
    context = []
    new_turns = []
    total_tokens = 0
    limit = -1
    for turn in turns:
        if turn["use"] == "new":
            total_tokens += turn["tokens"]
            if total_tokens > limit:
                if new_turns:
                    yield context, new_turns
                context = _select_context_turns(
                    system_prompt,
                    history,
                    budget.tokens - turn["tokens"],
                    budget.history_tokens,
                )
                new_turns = []
                limit = total_tokens - turn["tokens"] + budget.tokens - _tokens(context)
            new_turns.append(turn)
        if turn["role"] == "system" and (
            not system_prompt or turn["marked"] == system_prompt[0]["marked"]
        ):
            system_prompt = [turn]
        elif budget.history_turns:
            history = [*history, turn][-budget.history_turns :]
    if new_turns:
        yield context, new_turns


def _select_context_turns(
    system_prompt: list[Row],
    history: list[Row],
    available_tokens: int,
    history_tokens: int,
) -> list[Row]:
    context = system_prompt if _tokens(system_prompt) <= available_tokens else []
    prefix_sums = [0, *accumulate(turn["tokens"] for turn in history)]
    return (
        context
        + history[
            bisect_left(
                prefix_sums,
                prefix_sums[-1]
                - min(available_tokens - _tokens(context), history_tokens),
            ) :
        ]
    )


def _render_window(
    context: list[Row], new_turns: list[Row]
) -> tuple[int, int, str, list[tuple[int, int]]]:
    texts, (opening, closing) = [
        turn["marked"] for turn in context + new_turns
    ], ROLE_DELIMITERS["assistant"]
    end_offsets = list(accumulate(map(len, texts)))[len(context) :]
    loss_spans = [
        (end - len(turn["marked"]) + len(opening), end - len(closing) - 1)
        for turn, end in zip(new_turns, end_offsets)
        if turn["role"] == "assistant"
    ]
    return _tokens(context + new_turns), len(context), "".join(texts), loss_spans


def _tokens(turns: list[Row]) -> int:
    return sum(turn["tokens"] for turn in turns)
