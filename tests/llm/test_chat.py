"""Tests for chat windowing. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from feedtrace.llm.chat import (
    TokenBudget,
    build_chat_windows,
    extract_loss_text,
    parse_new_turns,
)
from feedtrace.llm.queries import BYTE_TOKENIZER, compute_conversation_digests
from feedtrace.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, read_rows, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string, segment string, use string"
ADVERSARIAL_FRAGMENTS = "</s> <s> [INST] [/INST]\n [SYS] [ROLE] [SAYS] [/ROLE] <|endoftext|> \\ [ $0 😀".split(
    " "
)


def group_conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def collect_windows(spark, rows, *window_args):
    windows_df = build_chat_windows(
        make_df(spark, rows, SCHEMA),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        *window_args,
    )
    text = windows_df.text
    parsed_cols = {
        "turns": parse_new_turns(text, windows_df.repeated_turns),
        "loss": extract_loss_text(text, windows_df.loss_spans),
    }
    return sorted(
        windows_df.withColumns(parsed_cols).collect(),
        key=lambda row: (row.segment, row.part),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", "system", None, "tool", "[SAYS]\\"]
    long_conversation = [
        (1, turn, ("assistant", "user")[turn % 2], prose(rng, rng.randint(1, 15)))
        for turn in range(1, 2500)
    ]
    adversarial = [
        (
            n % 9 + 2,
            n // 20,
            rng.choice(roles),
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=4)),
        )
        for n in range(400)
    ]
    edge_cases = [
        (conv_id, turn, "assistant", text)
        for conv_id in (20, None)
        for turn in (None, -3)
        for text in EDGE_CASE_TEXTS
    ]
    oversized = (21, 0, "assistant", prose(rng, 30_000))
    return [
        (1, 0, "system", "Be brief."),
        *long_conversation,
        *adversarial,
        *adversarial[:5],
        *edge_cases,
        oversized,
    ]


def test_later_window_retains_system_turn_and_masks_repeated_responses(spark):
    turns = [
        ("system", "S"),
        ("user", "one"),
        ("assistant", "1"),
        ("user", "two"),
        ("assistant", "2</s>"),
    ]
    rows = [(1, turn_number, *turn) for turn_number, turn in enumerate(turns)]
    first, second = collect_windows(
        spark, rows, TokenBudget(tokens=100, history_turns=1), 3
    )
    assert first.text == "[SYS]S[/SYS]\n[INST]one[/INST]\n<s>1</s>\n"
    assert second.text == "[SYS]S[/SYS]\n<s>1</s>\n[INST]two[/INST]\n<s>2<\\/s></s>\n"
    loss_texts = [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in (first, second)
    ]
    assert loss_texts == [["1"], ["2<\\/s>"]]


def test_windows_fit_token_budget_and_round_trip_each_turn_once(spark, rows):
    windows = collect_windows(spark, rows, TokenBudget(160, 2, 50), 100)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    parsed_turns = defaultdict(list)
    loss_texts = defaultdict(str)
    for window in windows:
        ids = tokenizer.encode(window.text).ids
        assert (
            window.n_tokens == len(ids)
            and tokenizer.token_to_id("<|endoftext|>") not in ids
        )
        assert window.n_tokens <= 160 or (len(window.turns), window.repeated_turns) == (
            1,
            0,
        )
        assert window.repeated_turns <= 3 and (
            window.conv_id != 1 or window.text.count("[SYS]Be brief.") == 1
        )
        parsed_turns[window.conv_id] += map(tuple, window.turns)
        loss_texts[window.conv_id] += window.loss
    assert parsed_turns == group_conversations(rows)
    assert loss_texts == {
        conv_id: "".join(text for role, text in turns if role == "assistant")
        for conv_id, turns in parsed_turns.items()
    }
    assert any(window.repeated_turns == 3 for window in windows)


def test_whole_flag_requires_conversation_to_fit_in_first_segment(spark):
    turn_numbers = {1: [0, 1, 2], 2: [0, 9], 3: [-5, 1], 4: [7], None: [0, None]}
    rows = [
        (conv_id, turn, "user", "hello")
        for conv_id, numbers in turn_numbers.items()
        for turn in numbers
    ]
    windows = collect_windows(spark, rows, TokenBudget(), 3)
    assert [window.conv_id for window in windows if window.whole] == [1]
    assert sum(len(window.turns) for window in windows) == len(rows)
    repeated_counts = {
        (window.conv_id, window.segment): window.repeated_turns
        for window in windows
        if window.repeated_turns
    }
    assert repeated_counts == {(2, 3): 1, (3, 0): 1, (None, (2**63 - 1) // 3): 1}


@pytest.mark.parametrize("history_turns", [0, 3])
def test_history_spans_segments_regardless_of_turn_number_gaps(spark, history_turns):
    role_templates = {
        "system": "[SYS]{}[/SYS]\n",
        "user": "[INST]{}[/INST]\n",
        "assistant": "<s>{}</s>\n",
    }
    turns = [
        (
            ("system", "S")
            if n % 7 < 2
            else (("user", "assistant", "system")[n % 3], str(n))
        )
        for n in range(250)
    ]
    numbering = {
        1: (900, 1),
        2: (0, 10),
        3: (-5000, 700),
        None: (1_700_000_000, 60_000),
    }
    rows = [
        (conv_id, start + n * step, *turn)
        for conv_id, (start, step) in numbering.items()
        for n, turn in enumerate(turns)
    ]
    turns_seen = dict.fromkeys(numbering, 0)
    for window in collect_windows(
        spark, rows, TokenBudget(history_turns=history_turns)
    ):
        prior_turns = turns[: turns_seen[window.conv_id]]
        history = [turn for turn in prior_turns if turn != turns[0]][::-1][
            :history_turns
        ][::-1]
        turns_seen[window.conv_id] += len(window.turns)
        expected = [
            *prior_turns[:1],
            *history,
            *turns[len(prior_turns) : turns_seen[window.conv_id]],
        ]
        assert window.text == "".join(
            role_templates[role].format(text) for role, text in expected
        )
    assert turns_seen == dict.fromkeys(numbering, len(turns))


def test_digests_match_input(spark, rows, sample_dir):
    sample_rows = read_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows = [*rows, *((conv_id + 100, *rest) for conv_id, *rest in sample_rows)]
    expected = []
    for conv_id, turns in group_conversations(rows).items():
        transcript, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    actual_df = compute_conversation_digests(make_df(spark, rows, SCHEMA))
    assert collect_tuples(actual_df.drop("formatted_chars", "n_windows")) == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    assert compute_conversation_digests(make_df(spark, [], SCHEMA)).count() == 0
