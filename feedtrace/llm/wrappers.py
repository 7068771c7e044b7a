"""Wrapper induction: infer union-free regular expressions over page tokens by aligning the pages of one host.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), one page is the initial wrapper and every mismatch with another
page generalises it. A text mismatch makes a slot variable. A tag mismatch creates a repeated group if one side repeats
the items just matched, and an optional group otherwise. Two wrappers are aligned in the same way as two pages.
"""

import json
from collections import deque
from collections.abc import Generator, Iterable, Sequence
from itertools import islice
from typing import Any, NamedTuple

from feedtrace.llm.html_tokens import CLOSE, TEXT
from feedtrace.llm.sketches import Sketch, distinct, union

GROUP = "("
MAX_GROUP_SIZE = 6
LOOKAHEAD = 32
# Minimum ratio of distinct stories to distinct texts for a slot to count as template. Requires at least three stories.
TEMPLATE_RATIO = 2.5

_GENERIC_CONTAINER_TAGS = frozenset("center div section table td tr".split())

# Pages can nest beyond Python's recursion limit, so calls are trampolined: a step yields substeps and gets their results.
type _Steps[T] = Generator[_Steps[Any], Any, T]


class Slot(NamedTuple):
    """Statistics for a text slot: character count, link character count, and the texts and stories observed.

    ``texts`` and ``stories`` are distinct-count sketches. Duplicates of a page count as one story.
    """

    chars: int = 0
    link_chars: int = 0
    texts: Sketch = ()
    stories: Sketch = ()

    def joined(self, other: "Slot") -> "Slot":
        sums = self.chars + other.chars, self.link_chars + other.link_chars
        return Slot(
            *sums, union(self.texts, other.texts), union(self.stories, other.stories)
        )

    @property
    def is_template(self) -> bool:
        """Whether the slot is boilerplate: its text is constant or, like adverts, rotates among a few values."""
        return distinct(self.stories) >= TEMPLATE_RATIO * distinct(self.texts) > 0


class Item(NamedTuple):
    """A wrapper node (text slot, element or group), with its occurrence count in ``seen``.

    ``blocks`` holds the indices of the text blocks that a slot matched on the page being extracted. Merging slots
    combines the indices into nested tuples.
    """

    label: str
    body: Sequence["Item"] = ()
    seen: int = 0
    optional: bool = False
    repeated: bool = False
    slot: Slot | None = None
    blocks: int | tuple | None = None


def parse_layout(
    layout: str, slots: Iterable[Slot], page_count: int, numbered: bool = False
) -> list[Item]:
    """Parse a token stream shared by ``page_count`` pages into a wrapper that matches exactly that stream.

    A generic container's label includes the first tags nested in it, since its own tag does not identify it.
    """
    labels, bodies, slots = [], [[]], enumerate(slots)
    for token in layout.split():
        if token == TEXT:
            block_index, slot = next(slots)
            bodies[-1].append(
                Item(
                    TEXT,
                    (),
                    page_count,
                    slot=slot,
                    blocks=block_index if numbered else None,
                )
            )
        elif token == CLOSE:
            label, body = labels.pop(), bodies.pop()
            label = (
                ">".join([label, *body[0].label.split(">")[:3]])
                if label in _GENERIC_CONTAINER_TAGS
                else label
            )
            bodies[-1].append(Item(label, body, page_count))
        else:
            labels.append(token)
            bodies.append([])
    return bodies[0]


def align(first: Sequence[Item], second: Sequence[Item]) -> list[Item]:
    """Merge two wrappers into one that matches everything either of them matches."""
    stack, result = [_align(first, second)], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def format_wrapper(items: Sequence[Item]) -> str:
    """Format a wrapper for display, such as ``h1[#] (dt[#] dd[#])+ p[=]?``, where ``=`` is template text."""
    parts = []
    for item in _flatten_postorder(items):
        inner = " ".join(_pop_n(parts, len(item.body)))
        tag = item.label.partition(">")[0]
        if item.slot:
            pattern = "=" if item.slot.is_template else TEXT
        else:
            pattern = f"({inner})" if tag.startswith(GROUP) else f"{tag}[{inner}]"
        parts.append(pattern + ("", "?", "+", "*")[item.optional + 2 * item.repeated])
    return " ".join(parts)


def to_json(items: Sequence[Item]) -> str:
    """Serialize a wrapper as a flat JSON list in post-order, recording each item's number of children."""
    records = [
        (i.label, len(i.body), i.seen, i.optional, i.repeated, i.slot)
        for i in _flatten_postorder(items)
    ]
    return json.dumps(records, separators=(",", ":"))


def from_json(text: str) -> list[Item]:
    """Deserialize a wrapper written by :func:`to_json`."""
    items = []
    for label, num_children, seen, optional, repeated, slot in json.loads(text):
        items.append(
            Item(
                label,
                _pop_n(items, num_children),
                seen,
                optional,
                repeated,
                slot and Slot(*slot),
            )
        )
    return items


def _flatten_postorder(items: Sequence[Item]) -> list[Item]:
    """Return the items and all their descendants in post-order."""
    visited, stack = [], list(items)
    while stack:
        visited.append(stack.pop())
        stack += visited[-1].body
    return visited[::-1]


def _pop_n(stack: list, count: int) -> list:
    return [stack.pop() for _ in range(count)][::-1]


def _align(first: Sequence[Item], second: Sequence[Item]) -> _Steps[list[Item]]:
    merged = []
    left = deque(first)
    right = deque(second)
    shared_labels = set(map(_opening_label, first)).intersection(
        map(_opening_label, second)
    )
    while left or right:
        if left and right:
            _group_matching_prefix(left[0], right)
            _group_matching_prefix(right[0], left)
            if left[0].label == right[0].label:
                merged.append((yield from _unify(left.popleft(), right.popleft())))
                continue
        if not (yield from _collapse_repeats(merged, left)) and not (
            yield from _collapse_repeats(merged, right)
        ):
            item = _choose_unmatched_side(left, right, shared_labels).popleft()
            merged.append(item if item.optional else item._replace(optional=True))
    return merged


def _unify(a: Item, b: Item) -> _Steps[Item]:
    merged_fields = a.seen + b.seen, a.optional or b.optional, a.repeated or b.repeated
    if a.slot is None:
        return Item(a.label, (yield _align(a.body, b.body)), *merged_fields)
    blocks = b.blocks if a.blocks is None else (a.blocks, b.blocks)
    return Item(TEXT, (), *merged_fields, a.slot.joined(b.slot), blocks)


def _collapse_repeats(merged: list[Item], pending: deque[Item]) -> _Steps[bool]:
    """If a prefix of ``pending`` repeats a suffix of ``merged``, collapse all adjacent copies into one repeated item."""
    if not merged or not pending:
        return False
    _group_matching_prefix(merged[-1], pending)
    for width in range(1, min(len(merged), len(pending), MAX_GROUP_SIZE) + 1):
        if merged[-width].label == pending[0].label and _labels(
            merged[-width:]
        ) == _labels(islice(pending, width)):
            labels = _labels(merged[-width:])
            group = _as_group([pending.popleft() for _ in range(width)])
            while _labels(merged[-width:]) == labels:
                group = yield from _unify(_as_group(merged[-width:]), group)
                del merged[-width:]
            merged.append(group._replace(repeated=True))
            return True
    return False


def _group_matching_prefix(group: Item, pending: deque[Item]) -> None:
    """If ``pending`` starts with one occurrence of ``group``, wrap that prefix in a group so that the two align."""
    if group.label.startswith(GROUP) and pending[0].label == group.body[0].label:
        body = []
        for member in group.body:
            start = len(body)
            while (
                pending
                and pending[0].label == member.label
                and (member.repeated or len(body) == start)
            ):
                body.append(pending.popleft())
        pending.appendleft(Item(group.label, body, body[0].seen))


def _as_group(items: list[Item]) -> Item:
    return (
        items[0]
        if len(items) == 1
        else Item(GROUP + items[0].label, items, items[0].seen)
    )


def _labels(items: Iterable[Item]) -> list[str]:
    return [item.label for item in items]


def _opening_label(item: Item) -> str:
    return item.label.lstrip(GROUP)


def _choose_unmatched_side(
    left: deque[Item], right: deque[Item], shared_labels: set[str]
) -> deque[Item]:
    """Return the side whose next item should stay unmatched, given the labels present on both sides.

    Alternatives, such as a site's sections, are sorted by label so that they have the same order in every wrapper.
    They then match when two wrappers are aligned, instead of splitting their statistics across separate items.
    """
    if not left or not right:
        return left or right
    left_label = _opening_label(left[0])
    right_label = _opening_label(right[0])
    if left_label in shared_labels and right_label in shared_labels:
        return (
            left
            if _distance_to_match(right[0], left) <= _distance_to_match(left[0], right)
            else right
        )
    return (
        left
        if (left_label not in shared_labels, left_label)
        >= (right_label not in shared_labels, right_label)
        else right
    )


def _distance_to_match(target: Item, pending: deque[Item]) -> int:
    return next(
        (
            i
            for i, item in enumerate(islice(pending, LOOKAHEAD))
            if item.label == target.label
        ),
        LOOKAHEAD,
    )
