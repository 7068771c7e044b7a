"""Select the wrapper slots that contain a page's article, using slot statistics from all pages of the host."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

from feedtrace.llm.html_tokens import FURNITURE, HEADINGS
from feedtrace.llm.wrappers import GROUP, Item

# Score multipliers for containers in an article or main landmark, and for containers near a headline.
LANDMARK_WEIGHT, HEADLINE_WEIGHT = 20, 5

_CONTAINERS = frozenset("article center div form main page section td".split())


def find_main_blocks(wrapper: Sequence[Item]) -> list[int]:
    """Return the indices of the article's text blocks, given a wrapper aligned with one numbered page.

    The article is the container with the most prose per occurrence, plus its sibling sections and headline. Prose is
    text that is neither link text nor template text. Nested boilerplate, link lists and template text are excluded.
    """
    root = _build_tree(
        Item("page", wrapper, max((item.seen for item in wrapper), default=1))
    )
    top_candidate = max(
        (
            node
            for node in root.outside_furniture(root.prose)
            if node.tag in _CONTAINERS
        ),
        key=_Node.merit,
    )
    main_node = top_candidate.article or top_candidate
    if (
        not (blocks := list(main_node.content(root.prose, main_node.children)))
        or main_node.parent is None
    ):
        return sorted(blocks)
    return sorted(
        [*blocks, *main_node.parent.content(root.prose, main_node.companions())]
    )


class _Node:
    """A wrapper item with aggregated slot stats. Groups are flattened, and only children on this page are kept."""

    def __init__(self, item: Item, parent: "_Node | None" = None):
        self.item, self.parent = item, parent
        self.tag = re.split("[.>]", item.label.removeprefix(FURNITURE))[0]
        self.article = self if self.tag == "article" else parent and parent.article
        self.in_main = self.tag == "main" or (parent is not None and parent.in_main)

    def sum_up(self, children: list["_Node"]) -> None:
        """Aggregate the stats of all children, whose own stats must already be computed."""
        self.children = [child for child in children if child.n_blocks]
        self.tags = {self.tag}.union(*(child.tags for child in self.children))
        if slot := self.item.slot:
            self.n_blocks, self.chars, self.link_chars = (
                len(_flatten_blocks(self.item.blocks)),
                slot.chars,
                slot.link_chars,
            )
            self.prose = self.own_prose = (
                0 if slot.is_template else slot.chars - slot.link_chars
            )
        else:
            self.n_blocks = sum(child.n_blocks for child in self.children)
            self.chars, self.link_chars = sum(c.chars for c in children), sum(
                c.link_chars for c in children
            )
            self.prose = sum(child.prose for child in children)
            self.labels = Counter(child.item.label for child in children)
            self.own_prose = sum(
                child.own_prose for child in children if child.is_running_text
            )
        # A headline is an h1 other than the site name, or an element that contains a headline and little else.
        wraps_headline = (
            self.n_blocks <= 3
            and "p" not in self.tags
            and any(child.is_headline for child in self.children)
        )
        self.is_headline = self.prose > 0 if self.tag == "h1" else wraps_headline

    @property
    def blocks(self) -> list[int]:
        return [
            block
            for node in self.descend(lambda _: True)
            for block in _flatten_blocks(node.item.blocks)
        ]

    @property
    def is_marked(self) -> bool:
        return self.item.label.startswith(FURNITURE)

    @property
    def is_one_of_several(self) -> bool:
        return self.item.repeated or (
            self.parent is not None and self.parent.labels[self.item.label] > 1
        )

    @property
    def is_running_text(self) -> bool:
        """Whether this node is part of its parent's body text rather than a separate page section."""
        paragraph_like = (
            self.tag == "div"
            and self.is_one_of_several
            and all(item.slot for item in self.item.body)
        )
        return not self.is_marked and (self.tag not in _CONTAINERS or paragraph_like)

    @cached_property
    def has_headline(self) -> bool:
        return any(
            child.is_headline and (self.parent or not child.is_marked)
            for child in self.children
        )

    def descend(self, predicate: Callable[["_Node"], bool]) -> Iterator["_Node"]:
        """Yield this node and its descendants in document order, pruning subtrees whose root fails ``predicate``."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += filter(predicate, reversed(node.children))

    def is_furniture(self, page_prose_chars: int) -> bool:
        """Return whether this node is boilerplate.

        Marked elements are boilerplate unless they wrap the main content, as forms and layout containers sometimes do.
        """
        if not self.is_marked or "main" in self.tags:
            return False
        return (
            self.tag == "header"
            or 2 * self.prose <= page_prose_chars
            or not self.tags >= {"h1", "p"}
        )

    def outside_furniture(self, page_prose_chars: int) -> Iterator["_Node"]:
        return self.descend(lambda node: not node.is_furniture(page_prose_chars))

    def merit(self) -> tuple[float, int]:
        """Return this node's main content score, with its weight as a tiebreaker.

        Teasers and comments are often marked up as articles too, but they appear in lists and have no h1.
        """
        if article := self.article:
            near_headline = "h1" in article.tags
            in_landmark = near_headline or not article.is_one_of_several
        else:
            near_headline = self.has_headline or (
                self.parent is not None and self.parent.has_headline
            )
            in_landmark = self.in_main
        weight = LANDMARK_WEIGHT**in_landmark * HEADLINE_WEIGHT**near_headline
        return weight * self.own_prose / self.item.seen, weight

    def companions(self) -> list["_Node"]:
        """Return the siblings in the same article: its other sections, and the text from its headline onwards."""
        if "h1" in self.tags:
            return []
        siblings = self.parent.children
        section_indices = [
            i for i, node in enumerate(siblings) if self.is_continued_by(node)
        ]
        headline_indices = [
            i
            for i, node in enumerate(siblings[: section_indices[0]])
            if node.is_headline
        ]
        start = section_indices[0]
        if headline_indices and self.parent.has_headline:
            start = headline_indices[-1]
        elif start and siblings[start - 1].tag in HEADINGS:
            start -= 1
        candidates = (
            node
            for node in siblings[start : section_indices[-1] + 1]
            if node is not self
        )
        return [
            node
            for node in candidates
            if self.is_continued_by(node) or node.is_running_text or node.is_headline
        ]

    def is_continued_by(self, other: "_Node") -> bool:
        is_similar = (
            other.item.label == self.item.label or other.tag == self.tag == "section"
        )
        return other is self or (is_similar and self.tag != "article")

    def content(
        self, page_prose_chars: int, children: Sequence["_Node"]
    ) -> Iterator[int]:
        """Yield the indices of the content blocks under the given children of this node.

        Plain paragraphs and the headings of an article element are always kept.
        """
        stack = list(children)
        while stack:
            child = stack.pop()
            if child.is_furniture(page_prose_chars):
                is_section_header = (
                    "header" in child.item.label and child.parent.tag != "page"
                )
                headings = [
                    node
                    for node in child.children
                    if is_section_header and node.tag in HEADINGS
                ]
                yield from (block for heading in headings for block in heading.blocks)
            elif child.item.label == "p" or (
                child.tag in HEADINGS and child.parent.tag == "article"
            ):
                yield from child.blocks
            elif child.item.slot:
                yield from () if child.item.slot.is_template else child.blocks
            elif child.tag in HEADINGS or 2 * child.link_chars <= child.chars:
                stack += child.children


def _build_tree(page: Item) -> _Node:
    """Build the page's tree top-down and aggregate its stats bottom-up, avoiding recursion to support any depth."""
    nodes, child_lists = [_Node(page)], []
    for node in nodes:
        child_lists.append(
            [_Node(item, node) for item in _flatten_groups(node.item.body)]
        )
        nodes += child_lists[-1]
    for node in reversed(nodes):
        node.sum_up(child_lists.pop())
    return nodes[0]


def _flatten_groups(items: Sequence[Item]) -> Iterator[Item]:
    stack = list(reversed(items))
    while stack:
        if (item := stack.pop()).label.startswith(GROUP):
            stack += reversed(item.body)
        else:
            yield item


def _flatten_blocks(nested: int | tuple | None) -> list[int]:
    blocks, stack = [], [nested]
    while stack:
        if isinstance(nested := stack.pop(), tuple):
            stack += nested
        elif nested is not None:
            blocks.append(nested)
    return blocks
