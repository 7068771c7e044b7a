"""Tokenize HTML, including malformed markup, into a well-nested stream of block elements and text slots.

Inline elements are merged into the surrounding text. An element's label consists of its tag, its first class or id
with digits removed, and a ``FURNITURE`` prefix if its markup identifies it as boilerplate.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT, CLOSE, FURNITURE = "#", "/", "!"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style template textarea title".split()
}
# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: group for group in ({"dd", "dt"}, {"td", "th"}, HEADINGS) for tag in group
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header menu nav search select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integers with thousands of digits, and eight digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")


class TokenizedPage(NamedTuple):
    """A page's space-separated token stream, with the text and link character count of each text slot.

    ``story`` identifies duplicate pages. It holds the h1 and h2 headings, or the longest text block if there are none.
    """

    layout: str
    texts: list[str]
    link_chars: list[int]
    story: str


def tokenize(html: str) -> TokenizedPage:
    """Tokenize a full page, decoding character references and collapsing whitespace within each text block."""
    tokenizer, position = _PageTokenizer(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        tokenizer.text(html[position : match.start()])
        position = match.end()
        tag = (match[2] or "").lower()
        if match[1]:
            tokenizer.close(tag)
        elif tag in _SKIPPED_TAG_END_PATTERNS and not match[3].endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            tokenizer.open(tag, match[3])
    tokenizer.text(html[position:])
    return tokenizer.finish()


def _build_tag_label(tag: str, raw_attrs: str) -> str:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    role = attributes.get("role")
    words = (
        re.findall(
            "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", " ".join(names))
        )
        if names
        else ()
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        or (
            tag not in HEADINGS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
        )
    )
    suffix = "." + re.sub("[^a-z]", "", names[0].lower())[:40] if names else ""
    return (
        FURNITURE * bool(is_boilerplate)
        + (role if role in ("main", "article") else tag)
        + suffix
    )


class _PageTokenizer:
    def __init__(self):
        self._tokens = []
        self._texts = []
        self._link_chars = []
        self._headings = []
        self._open, self._open_counts = [], Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        # Text suppression state: the tag that triggered it, that tag's depth, and how many such tags are open.
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted = 0

    def text(self, text: str) -> None:
        if text and not self._muted:
            self._parts.append(
                text := (
                    unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            )
            self._linked += len(" ".join(text.split())) if self._in_link else 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr"):
            self._end_text()
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while self._open and (
                self._open[-1] == "p"
                or self._open[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            self._open.append(tag)
            self._open_counts[tag] += 1
            self._tokens.append(
                _build_tag_label(tag, raw_attrs)
                if raw_attrs
                else FURNITURE * (tag in _BOILERPLATE_TAGS) + tag
            )
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and (tag == "a" or not raw_attrs.endswith("/"))
        ):
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            self._mute_furniture(tag, raw_attrs)

    def close(self, tag: str) -> None:
        self._muted -= self._muted > 0 and tag == self._muted_tag
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open_counts[tag] and self._pop() != tag:
                pass

    def finish(self) -> TokenizedPage:
        self._end_text()
        while self._open:
            self._pop()
        story = "\n".join(self._headings) or max(self._texts, key=len, default="")
        return TokenizedPage(
            " ".join(self._tokens), self._texts, self._link_chars, story
        )

    def _mute_furniture(self, tag: str, raw_attrs: str) -> None:
        """Suppress the text of inline boilerplate elements, which emit no token and so cannot be filtered later.

        Elements inside ``<pre>`` are exempt because their classes are used for syntax highlighting.
        """
        if self._muted:
            self._muted += tag == self._muted_tag
        elif not self._open_counts["pre"] and _build_tag_label(
            tag, raw_attrs
        ).startswith(FURNITURE):
            self._muted_tag, self._muted_depth, self._muted = tag, len(self._open), 1

    def _pop(self) -> str:
        if len(self._open) <= self._muted_depth:
            self._muted = 0
        if self._tokens[-1] in (TEXT, CLOSE):
            self._tokens.append(CLOSE)
        else:
            self._tokens.pop()
        self._open_counts[self._open[-1]] -= 1
        self._in_link = False
        return self._open.pop()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._tokens.append(TEXT)
            self._texts.append(text)
            self._link_chars.append(min(self._linked, len(text)))
            if self._open and self._open[-1] in ("h1", "h2"):
                self._headings.append(text)
        self._parts, self._linked = [], 0
