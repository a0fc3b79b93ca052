"""Parse possibly malformed HTML into leaf text blocks in linear time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, the void elements among them, and elements whose content is skipped.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol p pre section summary table td th tr ul".split()
)
EMPTY_TAGS = frozenset(["hr"])
SKIPPED_TAGS = "script style title noscript template textarea select svg iframe video audio".split()
# Inline elements that can hide their text, or supply attribute tokens for a block they fully wrap.
WRAPPING_TAGS = frozenset("a b em font i ins small span strong".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]{2,}")
# Modifier classes describe an element's state or topic, not its role: "has-comments", "tag-ads".
_MODIFIER = re.compile(
    r"(?:--|\b(?:has|no|with|without)[_-]|(?<![\w-])(?:tag|category|topic)-)[\w-]*+",
    re.IGNORECASE,
)
_QUOTED = re.compile(r"""=\s*+(?:"[^"]*+"|'[^']*+')""")
_HIDDEN_FLAG = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_HIDDEN_VALUE = re.compile(
    r"""display\s*+:\s*+none|aria-hidden=["']?true""", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no code point is that large.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Page:
    """The elements and text blocks of a page, stored as parallel lists in document order.

    Element 0 is the root. An element's ``names`` are its tag followed by dot-prefixed tokens from
    its class, id, role and custom tag name. For each block, ``owners`` holds the index of its
    containing element and ``linked`` holds its link density. If a single inline element wraps a
    whole block, its attribute tokens are that block's ``inline_names``.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    names: list[list[str]] = field(default_factory=lambda: [["body"]])
    texts: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    linked: list[float] = field(default_factory=list)
    inline_names: list[list[str]] = field(default_factory=list)


def _is_hidden(attributes: str) -> bool:
    flags = _QUOTED.sub("", attributes)
    return bool(_HIDDEN_FLAG.search(flags) or _HIDDEN_VALUE.search(attributes))


def _extract_attribute_tokens(tag: str, attributes: str) -> list[str]:
    tokens = tag.split("-") if "-" in tag else []
    if attributes:
        tokens += _NAME_WORD.findall(
            _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
        )
        tokens += ["hidden"] if _is_hidden(attributes) else []
    return [f".{token.lower()}" for token in tokens]


@dataclass
class _InlineElement:
    """An inline element that stays open until the nesting depth of its tag returns to zero."""

    tag: str = ""
    attributes: str = ""
    depth: int = 0

    def follow(self, tag: str, is_end: bool) -> None:
        if self.depth and tag == self.tag:
            self.depth += -1 if is_end else 1


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self.open = [0]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        self.has_text = False
        self.wrapper = _InlineElement()
        self.hider = _InlineElement()

    def add_text(self, text: str) -> None:
        if self.hider.depth:
            return
        if not text.isspace():
            self.has_text = True
            if not self.wrapper.depth:
                self.wrapper.attributes = ""
        if "&" in text:
            text = unescape(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(text)

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
        if tag in WRAPPING_TAGS:
            self._add_inline(tag, is_end, attributes)
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCK_TAGS or self._is_custom_block(tag, is_end, attributes):
            self.end_block()
            if is_end:
                self._close(tag)
            elif tag not in EMPTY_TAGS:
                self._open(tag, attributes)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.page.texts.append(text)
            self.page.owners.append(self.open[-1])
            self.page.linked.append(min(1.0, self.link_chars / len(text)))
            self.page.inline_names.append(
                _extract_attribute_tokens("", self.wrapper.attributes)
            )
            self.in_link = False
        self.pieces, self.link_chars, self.has_text = [], 0, False
        self.wrapper.depth = self.hider.depth = 0

    def _add_inline(self, tag: str, is_end: bool, attributes: str) -> None:
        self.wrapper.follow(tag, is_end)
        self.hider.follow(tag, is_end)
        if is_end or not attributes or self.hider.depth or attributes.endswith("/"):
            return
        if _is_hidden(attributes):
            self.hider = _InlineElement(tag, attributes, 1)
        elif not self.has_text and not self.wrapper.depth:
            self.wrapper = _InlineElement(tag, attributes, 1)

    def _is_custom_block(self, tag: str, is_end: bool, attributes: str) -> bool:
        """Treat a custom element as a block unless it is inside a paragraph or follows inline text."""
        if "-" not in tag or attributes.endswith("/"):
            return False
        return (
            self.open_tags[tag] > 0
            if is_end
            else not (self.has_text or self.open_tags["p"])
        )

    def _open(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self.page.names[self.open[-1]][0]
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(current_tag)
        self.page.parents.append(self.open[-1])
        self.open.append(len(self.page.names))
        self.page.names.append([tag, *_extract_attribute_tokens(tag, attributes)])
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            self.open_tags[self.page.names[self.open.pop()][0]] -= 1


def parse_page(html: str) -> Page:
    """Parse HTML into non-empty blocks, decoding character references and collapsing whitespace."""
    builder = _PageBuilder()
    pos = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
    for markup in _MARKUP.finditer(html):
        if pos < markup.start():
            builder.add_text(html[pos : markup.start()])
        _, slash, tag, attributes = markup.groups()
        if tag:
            builder.add_tag(tag.lower(), bool(slash), attributes)
        pos = markup.end()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.page
