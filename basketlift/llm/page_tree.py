"""Parse HTML, including malformed markup, into a tree of container nodes and a list of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Tags grouped by their role in HTML. All other tags are inline and do not break a text block.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "search section table td th ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption hr legend li p pre summary tr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to any open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Words that only describe position or shape, as in "ad-slot-top". Combined with any other word, as in
# "share-price", a boilerplate word is ambiguous.
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content entry form global icons inline inner "
    "item items left link links list main mobile outer page panel post posts primary reader right secondary section "
    "signup site slot stories thread tools top unit user wrap wrapper".split()
)
# Same-class siblings get distinct keys up to this position. Later ones are treated as list items and share one key.
NAMED_PLACES = 3

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DESCRIBING_ATTRIBUTE = re.compile(r"(?:class|id|role|hidden|style)\b", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python raises an error when parsing integers with thousands of digits, and no valid code point is that long.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A parsed start tag. `names` holds the words in its class, id and role attributes.

    `is_furniture` is true if the tag, or any single class, id or role, unambiguously marks it as boilerplate.
    """

    tag: str
    names: tuple[str, ...] = ()
    hidden: bool = False
    is_furniture: bool = False

    @property
    def hints_at_furniture(self) -> bool:
        return not BOILERPLATE_WORDS.isdisjoint(self.names)


@dataclass(slots=True)
class Node:
    """A container node. `key` is a hash of its path from the root, so it identifies the same position across pages.

    Plain paragraphs, headings and list items are not nodes; their text belongs to the enclosing container.
    """

    key: int
    parent: int
    element: Element
    children: list[int] = field(default_factory=list)
    layout: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False


class Page(NamedTuple):
    """A parsed page: its nodes (root first, parents before children) and its text blocks as (node index, text)."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def parse_page(html: str) -> Page:
    """Parse a page, skipping scripts, styles, comments, controls and hidden elements."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            relevant_attributes = (
                attributes if _DESCRIBING_ATTRIBUTE.search(attributes) else ""
            )
            builder.start(
                _parse_element(tag, relevant_attributes), attributes.endswith("/")
            )
    builder.text(html[position:])
    builder.end_block()
    return Page(builder.nodes, builder.blocks)


def name_hash(text: str, seed: int = 0) -> int:
    """Hash a string to a value that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@lru_cache(maxsize=4096)
def _parse_element(tag: str, attributes: str) -> Element:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [
        {word.lower() for word in _NAME_WORD.findall(label)} for label in labels
    ]
    hidden = "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", "")))
    # Skip headings, since a heading's id usually just repeats its text.
    has_boilerplate_name = tag.lower() not in HEADING_TAGS and any(
        set() < words - LAYOUT_WORDS <= BOILERPLATE_WORDS for words in word_sets
    )
    return Element(
        tag.lower(),
        tuple(sorted(set().union(*word_sets))),
        hidden,
        has_boilerplate_name or tag.lower() in BOILERPLATE_TAGS,
    )


class _PageBuilder:
    """Builds a page from a stack of open elements, each stored as (tag, index of the node for its text, skip flag)."""

    def __init__(self) -> None:
        self.nodes = [Node(0, -1, Element("body"))]
        self.blocks = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.open_tags = Counter()
        self.siblings = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False

    def text(self, text: str) -> None:
        if not self.open[-1][2]:
            if "&" in text:
                text = unescape(_OVERLONG_ENTITY.sub("\ufffd", text))
            self.pieces.append(text)
            if self.in_link:
                self.link_chars += len(text.strip())

    def start(self, element: Element, self_closing: bool) -> None:
        tag = element.tag
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self._start_block(element)
        elif tag == "br":
            self.end_block()
        elif tag not in VOID_TAGS and not (self_closing and tag != "a"):
            self.in_link |= tag == "a"
            skip_text = (
                tag in IGNORED_TAGS
                or element.hidden
                or bool(element.names)
                and element.is_furniture
            )
            if (skip_text or self.open_tags[tag]) and tag not in ("html", "body"):
                self._push(tag, self.open[-1][1], True)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                node_idx = self.open[-1][1]
                node = self.nodes[node_idx]
                node.chars += len(text)
                node.link_chars += min(self.link_chars, len(text))
                node.has_title |= self.open_tags["h1"] > 0
                self.blocks.append((node_idx, text))
            self.pieces, self.link_chars = [], 0

    def _start_block(self, element: Element) -> None:
        self.end_block()
        while self.open_tags["p"] or self.open[-1][0] in IMPLIED_END_TAGS.get(
            element.tag, ()
        ):
            self._pop()
        if element.tag in VOID_TAGS:
            return
        _, node_idx, skip_text = self.open[-1]
        parent = self.nodes[node_idx]
        label = " ".join((element.tag, *element.names))
        parent.layout.append(label)
        if element.tag in CONTAINER_TAGS or element.names:
            position = self.siblings[node_idx, label] = (
                self.siblings[node_idx, label] + 1
            )
            key = name_hash(
                f"{label} {min(position, NAMED_PLACES) if element.names else position}",
                parent.key,
            )
            parent.children.append(len(self.nodes))
            self.nodes.append(Node(key, node_idx, element))
            node_idx = len(self.nodes) - 1
        self._push(element.tag, node_idx, skip_text or element.hidden)

    def _push(self, tag: str, node_idx: int, skip_text: bool) -> None:
        self.open.append((tag, node_idx, skip_text))
        self.open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.open[-1][0]
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self.end_block()
            self.in_link &= tag in PARAGRAPH_TAGS
        self.open.pop()
        self.open_tags[tag] -= 1
        return tag
