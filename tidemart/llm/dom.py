"""Parse web pages into trees of block elements and align those trees.

Real pages are rarely well formed, so parsing never fails: unmatched end tags are ignored, and open
elements are closed where a browser would close them.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline formatting.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section select
    summary table tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is never rendered as text.
_SKIPPED_TAGS = "audio canvas iframe noscript script style svg template textarea title video".split()
_SKIPPED_TAG_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in _SKIPPED_TAGS
}

# Label tokens that mark ads and hidden elements, which are dropped even mid-sentence.
AD_OR_HIDDEN_MARKERS = frozenset(
    "[hidden] ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
_INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
           | [!?/][^>]*+>? )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's topic or context rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]+"
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/$""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 100


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    label: str
    children: list[_Element] = field(default_factory=list)
    kind: int = 0
    node: int = 0


class Block(NamedTuple):
    """A block of text with its outline node and the number of characters inside links."""

    node: int
    text: str
    link_chars: int


class Outline:
    """A page's block tree, numbered in document order, with structurally equal siblings merged.

    A label is a tag followed by its class, id and role tokens. ``shape`` is a JSON list of each
    node's parent and label; articles on the same site often share it regardless of their length.
    """

    def __init__(self, shape: str) -> None:
        self.shape = shape
        self.parents, self.labels = zip(*json.loads(shape))
        self.tags = [label.partition(" ")[0] for label in self.labels]
        self.nodes = range(len(self.labels))
        self.children: list[list[int]] = [[] for _ in self.nodes]
        for node in self.nodes[1:]:
            self.children[self.parents[node]].append(node)

    def subtree_sums(self, values: list[int]) -> list[int]:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = list(values)
        for node in reversed(self.nodes[1:]):
            sums[self.parents[node]] += sums[node]
        return sums

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return, for each node, whether it or any of its ancestors is flagged."""
        flags = list(flags)
        for node in self.nodes[1:]:
            flags[node] = flags[node] or flags[self.parents[node]]
        return flags


def _label(tag: str, attributes: str) -> str:
    tokens = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            parts = _NAME_PART.findall(_MODIFIER_CLASS.sub("", value))
            is_heading_slug = name == "id" and tag in HEADING_TAGS and len(parts) > 1
            if not is_heading_slug:
                tokens.update(map(str.lower, parts))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            tokens.add("[hidden]")
    return " ".join([tag, *sorted(tokens)])


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = _Element("body", "body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [self.root]
        self._open_tags = dict.fromkeys(_BLOCK_TAGS, 0)
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # (tag, block depth) of an open inline ad or hidden element and its same-tag descendants.
        self._muted: list[tuple[str, int]] = []

    def text(self, raw: str) -> None:
        if self._muted:
            return
        self._pending.append(text := unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw)))
        self._link_chars += len(text) * self._in_link

    def tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _INLINE_TAGS:
            self._span(tag, attributes, is_end)
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pending.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if not is_end:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                self._in_link = False
                while self._close() != tag:
                    pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append((self._open[-1], text, min(self._link_chars, len(text))))
        self._pending, self._link_chars = [], 0

    def _span(self, tag: str, attributes: str, is_end: bool) -> None:
        if self._muted and tag != self._muted[0][0]:
            return
        if is_end:
            del self._muted[-1:]
        elif self._muted or not AD_OR_HIDDEN_MARKERS.isdisjoint(
            _label(tag, attributes).split()
        ):
            if not _SELF_CLOSING.search(attributes):
                self._muted.append((tag, len(self._open)))

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p" and tag not in ("button", "select"):
            self._close()
        while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        element = _Element(tag, _label(tag, attributes) if attributes else tag)
        self._open[min(len(self._open), _MAX_DEPTH) - 1].children.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        while self._muted and self._muted[-1][1] > len(self._open):
            self._muted.pop()
        return tag


def _build_outline(root: _Element) -> str:
    """Assign each element its outline node id and return the outline's shape."""
    kind_ids: dict[tuple, int] = {}
    node_ids: dict[tuple[int, int], int] = {}
    shape = []

    def classify(element: _Element) -> int:
        child_kinds = tuple(dict.fromkeys(map(classify, element.children)))
        element.kind = kind_ids.setdefault((element.label, child_kinds), len(kind_ids))
        return element.kind

    def assign_node_ids(element: _Element, parent: int) -> None:
        element.node = node_ids.setdefault((parent, element.kind), len(node_ids))
        if element.node == len(shape):
            shape.append((parent, element.label))
        for child in element.children:
            assign_node_ids(child, element.node)

    classify(root)
    assign_node_ids(root, -1)
    return json.dumps(shape)


def parse(html: str) -> tuple[str, list[Block]]:
    """Return a page's outline shape and ordered text blocks, unescaped and whitespace-normalised."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(html[pos : markup.start()])
        pos = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if (
            tag in _SKIPPED_TAG_END
            and not slash
            and not _SELF_CLOSING.search(attributes)
        ):
            pos = _SKIPPED_TAG_END[tag].search(html, pos).end()
        else:
            builder.tag(tag, attributes, bool(slash))
    builder.text(html[pos:])
    builder.end_block()
    shape = _build_outline(builder.root)
    return shape, [
        Block(element.node, text, link_chars)
        for element, text, link_chars in builder.blocks
    ]


def align_outlines(left: Outline, right: Outline) -> tuple[float, dict[int, int]]:
    """Return the similarity of two outlines, from 0 to 1, and a left-to-right node mapping.

    Uses simple tree matching (Yang, 1991) to find the best alignment that preserves parents and
    sibling order. Matched nodes have the same tag, and score 3 instead of 1 if their labels match.
    """
    if left.shape == right.shape:
        return 1.0, dict(zip(left.nodes, left.nodes))

    def match_subtrees(a: int, b: int) -> tuple[int, tuple]:
        if left.tags[a] != right.tags[b]:
            return 0, ()
        row = [(0, ())] * (len(right.children[b]) + 1)
        for left_child in left.children[a]:
            prev_row = row[:]
            for j, right_child in enumerate(right.children[b]):
                score, pairs = match_subtrees(left_child, right_child)
                row[j + 1] = (
                    row[j] if row[j][0] > prev_row[j + 1][0] else prev_row[j + 1]
                )
                if prev_row[j][0] + score > row[j + 1][0]:
                    row[j + 1] = prev_row[j][0] + score, prev_row[j][1] + pairs
        score, pairs = row[-1]
        return score + (3 if left.labels[a] == right.labels[b] else 1), ((a, b), *pairs)

    score, pairs = match_subtrees(0, 0)
    return score / (3 * min(len(left.nodes), len(right.nodes))), dict(pairs)
