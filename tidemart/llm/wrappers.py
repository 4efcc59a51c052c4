"""Wrapper induction: separate a site's template nodes from the slots that hold the article.

Text that is constant across pages is template. Among the slots whose text varies, menus, ads and
comments are detected by their markup or link density. The article is the smallest subtree that
contains most of the remaining text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tidemart.llm.dom import (
    HEADING_TAGS,
    AD_OR_HIDDEN_MARKERS,
    Block,
    Outline,
    align_outlines,
)

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = AD_OR_HIDDEN_MARKERS | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary
    consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    signup social sponsor subscribe toolbar widget""".split()
)
_LANDMARK_TAGS = frozenset("article aside footer nav".split())
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}

# Pages below this similarity to their site's layout fall back to single-page extraction.
MIN_SIMILARITY = 0.5
# The share of a node's varying text that a child must exceed to replace it as the article root.
_DOMINANT_SHARE = 0.6


class SlotStats(NamedTuple):
    """Character counts for one layout node, aggregated over a site's pages."""

    node: int
    varying: int
    linked: int
    constant: int = 0
    constants: Sequence[int] = ()


def digest(text: str) -> int:
    """Hash a text to a value that fits a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


def flag_boilerplate(outline: Outline, prose_chars: list[int]) -> list[bool]:
    """Flag the nodes within elements marked up as menus, ads or other boilerplate.

    Two cases are exempt: an article's own header, and a page-level container with boilerplate
    markup, such as the form in which some sites wrap the whole page.
    """
    tags = outline.tags
    subtree_chars = outline.subtree_sums(prose_chars)
    in_article = outline.inherited([tag in ("article", "main") for tag in tags])
    main_counts = outline.subtree_sums([tag == "main" for tag in tags])
    h1_counts = outline.subtree_sums([tag == "h1" for tag in tags])
    landmark_counts = outline.subtree_sums([tag in _LANDMARK_TAGS for tag in tags])

    def is_boilerplate(node: int) -> bool:
        tag, *words = outline.labels[node].split()
        markers = _BOILERPLATE_WORDS.intersection(words) | (_BOILERPLATE_TAGS & {tag})
        if in_article[node]:
            markers -= {"header"}
        wraps_page = h1_counts[node] or (tag == "form" and landmark_counts[node])
        is_container = main_counts[node] or (
            wraps_page and 2 * subtree_chars[node] > subtree_chars[0]
        )
        return bool(markers) and not is_container

    return outline.inherited(list(map(is_boilerplate, outline.nodes)))


def flag_page_boilerplate(outline: Outline, blocks: Iterable[Block]) -> list[bool]:
    """Apply :func:`flag_boilerplate` to a single page."""
    prose_chars = [0] * len(outline.nodes)
    for block in blocks:
        prose_chars[block.node] += len(block.text) - block.link_chars
    return flag_boilerplate(outline, prose_chars)


def align_to_layout(layout: Outline, page: Outline) -> list[int] | None:
    """Map each page node to its matching layout node, or to that of its nearest matched ancestor.

    Returns None if the page's similarity to the layout is below ``MIN_SIMILARITY``.
    """
    similarity, matches = align_outlines(page, layout)
    if similarity < MIN_SIMILARITY:
        return None
    slots: list[int] = []
    for node in page.nodes:
        slots.append(matches[node] if node in matches else slots[page.parents[node]])
    return slots


def _find_article_root(layout: Outline, prose_chars: list[int]) -> int:
    """Find the root of the article subtree, given the length of each node's own varying prose."""
    tags = layout.tags
    totals = layout.subtree_sums(prose_chars)
    h1_counts = layout.subtree_sums([tag == "h1" for tag in tags])
    node = 0
    for landmark in ("main", "article"):
        tagged = [n for n in layout.nodes if tags[n] == landmark]
        # Teasers and comments use these tags too, but are nested deeper and have no h1.
        prominent = [n for n in tagged if h1_counts[n] or layout.parents[n] == node]
        candidates = [
            n
            for n in tagged
            if totals[n] and (n in prominent or 3 * totals[n] > totals[node])
        ]
        node = max(
            candidates, key=lambda n: (h1_counts[n] > 0, totals[n]), default=node
        )
    while tags[node] != "article" and layout.children[node]:
        largest = max(layout.children[node], key=totals.__getitem__)
        siblings = [
            child
            for child in layout.children[node]
            if child != largest and totals[child]
        ]
        label = layout.labels[largest]
        spans_siblings = any(
            tags[child] in _PROSE_TAGS
            or (label != "div" and layout.labels[child] == label)
            for child in siblings
        )
        if (
            spans_siblings
            or tags[largest] in _PROSE_TAGS
            or totals[largest] <= _DOMINANT_SHARE * totals[node]
        ):
            break
        node = largest
    return node


class Wrapper:
    """Extracts article text from a layout's content slots, excluding constant template text."""

    def __init__(self, layout: Outline, slots: Sequence[SlotStats]) -> None:
        self.layout = layout
        nodes, tags = layout.nodes, layout.tags
        plain_chars = [0] * len(nodes)
        link_chars = [0] * len(nodes)
        for slot in slots:
            plain_chars[slot.node] += slot.varying - slot.linked
            link_chars[slot.node] += slot.linked
        boilerplate = flag_boilerplate(layout, plain_chars)
        for node in nodes:
            boilerplate[node] |= (
                tags[node] not in _PROSE_TAGS
                and link_chars[node] > 4 * plain_chars[node]
            )
        prose_chars = [0 if boilerplate[node] else plain_chars[node] for node in nodes]

        self.root = _find_article_root(layout, prose_chars)
        in_article = layout.inherited([node == self.root for node in nodes])
        self._content = [in_article[node] and not boilerplate[node] for node in nodes]
        headlines = [node for node in nodes if tags[node] == "h1" and prose_chars[node]]
        if not any(in_article[node] for node in headlines):
            for node in [node for node in headlines if node < self.root][-1:]:
                self._content[node] = True

        # Mostly constant content means the pages are versions of one article, so keep that text.
        content = [slot for slot in slots if self._content[slot.node]]
        same_article = sum(slot.constant for slot in content) > 4 * sum(
            slot.varying for slot in content
        )
        self._template = {
            (slot.node, text_hash)
            for slot in content
            if not same_article
            for text_hash in slot.constants
        }

    @classmethod
    def of_page(cls, outline: Outline, blocks: Iterable[Block]) -> Wrapper:
        """Build a wrapper from a single page, treating all of its text as varying."""
        return cls(
            outline, [SlotStats(b.node, len(b.text), b.link_chars) for b in blocks]
        )

    def main_text(self, outline: Outline, blocks: Sequence[Block]) -> str:
        """Extract the article text from one page of the site."""
        slots = align_to_layout(self.layout, outline)
        if slots is None or self.root not in slots:
            return Wrapper.of_page(outline, blocks).main_text(outline, blocks)
        boilerplate = flag_page_boilerplate(outline, blocks)
        return " ".join(
            text
            for node, text, _ in blocks
            if self._content[slots[node]]
            and not boilerplate[node]
            and not (self._template and (slots[node], digest(text)) in self._template)
        )
