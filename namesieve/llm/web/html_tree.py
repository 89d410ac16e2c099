"""Parse HTML, including malformed markup, into flat lists of elements and text runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from namesieve.llm.web.html_tokens import scan_markup

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which also implicitly close an open paragraph.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# (siblings, containers) pairs: a sibling's start tag implicitly closes an open sibling, unless
# one of the containers is open inside it.
_IMPLIED_END_TAGS = (
    ({"li"}, {"ul", "ol", "menu"}),
    ({"dd", "dt"}, {"dl"}),
    ({"td", "th"}, {"table"}),
    ({"tr"}, {"table"}),
    ({"a"}, set()),
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is itself if block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    block: Element | None = None
    in_link: bool = False


class TextRun(NamedTuple):
    """A span of plain text, with its containing element and paragraph number."""

    text: str
    element: Element
    paragraph: int


class Paragraph(NamedTuple):
    """The whitespace-normalized text of runs rendered together, and its link character count."""

    number: int
    text: str
    block: Element
    link_chars: int


@dataclass(frozen=True)
class Page:
    """Elements and text runs in document order: the root first, and parents before children."""

    elements: list[Element]
    runs: list[TextRun]

    @cached_property
    def paragraphs(self) -> list[Paragraph]:
        """The non-blank paragraphs in document order."""
        paragraphs = []
        for number, group in groupby(self.runs, attrgetter("paragraph")):
            runs = list(group)
            if text := _collapse_whitespace(run.text for run in runs):
                link_text = _collapse_whitespace(
                    run.text for run in runs if run.element.in_link
                )
                paragraphs.append(
                    Paragraph(number, text, runs[0].element.block, len(link_text))
                )
        return paragraphs

    def without(self, predicate: Callable[[Element], bool]) -> Page:
        """Return a copy of the page without the subtrees of elements matching ``predicate``."""
        dropped = set()
        for element in self.elements:
            if element.parent in dropped or predicate(element):
                dropped.add(element)
        return Page(
            [element for element in self.elements if element not in dropped],
            [run for run in self.runs if run.element not in dropped],
        )


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time, without recursion. Decode character references."""
    builder = _TreeBuilder()
    scan_markup(html, builder)
    builder.mark_links()
    return builder.page


class _TreeBuilder:
    def __init__(self):
        root = Element("html", {}, None)
        root.block = root
        self.page = Page([root], [])
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paragraph = 0
        self._ended_links: set[Element] = set()

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._paragraph += 1
            self._close_from(self._depth("p"))
        for siblings, containers in _IMPLIED_END_TAGS:
            if tag in siblings and self._depth(*siblings) > self._depth(*containers):
                self._close_from(self._depth(*siblings))
        if tag == "br":
            self.text(" ")
        if tag not in _VOID_TAGS:
            self._start(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._paragraph += 1
        depth = self._depth(tag)
        if tag == "a":
            self._ended_links.add(self._open[depth])
        # Match browser behavior: in "<b><div>text</b> more</div>", </b> leaves the div open.
        is_formatting_tag = tag in ("b", "i", "em", "strong", "font", "span")
        if not is_formatting_tag or self._open[depth].block is self._open[-1].block:
            self._close_from(depth)

    def text(self, text: str) -> None:
        self.page.runs.append(TextRun(text, self._open[-1], self._paragraph))

    def mark_links(self) -> None:
        """Set ``in_link`` on links and their descendants, limiting unclosed links to their block."""
        link_by_element = {}
        for element in self.page.elements:
            is_link = element.tag == "a" and "href" in element.attributes
            if link := element if is_link else link_by_element.get(element.parent):
                link_by_element[element] = link
                element.in_link = (
                    link in self._ended_links or link.block is element.block
                )

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(tag, attributes, parent, parent.block)
        if tag in _BLOCK_TAGS:
            element.block = element
        self.page.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _collapse_whitespace(texts: Iterable[str]) -> str:
    return " ".join("".join(texts).split())
