"""Extract the main text of HTML pages using Readability-style scoring.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors,
decaying with distance. A container's score is discounted by its link density and by the weight of
any enclosing boilerplate. The article is the top-scoring container plus any related siblings.
Boilerplate is removed only after that container is selected, and the container and its ancestors
are never removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.columns import text_or_empty
from namesieve.llm.web import furniture
from namesieve.llm.web.furniture import MIN_PARAGRAPH_CHARS, has_content_marker
from namesieve.llm.web.html_tree import HEADINGS, Element, Page, Paragraph, parse_page
from namesieve.llm.workers import prepare_workers

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for a container whose markup identifies it as main content.
_CONTENT_BONUS = 25
_MIN_SIBLING_SCORE = 10
# Elements treated as paragraphs. Any other block is treated as a container of paragraphs.
_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "li", "dd", "dt"}


def with_main_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the :func:`main_text` of each page. Requires no shuffle.

    Null or empty HTML yields an empty string, and malformed markup never fails. Each row is parsed
    in full, independently and in linear time, so duplicate rows produce duplicate results and an
    empty input produces an empty DataFrame.
    """
    prepare_workers(pages_df.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages_df.withColumn("text", extract(text_or_empty(html)))


def main_text(html: str) -> str:
    """Return the whitespace-normalized article text in document order, or "" if there is none.

    Ties between containers are broken by document order.
    """
    page = parse_page(html).without(furniture.is_unseen)
    page = furniture.remove_appendices(furniture.remove_advert_captions(page))
    weights = furniture.score_boilerplate(page)
    if not (top_candidate := _ScoredPage(page, weights).best_container()):
        return ""
    ancestor = top_candidate
    while ancestor:
        weights.pop(ancestor, None)
        ancestor = ancestor.parent
    return _ScoredPage(page.without(weights.__contains__), {}).article_text(
        top_candidate
    )


@dataclass(slots=True)
class _ContentStats:
    """Text statistics for an element's non-boilerplate content.

    Attributes:
        own_points: the score from the element's direct paragraphs, excluding nested ones.
        furniture_chars: the weighted character count of the boilerplate it contains.
        weight: the product of its own weight and those of its ancestors.
    """

    first: Paragraph
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    own_points: float = 0
    furniture_chars: float = 0
    weight: float = 1

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars

    @property
    def is_one_paragraph(self) -> bool:
        return self.chars == len(self.first.text)


class _ScoredPage:
    def __init__(self, page: Page, weights: Mapping[Element, float]):
        self._paragraphs = page.paragraphs
        self._weights = weights
        self._contents: dict[Element, _ContentStats] = {}
        for paragraph in self._paragraphs:
            self._add(paragraph)
        self._elements = list(filter(self._contents.__contains__, page.elements))
        for element in self._elements[:0:-1]:
            self._pass_text_up(element)
        for element in self._elements[:0:-1]:
            if self._is_wrapped(element):
                self._contents[element.parent].own_points += self._contents[
                    element
                ].own_points
        for element in self._elements[1:]:
            parent_stats = self._contents[element.parent]
            self._contents[element].weight = parent_stats.weight * weights.get(
                element, 1
            )

    def best_container(self) -> Element | None:
        """Return the top-scoring container with non-boilerplate text and nonzero weight, if any."""
        candidates = (
            e
            for e, stats in self._contents.items()
            if stats.chars and stats.points * stats.weight
        )
        return max(candidates, key=self._score, default=None)

    def article_text(self, top_candidate: Element) -> str:
        """Return the text of the article around ``top_candidate``, including related siblings."""
        if top_candidate not in self._contents:
            return ""
        article = self._widened(top_candidate)
        min_score = max(_MIN_SIBLING_SCORE, self._score(top_candidate) / 5)
        if self._is_link_list(article) and not has_content_marker(article):
            return ""
        selected = {article}
        for element in self._elements:
            is_sibling = element.parent is article.parent
            if (
                element.parent in selected
                or is_sibling
                and self._joins(element, article, min_score)
            ):
                if not self._is_link_list(element):
                    selected.add(element)
        return " ".join(
            text for _, text, block, _ in self._paragraphs if block in selected
        )

    def _add(self, paragraph: Paragraph) -> None:
        _, text, container, link_chars = paragraph
        ancestor = container
        while ancestor and ancestor not in self._contents:
            self._contents[ancestor], ancestor = (
                _ContentStats(paragraph),
                ancestor.parent,
            )
        self._contents[container].chars += len(text)
        self._contents[container].link_chars += link_chars

        score = 1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)
        score *= min(len(text) / MIN_PARAGRAPH_CHARS, 1)
        if container.tag in _PARAGRAPH_TAGS:
            score = score * self._weights.get(container, 1)
            container = container.parent
        self._contents[container].own_points += score
        for ancestor_weight in _ANCESTOR_WEIGHTS:
            self._contents[container].points += ancestor_weight * score
            score = score * self._weights.get(container, 1)
            container = container.parent
            if not container:
                break

    def _pass_text_up(self, element: Element) -> None:
        stats = self._contents[element]
        parent_stats = self._contents[element.parent]
        if element in self._weights:
            parent_stats.furniture_chars += self._weights[element] * (
                stats.chars + stats.furniture_chars
            )
        else:
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.furniture_chars += stats.furniture_chars

    def _score(self, container: Element) -> float:
        stats = self._contents[container]
        content_ratio = stats.chars / (stats.chars + stats.furniture_chars)
        bonus = _CONTENT_BONUS * content_ratio if has_content_marker(container) else 0
        return (stats.points + bonus) * (1 - stats.link_density) * stats.weight

    def _widened(self, container: Element) -> Element:
        """Return the enclosing ``<article>``, or else the outermost wrapper that adds no text."""
        ancestor = container
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        while self._is_wrapped(container):
            container = container.parent
        return ancestor or container

    def _joins(self, sibling: Element, article: Element, min_score: float) -> bool:
        """Return whether a sibling of the article container is part of the same article."""
        stats = self._contents[sibling]
        article_stats = self._contents[article]
        css_class = sibling.attributes.get("class")
        has_same_markup = (sibling.tag, css_class) == (
            article.tag,
            article.attributes.get("class"),
        )
        if (
            stats.link_density >= 0.25
            or article.tag == "article"
            and not has_same_markup
        ):
            return False
        if (
            sibling.tag in HEADINGS
            or has_same_markup
            and (css_class or article.tag == "section")
        ):
            return True
        if (
            has_same_markup
            and stats.is_one_paragraph
            and article_stats.is_one_paragraph
        ):
            return stats.first.block.tag == article_stats.first.block.tag
        if sibling.tag in _PARAGRAPH_TAGS:
            return stats.chars >= MIN_PARAGRAPH_CHARS
        return (
            has_content_marker(sibling)
            or not stats.is_one_paragraph
            and stats.own_points >= min_score
        )

    def _is_wrapped(self, element: Element) -> bool:
        """Return whether an element contains all of its parent's text."""
        stats = self._contents.get(element)
        parent_stats = self._contents.get(element.parent)
        return bool(stats and parent_stats) and stats.chars == parent_stats.chars

    def _is_link_list(self, element: Element) -> bool:
        is_prose = element.tag in _PARAGRAPH_TAGS or element.tag in ("td", "th")
        return not is_prose and self._contents[element].link_density > 0.6
