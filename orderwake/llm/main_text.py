"""Extract the main content of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with a weight that decays
per level. Each container's score is discounted by its link density. The top-scoring container is selected,
along with any siblings that appear to continue the article.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.html_tree import HEADINGS, parse
from orderwake.llm.page_furniture import Hint, classify_element
from orderwake.llm.tasks import map_texts, text_or_empty

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_HINT_SCORES = {Hint.CONTENT: 10, Hint.MAIN: 10, Hint.ARTICLE: 25}
_COMMAS = ",，、،"
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MAX_LINK_DENSITY = 0.5

# Paragraph blocks, and blocks that only group paragraphs. Their scores go to the enclosing container.
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption figcaption p pre".split()
)
_GROUPING_TAGS = frozenset("dd dl dt figure hgroup li ol ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for each ``(page_id, url, html)`` row, including duplicates, without a shuffle.

    Null ids and URLs pass through. A null, empty or boilerplate-only page yields an empty string.
    """
    rows = pages.select(
        "page_id", "url", F.make_valid_utf8(text_or_empty("html")).alias("text")
    )
    return map_texts(rows, _extract_batch_texts, "text string", ["page_id", "url"])


def _extract_batch_texts(pages: pa.Array) -> list[pa.Array]:
    return [pa.array([main_text(html) for html in pages.to_pylist()], pa.string())]


def main_text(html: str) -> str:
    """Return the article's paragraphs in document order, joined by spaces. Score ties go to the first container."""
    return " ".join(paragraph.text for paragraph in _Page(html).article())


class _Paragraph(NamedTuple):
    text: str
    block: int
    link_chars: int


class _Page:
    def __init__(self, html: str):
        self.elements, self.runs = parse(html)
        self.hints = [classify_element(element) for element in self.elements]
        self.in_article = self._downwards([hint is Hint.ARTICLE for hint in self.hints])
        self.paragraphs = self._paragraphs(self._furniture())
        self.chars = self._upwards(
            (paragraph.block, len(paragraph.text)) for paragraph in self.paragraphs
        )
        link_totals = self._upwards(
            (paragraph.block, paragraph.link_chars) for paragraph in self.paragraphs
        )
        self.link_density = [
            link_chars / max(chars, 1)
            for link_chars, chars in zip(link_totals, self.chars, strict=True)
        ]

    def article(self) -> list[_Paragraph]:
        scores = self._scores()
        if not scores:
            return []
        top_index = max(sorted(scores), key=scores.get)
        article_root = self._whole_of(top_index, scores)
        indices = range(len(self.elements))
        high_scoring = {
            index
            for index in scores
            if scores[index]
            >= max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * scores[top_index])
        }
        in_content = self._downwards(
            [
                index == article_root
                or self._continues(index, article_root, high_scoring)
                for index in indices
            ]
        )
        in_link_list = self._downwards(
            [in_content[index] and self._is_link_list(index) for index in indices]
        )
        return [
            paragraph
            for paragraph in self.paragraphs
            if in_content[paragraph.block] and not in_link_list[paragraph.block]
        ]

    def _furniture(self) -> list[bool]:
        """Return a mask of the elements that are boilerplate or nested inside boilerplate.

        A boilerplate hint is ignored if the element wraps the main content. Headings in an article's own header are kept.
        """
        hidden = self._downwards([hint is Hint.UNSEEN for hint in self.hints])
        prose_chars = self._upwards(
            (run.element, len(run.text.strip()))
            for run in self.runs
            if not (run.in_link or hidden[run.element])
        )
        main_counts = self._upwards(
            (index, hint is Hint.MAIN) for index, hint in enumerate(self.hints)
        )
        landmark_counts = self._upwards(
            (index, hint in _HINT_SCORES) for index, hint in enumerate(self.hints)
        )
        is_boilerplate, is_article_header = [], []
        for index, (element, hint) in enumerate(
            zip(self.elements, self.hints, strict=True)
        ):
            wraps_page = (
                hint is Hint.LAYOUT
                and 0 < landmark_counts[index] == landmark_counts[0]
                and 2 * prose_chars[index] > prose_chars[0]
            )
            is_article_header.append(element.tag == "header" and self.in_article[index])
            is_boilerplate.append(
                hint in (Hint.EXTRA, Hint.LAYOUT)
                and not (main_counts[index] or wraps_page or is_article_header[-1])
            )
        return [
            is_hidden
            or in_boilerplate
            or (in_header and self.elements[element.block].tag not in HEADINGS)
            for element, is_hidden, in_boilerplate, in_header in zip(
                self.elements,
                hidden,
                self._downwards(is_boilerplate),
                self._downwards(is_article_header),
                strict=True,
            )
        ]

    def _paragraphs(self, is_boilerplate: list[bool]) -> list[_Paragraph]:
        paragraphs = []
        content_runs = (run for run in self.runs if not is_boilerplate[run.element])
        for _, group in itertools.groupby(content_runs, lambda run: run.paragraph):
            runs = list(group)
            if text := " ".join("".join(run.text for run in runs).split()):
                link_text = " ".join(
                    " ".join(run.text for run in runs if run.in_link).split()
                )
                paragraphs.append(
                    _Paragraph(
                        text,
                        self.elements[runs[0].element].block,
                        min(len(link_text), len(text)),
                    )
                )
        return paragraphs

    def _scores(self) -> dict[int, float]:
        containers = [0]
        for index, element in enumerate(self.elements[1:], 1):
            is_container = (
                element.block == index
                and element.tag not in _PARAGRAPH_TAGS | _GROUPING_TAGS
            )
            containers.append(index if is_container else containers[element.parent])
        raw_scores: dict[int, float] = {}
        for text, block, _ in self.paragraphs:
            comma_count = sum(text.count(comma) for comma in _COMMAS)
            paragraph_score = min(len(text) / _FULL_PARAGRAPH_CHARS, 1) * (
                1 + comma_count + min(len(text) / 100, 3)
            )
            container = containers[block]
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[container] = (
                    raw_scores.get(
                        container, _HINT_SCORES.get(self.hints[container], 0)
                    )
                    + paragraph_score * weight
                )
                if container == 0:
                    break
                container = containers[self.elements[container].parent]
        return {
            container: total * (1 - self.link_density[container])
            for container, total in raw_scores.items()
        }

    def _whole_of(self, candidate: int, scores: dict[int, float]) -> int:
        """Return the article element that encloses or makes up most of ``candidate``, or else its outermost wrapper."""
        in_subtree = self._downwards(
            [index == candidate for index in range(len(self.elements))]
        )
        articles = [
            index
            for index in sorted(scores)
            if in_subtree[index] and self.hints[index] is Hint.ARTICLE
        ]
        if (
            not self.in_article[candidate]
            and len(articles) == 1
            and scores[articles[0]] >= scores[candidate] / 2
        ):
            return articles[0]
        while candidate and self.hints[candidate] is not Hint.ARTICLE:
            parent = self.elements[candidate].parent
            if not (
                self.in_article[candidate]
                or self.chars[parent] == self.chars[candidate]
                or self.hints[parent] is Hint.MAIN
            ):
                break
            candidate = parent
        return candidate

    def _continues(self, index: int, article_root: int, high_scoring: set[int]) -> bool:
        """Return whether an element is a sibling of ``article_root`` that continues the article."""
        element = self.elements[index]
        article_element = self.elements[article_root]
        if (
            not index
            or element.parent != article_element.parent
            or self.link_density[index] > _MAX_LINK_DENSITY
        ):
            return False
        css_class = article_element.attributes.get("class")
        same_tag_and_class = (
            element.tag == article_element.tag
            and element.attributes.get("class") == css_class
        )
        if self.hints[article_root] in (Hint.ARTICLE, Hint.MAIN):
            return (
                same_tag_and_class
                and self.chars[index] >= _SIBLING_SCORE_RATIO * self.chars[article_root]
            )
        is_text = element.tag in _PARAGRAPH_TAGS | _GROUPING_TAGS
        return (
            index in high_scoring
            or is_text
            or (same_tag_and_class and (bool(css_class) or element.tag == "section"))
        )

    def _is_link_list(self, index: int) -> bool:
        element = self.elements[index]
        is_container = element.block == index and element.tag not in _PARAGRAPH_TAGS | {
            "article",
            "li",
            "td",
            "th",
        }
        return is_container and self.link_density[index] > _MAX_LINK_DENSITY

    def _downwards(self, flags: list[bool]) -> list[bool]:
        """Propagate flags to all descendants, in place."""
        for index, element in enumerate(self.elements):
            flags[index] = flags[index] or flags[element.parent]
        return flags

    def _upwards(self, indexed_values: Iterable[tuple[int, int]]) -> list[int]:
        """Sum ``(index, value)`` pairs over each element's subtree."""
        totals = [0] * len(self.elements)
        for index, value in indexed_values:
            totals[index] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals
