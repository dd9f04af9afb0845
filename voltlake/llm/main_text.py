"""Extract the main article text from web pages by scoring DOM elements.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing
weights. Container scores are discounted by link density. The article consists of the highest-scoring container
and any siblings that also score well or look like prose.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    PageTree,
)
from voltlake.llm.tasks import Columns, with_text_fields

COMMAS = ",،、，"
CHARS_PER_POINT = 100
MIN_PROSE_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier for containers with content markup such as <article> or class="post".
CONTENT_BONUS = 2
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.25
# Within the article, these elements are treated as navigation if their link density exceeds the threshold.
LINK_CONTAINER_TAGS = ("div", "ol", "section", "table", "ul")
LINK_CONTAINER_DENSITY = 0.75
# These elements structure an article and are not candidate containers, so their points go to their ancestors.
STRUCTURAL_TAGS = PARAGRAPH_TAGS | {"dl", "figure", "ol", "tbody", "thead", "tr", "ul"}


class ElementScores:
    """Raw ``points`` per element, plus ``chars``, ``link_chars`` and ``top_score`` aggregated over its subtree."""

    def __init__(self, elements: list[Element], blocks: list[TextBlock]):
        self.points: Counter[Element] = Counter()
        self.chars: Counter[Element] = Counter()
        self.link_chars: Counter[Element] = Counter()
        self.top_score: Counter[Element] = Counter()
        containers: dict[Element | None, Element | None] = {None: None}
        for element in elements:
            containers[element] = (
                containers[element.parent]
                if element.tag in STRUCTURAL_TAGS
                else element
            )
        for block in blocks:
            num_chars = len(block.text)
            container = containers[block.element]
            self.chars[block.element] += num_chars
            self.link_chars[block.element] += block.link_chars
            block_score = (
                min(num_chars / MIN_PROSE_CHARS, 1)
                + num_chars / CHARS_PER_POINT
                + sum(map(block.text.count, COMMAS))
            )
            for weight in ANCESTOR_WEIGHTS:
                if container:
                    self.points[container] += block_score * weight
                    container = containers[container.parent]
        for element in reversed(elements):
            if element in self.chars and element.parent:
                self.chars[element.parent] += self.chars[element]
                self.link_chars[element.parent] += self.link_chars[element]
                self.top_score[element] = max(
                    self.top_score[element], self.score(element)
                )
                self.top_score[element.parent] = max(
                    self.top_score[element.parent], self.top_score[element]
                )

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def score(self, element: Element) -> float:
        return (
            self.points[element]
            * (1 - self.link_density(element))
            * (CONTENT_BONUS if element.is_content else 1)
        )


def _find_best_container(scores: ElementScores) -> Element:
    """Return the highest-scoring container, or its enclosing <article> if there is one.

    Outside an <article>, walk up through parents that add no text so that sibling content can be found.
    """
    best = ancestor = max(scores.points, key=scores.score)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while (
        best.tag != "main"
        and best.parent
        and scores.chars[best.parent] == scores.chars[best]
    ):
        best = best.parent
    return best


def _should_include_sibling(
    best: Element, sibling: Element, scores: ElementScores
) -> bool:
    if sibling.tag in HEADING_TAGS:
        return (
            scores.link_density(sibling) < LINK_CONTAINER_DENSITY or sibling.tag == "h1"
        )
    has_low_link_density = scores.link_density(sibling) < PROSE_LINK_DENSITY
    is_structural = (
        sibling.tag in STRUCTURAL_TAGS
        or sibling.tag == "table"
        or sibling.tag == best.tag == "section"
    )
    return has_low_link_density and (
        is_structural
        or scores.top_score[sibling] >= SIBLING_SCORE_RATIO * scores.score(best)
    )


def extract_article_text(html: str) -> str:
    """Return a page's article text, one block per line. If container scores tie, the first is used."""
    tree = PageTree(html)
    blocks = tree.blocks()
    scores = ElementScores(tree.elements, blocks)
    if not any(map(scores.score, scores.points)):
        return ""
    best = _find_best_container(scores)
    # <article> and <main> explicitly delimit the content, so ignore their siblings.
    sibling_parent = None if best.tag in ("article", "main") else best.parent
    content_elements = {best}
    for element in tree.elements:
        if element.parent in content_elements:
            is_navigation = (
                element.tag in LINK_CONTAINER_TAGS
                and scores.link_density(element) > LINK_CONTAINER_DENSITY
            )
            if not is_navigation:
                content_elements.add(element)
        elif (
            sibling_parent
            and element.parent is sibling_parent
            and _should_include_sibling(best, element, scores)
        ):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def _extract_batch(pages: pa.Array) -> Columns:
    return {"text": [extract_article_text(html) for html in pages.to_pylist()]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract ``text`` from each row's ``html`` and add its length as ``n_chars``, in one pass without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. Blocks are
    separated by newlines. Pages that are null, empty or contain only boilerplate and links produce "".
    """
    extracted = with_text_fields(pages, "html", _extract_batch, "text string")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
