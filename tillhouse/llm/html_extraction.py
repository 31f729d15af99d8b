"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A linear classifier predicts each block's log odds of being content, which set the capacity of its source or sink
edge. Weighted edges connect consecutive blocks and blocks that are close in the element tree, penalising different
labels. As a result, the minimum cut keeps a two-word line in the middle of an article and drops a full sentence in
the middle of a menu.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import mul
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import Block, Element, parse_blocks
from tillhouse.llm.min_cut import find_min_cut_labels
from tillhouse.llm.tasks import Rows, map_rows

# Tags and class/id/role tokens that indicate main content or boilerplate.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags toolbar topbar widget".split()
)

_CAPACITY_PER_LOG_ODD = 1000
_MAX_ANCESTOR_DISTANCE = 6
_LONG_BLOCK_WORDS = 64


class BlockFeatures(NamedTuple):
    """Classifier features for one block. Field names match the corresponding ``BlockModel`` weights."""

    bias: float
    per_doubling_of_words: float
    ends_sentence: bool
    is_heading: bool
    link_share: float
    in_main_container: bool
    outside_main_container: bool
    in_furniture: bool


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and pairwise edge weights, all in log odds.

    The defaults are hand-tuned; ``html_training.fit_block_model`` learns the classifier weights from labelled pages.
    """

    bias: float = -3.5
    per_doubling_of_words: float = 0.5
    ends_sentence: float = 1.0
    is_heading: float = 1.0
    link_share: float = -4.5
    in_main_container: float = 5.0
    outside_main_container: float = -3.0
    in_furniture: float = -14.0
    adjacency: float = 0.3
    kinship: float = 2.0

    @cached_property
    def weights(self) -> tuple[float, ...]:
        return tuple(getattr(self, name) for name in BlockFeatures._fields)

    def log_odds(self, features: BlockFeatures) -> float:
        return sum(map(mul, self.weights, features))


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null or empty HTML yields empty text; long or malformed HTML is parsed in full. Rows are processed independently,
    without a shuffle, so null ids and duplicate rows are preserved. Other columns are ignored.
    """

    def extract_partition(rows: Rows) -> Rows:
        return (
            (page_id, url, extract_page_text(html.decode(errors="replace"), model))
            for page_id, url, html in rows
        )

    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    inputs = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        html.alias("html"),
    )
    texts = map_rows(inputs, extract_partition, "page_id long, url binary, text string")
    return texts.withColumns(
        {"url": F.col("url").cast("string"), "n_chars": F.length("text").cast("long")}
    )


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    """Return a page's content blocks in order, one per line. Blocks tied between the two labels are dropped."""
    blocks, elements = parse_blocks(html)
    log_odds = map(model.log_odds, extract_block_features(blocks, elements))
    edges = (
        (src, dst, round(_CAPACITY_PER_LOG_ODD * weight))
        for src, dst, weight in _build_block_edges(blocks, model)
    )
    is_content = find_min_cut_labels(
        [round(_CAPACITY_PER_LOG_ODD * value) for value in log_odds], edges
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    """Yield the classifier features for each block of a page."""
    boilerplate = _find_boilerplate_elements(blocks, elements)
    main_content = _find_main_content_elements(
        [block for block in blocks if block.element not in boilerplate], elements
    )
    for block in blocks:
        yield BlockFeatures(
            bias=1.0,
            per_doubling_of_words=math.log2(
                min(block.text.count(" ") + 1, _LONG_BLOCK_WORDS)
            ),
            ends_sentence=block.text.endswith((".", "!", "?", "。")),
            is_heading=block.box.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
            link_share=block.link_share,
            in_main_container=block.element in main_content,
            outside_main_container=block.element not in main_content,
            in_furniture=block.element in boilerplate,
        )


def _count_non_link_chars(blocks: list[Block], elements: list[Element]) -> Counter:
    """Count the non-link characters of ``blocks`` in each element's subtree."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(elements[1:]):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
    return char_counts


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements in menus, notices and similar boilerplate.

    An article's own header is not boilerplate. Neither is a wrapper around the page's title and most of its text,
    even if it is a form or has a class such as ``with-sidebar``.
    """
    char_counts = _count_non_link_chars(blocks, elements)
    title_ancestors = set()
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.update((element, element.parent))

    boilerplate, article_elements = set(), set()
    for element in elements:
        markers = (element.names & BOILERPLATE_NAMES) | (
            {element.tag} & BOILERPLATE_TAGS
        )
        is_article_header = markers == {"header"} and (
            element.parent in article_elements or element.names & CONTENT_NAMES
        )
        is_wrapper = (
            element in title_ancestors
            and char_counts[element] > char_counts[elements[0]] / 2
            and element.tag != "header"
        )
        if element.parent in boilerplate or (
            markers and not is_article_header and not is_wrapper
        ):
            boilerplate.add(element)
        elif element.parent in article_elements or element.tag in CONTENT_TAGS:
            article_elements.add(element)
    return boilerplate


def _find_main_content_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements in the most likely content containers, given the non-boilerplate ``blocks``.

    Prefer ``article`` elements with substantial text, then ``main``. Otherwise, fall back to the innermost element
    that holds most of the text and has several blocks or a content name. ``h1`` titles are always included.
    """
    char_counts = _count_non_link_chars(blocks, elements)
    for tag in ("article", "main"):
        if matches := [
            element
            for element in elements
            if element.tag == tag and char_counts[element]
        ]:
            max_chars = max(char_counts[element] for element in matches)
            main_content = {
                element for element in matches if char_counts[element] >= max_chars / 3
            }
            break
    else:
        max_block_chars = max((len(block.text) for block in blocks), default=0)
        containers = [
            element
            for element in elements
            if char_counts[element] > 0.6 * char_counts[elements[0]]
        ]
        containers = [
            element
            for element in containers
            if char_counts[element] > max_block_chars or element.names & CONTENT_NAMES
        ]
        named = [
            element
            for element in containers
            if element.names & CONTENT_NAMES and element.tag != "p"
        ]
        main_content = {
            (
                named
                or [element for element in containers if element.tag in ("div", "td")]
                or elements[:1]
            )[-1]
        }
    main_content.update(element for element in elements if element.tag == "h1")
    for element in elements:
        if element.parent in main_content:
            main_content.add(element)
    return main_content


def _build_block_edges(
    blocks: list[Block], model: BlockModel
) -> Iterator[tuple[int, int, float]]:
    """Yield edges joining each block to its predecessor and its previous sibling, weighted by tree proximity."""
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _steps_to_common_ancestor(blocks[index - 1].box, block.box)
            yield index - 1, index, model.adjacency + model.kinship / 4 ** max(
                distance - 1, 0
            )
        sibling_index = last_child.get(block.box.parent)
        if sibling_index is not None and sibling_index < index - 1:
            yield sibling_index, index, model.kinship / 2
        last_child[block.box.parent] = index


def _steps_to_common_ancestor(left: Element, right: Element) -> int:
    left_ancestors, right_ancestors = set(), set()
    for distance in range(_MAX_ANCESTOR_DISTANCE):
        left_ancestors.add(left)
        right_ancestors.add(right)
        if left in right_ancestors or right in left_ancestors:
            return distance
        left = left.parent or left
        right = right.parent or right
    return _MAX_ANCESTOR_DISTANCE
