"""Extract the main text of web pages by tag-path ratios (Wu, Li, Hu and Wu, 2013).

Text blocks are grouped by their tag path from the root. Articles concentrate text and punctuation
on one path, while menus, notices and comments have little of either per path occurrence. The two
ratios are smoothed across related paths, combined into one score and compared with a threshold.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from feedweir.llm.batches import map_slices
from feedweir.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright disclaimer discussion disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Attribute words that indicate the main content.
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Tags that structure prose rather than page layout.
_PROSE_TAGS = HEADING_TAGS | set(
    """#text blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody td
    tfoot th thead tr ul""".split()
)
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as "x3ad9", and modifiers such as "with-sidebar" that describe something else.
_UNINFORMATIVE_NAMES = re.compile(
    r"\b(?:[A-Za-z]*\d+[A-Za-z]\w*|(?:has|with|no|tag|category)[-_]\S+)"
)

_CONTENT_HINT_WEIGHT = 4.0
_LAYOUT_DECAY = 0.2
_PUNCTUATION_EXPONENT = 0.25
_MAX_LINK_DENSITY = 0.7


class TagPath:
    """A tag path from the root, with its text statistics. The paths of a page form a tree.

    ``weight`` comes from markup hints: 0 for boilerplate, and above 1 for marked content.
    ``ratios`` are the weighted text length and punctuation count per occurrence of the path.
    """

    def __init__(self, tag: str, weight: float, parent: "TagPath | None"):
        self.tag = tag
        self.weight = weight
        self.parent = parent
        self.length = self.punctuation = self.occurrences = 0
        self.last_holder: Element | None = None

    @property
    def ratios(self) -> tuple[float, float]:
        # Cap heading weights so that a site title cannot outweigh a short article.
        weight = min(self.weight, 1) if self.tag in HEADING_TAGS else self.weight
        scale = weight / max(self.occurrences, 1)
        return scale * self.length, scale * (self.punctuation + self.occurrences)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``text`` column by applying :func:`main_text` to each page's full ``html``.

    Null or empty HTML yields an empty string. All rows are preserved, including duplicates, and an
    existing ``text`` column is replaced. Pages are processed independently, without a shuffle.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(s or "", threshold) for s in sources.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_slices(extract_batch, make_valid_utf8("html"), "string")
    )


def main_text(source: str, threshold: float = 0.5) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the top score.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with blank lines in document order. A page containing only boilerplate yields an empty string.
    """
    page = Page(source)
    paths, block_paths = _aggregate_tag_paths(page)
    scores = {
        path: length ** (1 - _PUNCTUATION_EXPONENT) * punctuation**_PUNCTUATION_EXPONENT
        for path, (length, punctuation) in _smooth_path_ratios(paths).items()
    }
    min_score = threshold * max(scores.values())
    selected_paths = {
        path for path, score in scores.items() if score >= min_score and score > 0
    }
    return "\n\n".join(
        b.text for b, path in zip(page.blocks, block_paths) if path in selected_paths
    )


def _aggregate_tag_paths(page: Page) -> tuple[list[TagPath], list[TagPath]]:
    """Return all tag paths with their statistics (parents first), and the path of each block.

    Paragraphs that are consecutive or share a container count as one occurrence of their path. An
    article therefore counts once, while comments separated by bylines count individually.
    """
    weights, block_counts = _compute_element_weights(page)
    paths: dict[tuple, TagPath] = {}

    def get_or_create_path(
        parent: TagPath | None, tag: str, variant: object, weight: float
    ) -> TagPath:
        key = (parent, tag, variant, weight)
        return paths.get(key) or paths.setdefault(key, TagPath(tag, weight, parent))

    element_paths: dict[Element | None, TagPath | None] = {None: None}
    for element in page.elements:
        # Treat a table cell with multiple blocks as a layout container. Unnamed containers outside
        # marked content can only be distinguished by their position.
        is_container = block_counts[element] > 1
        tag = "div" if is_container and element.tag == "td" else element.tag
        needs_unique_path = (
            is_container and not element.names and weights.get(element.parent) == 1
        )
        variant = (
            None
            if tag in _PROSE_TAGS
            else element if needs_unique_path else _extract_name_words(element)
        )
        element_paths[element] = get_or_create_path(
            element_paths[element.parent], tag, variant, weights[element]
        )

    block_paths, previous_path = [], None
    for block in page.blocks:
        path = element_paths[block.element]
        container = block.element.parent
        if path.tag not in _PROSE_TAGS and block_counts[block.element] > 1:
            path, container = (
                get_or_create_path(path, "#text", None, path.weight),
                block.element,
            )
        if _is_link_block(block):
            path = get_or_create_path(path, "a", None, 0.0)
        path.length += len(block.text) - block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
        path.occurrences += path is not previous_path and (
            container is None or container is not path.last_holder
        )
        path.last_holder = container
        block_paths.append(path)
        if path.weight and path.tag not in ("h1", "h2", "h3"):
            previous_path = path
    return list(paths.values()), block_paths


def _smooth_path_ratios(paths: list[TagPath]) -> dict[TagPath, tuple[float, float]]:
    """Propagate the maximum ratios through the path tree, decaying at each layout boundary.

    Headings, lists and quotations inherit the ratios of surrounding paragraphs, while an adjacent
    container gets only a fraction. Within marked content, ratios propagate upward without decay so
    that they reach the headline, and sections do not count as layout boundaries.
    """
    ratios = {path: path.ratios for path in paths}

    def propagate(source: TagPath, target: TagPath, skip_decay: bool) -> None:
        factor = (1.0 if skip_decay else _LAYOUT_DECAY) * bool(target.weight)
        ratios[target] = tuple(
            max(current, factor * incoming)
            for current, incoming in zip(ratios[target], ratios[source])
        )

    for path in reversed(paths[1:]):
        propagate(
            path,
            path.parent,
            path.tag in _PROSE_TAGS or path.parent.weight == path.weight > 1,
        )
    for path in paths[1:]:
        is_content_section = (
            path.tag == "section" and path.parent.weight > _CONTENT_HINT_WEIGHT
        )
        propagate(path.parent, path, path.tag in _PROSE_TAGS or is_content_section)
    return ratios


def _compute_element_weights(page: Page) -> tuple[dict[Element, float], Counter]:
    """Return each element's markup-based weight and the number of blocks it contains."""
    block_counts = Counter()
    text_lengths = Counter()
    h1_or_main_ancestors = set()
    for block in page.blocks:
        block_counts[block.element] += 1
        text_lengths[block.element] += len(block.text) - block.linked
    for element in reversed(page.elements):
        block_counts[element.parent] += block_counts[element]
        text_lengths[element.parent] += text_lengths[element]
        if element in h1_or_main_ancestors or element.tag in ("h1", "main"):
            h1_or_main_ancestors.add(element.parent)
    h1_parents = {element.parent for element in page.elements if element.tag == "h1"}
    # Teasers and comments may also use article tags, but they come in groups and have no h1.
    articles = [element for element in page.elements if element.tag == "article"]
    main_articles = {
        article
        for article in articles
        if article in h1_or_main_ancestors or len(articles) == 1
    }

    def is_boilerplate(element: Element, words: frozenset[str], weight: float) -> bool:
        if element.tag in _BOILERPLATE_TAGS or (
            element.tag == "header" and weight == 1
        ):
            return True
        has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS) or (
            weight == 1 and "header" in words
        )
        # A form or named container enclosing most of the page is a wrapper, not boilerplate.
        text_fraction = text_lengths[element] / max(text_lengths[None], 1)
        is_wrapper = element in h1_or_main_ancestors and (
            text_fraction > 0.5 or element in main_articles
        )
        is_wrapper |= element.tag == "main" or (
            element.tag == "form" and text_fraction > 0.9
        )
        return (has_boilerplate_name or element.tag == "form") and not is_wrapper

    weights = {page.elements[0]: 1.0}
    for element in page.elements[1:]:
        weight, words = weights[element.parent], _extract_name_words(element)
        if not weight or is_boilerplate(element, words, weight):
            weight = 0.0
        elif element in main_articles:
            weight = _CONTENT_HINT_WEIGHT**3
        elif element in h1_parents:
            weight = min(weight * _CONTENT_HINT_WEIGHT, _CONTENT_HINT_WEIGHT**3)
        elif element.tag == "main" or not words.isdisjoint(_CONTENT_WORDS):
            weight = max(weight, _CONTENT_HINT_WEIGHT)
        weights[element] = weight
    return weights, block_counts


def _extract_name_words(element: Element) -> frozenset[str]:
    """Split an element's names into lowercase words, ignoring uninformative names."""
    return frozenset(
        map(str.lower, _NAME_WORDS.findall(_UNINFORMATIVE_NAMES.sub("", element.names)))
    )


def _is_link_block(block: Block) -> bool:
    """Return whether a block exceeds the link density limit. ``h1`` and ``p`` blocks are exempt."""
    return block.linked > _MAX_LINK_DENSITY * len(
        block.text
    ) and block.element.tag not in ("h1", "p")
