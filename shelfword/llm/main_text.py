"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013 and 2016).

An article's blocks share a few tag paths with long, well-punctuated text, whereas menus and teasers
spread short text over many blocks. For each page:

1. Text length and punctuation are summed per root-to-leaf tag path. Link text is excluded, and
   paths through boilerplate, as detected by ``page_regions``, get zero weight.
2. Three path features (total text, text per block and punctuation per block) are each smoothed over
   nearby paths, which boosts the headings, lists and quotations between paragraphs.
3. Each path is scored by the geometric mean of its features, and kept if it exceeds a fraction of
   the highest score.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfword.llm.batches import apply_to_texts
from shelfword.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from shelfword.llm.page_regions import BOILERPLATE_NAMES, compute_region_weights

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
# Each feature of a path propagates to everything under its parent, scaled by SIBLING_WEIGHT, and
# decays by LEVEL_DECAY for each further level up.
SIBLING_WEIGHT, LEVEL_DECAY = 0.9, 0.25
# Cap on text length outside the article, where more text indicates a long thread, not content.
SIGNIFICANT_TEXT_CHARS = 2000
THRESHOLD, MAX_LINK_SHARE = 0.4, 0.7


@dataclass(slots=True, eq=False)
class TagPath:
    """Block statistics for one tag path. Paths form a tree, like the elements they aggregate."""

    parent: "TagPath | None"
    tag: str
    weight: float
    in_article: bool
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    @property
    def may_be_content(self) -> bool:
        is_link_list = (
            self.link_chars > MAX_LINK_SHARE * self.chars and self.tag not in HEADINGS
        )
        return self.blocks > 0 and self.weight > 0 and not is_link_list

    def features(self) -> tuple[float, float, float]:
        if not self.may_be_content:
            return 0.0, 0.0, 0.0
        text_chars = self.chars - self.link_chars
        effective_chars = (
            text_chars if self.weight == 1 else min(text_chars, SIGNIFICANT_TEXT_CHARS)
        )
        per_block = self.weight / self.blocks
        return (
            self.weight * effective_chars,
            per_block * text_chars,
            per_block * (self.marks + 1),
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row's ``html``, with one line per block in page order.

    An existing ``text`` column is overwritten; others are preserved. The text is empty for null,
    empty and boilerplate-only pages. Duplicate rows are each processed.
    """

    def extract(batch: list[str]) -> pa.Array:
        return pa.array(map(main_text, batch), pa.string())

    return pages.withColumn("text", apply_to_texts(extract, "string", "html"))


def main_text(html: str) -> str:
    elements, blocks = parse_blocks(html, BOILERPLATE_NAMES)
    element_paths = _build_tag_paths(elements, blocks)
    paths = list(dict.fromkeys(element_paths.values()))
    smoothed = [
        _smooth(paths, feature) for feature in zip(*map(TagPath.features, paths))
    ]
    scores = dict(
        zip(paths, (math.cbrt(math.prod(values)) for values in zip(*smoothed)))
    )
    cutoff = THRESHOLD * max(scores.values())
    return "\n".join(
        block.text for block in blocks if scores[element_paths[block.element]] > cutoff
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, TagPath]:
    """Map each element to its tag path and aggregate block statistics per path.

    Elements with the same tag are distinguished by their class names.
    """
    paths: dict[tuple, TagPath] = {}
    element_paths: dict[Element, TagPath] = {}
    for element, weight in compute_region_weights(elements, blocks).items():
        parent = element_paths.get(element.parent)
        if (key := (parent, element.tag, element.names, weight)) not in paths:
            in_article = parent is not None and (
                parent.in_article or parent.tag == "article"
            )
            paths[key] = TagPath(parent, element.tag, weight, in_article)
        element_paths[element] = paths[key]
    for block in blocks:
        path = element_paths[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += len(PUNCTUATION.findall(block.text))
    return element_paths


def _smooth(paths: list[TagPath], feature: tuple[float, ...]) -> list[float]:
    """Return the maximum of each path's own value and the values propagated from nearby paths.

    ``paths`` must list parents before their children. Values don't decay on the way up to an
    article, which is treated as one unit regardless of nesting. An ``h1`` receives values from one
    level further away than other paths, because the title often sits above the body.
    """
    nearby = dict.fromkeys([None, *paths], 0.0)
    max_value = max(feature)
    for path, value in zip(reversed(paths), reversed(feature)):
        propagated = max(
            SIBLING_WEIGHT * value,
            (1 if path.in_article else LEVEL_DECAY) * nearby[path],
        )
        nearby[path.parent] = max(nearby[path.parent], propagated)
    smoothed = []
    for path, value in zip(paths, feature):
        nearby[path] = max(nearby[path], nearby[path.parent])
        inherited = (
            path.weight * nearby[path] / (LEVEL_DECAY if path.tag == "h1" else 1)
        )
        smoothed.append(
            max(value, min(inherited, max_value)) if path.may_be_content else 0.0
        )
    return smoothed
