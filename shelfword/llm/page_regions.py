"""Classify page regions as boilerplate or main content based on their markup.

Comments and notices are long and well punctuated, so text ratios alone misclassify them as content.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable

from shelfword.llm.html_blocks import HEADINGS, Block, Element

# Tags, and keywords from ARIA roles and common class names, that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus footer hidden masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Common headings and labels of the boilerplate sections that follow an article.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"((readers?'? |user |\d+ )?comments|\d+ (comment|repl(y|ies)|responses?)|advertisements?"
    r"|leave a (comment|reply)|related (articles|posts|stories)|you (may|might) also like)"
    r"[\d\W]*",
    re.IGNORECASE,
)
# Matches the text beside the author link in a comment byline: a year, a time or a word like "says".
BYLINE_PATTERN = re.compile(r"\b((19|20)\d\d|\d\d?:\d\d|ago|says|wrote)\b")
SUBHEADINGS = HEADINGS - {"h1"}
CONTENT_ROLES = {"article", "main"}
CONTENT_NAMES = frozenset({"article", "entry", "post", "story"})
MIN_PARAGRAPH_CHARS = 80
# Weight of elements outside the article, when tags or the title identify where the article is.
OUTSIDE_WEIGHT = 0.1


def compute_region_weights(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Weight each element: 0 in boilerplate, 1 in the article and ``OUTSIDE_WEIGHT`` elsewhere."""
    role_content = _select_subtrees(
        elements, lambda element: element.role in CONTENT_ROLES
    )
    boilerplate = _find_boilerplate(elements, blocks, role_content)
    blocks = [block for block in blocks if block.element not in boilerplate]
    container = _find_title_container(elements, blocks)
    main_content = _select_subtrees(elements, lambda element: element is container)
    if any(
        block.element in main_content and block.element in role_content
        for block in blocks
    ):
        main_content &= role_content
    return {
        e: 0.0 if e in boilerplate else 1.0 if e in main_content else OUTSIDE_WEIGHT
        for e in elements
    }


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], role_content: set[Element]
) -> set[Element]:
    content = role_content | _select_subtrees(
        elements, lambda element: bool(CONTENT_NAMES & element.names)
    )
    flagged_sections = _find_captioned_boilerplate(elements, blocks) | _find_comments(
        elements, blocks
    )
    wrappers = _find_page_wrappers(elements, blocks)

    def is_boilerplate(element: Element) -> bool:
        is_header = element.tag == "header" or "header" in element.names
        has_marker = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        is_candidate = (
            has_marker
            or element in flagged_sections
            or is_header
            and element not in content
        )
        return is_candidate and element not in wrappers

    return _select_subtrees(elements, is_boilerplate)


def _find_captioned_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find boilerplate by label or heading, ignoring headings of repeated sections (chapters)."""
    first_blocks: dict[Element, Block] = {}
    for block in blocks:
        element = block.element
        while element.parent is not None and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    block_counts = _count(elements, blocks)
    sections = {}
    for heading in (block for block in blocks if block.element.tag in SUBHEADINGS):
        section = heading.element
        while (
            block_counts[section] == 1 and first_blocks.get(section.parent) is heading
        ):
            section = section.parent
        sections[section] = heading.text
    kind_counts = Counter(section.kind for section in sections)
    captions = {
        section: text
        for section, text in sections.items()
        if kind_counts[section.kind] == 1
    }
    captions |= {element: element.label for element in elements if element.label}
    return {
        element
        for element, text in captions.items()
        if BOILERPLATE_CAPTION_PATTERN.fullmatch(text)
    }


def _find_comments(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find user comments: same-kind siblings that all have a byline and other text, but no heading.

    Table cells are treated as data, not bylines.
    """
    short_blocks = (
        b for b in blocks if b.link_chars and len(b.text) < MIN_PARAGRAPH_CHARS
    )
    bylines = [
        b
        for b in short_blocks
        if b.element.tag not in ("td", "th") and BYLINE_PATTERN.search(b.text)
    ]
    if len(bylines) < 2:
        return set()
    byline_counts = _count(elements, bylines)
    block_counts = _count(elements, blocks)
    heading_counts = _count(
        elements, (block for block in blocks if block.element.tag in HEADINGS)
    )
    posts = [
        e
        for e in elements
        if 0 < byline_counts[e] < block_counts[e] and not heading_counts[e]
    ]
    kind_counts = Counter(e.kind for e in elements)
    post_counts = Counter(e.kind for e in posts)
    return {
        post for post in posts if post_counts[post.kind] == kind_counts[post.kind] > 1
    }


def _find_page_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find elements that contain the title and most of the text.

    These are not boilerplate, regardless of their name. Whole pages are often wrapped in a form,
    so on a page without a title, a form with most of the text and multiple paragraphs qualifies.
    """
    char_counts = _sum_subtrees(
        elements, ((b.element, len(b.text)) for b in blocks if b.element.tag != "h1")
    )
    title_counts = _sum_subtrees(
        elements, ((e, 1) for e in elements if e.tag == "h1" or e.role == "main")
    )
    paragraph_counts = _count_paragraphs(elements, blocks)
    candidates = (
        element
        for element in elements
        if 2 * char_counts[element] > char_counts[elements[0]]
    )
    if title_counts[elements[0]]:
        return {element for element in candidates if title_counts[element]}
    return {
        element
        for element in candidates
        if element.tag == "form" and paragraph_counts[element] > 1
    }


def _find_title_container(elements: list[Element], blocks: list[Block]) -> Element:
    """Find the article enclosing all titles, or else their innermost ancestor with enough text."""
    title_counts = _count(
        elements, (block for block in blocks if block.element.tag == "h1")
    )
    paragraph_counts = _count_paragraphs(elements, blocks)
    root = elements[0]
    ancestors = [
        e for e in reversed(elements) if title_counts[e] == title_counts[root] > 0
    ]
    articles = [e for e in ancestors if e.role == "article" and paragraph_counts[e]]
    text_containers = [
        e
        for e in ancestors
        if paragraph_counts[e] >= max(2, paragraph_counts[root] / 4)
    ]
    return [*articles, *text_containers, root][0]


def _select_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected: set[Element] = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _count_paragraphs(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, int]:
    return _count(
        elements,
        (b for b in blocks if len(b.text) - b.link_chars >= MIN_PARAGRAPH_CHARS),
    )


def _count(elements: list[Element], blocks: Iterable[Block]) -> dict[Element, int]:
    return _sum_subtrees(elements, ((block.element, 1) for block in blocks))


def _sum_subtrees(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    """Sum ``values`` over each element and its descendants."""
    totals = dict.fromkeys(elements, 0)
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
