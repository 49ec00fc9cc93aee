"""Parse a web page into text blocks, each linked to its block-level ancestors.

Common cases of malformed markup are handled as in browsers: a new block closes an open paragraph,
list items and cells close their preceding siblings, closing a block closes its unclosed
descendants, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML tags, grouped by how they affect text extraction.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = HEADINGS | {"p", "pre"}
# These elements are closed only by their own end tag.
RAW_TEXT_TAGS = set(
    "iframe noframes noscript script style template textarea title".split()
)
IGNORED_TAGS = RAW_TEXT_TAGS | set(
    "audio button canvas datalist label object select svg video".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes such as "has-sidebar" or "tag-search" don't describe the element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(category|has|no|tag|with|without)[-_]\S*")
HOME_PAGE_PATTERN = re.compile(r"(https?://[^/]+)?/(index\.\w+)?|https?://[^/]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` are the words of its class, id, role and item property.

    ``role`` is its ARIA role, or else its tag, and ``label`` is its ARIA label.
    """

    parent: "Element | None"
    tag: str
    names: frozenset[str]
    role: str = ""
    label: str = ""

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings with the same tag and name tokens."""
        return self.parent, self.tag, self.names


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


class _BlockParser(HTMLParser):
    def __init__(self, container_names: frozenset[str]) -> None:
        super().__init__()
        self.elements = [Element(None, "body", frozenset())]
        self.blocks = []
        self._box_names, self._current = container_names, self.elements[0]
        # Per-tag counts of open elements, and of inline tags nested in an element of the same tag.
        self._open, self._nested = Counter(), Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # The tag of the element being skipped, and counts of the open tags in its subtree.
        self._unseen_tag, self._unseen = "", Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._unseen_tag:
            self._unseen[tag] += 1
        elif tag in BLOCK_TAGS:
            self._open_element(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "body"):
            self._open_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._is_unseen_end(tag):
            return
        if tag == "a":
            self._in_link = False
        if self._nested[tag]:
            self._nested[tag] -= 1
        elif self._open[tag]:
            self.end_block()
            while self._close_element() != tag:
                continue
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag and (self._parts or not data.isspace()):
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(self._current, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _open_inline(self, tag: str, attributes: dict[str, str]) -> None:
        is_standalone = not self._parts and self._current.tag not in PROSE_TAGS
        if tag in IGNORED_TAGS or _is_hidden(attributes):
            self._unseen_tag, self._unseen = tag, Counter([tag])
        elif is_standalone and self._box_names & _extract_name_tokens(tag, attributes):
            self._open_element(tag, attributes)
        elif self._open[tag]:
            self._nested[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes
            is_title_start = self._current.tag == "h1" and not self._parts
            if is_title_start and HOME_PAGE_PATTERN.fullmatch(
                attributes.get("href", "")
            ):
                self._current.names |= {"header"}

    def _is_unseen_end(self, tag: str) -> bool:
        """Return whether an end tag belongs to the skipped element; stop skipping once it closes."""
        if self._unseen[tag]:
            self._unseen[tag] -= 1
            if not self._unseen[self._unseen_tag]:
                self._unseen_tag = ""
            return True
        if self._open[tag] and self._unseen_tag not in RAW_TEXT_TAGS:
            self._unseen_tag = ""
        return bool(self._unseen_tag)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        while self._current.tag == "p" or self._current.tag in IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._close_element()
        role = attributes.get("role") or tag
        label = attributes.get("aria-label", "")
        self._current = Element(
            self._current, tag, _extract_name_tokens(tag, attributes), role, label
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close_element(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._nested[closed.tag] = 0
        return closed.tag


def parse_blocks(
    html: str, container_names: frozenset[str]
) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and entity-decoded text blocks, in document order.

    Outside running text, an inline or custom element with a name token in ``container_names`` is
    treated as a block.
    """
    parser = _BlockParser(container_names)
    # Browsers treat "<![" as the start of a comment, but some versions of HTMLParser fail on it.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    if not INCOMPLETE_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract lowercase tokens from an element's identifying attributes and custom tag name.

    Heading ids are excluded because they are generated from the heading text.
    """
    keys = (
        ("class", "itemprop", "role")
        if tag in HEADINGS
        else ("class", "id", "itemprop", "role")
    )
    labels = [attributes[key] for key in keys if key in attributes]
    labels += [tag] * ("-" in tag) + ["hidden"] * _is_hidden(attributes)
    return frozenset(
        map(
            str.lower,
            labels
            and NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", " ".join(labels))
            ),
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        has_hidden_attr
        or "style" in attributes
        and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
