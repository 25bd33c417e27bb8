"""Parse HTML pages into flat lists of tag and text tokens."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: void elements, block elements, layout containers and non-prose elements.
VOID_TAGS = frozenset("area br col embed hr img input param source track wbr".split())
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "a": {"a"},
} | {
    "p": BLOCK_TAGS - {"br"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_TRUNCATED_TAG_PATTERN = re.compile(r"<[/!A-Za-z][^<>]*+\Z")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element and its token range.

    `prose` is the word count excluding links and headings. `own_prose` also excludes words in
    nested containers. `opens_with_link` is None until the element's first word is parsed.
    """

    name: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    unseen: bool = False
    first: int = 0
    last: int = 0
    prose: int = 0
    own_prose: int = 0
    has_blocks: bool = False
    has_heading: bool = False
    opens_with_link: bool | None = None

    @property
    def is_container(self) -> bool:
        return self.has_blocks and self.name in CONTAINER_TAGS

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Token(NamedTuple):
    """A tag of `element`, or a text run of `count` words in it. `linked` marks link text."""

    element: Element
    is_tag: bool
    count: int = 1
    text: str = ""
    linked: bool = False


class ParsedPage(HTMLParser):
    """Parse a page into `elements` and `tokens`, tolerating bad HTML and skipping hidden content."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("", {})
        self.elements: list[Element] = []
        self.tokens: list[Token] = []
        self._innermost = self.root
        self._open_names = Counter()
        self._open_headings = 0
        # Browsers read `<![` as a comment up to the next `>`; some Python versions raise on it.
        self.feed(_TRUNCATED_TAG_PATTERN.sub("", html).replace("<![", "<!_["))
        self.close()
        while self._innermost is not self.root:
            self._close_innermost()
        self.root.last = len(self.tokens)

    def blocks(self) -> Iterator[tuple[range, str]]:
        """Yield the token range and whitespace-normalized text of each non-empty block."""
        tokens, start = self.tokens, 0
        boundaries = (
            i for i, t in enumerate(tokens) if t.is_tag and t.element.name in BLOCK_TAGS
        )
        for stop in (*boundaries, len(tokens)):
            if start < stop and (
                words := "".join(t.text for t in tokens[start:stop]).split()
            ):
                yield range(start, stop), " ".join(words)
            start = stop + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("head", "meta", "link", "base"):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._innermost.name, ()):
            self._close_innermost()
        parent = self._innermost
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = Element(
            tag, attributes, parent, parent.unseen or tag in HIDDEN_TAGS or is_hidden
        )
        # Always treat these tags as visible: pages may hide them until a script runs, or leave an
        # earlier hidden element unclosed.
        element.unseen &= tag not in ("html", "body", "main")
        if not element.unseen:
            parent.has_blocks |= tag in BLOCK_TAGS and tag != "br"
            self.elements.append(element)
            self.tokens.append(Token(element, True))
        element.first = element.last = len(self.tokens)
        if tag not in VOID_TAGS:
            self._innermost = element
            self._open_names[tag] += 1
            self._open_headings += tag in HEADING_TAGS

    def handle_endtag(self, tag: str) -> None:
        if self._open_names[tag]:
            while self._close_innermost().name != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._innermost
        word_count = len(data.split())
        in_link = self._open_names["a"] > 0
        if element.unseen:
            return
        self.tokens.append(Token(element, False, word_count, data, in_link))
        if word_count and element.opens_with_link is None:
            element.opens_with_link = in_link and not self._open_headings
        if self._open_headings:
            element.has_heading |= word_count > 0
        elif not in_link:
            element.prose += word_count
            element.own_prose += word_count

    def _close_innermost(self) -> Element:
        element = self._innermost
        self._innermost = parent = element.parent
        self._open_names[element.name] -= 1
        self._open_headings -= element.name in HEADING_TAGS
        element.last = len(self.tokens)
        if not element.unseen:
            self.tokens.append(Token(element, True))
        parent.prose += element.prose
        parent.own_prose += 0 if element.is_container else element.own_prose
        parent.has_heading |= element.has_heading
        if parent.opens_with_link is None:
            parent.opens_with_link = element.opens_with_link
        return element
