"""Named features for classifying each word and tag of a page as main text or boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from storescan.llm.html_tokens import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    ParsedPage,
    Token,
)

Features = tuple[str, ...]

PROSE_TAGS = "blockquote br dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()

# Word count thresholds for blocks, and the number of similar siblings that counts as a list.
_MIN_PARAGRAPH_WORDS = 25
_SHORT_BLOCK_WORDS = 6
_MIN_LIST_ITEMS = 3
# Limit on the features a word inherits from its ancestors; the nearest ones are kept.
_MAX_ANCESTOR_FEATURES = 48
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tags and class/id keywords that indicate boilerplate, from strongest signal to weakest.
_BOILERPLATE_TAGS = "aside dialog footer form header label menu nav"
_STRONG_BOILERPLATE_WORDS = "ads adsbygoogle advert advertisement comment commentlist comments newsletter respond"
_MEDIUM_BOILERPLATE_WORDS = """ad adverts advertising banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead menu
    modal nav navbar navigation notice pagination popup promo related share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget"""
_WEAK_BOILERPLATE_WORDS = "alert discussion replies reply search side"


def _build_feature_weights(prefix: str, names: str, weight: float) -> dict[str, float]:
    return {f"{prefix}:{name}": weight for name in names.split()}


# Each feature's contribution to the log-odds of main text, before training on labelled pages.
PRIOR_WEIGHTS = {
    "word": 6,
    "in:story": 4,
    "in:article": 3,
    "in:title": 22,
    "in:linked-item": -11,
    "beside:article": -14,
    "beside:main": -10,
    "before:headline": -8,
    "block:long": 1,
    "block:short": -1,
    "links:some": -2,
    "links:most": -8,
    **_build_feature_weights("in", _BOILERPLATE_TAGS, -22),
    **_build_feature_weights(
        "name", f"{_STRONG_BOILERPLATE_WORDS} {_MEDIUM_BOILERPLATE_WORDS}", -22
    ),
    **_build_feature_weights("name", _WEAK_BOILERPLATE_WORDS, -11),
    **_build_feature_weights("topic", _STRONG_BOILERPLATE_WORDS, -22),
    **_build_feature_weights(
        "topic", f"{_MEDIUM_BOILERPLATE_WORDS} {_WEAK_BOILERPLATE_WORDS}", -3
    ),
    **_build_feature_weights("tag", " ".join([*BLOCK_TAGS, "link"]), -1),
    **_build_feature_weights("tag", " ".join([*PROSE_TAGS, "inline"]), 2),
    **_build_feature_weights(
        "story-tag", " ".join([*BLOCK_TAGS, "container inline link"]), 4
    ),
    "tag:container": -7,
    "tag:lone-link": -3,
}


class TextBlock(NamedTuple):
    """A line of text with its token index range and the features shared by all its words."""

    tokens: range
    text: str
    features: Features


class FeaturizedPage:
    """A page's `tokens` and `blocks`, with the `features` of each token.

    A word's features combine those of its block with its `surroundings`: the tags and attribute
    keywords of its ancestors, and whether one of them is the story (the main content element that
    the page's headline introduces).
    """

    def __init__(self, html: str):
        page = ParsedPage(html)
        self.tokens = page.tokens
        self._headline, self._story = _find_main_content(page)
        self.surroundings = dict(self._surroundings(page))
        self.blocks = [
            TextBlock(*block, self._of_block(block[0])) for block in page.blocks()
        ]
        block_features = [()] * len(self.tokens)
        for block in self.blocks:
            block_features[block.tokens.start : block.tokens.stop] = [
                block.features
            ] * len(block.tokens)
        self.features: list[Features] = [
            (
                self._of_tag(i, block_features[i])
                if t.is_tag
                else self.surroundings[t.element] + block_features[i]
            )
            for i, t in enumerate(self.tokens)
        ]

    def _surroundings(self, page: ParsedPage) -> Iterator[tuple[Element, Features]]:
        """Yield each element with its context features.

        Ancestors of the story or <main> contain the main text regardless of how they are named, so
        their attributes and tags (other than <article>) are ignored.
        """
        story = self._story
        main = next(filter(_is_main, page.elements), None)
        content_ancestors = {
            ancestor
            for content in filter(None, (story, main))
            for ancestor in content.lineage()
        }
        landmarks = {
            "beside:article": story if story and story.name == "article" else None
        }
        landmarks["beside:main"] = main
        sibling_counts = Counter(
            _sibling_key(e)
            for e in page.elements
            if e.is_container and e.opens_with_link
        )
        features_by_element = {page.root: ()}
        yield page.root, (
            "word",
            *(name for name, element in landmarks.items() if element),
        )
        for element in page.elements:
            own_features = ["in:story"] * (element is story)
            inherited = features_by_element.get(element.parent, ())
            if element.name == "article" or element not in content_ancestors:
                own_features += [f"in:{element.name}"] * (
                    element.name not in ("html", "body", "div")
                )
            if (
                element.attributes
                and element not in content_ancestors
                and element.name not in ("html", "body")
            ):
                own_features += self._names(element, page.root, "in:story" in inherited)
            if element.name in HEADING_TAGS and self._is_title(element):
                own_features.append("in:title")
            if (
                element.is_container
                and sibling_counts[_sibling_key(element)] >= _MIN_LIST_ITEMS
            ):
                own_features.append("in:linked-item")
            features_by_element[element] = tuple(
                dict.fromkeys((*own_features, *inherited))
            )[:_MAX_ANCESTOR_FEATURES]
            outside_features = (
                name
                for name, landmark in landmarks.items()
                if landmark and not _contains(landmark, element)
            )
            yield element, ("word", *outside_features, *features_by_element[element])

    def _names(self, element: Element, root: Element, in_story: bool) -> list[str]:
        """Extract keyword features from an element's class, role and id.

        A class usually describes an element's function (`name:`), whereas the id of a text section
        describes its subject (`topic:`).
        """
        attributes = element.attributes
        is_section = in_story and element.prose >= _MIN_PARAGRAPH_WORDS
        is_section |= element.name in HEADING_TAGS or (
            in_story and element.name == "section"
        )
        is_wrapper = (
            not self._story and element.has_heading and 2 * element.prose > root.prose
        )
        topic_flags = {
            "class": is_wrapper,
            "role": False,
            "id": is_wrapper or is_section,
        }
        return [
            f"{'topic' if is_topic else 'name'}:{word.lower()}"
            for attribute, is_topic in topic_flags.items()
            for word in _NAME_WORD_PATTERN.findall(attributes.get(attribute, ""))
        ]

    def _is_title(self, heading: Element) -> bool:
        in_story_header = (
            heading.parent.name == "header" and heading.parent.parent is self._story
        )
        return heading is self._headline or in_story_header

    def _of_block(self, token_range: range) -> Features:
        text_tokens = [
            token
            for token in self.tokens[token_range.start : token_range.stop]
            if not token.is_tag
        ]
        word_count = sum(token.count for token in text_tokens)
        link_density = (
            sum(token.count for token in text_tokens if token.linked) / word_count
        )
        headline = self._headline
        feature_flags = {
            "block:long": word_count >= _MIN_PARAGRAPH_WORDS,
            "block:short": word_count < _SHORT_BLOCK_WORDS,
            "links:some": 0.3 <= link_density < 0.8,
            "links:most": link_density >= 0.8,
            "before:headline": headline
            and headline.name == "h1"
            and token_range.stop < headline.first,
        }
        return tuple(name for name, is_active in feature_flags.items() if is_active)

    def _of_tag(self, index: int, block_features: Features) -> Features:
        element = self.tokens[index].element
        opens_link = element.name == "a" and index < element.first
        if (
            opens_link
            and "links:most" in block_features
            and element.parent.name not in HEADING_TAGS
        ):
            return ("tag:lone-link",)
        if element.name in BLOCK_TAGS:
            tag_type = "container" if element.is_container else element.name
        else:
            tag_type = "link" if element.name == "a" else "inline"
        in_story = (
            self._story
            and element is not self._story
            and _contains(self._story, element)
        )
        return (f"story-tag:{tag_type}" if in_story else f"tag:{tag_type}",)


def _find_main_content(page: ParsedPage) -> tuple[Element | None, Element | None]:
    """Return the most likely headline, if any, and the article or container that it introduces."""
    containers = {}
    for element in page.elements:
        container = containers.get(element.parent)
        is_new_container = element.name == "article" or element.is_container
        containers[element] = (
            element
            if is_new_container and not (container and container.name == "article")
            else container
        )
    headings = [e for e in page.elements if e.name in HEADING_TAGS and e.has_heading]
    top_level = min((heading.name for heading in headings), default=None)

    def is_plausible(heading: Element | None, container: Element | None) -> bool:
        if container is None or container.name in ("html", "body"):
            return False
        has_paragraphs = (
            heading
            and heading.name == top_level
            and container.own_prose >= _MIN_PARAGRAPH_WORDS
        )
        is_prominent = (
            heading and heading.name == "h1"
        ) or 4 * container.prose >= page.root.prose
        return bool((container.name == "article" or has_paragraphs) and is_prominent)

    def rank(candidate: tuple[Element | None, Element]) -> tuple:
        heading, container = candidate
        is_article = container.name == "article"
        return (
            heading.name if heading else "none",
            not is_article,
            -container.prose * is_article,
        )

    untitled = [(None, e) for e in page.elements if e.name == "article"]
    candidates = [*((heading, containers[heading]) for heading in headings), *untitled]
    plausible = [candidate for candidate in candidates if is_plausible(*candidate)]
    return (
        min(plausible, key=rank)
        if plausible
        else _find_content_around_heading(page, headings)
    )


def _find_content_around_heading(
    page: ParsedPage, headings: list[Element]
) -> tuple[Element | None, Element | None]:
    """Return the first <h1> and its container, if a separately wrapped paragraph directly follows."""

    def is_plain(token: Token) -> bool:
        return not token.linked and token.element.name not in HEADING_TAGS

    if headline := next(
        (heading for heading in headings if heading.name == "h1"), None
    ):
        following_tokens = takewhile(is_plain, page.tokens[headline.last + 1 :])
        if (
            sum(token.count for token in following_tokens if not token.is_tag)
            >= _MIN_PARAGRAPH_WORDS
        ):
            container = next(
                (e for e in headline.lineage() if e.prose >= _MIN_PARAGRAPH_WORDS),
                page.root,
            )
            if container.is_container and container.name not in ("html", "body"):
                return headline, container
    return None, None


def _is_main(element: Element) -> bool:
    return element.name == "main" or element.attributes.get("role") == "main"


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.last <= outer.last


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.name, element.attributes.get("class")
