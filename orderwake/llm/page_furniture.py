"""Classify HTML elements as main content or boilerplate based on their tags and attributes."""

from __future__ import annotations

import re
from enum import Enum

from orderwake.llm.html_tree import Element

# Tags, ARIA roles and class/id keywords, grouped by the type of content they usually indicate.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies disqus gdpr modal newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing signup social sponsor sponsored subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """aside banner copyright foot footer header masthead menu nav navbar navigation side sidebar toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's role, so they are ignored.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Hint(Enum):
    UNSEEN = "not shown as text"
    EXTRA = "never the article"
    LAYOUT = "not the article, unless it wraps most of the page"
    NONE = "no telling"
    CONTENT = "likely the article"
    MAIN = "declared to hold the article"
    ARTICLE = "declared to be an article"


def classify_element(element: Element) -> Hint:
    tag, attributes = element.tag, element.attributes
    if tag in ("html", "body"):
        return Hint.NONE
    if tag in _NON_TEXT_TAGS or (attributes and _is_hidden(attributes)):
        return Hint.UNSEEN
    role = attributes.get("role")
    words = _name_words(attributes) if attributes else set()
    if "main" in (tag, role):
        return Hint.MAIN
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return Hint.EXTRA
    if "article" in (tag, role):
        return Hint.ARTICLE
    if tag == "form" or words & _LAYOUT_WORDS:
        return Hint.LAYOUT
    return Hint.CONTENT if words & _CONTENT_WORDS else Hint.NONE


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


def _name_words(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "itemprop"))
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
