"""HTML parsing that splits a page into text lines and classifies each by its enclosing markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Zones, by increasing confidence that a line is main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, CONTENT, ARTICLE = range(4)

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)

# HTML tag categories: void elements, prose containers, block elements that start a new line, and
# boilerplate that is never part of an article.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body br center details dialog div dl fieldset figure footer form
    header hr main menu nav ol section summary table tr ul""".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_NAMES = set("article articlebody content entry main post story".split())
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block's text. ``is_prose`` flags a paragraph, heading or item in a marked-up article."""

    text: str
    zone: int
    is_prose: bool


class _Element(NamedTuple):
    tag: str
    zone: int = UNMARKED
    in_article: bool = False
    in_link: bool = False
    block: str = ""
    heading_zone: int = UNMARKED


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Accepts malformed HTML: unclosed elements end with their parent or at the end of the page.
    """
    parser = _LineParser()
    position = 0
    for token in _TOKEN_PATTERN.finditer(page):
        parser.text(page[position : token.start()])
        position = token.end()
        closing, tag, attributes = token.group("closing", "tag", "attributes")
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._runs: list[tuple[str, _Element]] = []

    def text(self, raw_text: str) -> None:
        if raw_text:
            self._runs.append((_unescape_html(raw_text), self._open[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if tag != "br" and (
                block == "p" or block == tag in ("li", "dt", "dd", "td", "th")
            ):
                self.close(block)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(_make_child_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_line(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if any(element.zone != FURNITURE and text.strip() for text, element in runs):
            runs = [
                (text, element) for text, element in runs if element.zone != FURNITURE
            ]
        if elements := [element for text, element in runs if text.strip()]:
            first = elements[0]
            is_prose = first.in_article and first.block in _PROSE_TAGS
            # Treat a link-only line as navigation unless it is a title or non-list prose.
            allow_link_only = first.block == "h1" or is_prose and first.block != "li"
            is_menu = not allow_link_only and all(
                element.in_link for element in elements
            )
            text = " ".join("".join(text for text, _ in runs).split())
            self.lines.append(
                Line(text, FURNITURE if is_menu else first.zone, is_prose)
            )


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python won't parse integers with thousands of digits, which aren't valid code points.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))


def _make_child_element(parent: _Element, tag: str, raw_attrs: str) -> _Element:
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    name_tokens = (
        _extract_name_tokens(attributes) if tag not in ("html", "body") else set()
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )

    zone = parent.heading_zone if tag == "h1" else parent.zone
    if is_main:
        zone = max(zone, CONTENT)
    elif is_hidden or tag in _BOILERPLATE_TAGS or name_tokens & _BOILERPLATE_NAMES:
        zone = FURNITURE
    elif zone != FURNITURE and tag == "article":
        zone = ARTICLE
    elif zone == UNMARKED and name_tokens & _CONTENT_NAMES:
        zone = CONTENT

    # A header inside an article contains the title, which is not boilerplate.
    is_article_header = parent.in_article and (
        tag == "header" or "header" in name_tokens
    )
    return _Element(
        tag,
        zone,
        parent.in_article or is_main or tag == "article",
        parent.in_link or tag == "a" and "href" in attributes,
        tag if tag in _BLOCK_TAGS else parent.block,
        parent.heading_zone if is_article_header or zone == parent.zone else zone,
    )


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    return (
        set(re.findall("[a-z]+", _STATE_CLASS_PATTERN.sub("", names)))
        if names
        else set()
    )
