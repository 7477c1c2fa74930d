"""Parse an HTML page into visible lines of text, annotated with their position in the DOM."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_PROSE_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_SECTIONING_TAGS = set("h2 h3 h4 h5 h6 section".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_LAYOUT_TAGS = set(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption "
    "figure hr html legend li main ol pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Class, id or role tokens that indicate boilerplate regardless of the other tokens in the name.
_STRONG_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments contentinfo footer "
    "masthead nav navbar newsletter pagination popup promo replies sidebar sponsored".split()
)
# Tokens that suggest boilerplate but may be an article's topic, e.g. "share-price", "side-effects".
_WEAK_BOILERPLATE_NAMES = set(
    "advertising alert banner comment complementary consent cookie cookies copyright dialog foot "
    "header menu modal navigation notice related reply share side social sponsor subscribe toolbar "
    "widget".split()
)
# Page layout tokens. A weak token combined only with these is treated as unambiguous boilerplate.
_LAYOUT_NAMES = set(
    "actions area article articles author bar block body bottom box btn button buttons card col "
    "column container content cta entry form icons inline inner item items left link links list "
    "main media meta news page panel post posts reader right row section site stories text this "
    "thread title tools top user wrap wrapper".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_LINK_HOST_PATTERN = re.compile(r"(?:https?:)?//(?:www\.)?([^/?#:]*)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; these are outside the Unicode range anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """One block of text.

    ``style`` combines the tag and class of the line's element and its parent, and ``container`` is
    the parent's index. ``distance`` is the number of levels from the headline up to the nearest
    ancestor containing the line; everything in the headline's ``<article>`` has distance 0.
    ``furniture`` marks boilerplate.
    """

    text: str
    style: str
    container: int
    distance: int
    headline: bool
    in_article: bool
    furniture: bool
    links: bool


@dataclass
class _Element:
    tag: str
    number: int
    block: int
    parent: int
    style: str = ""
    unseen: bool = False
    link: bool = False
    article: bool = False
    furniture: bool = False
    characters: int = 0
    distance: int = -1


def _has_boilerplate_name(names: str, surely: bool) -> bool:
    """Check if any class, id or role indicates boilerplate; ``surely`` skips ambiguous names."""
    for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
        tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
        is_ambiguous = surely and tokens - _WEAK_BOILERPLATE_NAMES - _LAYOUT_NAMES
        if tokens & _STRONG_BOILERPLATE_NAMES or (
            tokens & _WEAK_BOILERPLATE_NAMES and not is_ambiguous
        ):
            return True
    return False


class _LineParser(HTMLParser):
    """Collects the page's elements, along with each block's text and link text length."""

    def __init__(self, host: str):
        super().__init__()
        self._host = host.removeprefix("www.")
        self.elements = [_Element("", 0, 0, 0)]
        self.blocks: list[tuple[str, _Element, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._text, self._linked = [], 0
        self.title = ""

    def end_line(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    (text, self.elements[self._open[-1].block], self._linked)
                )
            self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._open[-1].unseen
        if is_block:
            self.end_line()
            while tag != "br":
                open_block_tag = self.elements[self._open[-1].block].tag
                if (
                    open_block_tag not in _PROSE_TAGS
                    and open_block_tag not in _IMPLICITLY_CLOSED_BY.get(tag, ())
                ):
                    break
                self.handle_endtag(open_block_tag)
        if tag in _VOID_TAGS:
            return
        parent, index = self._open[-1], len(self.elements)
        element = _Element(
            tag,
            index,
            block=index if is_block else parent.block,
            parent=parent.block,
            style="p" if tag in _PROSE_TAGS else tag,
            unseen=parent.unseen or tag in _NON_TEXT_TAGS,
            link=parent.link,
            article=tag in ("article", "main"),
            furniture=tag in _BOILERPLATE_TAGS,
        )
        if attrs and tag not in ("html", "body"):
            self._read_attributes(
                element, {name: value or "" for name, value in attrs}, is_block
            )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _read_attributes(
        self, element: _Element, attributes: dict[str, str], is_block: bool
    ) -> None:
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        in_article = self._open_tags["article"] > 0
        in_content = in_article or not is_block or element.tag in _SECTIONING_TAGS
        in_code = not is_block and self._open_tags["pre"] + self._open_tags["code"] > 0
        is_boilerplate = not in_code and _has_boilerplate_name(names, surely=in_content)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if element.tag == "a" and "href" in attributes:
            # External links inside an article are citations, not site navigation.
            host_match = _LINK_HOST_PATTERN.match(attributes["href"].lower())
            element.link |= not (
                in_article and host_match and host_match[1] != self._host
            )
        element.style += attributes.get("class", "")
        element.article |= attributes.get("role") == "main"
        element.furniture |= is_boilerplate
        element.unseen |= is_hidden or (is_boilerplate and not is_block)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open[-1].unseen:
            self.end_line()
        closed = not self._open_tags[tag]
        while not closed:
            if self._open[-1].block == self._open[-1].number:
                self.end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            closed = element.tag == tag

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self.title:
            self.title = " ".join(data.split())
        if not element.unseen:
            self._text.append(data)
            self._linked += len(data.strip()) if element.link else 0


def _locate_headline(parser: _LineParser) -> _Element | None:
    """Find the headline and set ``distance`` on it and its ancestors.

    An ancestor that contains most of the page's text, or the main content element, is treated as
    a wrapper around the article rather than as boilerplate.
    """
    elements = parser.elements
    in_article, in_boilerplate = [False], [False]
    for element in elements[1:]:
        in_article.append(element.tag == "article" or in_article[element.parent])
        in_boilerplate.append(element.furniture or in_boilerplate[element.parent])
    headings = [element for _, element, _ in parser.blocks if element.tag == "h1"]
    headline = min(
        headings,
        key=lambda h1: (not in_article[h1.number], in_boilerplate[h1.number]),
        default=None,
    )
    for text, element, _ in parser.blocks:
        element.characters += 0 if element is headline else len(text)
    for element in reversed(elements[1:]):
        elements[element.parent].characters += element.characters

    element, distance, wraps_article = headline or elements[0], int(not headline), False
    while element.distance < 0:
        wraps_article |= element.article
        if wraps_article or 2 * element.characters > elements[0].characters:
            element.furniture = False
        element.distance = distance
        distance += wraps_article or not in_article[element.number]
        element = elements[element.parent]
    return headline


def read_lines(html: str | None, host: str = "") -> list[Line]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser(host)
    # Browsers treat "<![" as the start of a comment; some versions of Python's parser reject it.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("�", html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    headline = _locate_headline(parser)
    for element in parser.elements[1:]:
        parent = parser.elements[element.parent]
        element.article |= parent.article
        element.furniture |= parent.furniture
        if element.distance < 0:
            element.distance = parent.distance
    if headline:
        # Headlines often have their own header; use the title to distinguish one from a site name.
        text = next(text for text, element, _ in parser.blocks if element is headline)
        headline.furniture &= not (headline.article or parser.title.startswith(text))
    return [
        Line(
            text,
            f"{parser.elements[element.parent].style}>{element.style}",
            element.parent,
            element.distance,
            headline=element is headline,
            in_article=element.article,
            furniture=element.furniture,
            links=2 * link_chars > len(text),
        )
        for text, element, link_chars in parser.blocks
    ]
