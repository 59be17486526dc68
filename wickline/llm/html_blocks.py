"""Parse HTML pages into text blocks annotated with their content zone and layout slot."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash

from wickline.llm.arrays import parent_indices

# Zones in ascending rank: boilerplate, unmarked, main content by class/id/role, <main>, <article>.
CHROME, UNDECLARED, NAMED, MAIN, ARTICLE = range(5)

# HTML tags grouped by category.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dt li p pre".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)
# Boilerplate keywords match any word in a class, id or role. Main content names must match in full.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_MAIN_CONTENT_NAMES = set(
    "article article-body article-content content entry-content main main-content post-body "
    "post-content".split()
)
# A name such as "has-sidebar" or "tag-cookies" describes the page and not the element.
_QUALIFIERS = set("category has layout no tag with".split())
# Layouts have only a few columns or rows, so siblings beyond this count are treated as list items.
_COUNTED_SIBLINGS = 8

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


class Block(NamedTuple):
    """A contiguous block of text. `slot` is a hash of its ancestor container path."""

    tags_before: str
    text: str
    zone: int
    slot: int
    link_words: int


class _Element(NamedTuple):
    tag: str
    zone: int
    slot: int
    in_link: bool
    # Zone overrides by descendant tag. Boilerplate can still contain content: a form may wrap the
    # whole article, and an article's header may contain its title.
    exceptions: dict[str, int]


def parse_pages(htmls: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
    """Return all text blocks with their `page` index, and the highest zone of each page."""
    pages, max_zones = zip(*map(PageParser().read, (html or "" for html in htmls)))
    blocks = pd.DataFrame(
        [block for page in pages for block in page], columns=Block._fields
    )
    return blocks.assign(
        page=parent_indices(np.array(list(map(len, pages))))
    ), np.array(max_zones)


class PageParser:
    """Single-page HTML parser that tolerates unclosed, unmatched and truncated tags."""

    def read(self, html: str) -> tuple[list[Block], int]:
        """Return the page's blocks, ending with an empty sentinel block, and its highest zone."""
        self._stack, self._open = [_Element("", UNDECLARED, 0, False, {})], Counter()
        self._blocks, self._tags, self._texts, self._link_words = [], [], [], 0
        self._unnamed, self._highest, pos = Counter(), UNDECLARED, 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[pos : match.start()])
            pos = match.end()
            if match[3]:
                self._add_tag(match[2], match[3].lower(), match[4])
        self._add_text(html[pos:])
        self._end_block()
        return [
            *self._blocks,
            Block(" ".join(self._tags), "", CHROME, 0, 0),
        ], self._highest

    def _add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        element = self._stack[-1]
        if self._texts and element.zone != self._place.zone:
            self._end_block()
        self._place = element
        self._texts.append(unescape(raw_text))
        if element.in_link:
            self._link_words += len(raw_text.split())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element, tags = self._place, " ".join(self._tags)
            self._blocks.append(
                Block(tags, text, element.zone, element.slot, self._link_words)
            )
            self._tags = []
        self._texts, self._link_words = [], 0

    def _add_tag(self, slash: str, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            self._tags.append(f"<{slash}{tag}>")
        if slash:
            self._close(tag)
        elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._close_implied(tag)
            self._stack.append(self._element(tag, attributes))
            self._open[tag] += 1
            self._highest = max(self._highest, self._stack[-1].zone)

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._stack.pop().tag] -= 1

    def _close_implied(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._close("p")
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._stack[-1].tag == tag):
            self._close(tag)

    def _element(self, tag: str, attributes: str) -> _Element:
        _, zone, slot, in_link, zone_overrides = self._stack[-1]
        names, is_hidden = _parse_attributes(
            "" if tag in ("html", "body") else attributes
        )
        # Skip headings because their ids are usually slugs of their text, such as "related-work".
        markers = set() if tag in _HEADING_TAGS else _boilerplate_markers(tag, names)
        if is_hidden:
            zone, zone_overrides = CHROME, {}
        elif tag == "main":
            zone, zone_overrides = max(zone, MAIN), {}
        elif markers == {"form"} and zone != CHROME:
            zone = CHROME
            zone_overrides = {"article": ARTICLE}
        elif markers == {"header"} and zone >= NAMED:
            zone, zone_overrides = CHROME, dict.fromkeys(_HEADING_TAGS, zone)
        elif markers:
            zone, zone_overrides = CHROME, {}
        elif zone == CHROME:
            zone = zone_overrides.get(tag, CHROME)
        elif tag == "article":
            zone = ARTICLE
        elif tag not in _INLINE_TAGS and _MAIN_CONTENT_NAMES.intersection(names):
            zone = max(zone, NAMED)
        if tag not in _INLINE_TAGS and (names or tag not in _PROSE_TAGS):
            slot = self._slot_within(slot, tag, names)
        return _Element(tag, zone, slot, in_link or tag == "a", zone_overrides)

    def _slot_within(self, parent_slot: int, tag: str, names: list[str]) -> int:
        """Hash a container by its names or, if unnamed, its index among unnamed same-tag siblings."""
        self._unnamed[parent_slot, tag] += not names
        identity = names or [min(self._unnamed[parent_slot, tag], _COUNTED_SIBLINGS)]
        return xxhash.xxh64_intdigest(f"{tag}{identity}".encode(), parent_slot) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's classes, id and roles with digits removed, and whether it is hidden."""
    if not attributes:
        return [], False
    values = {
        name: a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return re.sub(r"\d+", "", names).split(), is_hidden


def _boilerplate_markers(tag: str, names: list[str]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    for words in (set(re.split("[-_]+", name)) for name in names):
        if not words & _QUALIFIERS:
            markers |= words & _BOILERPLATE_KEYWORDS
    return markers
