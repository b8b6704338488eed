"""Segment an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from gangway.llm.html_tokens import tokenize_html

# Zones assigned to blocks from the markup: main article, boilerplate (FURNITURE), or neither.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas label noscript object select svg template video".split()
)
_TEXT_TAGS = _HEADINGS | {"blockquote", "li", "p", "pre"}
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "search",
}
# Words that indicate boilerplate in a class, id or ARIA role.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Modifier classes, such as has-sidebar, describe an element's state or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[A-Za-z]*\d+[A-Za-z][A-Za-z\d]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MIN_ARTICLE_RATIO = 0.25


class Block(NamedTuple):
    """A text block and its markup features.

    ``bond`` measures structural proximity to the previous block: twice the depth of their lowest
    common ancestor, plus one if they have the same tag or both have a tag in ``_TEXT_TAGS``.
    """

    text: str
    tag: str
    link_share: float
    bond: int
    zone: str = UNMARKED


@dataclass(slots=True)
class _Element:
    tag: str
    hides_text: bool
    is_link: bool
    first_block: int
    end_block: int = 0
    marks: frozenset[str] = frozenset()


@lru_cache(maxsize=4096)
def _boilerplate_markers(tag: str, names: str) -> frozenset[str]:
    names = _GENERATED_NAME_PATTERN.sub(" ", _MODIFIER_CLASS_PATTERN.sub(" ", names))
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    return frozenset(words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS)


class _ParsedPage:
    """A page's text blocks and the elements marked up as article content or boilerplate."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.articles: list[_Element] = []
        self.furniture: list[_Element] = []
        self._open: list[_Element] = []
        self._open_counts: Counter[str] = Counter()
        self._open_blocks = ["html"]
        self._hiding = self._linking = self._link_chars = self._shallowest = 0
        self._parts: list[str] = []
        self._after_break = False
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._add_text(token)
            elif token.attributes is None:
                self._close(token.name)
            else:
                self._start(*token)
        while self._open:
            self._close(self._open[-1].tag)
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            tag = self._open_blocks[-1]
            prev_tag = self.blocks[-1].tag if self.blocks else None
            proximity = 2 * self._shallowest + (
                prev_tag == tag or {prev_tag, tag} <= _TEXT_TAGS
            )
            self.blocks.append(
                Block(text, tag, min(1.0, self._link_chars / len(text)), proximity)
            )
            self._shallowest = len(self._open_blocks)
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            self._end_block()
        elif tag == "br" and not self._hiding:
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        is_hidden = tag in _SKIPPED_TAGS or "hidden" in attributes
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        element = _Element(
            tag, is_hidden, tag == "a" and "href" in attributes, len(self.blocks)
        )
        self._open.append(element)
        self._open_counts[tag] += 1
        self._hiding += element.hides_text
        self._linking += element.is_link
        if tag not in _BLOCK_TAGS:
            return
        self._open_blocks.append(tag)
        if tag not in ("html", "body", "main"):
            # Ignore heading ids, which are usually generated from the heading text.
            attr_names = (
                ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
            )
            element.marks = _boilerplate_markers(
                tag, " ".join(attributes.get(k, "") for k in attr_names)
            )
        semantic_roles = {tag, attributes.get("role"), attributes.get("itemprop")}
        if element.marks:
            self.furniture.append(element)
        elif not semantic_roles.isdisjoint(("article", "main", "articleBody")):
            self.articles.append(element)

    def _close(self, tag: str) -> None:
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            self._hiding -= element.hides_text
            self._linking -= element.is_link
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()
                self._shallowest = min(self._shallowest, len(self._open_blocks))
                element.end_block = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if not self._hiding:
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._linking:
                self._link_chars += len(" ".join(text.split()))


def _coverage_counts(elements: list[_Element], num_blocks: int) -> list[int]:
    """Count how many of ``elements`` contain each block."""
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.first_block] += 1
        deltas[element.end_block] -= 1
    return list(accumulate(deltas))


def _assign_zones(page: _ParsedPage) -> list[str]:
    blocks = page.blocks
    cum_chars = list(
        accumulate((len(b.text) * (1 - b.link_share) for b in blocks), initial=0)
    )
    cum_titles = list(accumulate((block.tag == "h1" for block in blocks), initial=0))

    def is_page_wrapper(element: _Element) -> bool:
        """Return whether this is a generic container of the title and most of the non-link text.

        Such an element is not boilerplate, even if it has boilerplate markers.
        """
        start = element.first_block
        end = element.end_block
        has_title = end - start > 1 and cum_titles[end] > cum_titles[start]
        is_generic = element.tag in ("article", "div", "form", "section")
        return (
            is_generic
            and has_title
            and cum_chars[end] - cum_chars[start] > cum_chars[-1] / 2
        )

    boilerplate = [
        element for element in page.furniture if not is_page_wrapper(element)
    ]
    header_counts = _coverage_counts(
        [e for e in boilerplate if e.marks == {"header"}], len(blocks)
    )
    other_counts = _coverage_counts(
        [e for e in boilerplate if e.marks != {"header"}], len(blocks)
    )
    article_counts = _coverage_counts(page.articles, len(blocks))

    def classify_block(
        block: Block, header_count: int, other_count: int, article_count: int
    ) -> str:
        is_headline = article_count and block.tag in _HEADINGS
        if other_count or (header_count and not is_headline):
            return FURNITURE
        return ARTICLE if article_count else UNMARKED

    zones = list(
        map(classify_block, blocks, header_counts, other_counts, article_counts)
    )
    zone_chars = Counter()
    for block_zone, (chars_before, chars_after) in zip(zones, pairwise(cum_chars)):
        zone_chars[block_zone] += chars_after - chars_before
    # Trust article markup only if it contains the title or enough non-link text; else it's a teaser.
    has_title = any(
        block.tag == "h1" and zone == ARTICLE for block, zone in zip(blocks, zones)
    )
    is_main_article = (
        has_title or zone_chars[ARTICLE] > _MIN_ARTICLE_RATIO * zone_chars[UNMARKED]
    )
    overrides = {UNMARKED: FURNITURE} if is_main_article else {ARTICLE: UNMARKED}
    return [overrides.get(zone, zone) for zone in zones]


def page_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order.

    Empty sentinel blocks mark the start and end of the page and of each article. DOM structure is
    a weak signal inside an article, so there ``bond`` is nonzero only directly after a subheading.
    """
    page = _ParsedPage(html)
    base_proximity = min((block.bond for block in page.blocks[1:]), default=0) // 2 * 2
    sentinel = Block("", "", 0.0, base_proximity, FURNITURE)
    blocks = [sentinel]
    for block, zone in [*zip(page.blocks, _assign_zones(page)), (sentinel, FURNITURE)]:
        if (blocks[-1].zone == ARTICLE) != (zone == ARTICLE):
            blocks.append(Block("", "", 0.0, 0, ARTICLE))
        if zone == ARTICLE:
            proximity = int(blocks[-1].tag in _HEADINGS and blocks[-1].tag != "h1")
        else:
            proximity = max(block.bond, base_proximity)
        blocks.append(Block(block.text, block.tag, block.link_share, proximity, zone))
    return blocks
