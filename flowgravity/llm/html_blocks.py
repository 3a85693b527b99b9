"""Parse an HTML page into visible text blocks and classify each block by its markup.

No visible text is discarded on markup alone at this stage. Each block is assigned a zone, which determines how often
its text must repeat to count as boilerplate and how the block is handled if it does not.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Zones, in order: outside the main content; inside it but with a name that may indicate boilerplate; ordinary content;
# the paragraphs that follow the title; and content explicitly marked up as an article.
FRAME, DOUBTED, PLAIN, STORY, ARTICLE = range(5)

# HTML tags grouped by how the parser treats them.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q s samp "
    "select small span strike strong sub sup svg time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_AUTO_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in a class, id or role, in order: boilerplate indicators, ambiguous words that may also be a topic, generic
# layout terms, article indicators, and words that refer only to the article's header.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer masthead nav navbar newsletter pagination popup promo replies sidebar sponsored subscribe "
    "widget".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising complementary menu modal navigation notice related share sharing social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container icons inner item left links list main page posts primary "
    "right section site slot stories top wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset(("article", "articlebody"))
_HEADER_WORDS = frozenset(
    "byline head header headline info meta summary teaser title".split()
)

_RAW_TAG_PATTERN = "|".join(_RAW_TEXT_TAGS)
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z/!?]))
    |<!--.*?(?:-->|\Z)
    |<(?P<raw>{_RAW_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |<[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" and "category-social" describe an element's contents, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag|topic)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Confidence that an element is boilerplate, from lowest to highest.
_NOT, _PERHAPS, _LIKELY, _BY_NAME, _BY_TAG = range(5)
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)
# Minimum length, in characters, for a region without a title or an article/main tag to count as main content.
_MIN_CONTENT_LENGTH = 150


class Block(NamedTuple):
    """A text block. On pages without article markup, ``distance`` counts the title's ancestors that do not contain it."""

    text: str
    zone: int
    distance: int


@dataclass
class _Region:
    """The page root or a candidate boilerplate element.

    ``own`` is its prose length excluding nested regions, and ``held`` is the length including them.
    """

    parent: _Region | None
    suspicion: int
    own: int = 0
    held: int = 0
    titled: bool = False
    marked: bool = False
    holds_story_sign: bool = False
    zone: int = PLAIN


class _Element(NamedTuple):
    """An open element. Within a paragraph or heading, ``paragraph_of`` is its parent, unless that is the page root."""

    tag: str
    rank: int
    region: _Region
    unseen: bool
    muted: bool
    in_link: bool
    first_block: int
    paragraph_of: _Element | None = None


class _RawBlock(NamedTuple):
    text: str
    rank: int
    region: _Region
    is_title: bool
    is_link: bool
    paragraph_of: _Element | None


def _boilerplate_level(name: str, may_be_topic: bool) -> int:
    words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _LAYOUT_WORDS
    if not (matched := words & _BOILERPLATE_WORDS | words & _AMBIGUOUS_WORDS):
        return _NOT
    return (
        _BY_NAME
        if matched == words
        else _PERHAPS if may_be_topic or matched <= _AMBIGUOUS_WORDS else _LIKELY
    )


def _classify_element(tag: str, attributes: str) -> tuple[set[str], int, bool]:
    """Return the words in an element's naming attributes, its boilerplate level, and whether it is hidden."""
    if not attributes or tag in ("html", "body"):
        return set(), _NOT, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    # Ignore ids on headings, since they are often generated from the heading text.
    keys = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = [
        (name, key)
        for key in keys
        if key in attrs
        for name in _MODIFIER_CLASS_PATTERN.sub("", attrs[key]).split()
    ]
    words = {
        word.lower() for name, _ in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    return (
        words,
        max(
            (_boilerplate_level(name, key == "id") for name, key in names), default=_NOT
        ),
        hidden,
    )


class _PageParser:
    """Lenient, browser-style HTML parser that collects blocks, regions, and the range of blocks in each element."""

    def __init__(self, markup: str):
        self.blocks: list[_RawBlock] = []
        self.ranges: list[range] = []
        self.regions = [_Region(None, _NOT)]
        self._open = [_Element("", _UNMARKED, self.regions[0], False, False, False, 0)]
        self._open_tags = {}
        self._pieces, self._linked, self._holder = [], 0, self._open[0]
        after_break = False
        for text, _, closing, tag, attributes in map(
            re.Match.groups, _TOKEN_PATTERN.finditer(markup)
        ):
            if text:
                self._add(text)
                after_break = after_break and text.isspace()
            elif tag:
                tag = tag.lower()
                if (
                    tag not in _INLINE_TAGS
                    and not self._open[-1].unseen
                    or tag == "br"
                    and after_break
                ):
                    self._end_block()
                if after_break := tag == "br":
                    self._add(" ")
                elif closing:
                    self._close(tag)
                elif tag not in _VOID_TAGS:
                    self._enter(tag, attributes)
        self._end_block()
        self.ranges += [
            range(element.first_block, len(self.blocks)) for element in self._open
        ]

    def _add(self, text: str) -> None:
        element = self._open[-1]
        if not (element.unseen or element.muted):
            self._holder = element
            self._pieces.append(
                html.unescape(
                    _NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text)
                    if "&#" in text
                    else text
                )
            )
            self._linked += len(text.strip()) * element.in_link

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_title = bool(self._open_tags.get("h1"))
            is_link = 2 * self._linked > len(text)
            region = self._holder.region
            self.blocks.append(
                _RawBlock(
                    text,
                    self._holder.rank,
                    region,
                    is_title,
                    is_link,
                    self._holder.paragraph_of,
                )
            )
            region.own += 0 if is_link else len(text)
            region.titled |= is_title
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        if tag == "a" or tag in _AUTO_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        elif (
            tag not in _INLINE_TAGS
            and not self._open_tags.get("svg")
            and not self._open_tags.get("select")
        ):
            self._close("p")
        if not (tag == "svg" and attributes.endswith("/")):
            self._open.append(self._element(self._open[-1], tag, attributes))
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _element(self, parent: _Element, tag: str, attributes: str) -> _Element:
        words, level, hidden = _classify_element(tag, attributes)
        hints = {tag} if words & _HEADER_WORDS else {tag, *words}
        rank = max(
            parent.rank,
            (
                _IN_ARTICLE
                if hints & _ARTICLE_WORDS
                else _IN_MAIN if "main" in hints else _UNMARKED
            ),
        )
        if tag in _BOILERPLATE_TAGS:
            level = _BY_TAG
        elif (
            tag == "form"
            or "header" in (tag, *words)
            and rank == _UNMARKED
            and not words & _ARTICLE_WORDS
        ):
            level = _BY_NAME
        elif level and (self._open_tags.get("pre") or self._open_tags.get("code")):
            level = _NOT

        region = parent.region
        is_inline = tag in _INLINE_TAGS
        if level and not is_inline:
            self.regions.append(region := _Region(region, level))
        region.marked |= tag in ("article", "main")
        # Suppress small inline controls within a sentence, but keep subsequent blocks if the tag is never closed.
        is_suppressed = is_inline and (parent.muted or level == _BY_NAME)
        is_invisible = parent.unseen or hidden or tag in _NON_TEXT_TAGS
        is_paragraph = (tag == "p" or tag in _HEADING_TAGS) and parent.tag not in (
            "",
            "html",
            "body",
        )
        container = (
            parent if is_paragraph else parent.paragraph_of if is_inline else None
        )
        return _Element(
            tag,
            rank,
            region,
            is_invisible,
            is_suppressed,
            parent.in_link or tag == "a",
            len(self.blocks),
            container,
        )

    def _close(self, tag: str) -> None:
        depth = self._open_tags.get(tag, 0)
        while depth and self._open_tags[tag] == depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if len(self.blocks) - element.first_block > 1:
                self.ranges.append(range(element.first_block, len(self.blocks)))


def _contains_main_content(region: _Region, accepted: _Region) -> bool:
    """Return whether a region contains the main content despite its name, compared with the text accepted so far."""
    if (
        region.holds_story_sign
        and region.held > accepted.own
        and not (accepted.titled and accepted.marked)
    ):
        return True
    max_level = _LIKELY if accepted.titled or accepted.marked else _BY_NAME
    return region.suspicion <= max_level and region.held > max(
        4 * accepted.own, _MIN_CONTENT_LENGTH
    )


def _assign_zones(regions: list[_Region]) -> None:
    """Assign a zone to each region, from outermost to innermost."""
    root, *descendants = regions
    for region in reversed(descendants):
        region.held += region.own
        region.holds_story_sign |= region.titled or region.marked
        region.parent.held += region.held
        region.parent.holds_story_sign |= region.holds_story_sign
    for region in descendants:
        if region.parent.zone == PLAIN and _contains_main_content(region, root):
            root.own += region.own
            root.titled |= region.titled
            root.marked |= region.marked
        else:
            region.zone = min(
                region.parent.zone, DOUBTED if region.suspicion == _PERHAPS else FRAME
            )


def _prose_length(blocks: Iterable[_RawBlock]) -> int:
    return sum(len(block.text) for block in blocks if not block.is_link)


def _find_title(page: _PageParser, zones: list[int]) -> int:
    """Return the index of the last ``h1`` block in the ``PLAIN`` zone, or -1 if there is none."""
    return max(
        (
            i
            for i, block in enumerate(page.blocks)
            if block.is_title and zones[i] == PLAIN
        ),
        default=-1,
    )


def _mark_main_content(page: _PageParser, zones: list[int]) -> list[int]:
    """Assign ``STORY`` to the title, the next paragraph and its siblings, if their parent contains or follows the title.

    Text length is not considered, so pages with the same layout always assign the same block to the same zone.
    """
    title_idx = _find_title(page, zones)
    parents = [
        block.paragraph_of if i > title_idx and zones[i] == PLAIN else None
        for i, block in enumerate(page.blocks)
    ]
    container = next(filter(None, parents), None)
    if title_idx < 0 or not container or container.first_block > title_idx + 1:
        return zones
    return [
        STORY if i == title_idx or parents[i] is container else zone
        for i, zone in enumerate(zones)
    ]


def _build_unmarked_blocks(page: _PageParser) -> list[Block]:
    zones = [FRAME if block.is_link else block.region.zone for block in page.blocks]
    title_idx = _find_title(page, zones)
    ancestors = [span for span in page.ranges if title_idx in span]
    starts = sorted(span.start for span in ancestors)
    stops = sorted(span.stop for span in ancestors)
    return [
        Block(
            block.text,
            zone,
            len(ancestors) - bisect_right(starts, i) + bisect_right(stops, i),
        )
        for i, (block, zone) in enumerate(
            zip(page.blocks, _mark_main_content(page, zones))
        )
    ]


def visible_blocks(markup: str) -> list[Block]:
    """Return a page's text blocks in document order, excluding scripts, styles, controls and hidden elements.

    Forms, and elements whose tag or name indicates a menu, header, footer, sidebar, notice, ad or comments, are
    assigned to ``FRAME`` unless they wrap the main content. A name that could also be a topic only results in
    ``DOUBTED``. If an ``article`` (or, failing that, a ``main``) contains the title or a substantial share of the text,
    everything outside it is ``FRAME``. Otherwise, link lists are ``FRAME``. On pages without article markup, the
    paragraphs that follow the title are assigned to ``STORY``.
    """
    page = _PageParser(markup)
    _assign_zones(page.regions)
    candidates = [block for block in page.blocks if block.region.zone != FRAME]
    for min_rank, content_zone in ((_IN_ARTICLE, ARTICLE), (_IN_MAIN, PLAIN)):
        marked = [block for block in candidates if block.rank >= min_rank]
        if (
            4 * _prose_length(marked) > _prose_length(candidates)
            or len(marked) > 1
            and any(block.is_title for block in marked)
        ):
            break
    else:
        return _build_unmarked_blocks(page)

    def get_zone(block: _RawBlock) -> int:
        if block.rank < min_rank or block.is_link and block.region.zone == DOUBTED:
            return FRAME
        return content_zone if block.region.zone == PLAIN else block.region.zone

    zones = _mark_main_content(page, list(map(get_zone, page.blocks)))
    return [Block(block.text, zone, 0) for block, zone in zip(page.blocks, zones)]


def main_blocks(blocks: Sequence[Block]) -> list[str]:
    """Return the non-``FRAME`` texts within the title's smallest ancestor that contains two thirds of their total length."""
    prose = [block for block in blocks if block.text and block.zone != FRAME]
    remaining_chars, max_distance = 2 * sum(len(block.text) for block in prose) / 3, 0
    for block in sorted(prose, key=lambda block: block.distance):
        if remaining_chars > 0:
            remaining_chars, max_distance = (
                remaining_chars - len(block.text),
                block.distance,
            )
    return [block.text for block in prose if block.distance <= max_distance]
