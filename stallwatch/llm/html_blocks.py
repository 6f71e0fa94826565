"""Parse web pages into text blocks with word count, link density and structural features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stallwatch.functions.basics import ColumnOrName
from stallwatch.llm.frames import text_or_empty

# Block tags end a text block, void tags have no end tag, and ignored tags contain no body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that group paragraphs into a page section.
_CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Word count multiplier for a container with an ``h1`` heading.
_TITLE_BONUS = 3

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Keywords in tags, roles, class names and ids that identify boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer form gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# Class names such as ``has-sidebar`` that describe an element's state or topic rather than its purpose.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_BLOCK_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("words", pa.int32()),
        ("link_density", pa.float64()),
        ("heading", pa.bool_()),
        ("running_text", pa.bool_()),
        ("in_furniture", pa.bool_()),
        ("in_article", pa.bool_()),
        ("in_fullest", pa.bool_()),
        ("beside_fullest", pa.bool_()),
    ]
)


@dataclass(eq=False)
class _Element:
    """A parsed element. ``block``, ``part`` (container) and ``article`` are its nearest matching ancestor or itself."""

    tag: str
    parent: _Element | None = None
    block: _Element | None = None
    part: _Element | None = None
    silent: bool = False
    linked: bool = False
    article: _Element | None = None
    furniture: frozenset = frozenset()
    words: int = 0
    blocks: int = 0
    holds_title: bool = False
    holds_main: bool = False
    in_fullest: bool = False


class _TextBlockParser(HTMLParser):
    """Linear-time parser for a single page that tolerates unclosed, unmatched and misnested tags."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("")
        root.block = root.part = root
        self._elements = [root]
        self._current = root
        self._open = Counter()
        self._parts = []
        self._linked_chars = 0
        self._owner = None
        self._blocks = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.silent:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        while tag in _BLOCK_TAGS and self._current.block.tag in (
            "p",
            *_CLOSED_BY.get(tag, ()),
        ):
            self.handle_endtag(self._current.block.tag)
        attributes = {name: value or "" for name, value in attrs}
        parent = self._current
        keywords = {tag}
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            keywords.update(
                map(str.lower, _NAME_PART.findall(_QUALIFIER.sub("", attribute_text)))
            )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        element = _Element(
            tag,
            parent,
            silent=parent.silent or is_hidden or tag in _IGNORED_TAGS,
            linked=parent.linked or tag == "a" and "href" in attributes,
            furniture=_BOILERPLATE_KEYWORDS & keywords,
            holds_title=tag == "h1",
            holds_main="main" in (tag, attributes.get("role")),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        # Inside an ``article`` element, names such as ``entry-content`` identify a section, not a new article.
        opens_article = not _ARTICLE_KEYWORDS.isdisjoint(keywords) and not (
            parent.article and parent.article.tag == "article"
        )
        element.article = element if opens_article else parent.article
        self._elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._current.tag in _BLOCK_TAGS and not self._current.silent:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        if tag in _BLOCK_TAGS and not self._current.silent:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._current.silent:
            return
        self._parts.append(data)
        if not data.isspace():
            self._linked_chars += (
                len("".join(data.split())) if self._current.linked else 0
            )
            # An inline element's flags apply only if it contains the entire block.
            self._owner = (
                self._current
                if self._owner in (None, self._current)
                else self._current.block
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the base class raise an error on an unknown keyword."""
        return self.parse_bogus_comment(start)

    def _end_block(self) -> None:
        if self._owner and (words := "".join(self._parts).split()):
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self._blocks.append((text, len(words), link_density, self._owner))
            self._owner.words += len(words)
            self._owner.blocks += 1
        self._parts, self._linked_chars, self._owner = [], 0, None

    def blocks(self, html: str) -> list[tuple]:
        """Parse a page and return its text blocks in document order."""
        self.feed(html)
        self.close()
        self._end_block()
        self._inherit_furniture()
        has_main_container = self._mark_fullest()
        records = []
        for text, word_count, link_density, owner in self._blocks:
            is_heading = owner.block.tag in _HEADINGS
            # A heading in an article's own header is the headline, not boilerplate.
            boilerplate_keywords = (
                owner.furniture - {"header"}
                if is_heading and owner.article
                else owner.furniture
            )
            is_running_text = owner.block.tag not in _CONTAINERS
            flags = (
                is_heading,
                is_running_text,
                bool(boilerplate_keywords),
                bool(owner.article),
                owner.in_fullest,
            )
            records.append(
                (
                    text,
                    word_count,
                    link_density,
                    *flags,
                    has_main_container and not owner.in_fullest,
                )
            )
        return records

    def _inherit_furniture(self) -> None:
        """Hand furniture marks down, except those of a wrapper around the article, such as a page-wide form."""
        root, *descendants = self._elements
        for element in reversed(descendants):
            element.parent.words += element.words
            element.parent.blocks += element.blocks
            element.parent.holds_title |= element.holds_title
            element.parent.holds_main |= element.holds_main
        for element in descendants:
            wraps_article = (
                element.holds_title
                and 2 * element.words > root.words
                and "header" not in element.furniture
            )
            own_keywords = (
                frozenset()
                if element.holds_main or wraps_article
                else element.furniture
            )
            element.furniture = own_keywords | element.parent.furniture

    def _mark_fullest(self) -> bool:
        """Flag the main container: the one that directly holds the most non-link words, or its enclosing article.

        Return whether a main container other than the page itself was found.
        """
        word_counts, titled_containers = Counter(), set()
        for element in self._elements[1:]:
            # Treat a single-block container as a paragraph of its parent container.
            is_container = element.tag in _CONTAINERS and (
                element.blocks > 1 or element.article is element
            )
            element.part = element if is_container else element.parent.part
        for _, word_count, link_density, owner in self._blocks:
            if not owner.furniture and link_density < 0.5:
                word_counts[owner.part] += word_count
                titled_containers.update(
                    [owner.part] if owner.block.tag == "h1" else []
                )

        def score_container(container: _Element) -> tuple[bool, int]:
            return bool(container.article), word_counts[container] * (
                _TITLE_BONUS if container in titled_containers else 1
            )

        main_container = max(
            word_counts, key=score_container, default=self._elements[0]
        )
        if main_container.article and (
            main_container.article.tag == "article"
            or main_container not in titled_containers
        ):
            main_container = main_container.article
        elif (
            main_container.tag == "section"
            and main_container.parent.part in titled_containers
        ):
            main_container = main_container.parent.part
        main_container.in_fullest = main_container.tag not in ("", "body")
        for element in self._elements[1:]:
            element.in_fullest |= element.parent.in_fullest
        return main_container.in_fullest


def extract_text_blocks(html: ColumnOrName) -> Column:
    """Extract a page's visible text as an array of blocks, decoding character references and normalizing whitespace.

    Block-level tags and line breaks end a block. Each block has ``text``, ``words`` and ``link_density``, plus the
    flags ``heading``, ``running_text`` (a paragraph or list item rather than bare text in a container),
    ``in_furniture`` (inside boilerplate) and ``in_article``. If a container has more text than the surrounding body,
    ``in_fullest`` and ``beside_fullest`` indicate whether the block is inside or outside that main container.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_BLOCK_TYPE)))
    def parse_pages(pages: pa.Array) -> pa.Array:
        block_arrays = [
            pa.array([_TextBlockParser().blocks(page.as_py())], pa.list_(_BLOCK_TYPE))
            for page in pages
        ]
        return pa.concat_arrays(block_arrays)

    return parse_pages(text_or_empty(html))
