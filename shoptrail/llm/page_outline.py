"""Parse an HTML page into text blocks and the hashed subtrees that span them. Tolerates any malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from itertools import accumulate

from xxhash import xxh64_hexdigest

OUTLINE_SCHEMA = """
    blocks ARRAY<STRING>,
    subtrees ARRAY<STRUCT<hash: BIGINT, first: INT, last: INT, in_core: BOOLEAN>>,
    furniture ARRAY<INT>,
    core_hash BIGINT"""

# Matches comments, elements whose content is never page text, declarations, and tags with their attributes.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        |(?:[!?]|/(?![a-z]))[^>]*+>?
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Standard HTML tags, grouped by their effect on text layout.
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)

# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class _Role(Enum):
    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    FURNITURE = auto()
    # Boilerplate unless it wraps the headline or the main content, as some forms and layout classes do.
    SUSPECT = auto()


@lru_cache(maxsize=4_096)
def _classify_element(name: str, attribute_text: str) -> _Role:
    if name in ("html", "body"):
        return _Role.PLAIN
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if (
        is_hidden
        or name in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return _Role.FURNITURE
    if "main" in (name, attributes.get("role")):
        return _Role.MAIN
    # Ignore heading ids: they are usually slugs of the heading text and do not indicate a role.
    labels = f"{attributes.get('class', '')} {'' if name in _HEADING_TAGS else attributes.get('id', '')}".split()
    words = {
        word
        for label in labels
        if not label.startswith(_STATE_PREFIXES)
        for word in re.split("[-_]", label)
    }
    if name == "article" and "comment" not in words:
        return _Role.ARTICLE
    return (
        _Role.SUSPECT
        if name in ("form", "header") or words & _BOILERPLATE_KEYWORDS
        else _Role.PLAIN
    )


@dataclass(slots=True)
class _Element:
    """An element spanning the block range [`first`, `stop`). `prose` is the text length of its own paragraphs."""

    name: str
    role: _Role
    first: int
    stop: int = 0
    digest: str = ""
    has_headline: bool = False
    attributes: str = ""
    prose: int = 0
    parts: list[str] = field(default_factory=list)
    own_blocks: list[int] = field(default_factory=list)

    @property
    def span(self) -> range:
        return range(self.first, self.stop)

    def covers(self, other: "_Element") -> bool:
        return self.first <= other.first and other.stop <= self.stop


class _ParsedPage:
    """A page's text `blocks`, a link-only flag per block (`links`), and its non-empty `elements` in post-order."""

    def __init__(self, markup: str) -> None:
        self.blocks: list[str] = []
        self.links: list[bool] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", _Role.PLAIN, 0)]
        self._open_names = Counter()
        self._text: list[str] = []
        self._in_link = self._has_plain_text = False
        self._start("body", "")
        tokens = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
        self._read(tokens[0])
        for closing, name, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if name and (name := name.lower()) != "body":
                if closing:
                    self._end(name)
                else:
                    self._start(name, attributes)
            if text:
                self._read(text)
        self._end("body")

    def _read(self, text: str) -> None:
        self._text.append(html.unescape(text))
        self._has_plain_text = (
            self._has_plain_text
            or not self._in_link
            and any(map(str.isalnum, self._text[-1]))
        )

    def _end_block(self) -> None:
        if self._text and (block := " ".join("".join(self._text).split())):
            self._open[-1].parts.append(block)
            self._open[-1].own_blocks.append(len(self.blocks))
            self.blocks.append(block)
            self.links.append(not self._has_plain_text and any(map(str.isalnum, block)))
        self._text, self._has_plain_text = [], False

    def _start(self, name: str, attributes: str) -> None:
        if name in _BREAK_TAGS:
            self._text.append(" ")
        elif name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/")
        ):
            self._in_link = (
                "href" in attributes.lower() if name == "a" else self._in_link
            )
            role = _classify_element(name, attributes)
            if name in _BLOCK_TAGS or role is not _Role.PLAIN or self._open_names[name]:
                self._end_block()
                if name in _BLOCK_TAGS and self._open_names["p"]:
                    self._end("p")
                while self._open[-1].name in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
                    self._close()
                if name == "header" and self._open[-1].name == "body":
                    role = _Role.FURNITURE
                element = _Element(
                    name,
                    role,
                    len(self.blocks),
                    has_headline=name == "h1",
                    attributes=attributes,
                )
                self._open.append(element)
                self._open_names[name] += 1

    def _end(self, name: str) -> None:
        self._in_link &= name != "a"
        if self._open_names[name]:
            self._end_block()
            while self._close() != name:
                pass
        elif name in _BLOCK_TAGS or name in _BREAK_TAGS:
            self._text.append(" ")

    def _close(self) -> str:
        """Close the innermost element and return its tag name. Its hash covers the name, text and child hashes."""
        element = self._open.pop()
        self._open_names[element.name] -= 1
        if element.parts:
            parent, element.stop = self._open[-1], len(self.blocks)
            element.digest = xxh64_hexdigest(
                "\n".join([element.name, *element.parts]).encode()
            )
            parent.parts.append(element.digest)
            parent.has_headline |= element.has_headline or element.role is _Role.MAIN
            if element.name not in _HEADING_TAGS:
                container = parent if len(element.parts) == 1 else element
                container.prose += sum(
                    len(self.blocks[i]) for i in element.own_blocks if not self.links[i]
                )
            if len(element.parts) > 1:
                # Treat each text block between child elements as its own subtree.
                for i in element.own_blocks:
                    digest = xxh64_hexdigest(self.blocks[i].encode())
                    self.elements.append(_Element("", _Role.PLAIN, i, i + 1, digest))
            self.elements.append(element)
        return element.name


_SizeFn = Callable[[_Element], int]


def _find_article_by_markup(
    elements: list[_Element], text_size: _SizeFn
) -> tuple[range, set[int]] | None:
    articles = [element for element in elements if element.role is _Role.ARTICLE]
    core = max(
        articles,
        key=lambda element: (element.has_headline, text_size(element)),
        default=None,
    )
    if (
        core is None
        or not core.has_headline
        and 2 * text_size(core) < text_size(elements[-1])
    ):
        return None
    # Treat articles nested in the main article as user comments.
    comment_spans = (
        inner.span
        for inner in articles
        if text_size(inner) < text_size(core) and not inner.has_headline
    )
    return core.span, set(core.span).difference(*comment_spans)


def _find_article_by_text_size(
    elements: list[_Element], text_size: _SizeFn, is_link: list[bool]
) -> tuple[range, set[int]]:
    """Locate the article from the element with the most paragraph text and those with identical attributes.

    Also include the non-link blocks of a sufficiently large container that holds both that element and the headline.
    """
    region = next(
        (element for element in reversed(elements) if element.role is _Role.MAIN),
        elements[-1],
    )
    candidates = list(filter(region.covers, elements))
    densest = max(candidates, key=lambda element: element.prose)
    similar = [
        el
        for el in candidates
        if el is densest or el.attributes == densest.attributes != ""
    ]
    core = range(min(el.first for el in similar), max(el.stop for el in similar))
    containers = (
        el
        for el in candidates
        if el.has_headline
        and el.covers(densest)
        and 4 * text_size(el) >= text_size(region)
    )
    non_link_blocks = {
        i
        for element in (next(containers, region), *similar)
        for i in element.span
        if not is_link[i]
    }
    return core, non_link_blocks.union(densest.span)


def _find_article(
    page: _ParsedPage, boilerplate_mask: bytearray
) -> tuple[range, set[int]]:
    """Return the block range of the article's core and the indices of all article blocks, based on page structure."""
    offsets = [
        0,
        *accumulate(
            0 if masked else len(block)
            for block, masked in zip(page.blocks, boilerplate_mask)
        ),
    ]

    def text_size(element: _Element) -> int:
        return offsets[element.stop] - offsets[element.first]

    elements = list(filter(text_size, page.elements))
    if not elements:
        return range(0), set()
    core, article_blocks = _find_article_by_markup(
        elements, text_size
    ) or _find_article_by_text_size(elements, text_size, page.links)
    headline_blocks = (element.first for element in elements if element.name == "h1")
    return core, {
        i for i in article_blocks.union(headline_blocks) if not boilerplate_mask[i]
    }


def _digest_to_long(digest: str) -> int:
    return int(digest, 16) - 2**63


def outline(
    markup: str,
) -> tuple[list[str], list[tuple[int, int, int, bool]], list[int], int]:
    """Parse a page into a row matching `OUTLINE_SCHEMA`.

    The core is the main `<article>` element, falling back to the element with the most paragraph text. `furniture`
    lists the indices of the boilerplate blocks, which the page's own markup places outside the article.
    """
    page = _ParsedPage(markup)
    boilerplate_mask = bytearray(len(page.blocks))
    for element in page.elements:
        if (
            element.role is _Role.FURNITURE
            or element.role is _Role.SUSPECT
            and not element.has_headline
        ):
            boilerplate_mask[element.first : element.stop] = b"\1" * (
                element.stop - element.first
            )
    core, article_blocks = _find_article(page, boilerplate_mask)
    subtrees = [
        (
            _digest_to_long(el.digest),
            el.first,
            el.stop - 1,
            el.has_headline or el.first < core.stop and core.start < el.stop,
        )
        for el in page.elements
    ]
    core_hash = _digest_to_long(
        xxh64_hexdigest(
            "\n".join(page.blocks[i] for i in core if i in article_blocks).encode()
        )
    )
    return (
        page.blocks,
        subtrees,
        [i for i in range(len(page.blocks)) if i not in article_blocks],
        core_hash,
    )
