"""Parse a web page into a list of text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags, grouped by how their text content is handled.
TEXT_BLOCK_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (
    TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article body center details div dl fieldset figure form hr main ol section summary table tr ul".split()
    )
)
_IGNORED_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_NAMES = set("""
    ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
_CONTENT_NAMES = set("article content entry main post story".split())
_STATE_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)-\S*")


class ElementRole(IntEnum):
    """An element's role, inferred from its markup.

    The ``FURNITURE`` roles mark boilerplate. Among the last three, a higher value is a stronger main-content signal.
    """

    NONE = 0
    FURNITURE = 1
    LIKELY_FURNITURE = 2
    LIKELY_CONTENT = 3
    MAIN = 4
    ARTICLE = 5


@dataclass(eq=False)
class Element:
    """A block-level element that contains the blocks in the index range ``[start, end)``."""

    tag: str
    role: ElementRole
    parent: Element | None
    start: int
    end: int = 0


@dataclass
class Block:
    """A paragraph-like block of whitespace-normalized text, with the fraction of its characters inside links."""

    text: str
    link_density: float
    element: Element


def _classify_element(tag: str, attributes: dict[str, str | None]) -> ElementRole:
    if tag in _BOILERPLATE_TAGS:
        return ElementRole.FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return ElementRole.MAIN
    attr_text = (
        " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        if tag != "body"
        else ""
    )
    names = {
        name.lower()
        for name in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASS_PATTERN.sub("", attr_text)
        )
    }
    if tag == "form" or names & _BOILERPLATE_NAMES:
        return ElementRole.LIKELY_FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ElementRole.ARTICLE
    return (
        ElementRole.LIKELY_CONTENT
        if names & _CONTENT_NAMES and tag not in TEXT_BLOCK_TAGS
        else ElementRole.NONE
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", ElementRole.NONE, None, 0)]
        self._current = self.elements[0]
        self._stack: list[tuple[str, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_line_break = False

    @property
    def _is_unread(self) -> bool:
        return bool(self._stack) and self._stack[-1][1]

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    self._link_chars / sum(map(len, words)),
                    self._current,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._current.end, self._current = len(self.blocks), self._current.parent
        return tag

    def _hides_its_text(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in _IGNORED_TAGS or "hidden" in attributes:
            return True
        if re.search(
            r"display:\s*none|visibility:\s*hidden", attributes.get("style") or ""
        ):
            return True
        in_code_block = self._open["pre"] or self._open["code"]
        return (
            tag in ("span", "ins")
            and not in_code_block
            and _classify_element(tag, attributes) is ElementRole.LIKELY_FURNITURE
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._pop()
            self._end_block()
        elif tag == "br":
            if self._after_line_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_line_break = True
        elif tag == "a":
            self.handle_endtag("a")
        attributes = dict(attrs)
        if tag in _VOID_TAGS or tag == "a" and "href" not in attributes:
            return
        self._stack.append(
            (tag, self._is_unread or self._hides_its_text(tag, attributes))
        )
        if tag in _BLOCK_TAGS:
            # Per the HTML standard, a nested <article> is a comment and a nested <header> belongs to the article.
            role_overrides = (
                {"article": ElementRole.LIKELY_FURNITURE, "header": ElementRole.NONE}
                if self._open["article"]
                else {}
            )
            self._current = Element(
                tag,
                role_overrides.get(tag, _classify_element(tag, attributes)),
                self._current,
                len(self.blocks),
            )
            self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._is_unread:
            self._pieces.append(data)
            self._after_line_break &= data.isspace()
            if self._open["a"]:
                self._link_chars += sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()
        self._end_block()
        self._current.end = len(self.blocks)


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty blocks and the elements in document order. Unclosed elements end with their parent."""
    # HTMLParser raises on unknown "<![" sections (comments in HTML) and on overlong numeric character references.
    html = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<! ["))
    parser = _BlockParser()
    # Append a comment to close any tag or comment left open by a truncated page, so it is not parsed as text.
    parser.feed(html + """<!--"'-->""")
    parser.close()
    return parser.blocks, parser.elements
