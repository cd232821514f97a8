"""HTML parser and CSS selector engine used by :mod:`gondola.functions.markup`.

Spark's regex functions cannot handle nesting, so this row-level logic runs in Python workers. The module imports
only the standard library and is pickled by value. Shop pages repeat the same few tags, and parsing each
distinct tag only once makes this several times faster than ``html.parser``.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from itertools import accumulate, chain

# HTML void elements, which have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Bound the cache size, since tags that contain a product URL rarely repeat.
MAX_CACHED_TAGS = 4096

_TAG_REST_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
_SCRIPT_STYLE_PATTERN = "|".join(
    rf"{name}(?=[\s/>]){_TAG_REST_PATTERN}(?<!/)>.*?(?:</{name}(?=[\s/>])[^>]*>|\Z)"
    for name in ("script", "style")
)
# Splitting on this regex yields alternating text nodes and tags. Any other markup yields None in place of a tag.
_MARKUP_RE = re.compile(
    rf"""<(?:
        (?=[sS])(?i:{_SCRIPT_STYLE_PATTERN})          # a script or style sheet, with its content
        | (/?[a-zA-Z]{_TAG_REST_PATTERN})>      # a tag
        | /?[a-zA-Z].*                  # a tag that is cut off
        | !--.*?(?:--!?>|\Z)            # a comment
        | (?i:!\[CDATA\[).*?\]\]>
        | [!?/][^>]*>?                  # a declaration
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG_NAME_RE = re.compile(r"/?[^\s/]+", re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#?\w+[;=]?)", re.ASCII)
# Matches a start tag whose attribute values are all double-quoted and have been blanked out.
_TAG_TEMPLATE_RE = re.compile(r'\w+(?:\s+[\w-]+="")+\s*/?', re.ASCII)

# A selector list. Each alternative is a chain of steps from ancestor to target; each step is a set of simple selectors.
Selector = tuple[tuple[frozenset[str], ...], ...]


@dataclass
class Tag:
    """A start or end tag. ``marks`` holds the simple selectors it matches: 'name', '.class' and '[attribute]'."""

    name: str
    is_end: bool
    has_content: bool
    marks: frozenset[str]
    attributes: dict[str, str]


def compile_selector(css: str) -> Selector:
    """Parse comma-separated descendant selectors, such as 'li.a b[href], nav'."""
    return tuple(
        tuple(
            frozenset(re.findall(r"\[\w+\]|\.?[\w-]+", step))
            for step in alternative.split()
        )
        for alternative in css.split(",")
    )


def _decode_attribute_entity(found: re.Match) -> str:
    """Decode an entity in an attribute value. Unlike in text, '&copy=1' is kept, as it is usually part of a URL."""
    return (
        unescape(found[0])
        if found[1].startswith("#") or found[1] in html5
        else found[0]
    )


def _parse_tag(source: str) -> Tag:
    raw_name = _TAG_NAME_RE.match(source)[0]
    name = raw_name.lower().removeprefix("/")
    simple_selectors = [name]
    attributes = {}
    unquoted = ""
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
        source, len(raw_name)
    ):
        key = key.lower()
        value = double_quoted or single_quoted or unquoted
        attributes[key] = (
            _ENTITY_RE.sub(_decode_attribute_entity, value) if "&" in value else value
        )
        simple_selectors.append(f"[{key}]")
    simple_selectors += [
        "." + class_name for class_name in attributes.get("class", "").split()
    ]
    is_self_closing = source.endswith("/") and not unquoted.endswith("/")
    has_content = not is_self_closing and name not in VOID_TAGS
    return Tag(
        name,
        source.startswith("/"),
        has_content,
        frozenset(simple_selectors),
        attributes,
    )


class TagCache(dict):
    """Cache of parsed tags keyed by source text, populated on first lookup and cleared when full.

    Most new tags differ from a cached one only in quoted values such as a URL, so they reuse its other fields.
    """

    def __init__(self) -> None:
        self._shapes: dict[str, tuple[list[str], dict[str | None, Tag]]] = {}

    def __missing__(self, source: str) -> Tag:
        if len(self) >= MAX_CACHED_TAGS:
            self.clear()
            self._shapes.clear()
        parts = source.split('"')
        if (template := '""'.join(parts[::2])) not in self._shapes:
            keys = (
                re.findall(r"([\w-]+)=", template.lower())
                if _TAG_TEMPLATE_RE.fullmatch(template)
                else []
            )
            self._shapes[template] = keys, {}
        keys, tags_by_class = self._shapes[template]
        attributes = dict(zip(keys, parts[1::2]))
        if not keys or len(parts) % 2 == 0 or "&" in source:
            tag = _parse_tag(source)
        elif cached_tag := tags_by_class.get(attributes.get("class")):
            tag = Tag(
                cached_tag.name,
                False,
                cached_tag.has_content,
                cached_tag.marks,
                attributes,
            )
        else:
            tag = tags_by_class[attributes.get("class")] = _parse_tag(source)
        self[source] = tag
        return tag


class Document:
    """A parsed page, stored as a list of tags and the text that follows each one.

    Elements are identified by the index of their start tag, with 0 as the document root. An unclosed element ends
    with its parent, and an unmatched end tag is ignored. Documents that share a ``tag_cache`` reuse parsed tags.
    """

    def __init__(self, markup: str, tag_cache: TagCache):
        tokens = _MARKUP_RE.split(markup)
        self._texts = tokens[0::2]
        self._tags = [None, *[source and tag_cache[source] for source in tokens[1::2]]]
        self._ends = [len(self._tags)] * len(self._tags)
        self._by_marks: dict[frozenset[str], list[int]] = defaultdict(list)
        self._matches: dict[Selector, list[int]] = {}
        self._nest()

    def _nest(self) -> None:
        """Find each element's end index. Open tags are counted only when an end tag doesn't match the innermost one."""
        tags = self._tags
        ends = self._ends
        by_marks = self._by_marks
        open_stack = []
        counted_stack = []
        open_counts = defaultdict(int)
        for index, tag in enumerate(tags):
            if tag is None:
                continue
            if not tag.is_end:
                by_marks[tag.marks].append(index)
                if tag.has_content:
                    open_stack.append(index)
                else:
                    ends[index] = index
            elif open_stack and tags[open_stack[-1]].name == tag.name:
                ends[open_stack.pop()] = index
            else:
                for element in open_stack:
                    open_counts[tags[element].name] += 1
                counted_stack += open_stack
                open_stack, closed_name = [], None
                while closed_name != tag.name and open_counts[tag.name]:
                    element = counted_stack.pop()
                    closed_name, ends[element] = tags[element].name, index
                    open_counts[closed_name] -= 1

    def _chain_matches(self, steps: tuple[frozenset[str], ...]) -> list[int]:
        candidates = sorted(
            chain.from_iterable(
                map(self._by_marks.get, filter(steps[-1].issubset, self._by_marks))
            )
        )
        if len(steps) == 1 or not candidates:
            return candidates
        ancestors = self._chain_matches(steps[:-1])
        max_ends = [0, *accumulate(map(self._ends.__getitem__, ancestors), max)]
        return [
            element
            for element in candidates
            if element < max_ends[bisect_left(ancestors, element)]
        ]

    def select(self, scope: int, selector: Selector) -> list[int]:
        """Return the descendants of ``scope`` that match ``selector``, in document order."""
        matches = self._matches.get(selector)
        if matches is None:
            matches = self._matches[selector] = sorted(
                set().union(*map(self._chain_matches, selector))
            )
        return matches[
            bisect_right(matches, scope) : bisect_left(matches, self._ends[scope])
        ]

    def read(self, element: int, path: list[Selector], kind: str) -> str | None:
        """Follow the first match of each selector in ``path`` and read 'tag', 'text', 'sole_text' or '@attribute'."""
        return self.read_each([element], path, kind)[0]

    def read_each(
        self, elements: list[int], path: list[Selector], kind: str
    ) -> list[str | None]:
        """Apply :meth:`read` to a batch of elements, evaluating each selector only once."""
        tags, ends = self._tags, self._ends
        for selector in path:
            matches = [*self.select(0, selector), len(tags)]
            elements = [
                (
                    first
                    if index is not None
                    and (first := matches[bisect_right(matches, index)]) < ends[index]
                    else None
                )
                for index in elements
            ]
        if kind[0] == "@":
            key = kind[1:]
            return [
                None if index is None else tags[index].attributes.get(key)
                for index in elements
            ]
        if kind == "tag":
            return [None if index is None else tags[index].name for index in elements]
        get_text = self._text if kind == "text" else self._sole_text
        return [None if index is None else get_text(index) for index in elements]

    def _text(self, element: int) -> str:
        return "".join(
            [
                unescape(node).strip()
                for node in self._texts[element : self._ends[element]]
            ]
        )

    def _sole_text(self, element: int) -> str | None:
        end = self._ends[element]
        if not all(
            tag and tag.is_end
            for tag in map(self._tags.__getitem__, range(element + 1, end))
        ):
            return None
        nodes = list(filter(None, map(unescape, self._texts[element:end])))
        return nodes[0] if len(nodes) == 1 else None
