"""A minimal DOM tree with recursive CSS selector matching."""

import re
from html.parser import HTMLParser


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attrs = {name: value or "" for name, value in attrs}

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def text(self):
        return "".join(
            child.strip() for child in self.descendants() if isinstance(child, str)
        )

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def matches(self, selector_parts):
        tag, *classes = re.sub(r"\[.*", "", selector_parts[-1]).split(".")
        return (
            tag in ("", self.tag)
            and set(classes) <= set(self.attrs.get("class", "").split())
            and all(
                name in self.attrs
                for name in re.findall(r"\[(\w+)", selector_parts[-1])
            )
            and (
                len(selector_parts) == 1
                or any(node.matches(selector_parts[:-1]) for node in self.ancestors())
            )
        )

    def all(self, selector):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Node) and node.matches(selector.split())
        ]

    def first(self, *selectors):
        """Try the selectors in order and return the first match, or an empty node with no tag if none match."""
        return next(
            (node for selector in selectors for node in self.all(selector)),
            Node(None, [], None),
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.at = Node("root", [], None)
        self.pending = ""

    def end_text(self):
        if self.pending:
            self.at.children.append(self.pending)
        self.pending = ""

    def handle_starttag(self, tag, attrs):
        self.end_text()
        node = Node(tag, attrs, self.at)
        self.at.children.append(node)
        if tag not in ("img", "br", "meta", "link", "input", "hr"):
            self.at = node

    def handle_endtag(self, tag):
        self.end_text()
        self.at = next(
            (
                node.parent
                for node in [self.at, *self.at.ancestors()]
                if node.tag == tag
            ),
            self.at,
        )

    def handle_data(self, data):
        self.pending += data

    def handle_comment(self, data):
        self.end_text()
        self.at.children.append(None)


def parse(markup):
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    builder.end_text()
    return builder.root
