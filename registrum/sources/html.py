"""A small HTML tree builder over the standard library's tokenizer.

Spark has no HTML reader, so result pages are parsed inside ``mapInArrow`` tasks:
one pass per page builds a light tree, and only the pieces the extraction rules
need leave Python (result blocks, grid cells and links). All field logic runs
afterwards as native Spark expressions.

The builder closes table cells, rows and list items implicitly the way HTML
parsers do, ignores stray end tags, and keeps script and style content as text.
Entities are decoded in text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def _close_to(self, targets, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in targets:
                del self.stack[i:]
                return
            if tag in boundary:
                return

    def _implied_end(self, tag):
        if tag in ("td", "th"):
            self._close_to(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._close_to(("tr",), ("table",))
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_to(("tbody", "thead", "tfoot"), ("table",))
        elif tag == "li":
            self._close_to(("li",), ("ul", "ol", "table"))

    def _add(self, tag, attrs, push):
        self._implied_end(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if push and tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._add(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs, False)

    def handle_endtag(self, tag):
        # A stray end tag inside a cell ends neither the cell nor its table.
        if tag == "table":
            boundary = ()
        elif tag in ("td", "th", "tr", "tbody", "thead", "tfoot", "caption"):
            boundary = ("table",)
        else:
            boundary = ("td", "th", "caption", "table")
        self._close_to((tag,), boundary)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(markup: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.root


def elements(node: Node):
    """Element descendants of ``node`` (itself included) in document order."""
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, Node):
            if n.tag != "#root":
                yield n
            stack.extend(reversed(n.children))


def text_of(node: Node) -> str:
    """Text nodes of ``node`` joined with no separator."""
    out = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(out)


def has_class(node: Node, name: str) -> bool:
    return name in _CLASS_SPLIT.split(node.attrs.get("class", ""))


def closest(node: Node, tags) -> Node | None:
    p = node.parent
    while p is not None and p.tag != "#root":
        if p.tag in tags:
            return p
        p = p.parent
    return None
