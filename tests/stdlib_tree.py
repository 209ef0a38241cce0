"""An element tree built with the standard library's html.parser, used to check
the library's own tokenizer: both must give the same tree and text."""

from __future__ import annotations

from html.parser import HTMLParser

from citylake.functions.dom import RAW_TEXT, VOID_ELEMENTS


class Node:
    def __init__(self, tag, attrs):
        self.tag, self.attrs, self.children = tag, attrs, []


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)


def stdlib_tree(html: str) -> Node:
    b = Builder()
    b.feed(html)
    b.close()
    return b.root


def shape(node) -> tuple:
    """A comparable form of a tree: (tag, attrs, children)."""
    if isinstance(node, str):
        return ("#text", node)
    kids = [shape(c) for c in node.children]
    if node.tag in RAW_TEXT:
        kids = [k for k in kids if k[0] == "#text"]
    return (node.tag, tuple(sorted(node.attrs.items())), tuple(kids))
