"""A small element tree for reading city pages.

The city pages are ordinary, often sloppy HTML, which Spark's XPath functions
reject. This module turns one page into a tree of :class:`Element` objects with
the tree-building rules of a lenient HTML reader:

* tag and attribute names are lower case, character references are decoded;
* void elements (``br``, ``img``, ``meta`` ...) never have children;
* an end tag closes the most recent open element of that name and everything
  opened inside it; an end tag with no open element of that name is ignored;
* unclosed elements are closed at the end of the document;
* the bodies of ``script`` and ``style`` are raw text.

Lookups follow the usual selector conventions: a single class name matches one
token of the ``class`` attribute, a class string with spaces must equal the whole
(whitespace-normalised) attribute. Text of an element is the concatenation of all
text below it, leaving out comments and the bodies of ``script``, ``style`` and
``template``.

The tokenizer is one regular expression with possessive quantifiers (so an
unterminated tag or quote costs one linear scan, never backtracking) and every
element keeps its place in one document-order list, so a lookup inside an element is a scan of a
list slice. It runs inside Spark tasks, one page at a time.
"""

from __future__ import annotations

import re
from html import unescape

# Elements that never hold content.
VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input "
    "isindex keygen link menuitem meta nextid param source spacer track wbr".split()
)
# Elements whose body is raw text, not markup.
RAW_TEXT = frozenset(["script", "style"])
# Elements whose text is not part of the visible text.
HIDDEN_TEXT = frozenset(["script", "style", "template"])

_ATTR = re.compile(
    r"""([^\s/>"'=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _decode(text: str) -> str:
    return unescape(text) if "&" in text else text


def _parse_attrs(raw: str) -> dict[str, str]:
    attrs: dict[str, str] = {}
    if not raw or raw.isspace():
        return attrs
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if m.group(2) is not None:
            value = m.group(2)
        elif m.group(3) is not None:
            value = m.group(3)
        elif m.group(4) is not None:
            value = m.group(4)
        else:
            value = ""
        attrs[name] = _decode(value)
    return attrs


class Element:
    __slots__ = ("tag", "_raw", "_attrs", "_classes", "children", "doc", "start", "end")

    def __init__(self, tag: str, raw_attrs: str, doc: list, start: int):
        self.tag = tag
        self._raw = raw_attrs
        self._attrs = None
        self._classes = None
        self.children: list = []
        self.doc = doc
        self.start = start
        self.end = start + 1

    @property
    def attrs(self) -> dict[str, str]:
        if self._attrs is None:
            self._attrs = _parse_attrs(self._raw)
        return self._attrs

    @property
    def classes(self) -> list[str]:
        if self._classes is None:
            if self._attrs is not None:
                cls = self._attrs.get("class")
            else:
                cls = None
                raw = self._raw
                if raw.startswith('class="') and raw.find('"', 7) == len(raw) - 1:
                    cls = _decode(raw[7:-1])
                elif "lass" in raw or "LASS" in raw:
                    for name, dq, sq, bare in _ATTR.findall(raw):
                        if name.lower() == "class":
                            cls = _decode(dq or sq or bare)
            self._classes = cls.split() if cls else []
        return self._classes

    def get(self, name: str):
        return self.attrs.get(name)

    def release(self) -> None:
        """Let go of the document's elements. They refer to each other in circles, so without this
        the trees of many pages pile up until Python looks for unreachable circles."""
        self.doc.clear()

    # -- navigation -----------------------------------------------------
    def iter(self):
        """All descendant elements in document order (not self)."""
        return self.doc[self.start + 1:self.end]

    def matches(self, tag=None, cls=None, attrs=None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if cls is not None:
            classes = self.classes
            if cls == "":
                if classes:
                    return False
            elif " " in cls:
                if " ".join(classes) != " ".join(cls.split()):
                    return False
            elif cls not in classes:
                return False
        if attrs:
            mine = self.attrs
            for k, v in attrs.items():
                if mine.get(k) != v:
                    return False
        return True

    def find(self, tag=None, cls=None, attrs=None):
        doc = self.doc
        for i in range(self.start + 1, self.end):
            node = doc[i]
            if (tag is None or node.tag == tag) and node.matches(None, cls, attrs):
                return node
        return None

    def find_all(self, tag=None, cls=None, attrs=None) -> list:
        doc = self.doc
        return [doc[i] for i in range(self.start + 1, self.end)
                if (tag is None or doc[i].tag == tag) and doc[i].matches(None, cls, attrs)]

    # -- text -----------------------------------------------------------
    def strings(self) -> list[str]:
        """Text pieces below this element, in document order."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    out.append(child)
                elif child.tag not in HIDDEN_TEXT and child.children:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return out

    def text(self) -> str:
        if len(self.children) == 1 and self.children[0].__class__ is str:
            return self.children[0]
        return "".join(self.strings())

    def text_stripped(self) -> str:
        """Each text piece trimmed, empty pieces dropped, joined with nothing."""
        return "".join(s.strip() for s in self.strings() if s.strip())


def node_text(node) -> str | None:
    """Text of a child node that may be a text piece or an element."""
    if node is None:
        return None
    if isinstance(node, str):
        return node
    return node.text()


def _add_text(parent: Element, text: str) -> None:
    kids = parent.children
    if kids and isinstance(kids[-1], str):
        kids[-1] += text
    else:
        kids.append(text)


_STREAM = re.compile(
    r"([^<]+)"                                          # 1: text
    r"|<!--.*?(?:-->|\Z)"                               # comment
    r"|<[!?][^>]*>"                                     # declaration, processing instruction
    r"|</([a-zA-Z][^\s/>]*+)[^>]*+>"                    # 2: end tag
    r"|<([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"  # 3, 4: start tag
    r"|(<)",                                            # 5: a lone '<' is text
    re.S,
)


_TAGS = re.compile(
    r"</([a-zA-Z][^\s/>]*+)[^>]*+>"
    r"|<([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")


def _plain_element(depth: int) -> str:
    """A pattern for an element of a common kind with up to ``depth`` levels of such elements inside."""
    attrs = r'(?: [a-z-]++(?:="[^"<>]*+")?)*+'
    inner = f"|{_plain_element(depth - 1)}" if depth else ""
    return (rf"<(?P<t{depth}>div|table|tr|td|span|h[1-6]|ul|li|a|p){attrs}>"
            rf"(?:[^<>]++|<(?:br|img|meta){attrs}>{inner})*+</(?P=t{depth})>")


# Most markup matches this pattern, which takes a fraction of the time of looking at each tag.
_PLAIN = re.compile(_plain_element(6) + r"\s*+")


def is_one_element(markup: str) -> bool:
    """Whether the markup is a single element with all tags inside it cleanly nested, so that
    a document without it has the same other elements. May say no where a full reading
    would say yes (comments, scripts, lone angle brackets), never the other way round."""
    if _PLAIN.fullmatch(markup):
        return True
    tags = _TAGS.findall(markup)
    if len(tags) != markup.count("<") or not markup.rstrip().endswith(">"):
        return False
    stack = []
    for i, (end, start, raw) in enumerate(tags):
        if i and not stack:
            return False
        if end:
            if not stack or stack.pop() != end:
                return False
        elif start in RAW_TEXT or not start.islower():
            return False
        elif start not in VOID_ELEMENTS and raw[-1:] != "/":
            stack.append(start)
    return bool(tags) and not stack


# A document of lower-case tags with double-quoted attributes, without raw text, comments or lone
# angle brackets. Most pages match, and are then read by the few pieces below.
_EVEN = re.compile(
    r"""(?:</[a-z][a-z0-9]*+>[^<>]*+|<(?!script|style)[a-z][a-z0-9]*+(?:\x20[^<>"']*+(?:"[^<>"]*+"[^<>"']*+)*+)?>[^<>]*+)++""")
# An end tag or a start tag, the text after it and, after a start tag, the end tag of the same name with the text after that.
_PIECES = re.compile(r"<(/)?([a-z0-9]++)(?:\x20([^>]*+))?>([^<]*+)(?(1)|(?:(</\2>)([^<]*+))?)")


def _parse_even(html: str) -> Element | None:
    """:func:`parse_html` for a document that matches :data:`_EVEN`; None where an end tag follows an
    element that holds nothing."""
    root = Element("#document", "", [], 0)
    doc = root.doc
    doc.append(root)
    stack = [root]
    top, kids, n = root, root.children, 1
    for end, tag, raw, text, closed, after in _PIECES.findall(html):
        if text and "&" in text:
            text = unescape(text)
        if not end:
            el = Element(tag, raw, doc, n)
            n += 1
            doc.append(el)
            kids.append(el)
            if tag in VOID_ELEMENTS or raw[-1:] == "/":
                if closed:
                    root.release()
                    return None
            elif closed:
                if text:
                    el.children.append(text)
                if after:
                    kids.append(unescape(after) if "&" in after else after)
                continue
            else:
                stack.append(el)
                top, kids = el, el.children
        elif top.tag == tag:
            top.end = n
            stack.pop()
            top = stack[-1]
            kids = top.children
        else:
            for i in range(len(stack) - 2, 0, -1):
                if stack[i].tag == tag:
                    for open_el in stack[i:]:
                        open_el.end = n
                    del stack[i:]
                    top = stack[-1]
                    kids = top.children
                    break
        if text:
            if kids and kids[-1].__class__ is str:
                kids[-1] += text
            else:
                kids.append(text)
    for open_el in stack:
        open_el.end = n
    return root


def parse_html(html: str) -> Element:
    """Parse a document into its root element (tag ``#document``)."""
    root = _parse_even(html) if _EVEN.fullmatch(html) else None
    return root or _parse_any(html)


def _parse_any(html: str) -> Element:
    doc = []
    root = Element("#document", "", doc, 0)
    doc.append(root)
    doc_append = doc.append
    stack = [root]
    push = stack.append
    top = root
    kids = root.children
    raw_until = None
    raw_start = 0
    void = VOID_ELEMENTS
    raw_tags = RAW_TEXT
    n = 1
    # No tag can end after the last '>', so the scan stops there and the rest is
    # text; a tail of unterminated markup is never rescanned from each '<'.
    last_gt = html.rfind(">")
    for m in _STREAM.finditer(html, 0, last_gt + 1):
        kind = m.lastindex
        if raw_until is not None:
            if kind == 2 and m.group(2).lower() == raw_until:
                body = html[raw_start:m.start()]
                if body:
                    kids.append(body)
                top.end = n
                stack.pop()
                top = stack[-1]
                kids = top.children
                raw_until = None
            continue
        if kind == 4:
            name, raw = m.group(3, 4)
            tag = name if name.islower() else name.lower()
            el = Element(tag, raw, doc, n)
            n += 1
            doc_append(el)
            kids.append(el)
            if tag in void or (raw and raw[-1] == "/"):
                continue
            push(el)
            top = el
            kids = el.children
            if tag in raw_tags:
                raw_until = tag
                raw_start = m.end()
        elif kind == 2:
            name = m.group(2)
            tag = name if name.islower() else name.lower()
            if top.tag == tag and len(stack) > 1:
                top.end = n
                stack.pop()
                top = stack[-1]
                kids = top.children
                continue
            for i in range(len(stack) - 2, 0, -1):
                if stack[i].tag == tag:
                    for closed in stack[i:]:
                        closed.end = n
                    del stack[i:]
                    top = stack[-1]
                    kids = top.children
                    break
        elif kind is not None:
            text = m.group(kind)
            if "&" in text:
                text = unescape(text)
            if kids and kids[-1].__class__ is str:
                kids[-1] += text
            else:
                kids.append(text)
    if raw_until is not None:
        body = html[raw_start:]
        if body:
            top.children.append(body)
    elif last_gt + 1 < len(html):
        _add_text(top, _decode(html[last_gt + 1:]))
    for open_el in stack:
        open_el.end = n
    return root
