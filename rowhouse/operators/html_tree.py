"""A small, tolerant HTML tree for the page extractors.

The standard library's ``html.parser`` tokenises real-world markup (unclosed tags,
entities, truncated bodies) but builds no tree. ``parse`` adds the tree-building rules
of HTML5 that matter for listing pages: void elements, implied ends of ``<p>``, list
items and headings, a new ``<a>`` closing an open one, end tags closing up to their
matching open element (stray ones are ignored), and everything still open at the end of
a truncated page being closed.

Only what the extractors need is modelled: tag, attributes, children (elements and
decoded text) and parent.
"""

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML5 "close a p element in button scope").
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
        "ol p pre section summary table ul li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes

    def class_is(self, value: str) -> bool:
        return self.attrs.get("class") == value

    def elements(self):
        """Element children, in order."""
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self):
        """This element and all descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def first_text(self) -> str | None:
        """The first direct text node, or None."""
        for c in self.children:
            if isinstance(c, str):
                return c
        return None

    def full_text(self) -> str:
        """Concatenated text of all descendants (XPath string value)."""
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.open_counts: dict[str, int] = {}
        self.text_ended = False

    def _open(self, tag: str) -> bool:
        return self.open_counts.get(tag, 0) > 0

    def _push(self, node: Node) -> None:
        self.stack.append(node)
        self.open_counts[node.tag] = self.open_counts.get(node.tag, 0) + 1

    def _pop_to(self, i: int) -> None:
        for node in self.stack[i:]:
            self.open_counts[node.tag] -= 1
        del self.stack[i:]

    def _close(self, tag: str) -> None:
        if not self._open(tag):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and self._open("p"):
            self._close("p")
        if tag == "li" and self._open("li"):
            self._close("li")
        if tag in ("dd", "dt"):
            for t in ("dd", "dt"):
                if self._open(t):
                    self._close(t)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag == "a" and self._open("a"):
            self._close("a")
        attr_map: dict[str, str] = {}
        for k, v in attrs:
            attr_map.setdefault(k, v if v is not None else "")
        node = Node(tag, attr_map, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self._push(node)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the slash: only void elements have no content.
        self.handle_starttag(tag, attrs)

    def handle_comment(self, data):
        self.text_ended = True

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._close(tag)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str) and not self.text_ended:
            parent.children[-1] += data
        else:
            parent.children.append(data)
        self.text_ended = False


def parse_stdlib(html: str) -> Node:
    """Build the element tree with the standard library's tokenizer."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


# One pass of a compiled pattern over the page: comments, declarations, processing
# instructions, tags (attribute values may hold '>' inside quotes), text, and a '<' that
# starts no tag or one that the page does not finish.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      |<![^>]*>?
      |<\?[^>]*>?
      |<(/?)([a-zA-Z][^\t\n\f\r />]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*|(?=>)))*+)>
      |[^<]+
      |<""",
    re.S | re.X,
)
_ATTR = re.compile(r"""([^\s"'>/=][^\s"'>/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_TAG_START = re.compile(r"</?[a-zA-Z]")
_RAW_TEXT = ("script", "style")


def _attr_value(match: re.Match) -> str | None:
    """Decoded value of an attribute match; None for an attribute written without '='."""
    if "=" not in match.group(0):
        return None
    raw = next((g for g in match.group(2, 3, 4) if g is not None), "")
    return unescape(raw)


def parse(html: str) -> Node:
    """Build the element tree of a page; never raises on malformed markup.

    Tokenises with one compiled pattern and feeds the same tree-building rules as
    ``parse_stdlib`` (several times faster on listing pages).
    """
    builder = _Builder()
    pos, end = 0, len(html)
    while pos < end:
        m = _TOKEN.match(html, pos)
        tok = m.group(0)
        if tok == "<" and _TAG_START.match(html, pos):
            break  # the page ends inside this tag, which gives neither an element nor text
        pos = m.end()
        name = m.group(2)
        if name is None:
            if tok[0] != "<" or tok == "<":
                builder.handle_data(unescape(tok) if "&" in tok else tok)
            elif tok.startswith("<!--"):
                builder.handle_comment(tok)
            continue
        tag = name.lower()
        if m.group(1):
            builder.handle_endtag(tag)
            continue
        body = m.group(3)
        attrs = [(a.group(1).lower(), _attr_value(a)) for a in _ATTR.finditer(body)]
        builder.handle_starttag(tag, attrs)
        if tag in _RAW_TEXT:
            close = re.compile(r"</" + tag + r"\s*>", re.I).search(html, pos)
            stop = close.start() if close else end
            if stop > pos:
                builder.handle_data(html[pos:stop])
            pos = stop
    return builder.root
