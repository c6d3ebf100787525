"""A lenient HTML parser that builds a tree of element and text nodes.

The standard library's parser raises or takes quadratic time on some malformed markup, which is inevitable in a web
crawl. This parser accepts any input in a single pass and keeps only what text extraction needs.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements start a new text block, void elements have no end tag, and raw text content is never rendered as text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Inline elements that contain controls or fallback content rather than body text.
WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or text node. ``names`` holds the tokens of an element's class, id, role and itemprop attributes."""

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    hidden: bool = False
    text: str = ""
    block: int = 0
    link_chars: int = 0


def parse(markup: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Plain inline elements are flattened into their text."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if match["end"]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, match["attributes"])
        elif not match["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
    builder.add_text(markup[position:])
    builder.flush()
    return builder.nodes


def get_block_texts(text_nodes: Iterable[Node]) -> dict[int, str]:
    """Concatenate text nodes by block, trimming and collapsing whitespace. Empty blocks are omitted."""
    joined = (
        (block, "".join(node.text for node in group))
        for block, group in groupby(text_nodes, lambda node: node.block)
    )
    return {block: " ".join(words) for block, text in joined if (words := text.split())}


@dataclass(slots=True)
class _OpenElement:
    """An element that is not yet closed, with the index of the node that receives its content."""

    tag: str
    node: int
    block_tag: str


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1)]
        self._stack = [_OpenElement("body", 0, "body")]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        self._block, self._filled_block = 0, -1

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
        if text:
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush(ends_block=True)
            if tag != "br" and self._open["p"]:
                self.end("p")
            for implied_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._stack[-1].block_tag == implied_tag:
                    self.end(implied_tag)
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or tag not in BLOCK_TAGS and attributes.endswith("/"):
            return
        names, hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if self._open["pre"] or self._open["code"]:
            # Syntax highlighters use misleading class names such as "comment".
            names = frozenset()
        parent = self._stack[-1]
        node_index = parent.node
        if tag in BLOCK_TAGS or tag in WIDGET_TAGS or names or hidden:
            self.flush()
            node_index = len(self.nodes)
            self.nodes.append(Node(tag, parent.node, names, hidden))
        self._stack.append(
            _OpenElement(
                tag, node_index, tag if tag in BLOCK_TAGS else parent.block_tag
            )
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._stack[-1].block_tag in HEADING_TAGS:
            tag = self._stack[-1].block_tag
        if tag in ("p", "br"):
            self.flush(ends_block=True)
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            innermost = self._stack[-1]
            if innermost.node != self._stack[-2].node:
                self.flush(ends_block=innermost.tag in BLOCK_TAGS)
            self._open[self._stack.pop().tag] -= 1

    def flush(self, ends_block: bool = False) -> None:
        """Emit the buffered text as a node. Whitespace-only text is kept only mid-block, after other text."""
        if self._pieces:
            text = "".join(self._pieces)
            parent = self._stack[-1].node
            if (
                not text.isspace()
                or self._filled_block == self._block
                and not ends_block
            ):
                self.nodes.append(
                    Node(
                        TEXT_TAG,
                        parent,
                        text=text,
                        block=self._block,
                        link_chars=self._link_chars,
                    )
                )
                self._filled_block = self._block
            self._pieces, self._link_chars = [], 0
        self._block += ends_block


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's name tokens and whether it is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    name_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(map(str.lower, _NAME_PART.findall(name_text))), bool(hidden)
