"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for page layout and for prose. All other elements are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav search section "
    "table tbody td tfoot th thead tr".split()
)
_PROSE_TAGS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_BLOCK_TAGS = CONTAINER_TAGS | _PROSE_TAGS | _BREAK_TAGS

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Elements whose content is never rendered as body text.
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|noframes|template|iframe|select|button|svg"
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_SKIPPED_TAGS_PATTERN})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    rf"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A numeric character reference that is out of Unicode range or zero-padded. Python rejects very long integer strings.
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{8})0*+([0-9]{0,8}+)[0-9]*+")


class Node:
    """An element or a text block. `names` holds the tokens of an element's class, id and role attributes.

    `closed` is true if the element was closed explicitly by its own end tag.
    """

    __slots__ = ("children", "closed", "link_chars", "names", "tag", "text")

    def __init__(
        self, tag: str, names: tuple[str, ...] = (), text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.names = names
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []
        self.closed = False

    def walk(self) -> Iterator[Node]:
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def parse_html(html: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace within each block."""
    root = Node("body")
    open_elements = [("body", root)]
    open_tag_counts = Counter()
    text_buffer, link_chars, in_link = [], 0, False
    parts = [
        *_MARKUP.split(_LONG_NUMERIC_CHARREF.sub(r"&#0\1", html)),
        None,
        "",
        "br",
        "",
    ]
    for text, _, is_end_tag, tag, attributes in zip(*[iter(parts)] * 5):
        if text:
            text_buffer.append(unescape(text))
            link_chars += in_link and len(text_buffer[-1])
        tag = tag and tag.lower()
        if tag not in _BLOCK_TAGS:
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            continue

        if text_buffer:
            if block := " ".join("".join(text_buffer).split()):
                open_elements[-1][1].children.append(
                    Node(TEXT, (), block, min(link_chars, len(block)))
                )
            text_buffer, link_chars = [], 0
        if is_end_tag:
            in_link = False
            target_count = open_tag_counts[tag] - 1
            while open_tag_counts[tag] > target_count >= 0:
                closed_tag, node = open_elements.pop()
                open_tag_counts[closed_tag] -= 1
                node.closed = closed_tag == tag
        elif tag not in _BREAK_TAGS:
            while open_elements[-1][0] == "p" or open_elements[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                open_tag_counts[open_elements.pop()[0]] -= 1
            node = Node(tag, _extract_name_tokens(attributes) if attributes else ())
            open_elements[-1][1].children.append(node)
            open_elements.append((tag, node))
            open_tag_counts[tag] += 1
    return root


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    tokens = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            tokens.update(map(str.lower, _NAME_PART.findall(value)))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "").lower()
        ):
            tokens.add("hidden")
    return tuple(sorted(tokens))
