"""Parse HTML into text blocks, each linked to its position in the element tree.

The single-pass parser handles any input in linear time and tolerates the missing or unmatched end tags of real pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds the lowercase tokens from its class, id and role attributes."""

    tag: str
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_link: bool = False


@dataclass
class Block:
    """Text between two block-level tags, with its innermost enclosing ``element`` and block-level element (``box``)."""

    text: str
    link_share: float
    element: Element
    box: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks (entities decoded, whitespace collapsed) and all elements, both in document order."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks, builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements, self.blocks = [Element("")], []
        self._open, self._open_boxes, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._texts = []
        self._link_chars = 0
        self._chars = 0
        # The element enclosing all text in the current block, and the minimum stack depth since the block started.
        self._holder, self._least_depth = None, 0

    def add_text(self, text: str) -> None:
        if not text or self._open[-1].is_hidden:
            return
        self._texts.append(text := unescape(text))
        if n_chars := len(text.strip()):
            if self._holder is None:
                self._least_depth = len(self._open)
            self._holder = self._open[self._least_depth - 1]
            self._chars += n_chars
            self._link_chars += n_chars * self._open[-1].is_link

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._texts).split())
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / self._chars,
                    self._holder,
                    self._open_boxes[-1],
                )
            )
        self._texts, self._link_chars, self._chars, self._holder = [], 0, 0, None

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag not in _INLINE_TAGS:
            if self._open_tags["p"] and not self._open_tags["svg"]:
                self.close("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(self._open[-1].tag)
            if not self._open[-1].is_hidden:
                self.end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        element = _create_element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag not in _INLINE_TAGS:
            self._open_boxes.append(element)

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in _INLINE_TAGS:
                if not self._open[-1].is_hidden:
                    self.end_block()
                self._open_boxes.pop()
        self._least_depth = min(self._least_depth, len(self._open))


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = (
        _NAME_TOKEN_PATTERN.findall(
            " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
        if values
        else ()
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    is_link = parent.is_link or (tag == "a" and "href" in values)
    return Element(
        tag,
        parent,
        frozenset(map(str.lower, names)),
        parent.is_hidden or is_hidden,
        is_link,
    )
