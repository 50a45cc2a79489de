"""Parse HTML, including malformed markup, into a tree of block elements.

Inline elements are flattened into the enclosing block's text. Adjacent siblings with the same
shape, such as article paragraphs or menu items, are merged into one node so that pages with the
same layout have the same shape.
"""

from __future__ import annotations

import re
from html import unescape
from string import digits
from typing import NamedTuple

# (label, child shapes). The label is the tag name followed by the words in class, id and role.
Shape = tuple[str, tuple["Shape", ...]]

TEXT_SHAPE: Shape = ("#text", ())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that contain prose. _BLOCK_TAGS adds the purely structural containers.
PROSE_TAGS = HEADINGS | set(
    "address blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside caption center details dialog div fieldset footer form header hgroup hr legend"
    " main menu nav section summary table td th tr".split()
)
# Inline elements whose text is not part of the page's prose.
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADINGS, "p"], HEADINGS)
# Siblings with these bare labels are often unrelated, so merge them only in long sibling lists.
_ANONYMOUS = frozenset({"div", "section", "td", "tr"})
_LONG_ROW = 8
# As in browsers, deeper elements are flattened into the deepest allowed ancestor. No text is lost.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Page(NamedTuple):
    """A parsed page. ``slots`` holds the ``blocks`` indices of each text leaf, in shape order."""

    shape: Shape
    slots: list[list[int]]
    blocks: list[str]
    link_chars: list[int]


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping empty blocks."""
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP_PATTERN.split(html)
    fragments = [leading_text]
    link_chars = 0
    in_link = False
    control_tag = None
    for is_end, tag, attributes, text in zip(
        tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            if fragments:
                builder.add_text(fragments, link_chars)
            fragments, link_chars, control_tag = [], 0, None
            if is_end:
                builder.end(tag)
                in_link = False
            elif tag != "hr":
                builder.start(tag, _build_label(tag, attributes) if attributes else tag)
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag in _CONTROL_TAGS and control_tag in (None, tag):
            control_tag = None if is_end or attributes.endswith("/") else tag
        if text and not control_tag:
            fragments.append(text)
            link_chars += len(text.strip()) if in_link else 0
    builder.add_text(fragments, link_chars)
    return builder.finish()


def _build_label(tag: str, attributes: str) -> str:
    """Build a node label from the tag, its class, id and role, and whether it is hidden.

    Standalone numbers and numeric id suffixes are dropped because they identify an individual item
    rather than part of the layout.
    """
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokens = (
                word.lower()
                for word in _LABEL_WORD_PATTERN.findall(value)
                if not word.isdigit()
            )
            words.update(
                word.rstrip(digits) if name == "id" else word for word in tokens
            )
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            words.add("invisible")
    return " ".join([tag, *sorted(words)])


class _TreeBuilder:
    def __init__(self) -> None:
        self._tags = ["body"]
        self._open: list[tuple[str, list[Shape], list[list[int]]]] = [("body", [], [])]
        self._blocks: list[str] = []
        self._link_chars: list[int] = []

    def add_text(self, fragments: list[str], link_chars: int) -> None:
        if text := " ".join("".join(map(unescape, fragments)).split()):
            self._attach(TEXT_SHAPE, [[len(self._blocks)]])
            self._blocks.append(text)
            self._link_chars.append(min(link_chars, len(text)))

    def start(self, tag: str, label: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while self._tags[-1] == "p" or self._tags[-1] in tags_to_close:
            self._close()
        self._tags.append(tag)
        if len(self._tags) <= _MAX_DEPTH:
            self._open.append((label, [], []))

    def end(self, tag: str) -> None:
        if tag in self._tags[-_MAX_DEPTH:]:
            while self._close() != tag:
                continue

    def finish(self) -> Page:
        while len(self._tags) > 1:
            self._close()
        label, children, slots = self._open[0]
        return Page((label, tuple(children)), slots, self._blocks, self._link_chars)

    def _close(self) -> str:
        if len(self._tags) <= _MAX_DEPTH:
            label, children, slots = self._open.pop()
            if children:
                self._attach((label, tuple(children)), slots)
        return self._tags.pop()

    def _attach(self, shape: Shape, slots: list[list[int]]) -> None:
        _, siblings, parent_slots = self._open[-1]
        can_merge = len(siblings) >= (_LONG_ROW if shape[0] in _ANONYMOUS else 1)
        if can_merge and siblings[-1] == shape:
            for existing_slot, new_slot in zip(parent_slots[-len(slots) :], slots):
                existing_slot.extend(new_slot)
        else:
            siblings.append(shape)
            parent_slots.extend(slots)
