"""A lenient HTML parser that extracts a page's block elements and their text.

Inline markup such as ``<b>`` creates no element. Missing end tags are inferred as in browsers, and
unmatched ones are ignored. Parsing takes linear time and uses no recursion.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh64_intdigest

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Matches a comment, a declaration, an element whose content is not page text, or a single tag.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
           | (script|style|title|textarea|noscript|template|iframe|svg|select|button)
             (?![\w-]) (?![^<>]*/>) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block element. Its descendants follow it in ``Page.elements``, up to the index ``end``.

    ``digest`` hashes the tags and text of its subtree. It excludes attributes, which often vary
    between pages that share a template.
    """

    tag: str
    attributes: str
    parent: int
    digest: int = 0
    n_chars: int = 0
    end: int = 0


class Block(NamedTuple):
    """A text block, the index of its containing element, and whether it is entirely link text."""

    element: int
    text: str
    is_link: bool


class Page:
    """A parsed page: its ``elements`` in document order, root first, and their text ``blocks``."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("", "", -1)]
        self.blocks: list[Block] = []
        self._current, self._open_tags = 0, Counter()
        self._pieces: list[str] = []
        self._in_link = self._has_plain_text = False

        parts = _MARKUP_PATTERN.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._current >= 0:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&#" in text:
            text = _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)
        self._pieces.append(html.unescape(text))
        self._has_plain_text |= not self._in_link and any(map(str.isalnum, text))

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def _open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.elements[self._current].tag, ()):
            self._close()
        self.elements.append(Element(tag, attributes, self._current))
        self._current = len(self.elements) - 1
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self.elements[self._current]
        element.digest = xxh64_intdigest(element.tag.encode(), element.digest)
        element.end = len(self.elements)
        self._open_tags[element.tag] -= 1
        self._current = element.parent
        if element.n_chars and element.parent >= 0:
            self._absorb(element.digest.to_bytes(8, "little"), element.n_chars)
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link = not self._has_plain_text and any(map(str.isalnum, text))
                self.blocks.append(Block(self._current, text, is_link))
                self._absorb(text.encode(), len(text))
            self._pieces, self._has_plain_text = [], False

    def _absorb(self, content: bytes, n_chars: int) -> None:
        element = self.elements[self._current]
        element.digest = xxh64_intdigest(content, element.digest)
        element.n_chars += n_chars
