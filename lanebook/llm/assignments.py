"""A small lexer that finds assignments in source code and configuration files.

It is language-agnostic and recognises ``name = value``, ``name := value``, ``name: value``,
``"name": value``, ``name => value``, ``name: type = value``, ``table["name"] = value`` and
``<name>value</name>``. A value is a sequence of quoted strings, bare words and previously assigned
names, concatenated with ``+`` or a space-padded dot. Strings may interpolate names as ``${name}``.
"""

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.:-]*)>(?P<content>[^<>\s]+)</(?P=tag)>
    | (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*) ["']? \]? [ \t]*
      (?: :[ \t]*[A-Za-z&][\w.\[\]<>?]*[ \t]+=(?!=) | := | => | =(?!=) | :(?![:/]) ) [ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
_TERM_PATTERN = re.compile(
    r"""
      [rbfu@]{0,2} (?: \"\"\"(?P<block>(?s:.*?))\"\"\" | "(?P<double>(?:[^"\\\n]|\\.)*)"
                     | '(?P<single>(?:[^'\\\n]|\\.)*)' | `(?P<back>[^`\n]*)` )
    | (?P<bare> \$\{[\w.-]+\} | [^\s"'`,;()\[\]{}<>&]+ ) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_PATTERN = re.compile(r"""[ \t]*\+\s*|[ \t]+\.[ \t]+|(?<=["'])[ \t]+(?=["'])""")
_INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.-]+)\}|\$(\w+)")


class Term(NamedTuple):
    """One operand of a value: its literal, if any, and the indices of assignments it references.

    A literal is (start, end, quoted), with offsets in code points and excluding the quotes.
    """

    literal: tuple[int, int, bool] | None
    uses: list[int]


class Assignment(NamedTuple):
    """An assigned name and the terms of its value.

    A value may share its trailing terms with an earlier one, as in ``a=1 + b=2 + 3``. These are not
    repeated: ``rest`` holds the index of that assignment and of its first shared term.
    """

    name: str
    terms: list[Term]
    rest: tuple[int, int] | None


class _StringSpans:
    """Spans of the string literals parsed so far. Positions must be queried in ascending order."""

    def __init__(self, text_end: int) -> None:
        self._ahead: list[tuple[int, int]] = []
        self._open_ends = [text_end]

    def add(self, start: int, end: int) -> None:
        heappush(self._ahead, (start, end))

    def end_around(self, pos: int) -> int:
        """Return the end of the innermost string containing ``pos``, or of the text if none."""
        while self._ahead and self._ahead[0][0] <= pos:
            self._open_ends.append(heappop(self._ahead)[1])
        while len(self._open_ends) > 1 and self._open_ends[-1] <= pos:
            self._open_ends.pop()
        return self._open_ends[-1]


def find_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, resolving each name to its most recent assignment."""
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    # Cache terms by offset so that no concatenation is parsed more than once.
    seen_terms: dict[tuple[int, int, int], tuple[int, int]] = {}
    string_spans = _StringSpans(len(text))
    pos = call_pos = 0
    while target := _TARGET_PATTERN.search(text, pos):
        pos = target.end()
        limit = string_spans.end_around(pos)
        # If a word ends in a call, all values inside it reach that same call, so look it up once.
        if pos >= call_pos and (first_term := _TERM_PATTERN.match(text, pos)):
            call_pos = first_term.start("call")
        if target["tag"]:
            spans = [(*target.span("content"), True)]
        else:
            spans = _parse_terms(text, pos, limit) if pos >= call_pos else []
        terms, shared_tail = [], None
        for start, end, quoted in spans:
            if terms and (shared_tail := seen_terms.get((start, end, limit))):
                break
            seen_terms[start, end, limit] = (len(assignments), len(terms))
            value, literal = text[start:end], None
            names = [
                braced or plain
                for braced, plain in _INTERPOLATION_PATTERN.findall(value)
            ]
            if not quoted and all(name in index_by_name for name in value.split("+")):
                names = value.split("+")
            elif _INTERPOLATION_PATTERN.sub("", value):
                literal = (start, end, quoted)
            terms.append(
                Term(
                    literal,
                    [index_by_name[name] for name in names if name in index_by_name],
                )
            )
            # Keep scanning inside a string, which may contain nested assignments, and at a bare
            # word that is itself the next target, as in "settings: password = ...".
            if quoted:
                string_spans.add(start, end)
            elif start == pos and not _is_next_assignment_target(text, start, end):
                pos = end
        name = target["tag"] or target["name"]
        index_by_name[name] = len(assignments)
        assignments.append(Assignment(name, terms, shared_tail))
    return assignments


def _parse_terms(text: str, pos: int, limit: int) -> Iterator[tuple[int, int, bool]]:
    """Yield the term spans of the value at ``pos``, stopping at a call, a subscript or ``limit``.

    If the first term extends past the limit, the limit came from a stray quote and is ignored.
    """
    term = _TERM_PATTERN.match(text, pos)
    if term and term.end() > limit:
        limit = len(text)
    while term and not term["call"]:
        yield *term.span(term.lastgroup), term.lastgroup != "bare"
        concat_match = _CONCAT_PATTERN.match(text, term.end(), limit)
        term = concat_match and _TERM_PATTERN.match(text, concat_match.end(), limit)


def _is_next_assignment_target(text: str, start: int, end: int) -> bool:
    target = _TARGET_PATTERN.match(text, start)
    return bool(target) and target.end() > end and not text.endswith("=", start, end)
