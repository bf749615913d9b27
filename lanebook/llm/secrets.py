"""Detect credentials in text by their format and by the names they are assigned to.

Three regexes match common formats. In addition, a lexer parses assignments, constants are
propagated to the names they reach, and each literal is scored by the sensitivity of those names and
by how much it resembles a secret. For example, ``part = "k3J9..."`` is reported if a later line has
``db_password = part + rest``, while ``password = "changeme"`` yields no additional finding.
"""

import math
import re
from collections import Counter
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sort_array, struct, transform

from lanebook.llm.assignments import find_assignments
from lanebook.llm.tokens import text_udf

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "propagated")

_ASSIGN_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")
_MIN_VALUE_CHARS = 6

# Every finding requires one of these, so a vectorised search can filter out most prose up front.
_PREFILTER_PATTERN = f"[:=]|</|{_ACCESS_KEY_PATTERN.pattern}|{_HEX_PATTERN.pattern}"

# Confidence that a name ending in one of these words holds a secret.
_SENSITIVE_NAMES = (
    (1.0, r"password|passwd|passphrase|secret|(^| )(pwd|pass|pw)"),
    (
        1.0,
        r"(api|access|secret|private|signing|encryption|master|account|auth|app) ?key",
    ),
    (0.9, r"token|credentials?|authorization|bearer"),
    (0.6, r"(^| )(key|auth|salt|session|cookie|dsn|webhook)"),
)
_NAME_SUFFIX_PATTERN = (
    r"( (value|val|str|string|hex|base|b|raw|plain|prod|live|dev|old|new))*$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# False positives: placeholder values, and unquoted identifiers that are code rather than data.
_PLACEHOLDER_PATTERN = re.compile(
    r"change.?(me|it)|example|placeholder|redacted|dummy|your[ _-]|todo|x{5}|\*{3}|^<.*>$|^%\w*%?$"
    r"|^(none|null|nil|true|false|undefined|string|required|password|secret|token)$",
    re.IGNORECASE,
)
_IDENTIFIER_PATTERN = re.compile(
    r"[A-Za-z_]+(\.[A-Za-z_]\w*)+|[a-z]+(_[a-z]+)+|[A-Z]+(_[A-Z]+)+"
)
_CHARACTER_CLASSES = ("[a-z]", ".[A-Z]", "[0-9]", r"[^\w\s].")

_FINDINGS_SCHEMA = "findings array<struct<start long, kind_no int, end long, name string, score double>>"


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan the full text of each row for secrets, in a single pass with no shuffle.

    Returns ``doc_id`` and ``findings``, sorted by start offset and then in ``KINDS`` order. Each
    finding has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``name`` and ``score``:

    - ``assign``: a password, secret, token or API key, spanning its name and a value of six or more
      characters; ``access``: a cloud access key id; ``hex``: 24 or more lower-case hex digits.
      These score 1, and findings of the same kind never overlap.
    - ``literal``: a value assigned directly to the sensitive ``name``; ``propagated``: a value that
      reaches it through other variables. These are reported if they score at least ``min_score``.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows and null
    ids need no special handling. The secret values themselves are not returned.
    """

    def format_finding(finding: Column) -> Column:
        kind = lit(list(KINDS))[finding["kind_no"]].alias("kind")
        return struct(
            kind, *(finding[f].alias(f) for f in ("start", "end", "name", "score"))
        )

    candidates = text_udf(_scan_batch, _FINDINGS_SCHEMA)("text")["findings"]
    findings = F.filter(candidates, lambda finding: finding["score"] >= min_score)
    return docs.select(
        "doc_id", transform(sort_array(findings), format_finding).alias("findings")
    )


def _scan_batch(texts: list[bytes]) -> list[list]:
    prefilter_hits = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
    ).to_pylist()
    decoded = (
        text.decode(errors="replace") if hit else ""
        for text, hit in zip(texts, prefilter_hits)
    )
    return [
        [
            _scan_patterns(text) + _scan_literals(text) if text else []
            for text in decoded
        ]
    ]


def _scan_patterns(text: str) -> list[tuple]:
    assign_matches = (
        match
        for match in _ASSIGN_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_CHARS
    )
    matches_by_kind = (
        assign_matches,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_PATTERN.finditer(text),
    )
    return [
        (match.start(), kind_no, match.end(), None, 1.0)
        for kind_no, matches in enumerate(matches_by_kind)
        for match in matches
    ]


def _scan_literals(text: str) -> list[tuple]:
    """Score each literal by the most sensitive name it propagates to.

    A forward pass sums strength scores instead of concatenating strings. A backward pass then
    propagates the best score to the contributing literals. Both passes run in linear time.
    """

    def score_literal(literal: tuple[int, int, bool] | None) -> float:
        return (
            _score_literal_strength(text[literal[0] : literal[1]], literal[2])
            if literal
            else 0.0
        )

    assignments = find_assignments(text)
    # strengths[i][j] is the strength of assignment i's value from term j onwards.
    strengths, best_candidates = [], []
    for name, terms, tail_ref in assignments:
        suffix_sums, seen_refs = [
            strengths[tail_ref[0]][tail_ref[1]] if tail_ref else 0.0
        ], set()
        for literal, refs in reversed(terms):
            inherited_strength = sum(strengths[ref][0] for ref in set(refs) - seen_refs)
            seen_refs.update(refs)
            suffix_sums.append(
                min(1.0, suffix_sums[-1] + score_literal(literal) + inherited_strength)
            )
        strengths.append(suffix_sums[::-1])
        best_candidates.append(
            (_score_name_sensitivity(name) * suffix_sums[-1], "literal", name)
        )

    findings, tail_candidates = [], {}
    for index, (_, terms, tail_ref) in reversed(list(enumerate(assignments))):
        candidate = best_candidates[index]
        for term_no, (literal, refs) in enumerate(terms):
            candidate = max(
                candidate,
                tail_candidates.get((index, term_no), candidate),
                key=itemgetter(0),
            )
            score, kind, name = candidate
            for ref in refs:
                if score > best_candidates[ref][0]:
                    best_candidates[ref] = (score, "propagated", name)
            if score and score_literal(literal):
                findings.append(
                    (literal[0], KINDS.index(kind), literal[1], name, score)
                )
        if tail_ref:
            tail_candidates[tail_ref] = max(
                candidate, tail_candidates.get(tail_ref, candidate), key=itemgetter(0)
            )
    return findings


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD_PATTERN.findall(name)[-8:]).lower()
    scores = (
        score
        for score, pattern in _SENSITIVE_NAMES
        if re.search(f"({pattern}){_NAME_SUFFIX_PATTERN}", words)
    )
    return next(scores, 0.0)


def _score_literal_strength(value: str, is_quoted: bool) -> float:
    """Score a literal from 0 to 1 by total entropy and character classes. Placeholders score 0."""
    if _PLACEHOLDER_PATTERN.search(value) or (
        not is_quoted and _IDENTIFIER_PATTERN.fullmatch(value)
    ):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    n_classes = sum(bool(re.search(pattern, value)) for pattern in _CHARACTER_CLASSES)
    if " " in value:
        plausibility = 0.4
    else:
        plausibility = 1.0 if n_classes > 1 else 0.7 if is_quoted else 0.4
    return min(1.0, entropy_bits / 32) * plausibility
