"""Text normalisation and fingerprint keys for matching spelling variants."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    decode,
    floor,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
)

_WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# Unicode defines Hangul syllable decomposition algorithmically rather than by lookup table.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_TAIL = 0x11A7
_VOWELS, _TAILS = 21, 28


def fold(text: Column) -> Column:
    """Lowercase, decompose (NFD) and keep only letters, decimal digits and whitespace."""
    # Only sigma has context-sensitive lowercasing. Using the translation table for everything else
    # avoids the seconds that Spark's lower() takes to initialise on each executor.
    sigma_lowered = when(text.contains("Σ"), lower(text)).otherwise(text)
    translated = translate(sigma_lowered, *_build_translation_table())
    return regexp_replace(
        _decompose_hangul(translated, text),
        rf"[^\p{{L}}\p{{Nd}}{_WHITE_SPACE_PATTERN}]+",
        "",
    )


def token_key(folded: Column) -> Column:
    """Join the sorted, distinct tokens of folded text with spaces; null if there are none.

    The key is insensitive to case, accents, punctuation, word order and repeated words.
    """
    tokens = array_remove(split(folded, f"{_WHITE_SPACE_PATTERN}+"), "")
    return nullif(array_join(sort_array(array_distinct(tokens)), " "), lit(""))


def ngram_key(folded: Column, n: int = 2) -> Column:
    """Concatenate the sorted, distinct character n-grams of folded text; null if it is too short.

    Whitespace is ignored, so spellings that differ in spacing or hyphens share the key.
    """
    compact = regexp_replace(folded, f"{_WHITE_SPACE_PATTERN}+", "")
    ngrams = regexp_extract_all(compact, lit(f"(?=(.{{{n}}}))."))
    return nullif(array_join(sort_array(array_distinct(ngrams)), ""), lit(""))


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments mapping uppercase and composed letters to their lowercase base.

    Spark has no Unicode normalisation. Folding drops combining marks anyway, and outside Hangul a
    decomposition contains at most one letter, so a per-character mapping is equivalent.
    """
    char_to_base = {}
    for char in filter(str.isalpha, map(chr, range(sys.maxunicode + 1))):
        letters = "".join(
            filter(str.isalpha, unicodedata.normalize("NFD", char.lower()))
        )
        if len(letters) == 1 and letters != char:
            char_to_base[char] = letters
    return "".join(char_to_base), "".join(char_to_base.values())


def _decompose_hangul(text: Column, original: Column) -> Column:
    """Decompose the Hangul syllables in ``text`` into jamo, if ``original`` contains any."""

    def decode_code_point(code_point: Column) -> Column:
        return decode(unhex(F.hex(code_point)), "UTF-16BE")

    def decompose(char: Column) -> Column:
        index = F.ascii(char) - _HANGUL_SYLLABLES.start
        tail = index % _TAILS
        jamo = concat_ws(
            "",
            decode_code_point(floor(index / (_VOWELS * _TAILS)) + _FIRST_LEAD),
            decode_code_point(floor(index / _TAILS) % _VOWELS + _FIRST_VOWEL),
            when(tail > 0, decode_code_point(tail + _NO_TAIL)),
        )
        return when(index.between(0, len(_HANGUL_SYLLABLES) - 1), jamo).otherwise(char)

    chars = regexp_extract_all(text, lit("(?s)(.)"))
    has_syllable = original.rlike(
        f"[{chr(_HANGUL_SYLLABLES[0])}-{chr(_HANGUL_SYLLABLES[-1])}]"
    )
    return when(has_syllable, array_join(transform(chars, decompose), "")).otherwise(
        text
    )
