import sys
import unicodedata
from datetime import date

from pyspark.sql.functions import col

from lanebook.functions.casts import to_day, to_integer
from lanebook.functions.numbers import format_percent
from lanebook.functions.spelling import fold, ngram_key, token_key
from lanebook.functions.text import is_blank, named, split_on, strip, token_set
from tests.support import collect_rows, table


def assert_column_function(spark, function, expected: dict) -> None:
    input_df = table(spark, "text string", list(expected))
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


def test_only_null_and_empty_are_blank(spark):
    assert_column_function(
        spark, is_blank, {None: True, "": True, " ": False, "-": False}
    )


def test_strip_trims_only_unicode_whitespace(spark):
    unchanged = "\x1fa\N{ZERO WIDTH SPACE}"
    padded = "\t\N{NO-BREAK SPACE}a b\N{IDEOGRAPHIC SPACE}\x85\n"
    assert_column_function(
        spark,
        strip,
        {padded: "a b", " ": "", unchanged: unchanged, "àÅ": "àÅ", None: None},
    )


def test_split_uses_literal_separator_and_keeps_empty_strings(spark):
    assert_column_function(
        spark, lambda text: split_on(text, "|"), {"a||b|": ["a", "", "b", ""], "": [""]}
    )


def test_token_set_drops_empty_and_duplicate_tokens(spark):
    assert_column_function(
        spark,
        lambda text: token_set(text, ";"),
        {"a; a;;B": ["a", "B"], ";": [], None: None},
    )


def test_named_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(named("a.`b")).columns == ["a.`b"]


def test_integer_parsing_is_strict(spark):
    invalid_inputs = dict.fromkeys(
        ["2011.0", "+1", " 1", "1\n", "", "-", "٣", "2147483648"]
    )
    assert_column_function(
        spark,
        lambda text: to_integer(text, "int"),
        {"007": 7, "-2147483648": -(2**31), **invalid_inputs},
    )


def test_date_parsing_is_strict(spark):
    invalid_inputs = [
        "2023-02-29",
        "2023-1-01",
        "2023-05",
        "2023-01-01 00:00",
        "0000-01-01",
        "01.02.2023",
    ]
    assert_column_function(
        spark,
        to_day,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = [
        (0, 0, None),
        (1, 1, "100.0%"),
        (1, 16, "6.2%"),
        (3, 16, "18.8%"),
        (57, 2000, "2.8%"),
    ]
    counts_df = table(spark, "part long, whole long", [case[:2] for case in cases])
    assert (
        collect_rows(
            counts_df.withColumn(
                "label", format_percent(counts_df.part, counts_df.whole)
            )
        )
        == cases
    )


def test_fold_matches_unicode_decomposition(spark):
    def reference_fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            c for c in decomposed if c.isalpha() or c.isdecimal() or c.isspace()
        )

    chars = map(chr, range(sys.maxunicode + 1))
    composed = [
        c for c in chars if unicodedata.normalize("NFD", c) != c and not c.isspace()
    ]
    uppercase = filter(str.isupper, map(chr, range(0x2C00)))
    words = [
        "Äb-c 7",
        "ØŁß",
        "ΣΟΦΟΣ Σ",
        "A\N{COMBINING DIAERESIS}",
        "현대 i30🔧",
        "½²",
        "𐐀",
    ]
    texts = [*composed, *uppercase, *words]
    assert_column_function(spark, fold, {text: reference_fold(text) for text in texts})


def test_token_key_ignores_order_and_duplicates(spark):
    expected_keys = {"Äb-c 7": "7 abc", "7\tABC abc": "7 abc", " - ": None}
    assert_column_function(spark, lambda text: token_key(fold(text)), expected_keys)


def test_ngram_key_ignores_whitespace(spark):
    expected_keys = {
        "Ba nana": "anbana",
        "BANÄNA": "anbana",
        "a-": None,
        "𠀀𠀁𠀀": "𠀀𠀁𠀁𠀀",
    }
    assert_column_function(spark, lambda text: ngram_key(fold(text)), expected_keys)
    assert_column_function(
        spark, lambda text: ngram_key(fold(text), n=3), {"ab cd": "abcbcd", "ab": None}
    )
