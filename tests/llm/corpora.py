"""Small test corpora. All words, languages and corrupted texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "ou eau que ier ment é è le la ç".split(),
    "cc": "sch ung keit ei ä ö ge ver zu ch".split(),
    "dd": "ко ло ст ра ни ве то ый ая щи".split(),
}

# Column names that operators use internally, including case variants.
COLLIDING_COLUMN_NAMES = (
    "doc found Found_ key use size score position line lines runs node label words start count "
    "digest host element epoch_ sketch language offset weight"
).split()


def prose(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, n_words).split()
    return (
        " | ".join(words),
        " ".join(f"{word}{'#$%&*'[len(word) % 5] * 3}" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:5] for _ in range(n_words // 5)),
    )[seed % 4]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null ids, and duplicate ids and rows."""
    duplicate_row = (first_id + 5, prose(-200_001, 60))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\r\n"),
        (first_id + 3, "12 ... \0 🔧"),
        (
            first_id + 4,
            "\n".join(prose(-100_000 - line_no, 100) for line_no in range(600)),
        ),
        duplicate_row,
        duplicate_row,
        (first_id + 5, prose(-200_002, 60)),
        (None, prose(-200_003, 60)),
        (None, None),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def make_corpus(spark, rows, extra_schema: str = "") -> DataFrame:
    """Build a DataFrame of (doc_id, text, ...) rows, with extra columns to test name collisions."""
    return with_colliding_columns(
        table(spark, f"doc_id long, text string{extra_schema}", rows)
    )
