"""Compare benchmark window matching with a brute-force reference. Benchmark items are synthetic."""

import random
import re
import string

import pytest

from lanebook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    prose,
    with_colliding_columns,
)
from tests.support import sort_rows, collect_rows, table, collect_values

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEM = " ".join(f"w{n}" for n in range(30))


def make_benchmark(spark, items):
    return with_colliding_columns(table(spark, "item_id long, text string", items))


def split(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
        )
    )


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        size = min(len(item), 10)
        windows = {item[pos : pos + size] for pos in range(len(item) - size + 1)}
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in windows
        ):
            hit_positions.update(range(pos, pos + size))
            item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("routes", ["spark", "as_if_large"])
def test_contamination_matches_brute_force(spark, request, routes):
    request.getfixturevalue(routes)
    rng, item_words = random.Random(5), ITEM.split()

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices("ab", k=n_words))

    items = [
        (1, ITEM),
        (1, ITEM),
        (2, ITEM[:60]),
        (3, "Élan vital"),
        (4, "Solo"),
        (5, "p q r s t"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, "no id"),
        *((10 + n, make_random_text(12)) for n in range(20)),
    ]
    texts = [
        f"{prose(1, 30_000)} {ITEM.upper().replace(' ', '_, ')}",
        " ".join(item_words[:9] + item_words[10:19]),
        " ".join(item_words[20:] + item_words[:10]),
        "élan vital, ÉLAN VITAL; solos\0solo",
        "q r s t p q r s",
        "with no id",
        *(make_random_text(n) for n in range(0, 120, 6)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), *[(None, ITEM)] * 2]
    result = find_contamination(make_corpus(spark, rows), make_benchmark(spark, items))
    assert collect_rows(result, "doc_id", "n_words", "n_hit", "item_ids") == sort_rows(
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows
    )
    assert collect_rows(result.filter("doc_id IN (2, 3)"), "spans") == [
        ([(0, 20)],),
        ([(2, 4), (5, 6)],),
    ]


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    window = ITEM.split()[:10]
    edit_positions = [{pos} for pos in range(10)] + [{2, 6}]
    texts = (
        " ".join("x" if pos in edits else w for pos, w in enumerate(window))
        for edits in edit_positions
    )
    docs = make_corpus(spark, enumerate(texts))
    benchmark = make_benchmark(spark, [(1, " ".join(window))])
    decontaminated = drop_contaminated(
        docs, benchmark, shingle_words=2, containment=7 / 9
    )
    assert decontaminated.columns == docs.columns
    assert collect_values(decontaminated, "doc_id") == [10]


def test_empty_benchmark_or_corpus_has_no_hits(spark):
    docs = make_corpus(spark, [(1, ITEM)])
    benchmark = make_benchmark(spark, [(1, ITEM)])
    result = find_contamination(docs, make_benchmark(spark, []))
    assert collect_rows(result.drop("doc")) == [(1, 30, 0, [], [])]
    assert collect_rows(find_contamination(make_corpus(spark, []), benchmark)) == []
