"""Compare the suffix array and line deduplication with brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from lanebook.llm.line_runs import (
    MIN_FREQUENCY,
    deduplicate_lines,
    delete_repeated_runs,
)
from lanebook.llm.suffix_array import (
    match_earlier_suffixes,
    rank_suffixes,
    build_suffix_array,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose
from tests.support import sort_rows, collect_rows, table


def longest_previous_factors(sequences: list[list]) -> dict[tuple[int, int], int]:
    """Map each suffix's (sequence, position) to its longest common prefix length with any earlier suffix."""
    suffixes = {
        (doc, pos): seq[pos:]
        for doc, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    return {
        loc: max(
            (
                len(commonprefix([suffix, other]))
                for other_loc, other in suffixes.items()
                if other_loc < loc
            ),
            default=0,
        )
        for loc, suffix in suffixes.items()
    }


@pytest.mark.parametrize("head_symbols", [2, 32])
def test_suffix_order_lcp_and_previous_factors_match_brute_force(spark, head_symbols):
    rng = random.Random(2)
    sequences = [
        rng.choices([1, 2, 3], [5, 2, 1], k=rng.randint(1, 14)) for _ in range(25)
    ]
    sequences += [[1] * 21, [1, 2] * 8 + [3], [1, 2] * 8, sequences[3]]
    suffixes = {
        (doc, pos): tuple(seq[pos:])
        for doc, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    rows = [(*loc, suffix[0]) for loc, suffix in suffixes.items()]
    ranked = rank_suffixes(
        table(spark, "doc int, position int, symbol long", rows), head_symbols
    )

    entries, n_entries = build_suffix_array(ranked)
    sorted_suffixes = sorted(set(suffixes.values()))
    first_occurrence = {suffix: loc for loc, suffix in reversed(suffixes.items())}
    assert n_entries == len(sorted_suffixes)
    assert collect_rows(entries) == [
        (rank, *first_occurrence[suffix], len(commonprefix([previous, suffix])))
        for rank, (previous, suffix) in enumerate(
            zip([(), *sorted_suffixes], sorted_suffixes), start=1
        )
    ]
    matches = match_earlier_suffixes(ranked, entries, n_entries, slice_entries=6)
    assert collect_rows(matches, "doc", "position", "matched") == [
        (*loc, length) for loc, length in longest_previous_factors(sequences).items()
    ]


def test_removes_later_duplicates_of_runs_meeting_minimum_length(spark, as_if_large):
    rng = random.Random(3)
    shared_lines = ["}", "ab", "cde", "x" * 9, "y" * 12]
    documents = [
        [
            rng.choice([*shared_lines, f"once {doc_id} {pos}"])
            for pos in range(rng.randint(1, 12))
        ]
        for doc_id in range(40)
    ]
    documents += [documents[5]] * 10
    deleted = {
        (doc_id, pos + offset)
        for (doc_id, pos), length in longest_previous_factors(documents).items()
        if length >= 2 and len("".join(documents[doc_id][pos : pos + length])) >= 12
        for offset in range(length)
    }
    pair_counts = Counter(pair for lines in documents for pair in zip(lines, lines[1:]))
    deleted |= {
        (doc_id, pos + offset)
        for (doc_id, pos), length in longest_previous_factors(documents).items()
        if length >= 2
        and pair_counts[tuple(documents[doc_id][pos : pos + 2])] >= MIN_FREQUENCY
        for offset in range(2)
    }
    docs = make_corpus(spark, enumerate(map("\n".join, documents)))
    assert collect_rows(
        deduplicate_lines(docs, min_chars=12, min_lines=2), "doc_id", "text"
    ) == [
        (
            doc_id,
            "\n".join(
                line for pos, line in enumerate(lines) if (doc_id, pos) not in deleted
            ),
        )
        for doc_id, lines in enumerate(documents)
    ]


def test_removes_later_duplicates_of_frequent_short_lines(spark):
    long_line = prose(1, 20)
    rows = [
        (doc_id, f"own {doc_id}\nShare\nend {doc_id}" + "\nYes." * (doc_id < 9))
        for doc_id in range(10)
    ]
    expected = [
        rows[0],
        *((doc_id, text.replace("Share\n", "")) for doc_id, text in rows[1:]),
    ]
    rows += [(doc_id, f"{long_line}\nShare\nBye\nown {doc_id}") for doc_id in (10, 11)]
    expected += [(10, f"{long_line}\nBye\nown 10"), (11, "own 11")]
    duplicate_rows = [(12, "No.\nown 12\nNo.")] * 10
    deduplicated = deduplicate_lines(make_corpus(spark, rows + duplicate_rows))
    assert collect_rows(deduplicated, "doc_id", "text") == expected + duplicate_rows


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    first_line = prose(1, 20)
    second_line = prose(2, 20)
    edge_cases = make_edge_case_rows()
    unchanged_rows = [(1, f"{first_line}\n{second_line}\n}}"), *edge_cases]
    docs = make_corpus(
        spark,
        [
            *unchanged_rows,
            (2, f"own\n\n  {first_line}\r\n\n{second_line}\n}}\nmore\n}}\n"),
            (3, f"\n{second_line}\n"),
            (9999, f"{dict(edge_cases)[9004]}\nthe end"),
        ],
    )
    deduplicated = delete_repeated_runs(docs)
    assert deduplicated.columns == docs.columns
    expected = [*unchanged_rows, (2, "own\n\nmore\n}\n"), (9999, "the end")]
    assert collect_rows(deduplicated, "doc_id", "text") == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(deduplicate_lines(make_corpus(spark, []))) == []
