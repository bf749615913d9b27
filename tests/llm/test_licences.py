"""Tests for licence scanning. All copyright holders are fictitious."""

import textwrap
from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import pytest

from lanebook.llm.licence_catalogue import build_standard_catalogue
from lanebook.llm.licences import scan_licences
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose
from tests.support import collect_rows, table


def read_licence_text(name: str) -> str:
    return (
        (files("lanebook.llm") / "licence_texts" / f"{name}.txt")
        .read_text()
        .split("\n\n", 1)[1]
    )


MIT = read_licence_text("MIT")
BSD = read_licence_text("BSD-3-Clause")
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
NOTICE = "Copyright (c) 2021 Made Up Ltd."
BULLETED_BSD = BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii.")

# Maps each input text to its expected (licence, scope, position) matches.
CASES = {
    f"MIT License\n\n{NOTICE}\n\n{MIT}": [("MIT", "text", 0)],
    f"© 1999 Nobody\r\n{MIT.upper()}".replace("LICENSE", "LICENCE"): [
        ("MIT", "text", 0)
    ],
    textwrap.indent(textwrap.fill(MIT.replace(" and ", " & "), 31), " * "): [
        ("MIT", "text", 0)
    ],
    f"{NOTICE}\nAll rights reserved.\n{BULLETED_BSD.replace('HOLDER', 'OWNER')}": [
        ("BSD-3-Clause", "text", 0)
    ],
    f"{prose(1, 20)}\n\n{textwrap.fill(MIT)}\n\n{prose(2, 20)}": [
        ("MIT", "paragraph", 1)
    ],
    MIT.replace("free of charge", "for a fee"): [],
    f"{MIT}\nIt may not be used on Sundays.": [],
    f"{prose(3, 20)}\n// released under the “MIT licence”\nLicensed under CC BY-NC 4.0.": [
        ("CC-BY-NC-4.0", "line", 2),
        ("MIT", "line", 1),
    ],
    "# SPDX-License-Identifier: Apache-2.0\n": [("Apache-2.0", "text", 0)],
    f"{prose(4, 20)}\nAll rights reserved.": [("LicenseRef-Proprietary", "line", 1)],
    "This is not released under the MIT License.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_corpus(
        spark, [*enumerate(CASES), *make_edge_case_rows(), (None, MIT), (None, MIT)]
    )
    return scan_licences(docs, build_standard_catalogue(spark)).collect()


@pytest.mark.parametrize("doc_id", range(len(CASES)))
def test_matching_ignores_only_cosmetic_differences(scanned, doc_id):
    (row,) = (row for row in scanned if row.doc_id == doc_id)
    assert [(m.licence, m.scope, m.position) for m in row.matches] == [*CASES.values()][
        doc_id
    ]


def test_returns_one_result_per_edge_case_row(scanned):
    edge_cases = [row for row in scanned if row.doc_id is None or row.doc_id >= 9000]
    assert sorted(len(row.matches) for row in edge_cases) == [0] * len(
        make_edge_case_rows()
    ) + [1, 1]
    assert sum(row.digest is None for row in edge_cases) == 4


def test_supports_custom_and_empty_catalogues(spark):
    def make_catalogue(rows):
        return table(spark, "licence string, category string, text string", rows)

    docs = make_corpus(spark, [(1, "Do as you like!")])
    duplicate_rows = [("A", "free", "do as you like")] * 2
    custom_catalogue = make_catalogue(
        [*duplicate_rows, ("B", None, "DO AS YOU LIKE"), ("C", "", None)]
    )
    assert collect_rows(scan_licences(docs, custom_catalogue), "matches.licence") == [
        (["A", "B"],)
    ]
    digest = sha256(b"doasyoulike").hexdigest()
    assert collect_rows(scan_licences(docs, make_catalogue([]))) == [(1, digest, [])]
    assert collect_rows(scan_licences(make_corpus(spark, []), custom_catalogue)) == []


def test_catalogue_accepts_digest_instead_of_text(spark):
    rows = [
        ("A", "free", None, sha256(b"doasyoulike").hexdigest()),
        ("B", "free", "Be kind", None),
    ]
    catalogue = table(
        spark, "licence string, category string, text string, digest string", rows
    )
    docs = make_corpus(
        spark, [(1, "Do as you like!"), (2, "be kind."), (3, "Do as I like!")]
    )
    actual = collect_rows(scan_licences(docs, catalogue), "doc_id", "matches.licence")
    assert actual == [(1, ["A"]), (2, ["B"]), (3, [])]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the system's licence files"
)
def test_matches_long_licences_by_digest(spark):
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1"
    cases = []
    for name in (*names.split(), "MPL-2.0"):
        text, licence = (SYSTEM_LICENCES / name).read_text(), (
            name if "." in name else f"{name}.0"
        )
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(f"{NOTICE}\n\n{text}", "# ").replace(
            "icense", "icence"
        )
        cases += [
            (variant, [licence])
            for variant in (text, terms, commented.replace("\n", "\r\n"))
        ]
        cases.append((text.replace(" not ", " ", 1), []))
    docs = make_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    rows = (
        scan_licences(docs, build_standard_catalogue(spark)).orderBy("doc_id").collect()
    )
    full_text_matches = [
        [match.licence for match in row.matches if match.scope == "text"]
        for row in rows
    ]
    assert full_text_matches == [licences for _, licences in cases]
