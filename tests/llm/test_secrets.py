"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import pytest

from lanebook.llm.secrets import PATTERN_KINDS, scan_secrets
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose
from tests.support import collect_rows

SECRET_VALUE = "k3J9!xQ2vLp7"
ACCESS_KEY = "AKIA" + "MADEUP42" * 2

# Maps each input text to the (kind, name, literal) findings the lexer must add to the regex matches.
CASES = {
    f'db_password = "{SECRET_VALUE}"': [("literal", "db_password", SECRET_VALUE)],
    f'{{"user": "kim", "clientSecret": "{SECRET_VALUE}"}}': [
        ("literal", "clientSecret", SECRET_VALUE)
    ],
    f"🔧\nexport AWS_SECRET_ACCESS_KEY={SECRET_VALUE}\n": [
        ("literal", "AWS_SECRET_ACCESS_KEY", SECRET_VALUE)
    ],
    f"smtp:\n  pass: {SECRET_VALUE} # rotated": [("literal", "pass", SECRET_VALUE)],
    f"<db><passphrase>{SECRET_VALUE}</passphrase></db>": [
        ("literal", "passphrase", SECRET_VALUE)
    ],
    f"signing_key: bytes = b'{SECRET_VALUE}'": [
        ("literal", "signing_key", SECRET_VALUE)
    ],
    f"$c['authToken'] => '{SECRET_VALUE}';": [("literal", "authToken", SECRET_VALUE)],
    f"note: pwd := `{SECRET_VALUE}`": [("literal", "pwd", SECRET_VALUE)],
    f"run --api-key={SECRET_VALUE}": [("literal", "api-key", SECRET_VALUE)],
    f"url = https://made.up/?user=kim&passwd={SECRET_VALUE}": [
        ("literal", "passwd", SECRET_VALUE)
    ],
    f'dsn = "Server=db;Pwd={SECRET_VALUE};"': [
        ("literal", "dsn", f"Server=db;Pwd={SECRET_VALUE};"),
        ("literal", "Pwd", SECRET_VALUE),
    ],
    'a = "k3J9!x"\nb = a + "Q2"\nconnect(password=b + "vLp7")': [
        ("propagated", "password", "k3J9!x"),
        ("propagated", "password", "Q2"),
        ("literal", "password", "vLp7"),
    ],
    f'PART={SECRET_VALUE}\nTOKEN="${{PART}}"': [("propagated", "TOKEN", SECRET_VALUE)],
    f'a = "{SECRET_VALUE}"\na = read()\npassword = a': [],
    f'a=b=connect(pwd="{SECRET_VALUE}")': [("literal", "pwd", SECRET_VALUE)],
    f'title = "{SECRET_VALUE}"; password_hint = "{SECRET_VALUE}"; if password == "{SECRET_VALUE}": pass': [],
    'password = "changeme"\nsecret = os.environ["KEY"]\ntoken = self.next_token\npwd = ""': [],
    "The secret: patience, and the key: practice.": [],
    f"""run: "db_password = 'ab' + '{SECRET_VALUE}'"\n""": [
        ("literal", "db_password", "ab"),
        ("literal", "db_password", SECRET_VALUE),
    ],
    f'script = """\npart = "{SECRET_VALUE}"\npwd = "ab" + part\n"""': [
        ("propagated", "pwd", SECRET_VALUE),
        ("literal", "pwd", "ab"),
    ],
    f"""run = "pwd = '{SECRET_VALUE}' + " + suffix + "Zq81!w";""": [
        ("literal", "pwd", SECRET_VALUE)
    ],
    f'a="Zq81!w" + pwd=1 + "{SECRET_VALUE}"': [("literal", "pwd", SECRET_VALUE)],
}


def reference_pattern_matches(text: str) -> list[tuple]:
    name_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        rf"""(?ai){name_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = ((assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(PATTERN_KINDS[kind_index], start, end) for start, kind_index, end in spans]


def collect_findings(spark, texts) -> list[list]:
    return [
        findings
        for _, findings in collect_rows(
            scan_secrets(make_corpus(spark, enumerate(texts)))
        )
    ]


@pytest.fixture(scope="module")
def findings_of(spark):
    return dict(zip(CASES, collect_findings(spark, CASES), strict=True))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_literals_assigned_or_propagated_to_sensitive_names(findings_of, text):
    lexer_findings = (f for f in findings_of[text] if f.kind not in PATTERN_KINDS)
    assert [(f.kind, f.name, text[f.start : f.end]) for f in lexer_findings] == CASES[
        text
    ]


def test_pattern_findings_match_reference_regex_search(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "é🔧",
        "AKIA",
        "\n",
    ]
    fragments += [ACCESS_KEY, "0123456789ab"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    for text, findings in zip(texts, collect_findings(spark, texts), strict=True):
        assert [
            f[:3] for f in findings if f.kind in PATTERN_KINDS
        ] == reference_pattern_matches(text)


def test_long_and_adversarial_texts_are_fully_scanned(spark):
    doubling_chain = "\n".join(f"v{n + 1} = v{n} + v{n}" for n in range(5000))
    prefixes = [
        prose(1, 100_000),
        "z" * 300_000,
        "a=" * 100_000,
        'a="""' * 50_001,
        "<a>" * 100_000,
    ]
    prefixes += ["a=1 + " * 50_000 + "1", "a=bcdefghijklmnopqrs+" * 50_000 + "call()"]
    prefixes += ['run: "' + "a=1 + " * 50_000 + '1"']
    texts = [f'v0 = "{SECRET_VALUE}"\n{doubling_chain}\nsecret = v5000']
    texts += [f"{prefix}\n{ACCESS_KEY}" for prefix in prefixes]
    kinds = [
        [finding.kind for finding in findings]
        for findings in collect_findings(spark, texts)
    ]
    assert kinds == [["propagated"], *[["access"]] * len(prefixes)]


def test_edge_case_rows_and_empty_corpus_have_no_findings(spark):
    assert collect_rows(
        scan_secrets(make_corpus(spark, make_edge_case_rows())), "findings"
    ) == [([],)] * len(make_edge_case_rows())
    assert collect_rows(scan_secrets(make_corpus(spark, []))) == []
