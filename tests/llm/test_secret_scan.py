"""Tests for secret scanning. All credentials, accounts and hosts are fake."""

import hashlib
import random
import re

from bistrolake.llm.queries import secret_scan
from bistrolake.llm.secret_scan import extract_credential_parts, scan_secrets
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    get_query_plan,
    with_clashing_columns,
)
from tests.support import write_input_tables, collect_sorted

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "NotReal/0" * 4 + "Zz09"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def scan_texts(*texts: str, **kwargs) -> list[list[tuple]]:
    result = sorted(scan_secrets(documents(enumerate(texts)), **kwargs).collect())
    return [
        [
            (finding.kind, row.text[finding.start : finding.end], *finding.linked_roles)
            for finding in row.findings
        ]
        for row in result
    ]


def test_strong_findings_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "password",
        "API_KEY",
        "Token",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\n\n",
        "😀",
        "é",
        "AKIA",
        "ſecret",
    ]
    fragments += ["0123abcd", "deadbeef", "EXAMPLE", "x", "token=", "passwd='"]
    texts = [None, "", *("".join(rng.choices(fragments, k=60)) for _ in range(400))]
    result = sorted(
        secret_scan(
            spark, write_input_tables(tmp_path, documents=enumerate(texts))
        ).collect()
    )
    assert all(sum(row[f"n_{kind}"] for row in result) for kind, *_ in STRONG_RULES)
    for row, text in zip(result, texts, strict=True):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                STRONG_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span[2] for span in spans]
        assert list(row[1:4]) == [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_weak_matches_require_nearby_complementary_credential_part():
    assert scan_texts(
        "password=hunter2",
        "user=ana host=db.example",
        "password=hunter2 pwd=hunter3",
        f"checksum {FAKE_SECRET_KEY}",
        f"user={FAKE_SECRET_KEY.replace('/', '-')}",
        "😀 user=ana\npassword=hunter2\nhost=db.example:5432",
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}",
        "see postgres://ana:hunter2@db.example/sales",
    ) == [
        [],
        [],
        [],
        [],
        [],
        [
            ("account", "user=ana", "secret"),
            ("short_assign", "password=hunter2", "endpoint", "identifier"),
            ("endpoint", "host=db.example:5432", "secret"),
        ],
        [
            ("access", FAKE_ACCESS_KEY, "secret"),
            ("opaque", FAKE_SECRET_KEY, "identifier"),
        ],
        [
            ("endpoint", "postgres://ana:hunter2@db.example", "secret"),
            ("url_login", "ana:hunter2", "endpoint"),
        ],
    ]


def test_linking_respects_scope_boundaries_and_max_distance():
    separators = [" " * 20, " " * 21, "\n", "\n \r\n", "\n[other]\n", "\n---\n"]
    texts = [
        f"{' ' * offset}user=ana{separator}password=hunter2"
        for separator in separators
        for offset in (0, 13)
    ]
    assert [len(findings) for findings in scan_texts(*texts, reach=20)] == [
        2,
        2,
        0,
        0,
        2,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_scans_very_long_text_with_many_findings():
    [findings] = scan_texts("é user=ana password=hunter2 " * 20_000)
    assert (
        findings
        == [
            ("account", "user=ana", "secret"),
            ("short_assign", "password=hunter2", "identifier"),
        ]
        * 20_000
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, f"é {FAKE_ACCESS_KEY}"),
        (None, FAKE_ACCESS_KEY),
        (2, None),
    ]
    result = scan_secrets(with_clashing_columns(documents(rows), "findings"))
    assert collect_sorted(result, "doc_id", "findings.start") == [
        (1, [0]),
        (1, [0]),
        (1, [2]),
        (2, []),
        (None, [0]),
    ]
    assert_clashing_columns_survive(result)
    assert scan_texts() == []


def test_query_plans_contain_no_python_udfs(capsys):
    docs = documents([(1, FAKE_ACCESS_KEY)])
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(extract_credential_parts(docs), capsys)
        + get_query_plan(scan_secrets(docs), capsys),
    )
