"""Tests for secret detection and redaction. All credentials, names and hosts are synthetic."""

import hashlib
import random
import re

from tests.llm.support import (
    make_documents_df,
    generate_text,
    has_python_operator,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows
from trendloom.llm import queries
from trendloom.llm.secret_scan import find_secrets, redact_secrets

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "MadeUp0ForTests1" * 2
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(detector_index == i for _, detector_index, _ in spans)
        for i in range(len(REFERENCE_DETECTORS))
    ]
    labels = [label for *_, label in spans]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(labels).encode()).hexdigest(),
    ), labels


def test_strong_findings_match_reference_scan(spark, data_root, tmp_path, capsys):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "ſecret",
        "api_key",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "😀",
        "\n",
        "AKIA",
        ACCESS,
        HEX[:12],
        "user",
    ]
    texts = [None, "", "secret=token: abcdefgh", f"é token={HEX}; " * 20_000]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = sorted(
        [
            *read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text"),
            *enumerate(texts, start=1_000),
        ]
    )
    report_df = queries.secret_report(spark, write_corpus(tmp_path, documents=rows))
    actual = collect_sorted_rows(report_df)
    assert len(actual) == len(rows) and not has_python_operator(report_df, capsys)
    for (*summary, spans), row in zip(actual, rows):
        expected, labels = reference_report(*row)
        assert tuple(summary) == expected
        assert [
            span
            for span in spans.split(",")
            if span.partition(":")[0] in REFERENCE_DETECTORS
        ] == labels


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    report_df = queries.secret_report(
        spark, write_corpus(tmp_path, documents=[(1, f"😀 my_Token = '{HEX}'")])
    )
    spans = "assign:5:46,hex:14:46"
    assert collect_sorted_rows(report_df) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]


def test_weak_findings_require_nearby_complementary_finding(spark):
    cases = {
        "user=ann pwd=x1": ["ann", "x1"],
        "pwd=x1 pin=22": [],
        "user=ann host=db.test": [],
        f"checksum {OPAQUE}": [],
        f"{ACCESS} {OPAQUE}": [ACCESS, OPAQUE],
        f"host: db.test\ntoken: {OPAQUE}": ["db.test", OPAQUE],
        "db://ann:x1@db.test:5432/main": ["ann", "x1", "db.test:5432"],
        "see https://db.test/page and ann@mail.test": [],
        "user=ann\n \npassword=x1": [],
        "[one]\nuser=ann\n[two]\npassword=x1": [],
        f"user=ann{'password=':>200}x1": ["ann", "x1"],
        f"password=x1{'user=':>201}ann": [],
    }
    texts = list(cases)
    findings = collect_sorted_rows(
        find_secrets(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "start",
        "end",
    )
    assert {
        text: [
            text[start:end] for doc_id, start, end in findings if texts[doc_id] == text
        ]
        for text in texts
    } == cases


def test_redaction_preserves_all_rows_and_columns(spark):
    clean_text = generate_text(0, 200_000)
    cases = [
        (None, f"a {HEX}", "a #"),
        (None, f"{HEX} b", "# b"),
        (
            1,
            f"\ufeff😀 token = '{HEX}\ufeff' and user=ann",
            "\ufeff😀 token = '#\ufeff' and user=#",
        ),
        (2, f"{ACCESS}{HEX}", "#"),
        (2, f"{ACCESS}{HEX}", "#"),
        (3, None, None),
        (4, "", ""),
        (5, clean_text, clean_text),
        (6, "é user=ann pwd=x1;" * 10_000, "é user=# pwd=#;" * 10_000),
    ]
    conflicting_columns = ("start", "starts", "text_hash", "kind", "a.b")
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]), *conflicting_columns
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [(doc_id, masked) for doc_id, _, masked in cases]),
        *conflicting_columns,
    )
    redacted_df = redact_secrets(docs, placeholder="#")
    assert redacted_df.columns == docs.columns and collect_sorted_rows(
        redacted_df
    ) == collect_sorted_rows(expected_df)


def test_updates_length_only_for_redacted_text(spark):
    docs = make_documents_df(spark, [(1, f"a {HEX}"), (2, "clean")]).selectExpr(
        "*", "-1 AS n"
    )
    assert collect_sorted_rows(redact_secrets(docs, placeholder="#", length="n")) == [
        (1, "a #", 3),
        (2, "clean", -1),
    ]


def test_empty_input_returns_no_documents(spark):
    assert collect_sorted_rows(redact_secrets(make_documents_df(spark, []))) == []
