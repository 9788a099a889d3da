import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    sort_rows,
    edge_case_documents,
)
from tests.support.compare import to_sorted_tuples
from touchline.llm.credentials import find_credentials, redact_findings
from touchline.llm.queries import credential_findings

# All credentials, accounts and hosts in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "MadeUpForTests0123456789/NotARealSecretX"
ENDPOINT = "https://db.example.test:8443"

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def expected_strong_spans(text):
    findings = [
        (match.start(), 0, "assign", match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    for rank, (kind, pattern, min_length) in enumerate(
        [("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)], 1
    ):
        findings += [
            (match.start(), rank, kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings)]


def test_strong_findings_match_regex_reference_on_edge_case_and_random_texts(
    spark, tmp_path
):
    fragments = ["token", "API_KEY", "Passwd", "ſecret", "=", "=", ":", " ", "'", '"']
    fragments += ["abc", "AKIA", "0123456789", "é😀", "\n\n"]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(300)]
    rows += [
        (300, "token=token =abcdefg"),
        (301, "token==12345 token=12345"),
        (302, f"é token={'ab' * 12} " * 20_000),
    ]
    rows += [rows[0], *edge_case_documents()]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = expected_strong_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert to_sorted_tuples(
        credential_findings(spark, str(tmp_path)).drop("spans")
    ) == sort_rows(expected)


def test_weak_findings_require_complementary_finding_in_scope(spark):
    cases = {
        f"{FAKE_SECRET} alone": [],
        f"user=someone at {ENDPOINT}": [],
        f"{FAKE_SECRET} pwd=hunter22": [],
        f"{FAKE_ACCESS_KEY} alone": [("access", False)],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [("access", True), ("opaque", True)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", False)],
        f"{FAKE_SECRET}{' ' * 200}{FAKE_ACCESS_KEY}": [
            ("opaque", True),
            ("access", True),
        ],
        f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", False)],
        f"{ENDPOINT} password=hunter22": [("endpoint", True), ("assign", True)],
        "Server=db.test;Uid=someone;Pwd=hunter22;": [
            ("endpoint", True),
            ("account", True),
            ("passphrase", True),
        ],
        f"client_id={'ab12' * 8}": [("hex", False)],
    }
    scanned = find_credentials(create_documents_df(spark, list(enumerate(cases))))
    actual = to_sorted_tuples(scanned, "text", "findings")
    assert {
        text: [(finding["kind"], finding["linked"]) for finding in findings]
        for text, findings in actual
    } == cases
    assert_extra_columns_preserved(scanned, "findings")


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    rows = [
        (1, f"é😀 token={'ab' * 12}, then {FAKE_ACCESS_KEY}"),
        (2, f"see {ENDPOINT}"),
        (3, None),
    ]
    scanned = find_credentials(create_documents_df(spark, rows))
    assert to_sorted_tuples(
        scanned.select("doc_id", redact_findings(col("text"), col("findings")))
    ) == [
        (1, "é😀 [REDACTED], then [REDACTED]"),
        *rows[1:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(create_documents_df(spark, [])).isEmpty()
