"""Test secret scanning, the scan ledger and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re

import pytest

from feedmirror.llm.queries import secret_findings
from feedmirror.llm.secret_rules import FORMAT_RULES, Rule
from feedmirror.llm.secret_scan import ScanLedger, redact
from tests.llm.corpus import (
    PYTHON_OR_CROSS_JOIN_PATTERN,
    to_multiset,
    documents,
    capture_executed_plans,
    make_edge_case_documents,
    generate_text,
    table,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(spark, str(tmp_path / "ledger"))


def find_base_spans(text):
    matches = [
        ("assign", match)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda x: x[1].start())
    ]


def test_base_findings_match_reference_regexes(spark, tmp_path):
    parts = [
        "token",
        "API_Key",
        "paſsword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "TEST0000",
        "0123cdef" * 2,
    ]
    rows = [
        (seed, "".join(random.Random(seed).choices(parts, k=150)))
        for seed in range(200)
    ]
    rows += [
        (200, generate_text(1, 60_000) + " token=made-up"),
        (201, "secret=made-up " * 5000),
        *make_edge_case_documents(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        spans = ",".join(find_base_spans(text or ""))
        return (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    assert to_multiset(secret_findings(spark, str(tmp_path)).collect()) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_each_format_rule_matches_the_full_secret(spark, ledger):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADEUP\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 16,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Bearer " + "x" * 20,
        "url_password": "://nobody:made-up@",
    }
    assert samples.keys() == {rule.kind for rule in FORMAT_RULES}
    scanned = ledger.scan(
        documents(spark, [(1, f"é {sample} .") for sample in samples.values()])
    ).collect()
    assert {
        finding.kind: row.text[finding.start : finding.end]
        for row in scanned
        for finding in row.findings
    } == samples


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    pin = Rule("pin", "[0-9]{4}")
    longer_pin = Rule("pin", "[0-9]{5}")
    code = Rule("code", "[A-Z]{3}")

    def scan(rows, rules):
        count_before = ledger.entries().count()
        scanned = ledger.scan(documents(spark, rows), rules).collect()
        return ledger.entries().count() - count_before, {
            row.doc_id: [finding.kind for finding in row.findings] for row in scanned
        }

    initial_rows = [(1, "1234 ABC"), (2, "1234 ABC"), (3, "clean")]
    assert scan(initial_rows, [pin, code]) == (
        4,
        {1: ["pin", "code"], 2: ["pin", "code"], 3: []},
    )
    assert scan([(4, "1234 ABC"), (5, "12345")], [pin, code]) == (
        2,
        {4: ["pin", "code"], 5: ["pin"]},
    )
    assert scan([(4, "1234 ABC"), (5, "12345")], [longer_pin, code]) == (
        2,
        {4: ["code"], 5: ["pin"]},
    )
    assert scan(initial_rows, [pin]) == (0, {1: ["pin"], 2: ["pin"], 3: []})
    assert scan([], [pin]) == (0, {})


def test_ignores_incomplete_scan(spark, ledger, tmp_path):
    incomplete_dir = tmp_path / "ledger" / "scans" / "unfinished"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_text("cut short for the test")
    assert (
        len(ledger.scan(documents(spark, [(1, "token=made-up")])).first().findings) == 1
    )


def test_redaction_merges_overlaps_and_preserves_clean_text(spark, ledger):
    rows_with_secrets = [
        (1, f"😀 token={'a' * 24}-x, then {'0' * 30}"),
        (2, "passwd: made-up"),
    ]
    redacted_df = redact(
        ledger.scan(documents(spark, rows_with_secrets + make_edge_case_documents())),
        "#",
    ).select("doc_id", "text", "blob")
    expected = [(1, "😀 #, then #"), (2, "#"), *make_edge_case_documents()]
    assert to_multiset(redacted_df.collect()) == to_multiset(
        (*row, "clash") for row in expected
    )


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, ledger):
    # Synthetic Latin-1 text, incorrectly stored as UTF-8.
    invalid_utf8 = "café crème, ".encode("latin-1") * 10
    input_df = table(
        spark,
        [(invalid_utf8 + b"token=made-up end",), (invalid_utf8,)],
        "content binary",
    )
    redacted_df = redact(
        ledger.scan(input_df.selectExpr("string(content) AS text")), "#"
    ).selectExpr("binary(text) AS text")
    valid_utf8 = invalid_utf8.decode(errors="replace").encode()
    assert {bytes(row.text) for row in redacted_df.collect()} == {
        valid_utf8 + b"# end",
        invalid_utf8,
    }


def test_redacting_many_secrets_preserves_surrounding_text(spark, ledger):
    separator = "\ufeff😀 é\x00 "
    scanned_df = ledger.scan(
        documents(spark, [(1, f"{separator}token=made-up" * 50_000)])
    )
    assert redact(scanned_df, "#").first().text.split("#") == [separator] * 50_000 + [
        ""
    ]


def test_scan_uses_no_python_udfs(spark, sample_dir):
    plans = capture_executed_plans(
        spark, lambda: secret_findings(spark, sample_dir).collect()
    )
    assert "regexp_extract_all" in plans and not re.search(
        PYTHON_OR_CROSS_JOIN_PATTERN, plans
    )
