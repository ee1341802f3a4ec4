"""Test secret detection against a regex reference, and ownership-based classification.

All credentials in this module are synthetic.
"""

import hashlib
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.secret_scan import OwnershipRule, scan_secrets
from tests.llm.corpora import make_documents, to_sorted_tuples
from tests.support import column

HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_TOKEN = "MadeUpForTests0123456789qwxzBCDGHJKL"
SECRET_TEXTS = [
    f'😀é token = "{HEX}" and {HEX[1:]} and {HEX.upper()}',
    "PassWord':  'made-up+value/1' api_key=short apikey:12345678 secret\t=not.matched.here",
    "token=secret=abcdefgh passwd=token:abcdefgh toKen=abcdefgh ſecret=abcdefgh",
    "AKIAMADEUP000000 AKIAMADEUP00000 xAKIAAKIAMADEUP00x",
    f"{HEX} " * 3_000,
]


def reference_report(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = sorted(
        (match.start(), detector_idx, f"{kind}:{match.start()}:{match.end()}")
        for detector_idx, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(label for _, _, label in spans)
    counts = [
        sum(span[1] == detector_idx for span in spans) for detector_idx in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_job_matches_regex_reference(spark, corpus, tmp_path):
    secret_rows = [
        (doc_id, text, None) for doc_id, text in enumerate(SECRET_TEXTS, 10_000)
    ]
    rows = corpus and [
        *corpus,
        *secret_rows,
        secret_rows[0],
        (None, SECRET_TEXTS[1], "a"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).collect()
    expected = [(doc_id, *reference_report(text or "")) for doc_id, text, _ in rows]
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
def test_ownership_determines_verdicts_and_redaction(spark):
    example_text = f"secret=from-the-manual {HIGH_ENTROPY_TOKEN[::-1]}"
    cases = [
        *(
            (example_text, f"owner{i % 5}", ["example"], example_text)
            for i in range(40)
        ),
        *[("token=Own3d-by.1/x", "solo", ["live"], "token=#")] * 12,
        *(("token=two-owners", owner, ["shared"], "token=#") for owner in ("a", None)),
        ("é password: xxxxxxxx!", "a", ["weak"], "é password: #!"),
        (f"token={HEX}. {HEX}", "a", ["live"] * 3, "token=# #"),
        (f"{HIGH_ENTROPY_TOKEN} end", "a", ["live"], "# end"),
        ("db://me:made-up-word1@host", "a", ["live"], "db://me:#@host"),
        ("use ghp_MadeUpForTests0123456789", "a", ["live"], "use #"),
        (None, "a", [], None),
        ("", "a", [], ""),
    ]
    docs = make_documents(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    )
    scan = scan_secrets(
        docs, "doc_id", "source", OwnershipRule(min_owners=5, min_repositories=10)
    )
    findings = column(scan.findings(), "findings", "doc_id")
    assert [
        [finding.verdict for finding in doc_findings] for doc_findings in findings
    ] == [case[2] for case in cases]
    assert [
        (finding.n_owners, finding.n_repositories) for [finding] in findings[39:41]
    ] == [(5, 40), (1, 12)]

    redacted_df = scan.redact(marker="#")
    assert redacted_df.columns == docs.columns
    assert column(redacted_df, "text", "doc_id") == [case[3] for case in cases]


def test_detects_and_redacts_every_checksum_in_long_list(spark):
    checksums = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    scan = queries.scan_by_source(
        make_documents(spark, [(1, "\n".join(checksums), "a")])
    )
    [(starts,)] = scan.findings().select("findings.start").collect()
    assert starts == list(range(0, 65 * len(checksums), 65))
    assert scan.redact(marker="#").first().text == "\n".join("#" * len(checksums))


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    docs = make_documents(spark, [(1, f'é token = "{HEX}"', "a")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_findings(spark, str(tmp_path)).first()
    assert actual.spans == "assign:2:43,hex:11:43"
    assert actual.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    assert (
        queries.scan_by_source(docs).redact(marker="#").first().text == 'é token = "#"'
    )
