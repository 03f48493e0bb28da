"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.frames import join_texts
from wavetally.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    read_ledger,
    redact_secrets,
    scan_versions,
)
from wavetally.session import create_local_dataframe
from wavetally.sinks.warehouse import Warehouse

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2


def reference_findings(text):
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def collect_scan_findings(versions_df, **options):
    rows = scan_versions(versions_df, F.col("doc_id"), **options).collect()
    return [(row.path, [tuple(finding) for finding in row.findings]) for row in rows]


def test_findings_match_known_values(spark):
    pem = "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    rows = [
        (1, f'😀 Token = "{HEX_KEY}" {ACCESS_KEY}'),
        (2, "token: token: abcdefg"),
        (3, f"x {pem}"),
    ]
    assert sorted(collect_scan_findings(make_documents_df(spark, rows))) == [
        (1, [("assign", 2, 43), ("hex", 11, 43), ("access", 45, 65)]),
        (2, []),
        (3, [("private_key", 2, 2 + len(pem))]),
    ]


def test_edge_case_and_random_texts_match_reference(spark, nothing_is_small):
    rng = random.Random(1)
    fragments = [
        "PassWd",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "abc",
        "😀",
        " ",
        "\n",
        "AKIA",
        "Z9" * 4,
        "fe01" * 3,
    ]
    rows = make_edge_case_rows() + [
        (100 + i, "".join(rng.choices(fragments, k=120))) for i in range(200)
    ]
    rows += [(i, f"secret={HEX_KEY}") for i in range(1000, 1700)] + [
        (99, f"é {ACCESS_KEY} " * 20_000)
    ]
    findings = collect_scan_findings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        findings, [(doc_id, reference_findings(text)) for doc_id, text in rows]
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, warehouse):
    def count_scanned_pairs():
        return (
            read_ledger(Warehouse(spark, warehouse))
            .select(F.explode("scanned"))
            .count()
        )

    history = [(1, "password=hunter22"), (2, "password=hunter22"), (3, "pin 4711")]
    collect_scan_findings(
        make_documents_df(spark, history), rules=BASE_RULES, ledger=warehouse
    )
    assert count_scanned_pairs() == 2 * 3

    history += [(4, "password=hunter22"), (3, ACCESS_KEY)]
    findings = collect_scan_findings(
        make_documents_df(spark, history), rules=BASE_RULES, ledger=warehouse
    )
    assert count_scanned_pairs() == 3 * 3
    assert_same_rows(
        findings, [(doc_id, reference_findings(text)) for doc_id, text in history]
    )

    updated_rules = (Rule("assign", "pin ([0-9]+)", 1, 4), *BASE_RULES[1:])
    for _ in range(2):
        findings = collect_scan_findings(
            make_documents_df(spark, history), rules=updated_rules, ledger=warehouse
        )
        assert count_scanned_pairs() == 3 * 3 + 3
        assert sorted(row for row in findings if row[1]) == [
            (3, [("access", 0, 20)]),
            (3, [("assign", 0, 8)]),
        ]


def test_ignores_output_of_interrupted_scan(spark, warehouse):
    versions_df = make_documents_df(spark, [(1, ACCESS_KEY)])
    incomplete_dir = Path(warehouse, "scan_stopped.parquet")
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_scan_findings(versions_df, ledger=warehouse) == [
        (1, [("access", 0, 20)])
    ]


def test_redaction_changes_only_secrets(spark):
    rows = [(doc_id, text, 7) for doc_id, text in make_edge_case_rows()]
    secret_rows = [(9, f"\ufeff😀 token={HEX_KEY} \ufeffé {ACCESS_KEY}", 7)] * 2 + [
        (None, HEX_KEY, None)
    ]
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, rows + secret_rows, "doc_id bigint, text string, n_chars bigint"
        )
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = (
        rows
        + [(9, "\ufeff😀 [REDACTED] \ufeffé [REDACTED]", 27)] * 2
        + [(None, "[REDACTED]", 10)]
    )
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_table(no_documents):
    assert redact_secrets(no_documents, RULES).isEmpty()


def test_report(spark, typical_dir):
    expected = []
    for row in read_table_rows(typical_dir, "documents"):
        findings = reference_findings(row["text"])
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in REFERENCE_RULES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.secret_findings(spark, typical_dir), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_mostly_new_batch_scans_each_blob_once_and_joins_only_duplicate_or_seen_texts(
    spark, request, monkeypatch, warehouse, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    join_row_counts = []

    def spy_join_texts(texts, decisions, *args):
        join_row_counts.append(decisions.count())
        return join_texts(texts, decisions, *args)

    def scan_and_verify(count):
        # The credentials are fake. The last two paths contain duplicates of the first text.
        texts = [f"token=secret{number}" for number in [*range(count), 0, 0]]
        versions_df = create_local_dataframe(
            spark, list(enumerate(texts)), "path int, text string"
        )
        findings_df = scan_versions(
            versions_df, F.col("path"), ledger=warehouse
        ).select("path", F.inline("findings"))
        assert sorted(map(tuple, findings_df.collect())) == [
            (i, "assign", 0, len(text)) for i, text in enumerate(texts)
        ]

    monkeypatch.setattr("wavetally.llm.secret_scan.join_texts", spy_join_texts)
    scan_and_verify(5)
    scan_and_verify(30)
    assert join_row_counts == [2, 2 + 5]
    ledger_df = read_ledger(Warehouse(spark, warehouse))
    assert ledger_df.count() == ledger_df.select("blob").distinct().count() == 30
