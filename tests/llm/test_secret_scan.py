"""Test secret scanning and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
from collections import Counter

from postwright.llm import queries
from postwright.llm.secret_scan import (
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
    update_ledger,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, make_document_rows

HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
)


def brute_force(row: dict) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, row.get("text") or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        row.get("doc_id"),
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_query_matches_brute_force_on_fuzzed_edge_case_and_sample_texts(
    spark, sample_tables, tmp_path
):
    fragments = [
        "Token",
        "SECRET",
        "api_key",
        "toKen",
        *"==:: \"'\n😀é",
        "AKIA",
        "ABCDEF123456",
        "abcd",
        HEX,
        HEX[1:],
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += ["token=secret: abcdefghij", corpus.LONG_TEXT + f" {HEX}" * 3000]
    rows = [
        *make_document_rows(*texts),
        *corpus.EDGE_CASE_ROWS,
        *corpus.read_rows(sample_tables).values(),
    ]
    result = queries.secret_findings(spark, corpus.write_documents(tmp_path, rows))
    corpus.assert_native_plan(result)
    assert Counter(map(tuple, result.collect())) == Counter(map(brute_force, rows))


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    expected_spans = {
        "😀 Password = 'madeup12'": "assign:2:22",
        "password = 'madeup1'": "",
        "token=secret: abcdefghij": "",
        f"token={HEX}": "assign:0:38,hex:6:38",
        f"secret:AKIA{'X' * 12}": "assign:0:23,access:7:23",
        f"{HEX}api_key=madeup12": "hex:0:33,assign:32:48",
    }
    result = queries.secret_findings(
        spark, corpus.write_documents(tmp_path, make_document_rows(*expected_spans))
    )
    assert collect_by_id(result, "spans") == list(expected_spans.values())
    assert collect_by_id(result, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans.values()
    ]


def test_findings_and_redaction_share_ledger_but_use_separate_spans(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    rows = make_document_rows("token=madeup12 db://admin:madeup@host.example")
    update_ledger(make_documents(spark, rows), ledger_path)
    findings_df = queries.secret_findings(
        spark, corpus.write_documents(tmp_path, rows), ledger_path
    )
    assert collect_by_id(findings_df, "spans") == ["assign:0:14,url_password:26:32"]
    redacted_df = redact_secrets(scan_secrets(make_documents(spark, rows), ledger_path))
    assert collect_by_id(redacted_df, "text") == [
        "token=[SECRET] db://admin:[SECRET]@host.example"
    ]


def test_incremental_scan_covers_only_new_blobs_and_changed_rules(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    pin_rule = SecretRule("pin", "[0-9]{4}")
    code_rule = SecretRule("code", "X[A-Z]+")
    initial_df = make_documents(
        spark, make_document_rows("pin 1234", "XYZ", "pin 1234", "clean")
    )
    assert [
        update_ledger(initial_df, ledger_path, [pin_rule, code_rule]) for _ in range(2)
    ] == [3, 0]

    extended_df = initial_df.union(
        make_documents(spark, [{"doc_id": 4, "text": "XA 99"}])
    )
    assert update_ledger(extended_df, ledger_path, [pin_rule, code_rule]) == 1

    updated_pin_rule = SecretRule("pin", "[0-9]{2,}")
    findings = collect_by_id(
        scan_secrets(extended_df, ledger_path, [updated_pin_rule, code_rule]), "secrets"
    )
    assert [
        [(span.kind, span.start, span.end) for span in spans] for spans in findings
    ] == [
        [("pin", 4, 8)],
        [("code", 0, 3)],
        [("pin", 4, 8)],
        [],
        [("code", 0, 2), ("pin", 3, 5)],
    ]
    scan_counts = Counter(
        version
        for row in read_ledger(spark, ledger_path).collect()
        for version in row.versions
    )
    assert scan_counts == {
        pin_rule.version: 4,
        code_rule.version: 4,
        updated_pin_rule.version: 4,
    }


def test_redacts_known_formats_and_merges_overlapping_spans(spark, tmp_path):
    expected_redactions = {
        f'é token = "{HEX}" and {HEX}': 'é token = "[SECRET]" and [SECRET]',
        f"passwd:x{HEX}y{HEX}z!": "passwd:[SECRET]!",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": "[SECRET]\n",
        f"ghp_{'X' * 36} xoxb-{'Y' * 12}": "[SECRET] [SECRET]",
        f"Bearer eyJ{'g' * 9}.eyJ{'h' * 9}.{'i' * 20}": "Bearer [SECRET]",
        "db://admin:madeup@host.example:80/x": "db://admin:[SECRET]@host.example:80/x",
        "see https://host.example:8080/a@b": "see https://host.example:8080/a@b",
    }
    redacted_df = redact_secrets(
        scan_secrets(
            make_documents(spark, make_document_rows(*expected_redactions)),
            str(tmp_path),
        )
    )
    assert collect_by_id(redacted_df, "text") == list(expected_redactions.values())


def test_redacts_truncated_keys_and_pgp_blocks(spark, tmp_path):
    # Fake key blocks: the body is just "made up" in base64.
    body = "bWFkZSB1cCBtYWRlIHVwIG1hZGUgdXAg\n" * 3
    rsa_header = "-----BEGIN RSA PRIVATE KEY-----"
    expected_redactions = {
        f"{rsa_header}\nProc-Type: 4,ENCRYPTED\n\n{body}bWFk\nThe log goes on.": "[SECRET]\nThe log goes on.",
        f'"{rsa_header}\\n{body[:20]}\\n{body[:20]}", 1': '"[SECRET]", 1',
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{body}=bWFk\n-----END PGP PRIVATE KEY BLOCK-----.": "[SECRET].",
        f"A key begins with {rsa_header} and goes on.": f"A key begins with {rsa_header} and goes on.",
    }
    redacted_df = redact_secrets(
        scan_secrets(
            make_documents(spark, make_document_rows(*expected_redactions)),
            str(tmp_path),
        )
    )
    assert collect_by_id(redacted_df, "text") == list(expected_redactions.values())
    assert list(map(len, collect_by_id(redacted_df, "secrets"))) == [1, 1, 1, 0]


def test_redacts_private_keys_regardless_of_length_and_body(spark, tmp_path):
    # Fake key blocks: the body is just "made up" in base64.
    header = "-----BEGIN PRIVATE KEY-----\n"
    footer = "-----END PRIVATE KEY-----"
    body = "bWFkZSB1cA==\n"
    expected_redactions = {
        f"a {header}{body * 100_000}{footer} b {header}{body}{footer} c": "a [SECRET] b [SECRET] c",
        f"{header}DEK-Info: AES-128-CBC\n{'x-' * 100_000}\n-----\n{body}-{footer}": "[SECRET]",
        f"{header}{body * 2000}{header}{body}{footer}": "[SECRET]",
        f"{header}{body}{footer}{header * 50_000}": f"[SECRET]{header * 50_000}",
    }
    redacted_df = redact_secrets(
        scan_secrets(
            make_documents(spark, make_document_rows(*expected_redactions)),
            str(tmp_path),
        )
    )
    assert [
        text == expected
        for text, expected in zip(
            collect_by_id(redacted_df, "text"), expected_redactions.values()
        )
    ] == [True] * 4


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, tmp_path):
    invalid_utf8_df = spark.createDataFrame(
        [(b"\xf0 key " + HEX.encode(),)], "text binary"
    ).selectExpr("string(text) AS text")
    assert (
        redact_secrets(scan_secrets(invalid_utf8_df, str(tmp_path))).first().text
        == "\ufffd key [SECRET]"
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    assert scan_secrets(make_documents(spark, []), str(tmp_path)).isEmpty()
    rows = corpus.check_passthrough(
        redact_secrets(
            scan_secrets(
                corpus.make_edge_case_documents(spark, "secrets"), str(tmp_path)
            )
        )
    )
    assert Counter(row.text for row in rows) == Counter(
        row.get("text") for row in corpus.EDGE_CASE_ROWS
    )
    assert all(row.secrets == [] for row in rows)
