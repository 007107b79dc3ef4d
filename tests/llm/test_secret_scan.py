"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from pulseband.llm import queries
from pulseband.llm.secret_scan import SecretScan
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.rows import collect_sorted

HEX_SECRET = "0a1b2c3d4e5f60718293a4b5"
OPAQUE_SECRET = "madeUp_7Qk2Vb9Lm4Zr8Tn3Wc6"


def base_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_python_regex_reference(spark, tmp_path):
    fragments = [
        "TOKEN",
        "api_key",
        "Secret",
        "ſecret",
        *"=: \"'\n😀é",
        "= '",
        "abcde",
        HEX_SECRET,
        HEX_SECRET[1:],
        "AKIA",
        "Z" * 15,
        "7",
    ]
    rng = random.Random(0)
    texts = ["secret: token: abcdefgh", f"😀 token={HEX_SECRET}" * 3_000]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        *[(None, f"passwd={HEX_SECRET}", None)] * 2,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(queries.secret_ownership(spark, str(tmp_path)))

    def summarize_spans(spans):
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    assert Counter(row[:5] for row in actual) == Counter(
        (row[0], *summarize_spans(base_spans(row[1]))) for row in rows
    )
    assert all(
        summarize_spans(re.findall(r"(?:assign|access|hex):\d+:\d+", row[5]))
        == row[1:5]
        for row in actual
    )


def test_assignment_span_covers_full_match_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [
        (1, f"😀 Token = '{HEX_SECRET}'"),
        (2, "password=short"),
        (3, f"{HEX_SECRET}api_key:abcdef"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spans_by_doc = {1: "assign:2:35,hex:11:35", 2: "", 3: "hex:0:25,assign:24:38"}
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in spans_by_doc.items()
    ]
    assert (
        collect_sorted(
            queries.secret_ownership(spark, str(tmp_path)),
            "doc_id",
            "spans",
            "base_sha256",
        )
        == expected
    )


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    example_text = f"docs say {HEX_SECRET} or {OPAQUE_SECRET}"
    live_text = f"ours: {HEX_SECRET[::-1]} and {OPAQUE_SECRET[::-1]}"
    rows = [(doc_id, example_text, [*"abcd", None][doc_id % 5]) for doc_id in range(10)]
    rows += [(doc_id, live_text, "a") for doc_id in range(10, 40)] * 2
    rows += [
        (40, "password = changeme123", "b"),
        (41, "see db://ann:k3y-9fQz71@host and db://bob:letmein@host", "b"),
    ]
    findings_df = (
        SecretScan(make_documents_df(spark, rows))
        .findings()
        .where("doc_id IN (0, 10, 40, 41)")
    )
    assert collect_sorted(findings_df.drop("secret_hash")) == [
        (0, "hex", 9, 33, 10, 5, "example"),
        (10, "hex", 6, 30, 30, 1, "live"),
        (10, "opaque", 35, 61, 30, 1, "live"),
        (40, "assign", 11, 22, 1, 1, "weak"),
        (41, "url_password", 13, 23, 1, 1, "live"),
    ]


def test_ownership_counts_match_set_based_reference(spark):
    rng = random.Random(1)
    secrets = [f"{rng.getrandbits(96):024x}" for _ in range(12)]
    rows = [
        (rng.randrange(40), rng.choice(secrets), rng.choice([*"aaabc", None]))
        for _ in range(150)
    ]
    repos_by_secret = {
        secret: {(owner, doc_id) for doc_id, text, owner in rows if text == secret}
        for secret in secrets
    }
    expected = {
        (doc_id, len(repos_by_secret[text]), len(dict(repos_by_secret[text])))
        for doc_id, text, _ in rows
    }
    findings_df = SecretScan(make_documents_df(spark, rows)).findings()
    assert (
        set(collect_sorted(findings_df, "doc_id", "n_repositories", "n_owners"))
        == expected
    )


def test_redaction_merges_overlapping_secrets_and_skips_examples(spark):
    expected_redactions = {
        f'😀 token = "x{HEX_SECRET[::-1]}-y" é {OPAQUE_SECRET}': '😀 token = "[SECRET]" é [SECRET]',
        f"{HEX_SECRET[::-1]}AKIA{'Q7' * 8} end": "[SECRET] end",
    }
    unchanged_rows = [
        *make_edge_case_rows(),
        (10, HEX_SECRET, "a"),
        (11, HEX_SECRET, "b"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *unchanged_rows,
            *zip([1, None], expected_redactions),
            *zip([1, None], expected_redactions),
        ],
    )
    redacted_df = SecretScan(
        docs_df, example_repositories=2, example_owners=2
    ).redacted()
    assert collect_sorted(redacted_df) == collect_sorted(
        make_documents_df(
            spark,
            unchanged_rows + list(zip([1, None], expected_redactions.values())) * 2,
        )
    )
    assert redacted_df.columns == docs_df.columns
    assert not re.search(
        "Python|Pandas|InArrow",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_produces_empty_results(spark):
    scan = SecretScan(make_documents_df(spark, []))
    assert (
        scan.findings().isEmpty()
        and scan.by_document().isEmpty()
        and scan.redacted().isEmpty()
    )
