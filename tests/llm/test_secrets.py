import hashlib
import random
import re
from collections import Counter

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from touchline.llm import queries
from touchline.llm.secrets import redact_secrets, scan_secrets

# All credentials in this file are made up for the tests.
HEX_SECRET = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "Q7ZP3M9XW2RT5KBD"
COPIED_SECRET = "q8Zr2LmX0vB7nK4tYc1Hs9Wd"
PRIVATE_SECRET = "J3fU6gP9aE2oR5iN8bT1xM4z"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]+)", 24),
}


def reference_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_report(doc_id, text):
    spans = reference_base_spans(text)
    counts = Counter(kind for kind, *_ in spans)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return doc_id, *(counts[kind] for kind in BASE_PATTERNS), digest


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"=: \"'\n😀é", " = ", "Token", "API_KEY", "paſſwd", "abc"]
    fragments += [HEX_SECRET, HEX_SECRET[1:], ACCESS_KEY, "AKIA"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    secret_heavy_text = f"😀 secret={HEX_SECRET} " * 5000 + generate_prose(50_000, 1)
    records = with_edge_case_rows(
        [HEX_SECRET, "token=token = abcdefg", secret_heavy_text, "f" * 200_000, *texts]
    )
    docs_df = with_conflicting_columns(documents(spark, records))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(queries.secret_scan(spark, str(tmp_path)))
    assert Counter(row[:5] for row in actual) == Counter(
        reference_report(*record) for record in records
    )
    for *_, digest, spans, _, _ in actual:
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("owned")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == digest


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs_df = documents(spark, [(1, f'😀 Token = "{HEX_SECRET}" secret=abc')])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:2:35,hex:11:35"
    actual_df = queries.secret_scan(spark, str(tmp_path)).select("spans", "base_sha256")
    assert rows(actual_df) == [
        (expected_spans, hashlib.sha256(expected_spans.encode()).hexdigest())
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, any_limits):
    records = [
        *(
            (i, f"{ACCESS_KEY} and {COPIED_SECRET}", f"owner{i % 30}")
            for i in range(90)
        ),
        *((100 + i, f"use {PRIVATE_SECRET}", "owner0") for i in range(8)),
        (100, f"use {PRIVATE_SECRET}", "owner0"),
        (200, "password=changeme AbstractFactoryBuilder2Provider", None),
    ]
    spans_df = scan_secrets(documents(spark, records)).selectExpr("inline(spans)")
    actual_df = spans_df.select(
        "kind", "start", "end", "n_owners", "n_repositories", "verdict"
    )
    assert Counter(rows(actual_df)) == {
        ("access", 0, 20, 30, 90, "example"): 90,
        ("owned", 4, 28, 1, 8, "live"): 9,
        ("assign", 9, 17, 1, 1, "placeholder"): 1,
    }


def test_redaction_changes_only_detected_spans(spark):
    expected_redactions = {
        f'é token = "{HEX_SECRET}" 😀 {PRIVATE_SECRET}': 'é token = "[SECRET]" 😀 [SECRET]',
        f"{ACCESS_KEY}{HEX_SECRET[10:]}{HEX_SECRET}, passwd: xxxxxxxx": "[SECRET], passwd: [EXAMPLE]",
        generate_prose(100, 1): generate_prose(100, 1),
    }
    input_df, expected_df = (
        with_conflicting_columns(documents(spark, with_edge_case_rows(texts)))
        for texts in (expected_redactions.keys(), expected_redactions.values())
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    assert rows(redacted_df) == rows(expected_df)


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
