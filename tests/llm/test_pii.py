"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from farmtally.llm import jobs
from farmtally.llm.pii import find_personal_data, fit_pii_model, scan_personal_data
from farmtally.llm.pii_examples import generate_synthetic_examples
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sample_rows

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def overlaps_any(span, others):
    return any(other.start < span.end and span.start < other.end for other in others)


@pytest.fixture(scope="module")
def background(spark):
    return make_documents_df(
        spark,
        [*make_edge_case_rows(), *((doc_id, prose(doc_id)) for doc_id in range(100))],
        "passage spans",
    )


@pytest.fixture(scope="module")
def model(background):
    return fit_pii_model(generate_synthetic_examples(background))


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("Please ring (555) 010-4477 after six.", "phone", "(555) 010-4477"),
        ("Her mobile is 5550104477, I think.", "phone", "5550104477"),
        (
            "Write to jo.bloggs [at] example [dot] org today",
            "email",
            "jo.bloggs [at] example [dot] org",
        ),
        ("It came from 2001:db8:0:1::7f at night", "ip", "2001:db8:0:1::7f"),
        ("Paid with 4111.1111.1111.1111 online", "card", "4111.1111.1111.1111"),
        (
            "Send it to GB82 WEST 1234 5698 7654 32 soon",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("SSN:\n000-12-3456", "national_id", "000-12-3456"),
        ("Sam was born on 14 July 1987 up north", "birth_date", "14 July 1987"),
        (
            "They moved to 12 Invented Mill Road last year",
            "address",
            "12 Invented Mill Road",
        ),
        ("Ask Dr. Ada Nobody about it", "name", "Ada Nobody"),
    ],
)
def test_model_detects_pii_missed_by_rules(model, text, kind, value):
    ((span,),) = find_personal_data(model, [text])
    assert (span.kind, text[span.start : span.end], span.by_rule) == (
        kind,
        value,
        False,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Your order number is 5550104477, thank you.",
        "The report was published on 14 July 1987 and again on 2021-03-15 at 10:05:22.",
        "Licensed under CC BY-NC 4.0, version 10.0.19041.388, ISBN 978-3-161-48410-0.",
        "From 1990-2015 it grew to 12.500.000.000, or 3.1415926 times as much.",
        "def every_other(name: Optional[str]): return rows[1::2] * 0.5772156649 if name is None else rows[::3]",
        "Dear Customer, commit 123456789abcdef0123456789abcdef01 needs left-pad@latest.",
    ],
)
def test_model_rejects_hard_negatives(model, text):
    assert find_personal_data(model, [text]) == [[]]


def test_precision_and_recall_on_held_out_examples(background, model):
    examples = generate_synthetic_examples(background, count=2_000, seed=1).collect()
    predicted_spans = find_personal_data(model, [row.text for row in examples])
    is_detected = [
        overlaps_any(span, spans)
        for row, spans in zip(examples, predicted_spans)
        for span in row.spans
    ]
    is_true_positive = [
        overlaps_any(span, row.spans)
        for row, spans in zip(examples, predicted_spans)
        for span in spans
        if not span.by_rule
    ]
    assert (
        len(is_true_positive) > 500
        and sum(is_true_positive) > 0.96 * len(is_true_positive)
        and sum(is_detected) > 0.96 * len(is_detected)
    )


def test_rule_spans_match_reference_regexes_on_random_text(model):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d",
        *"@..- \n🙂",
        "+1",
        "(",
        "0",
        "0007",
        "255",
        "256",
        "1.2.",
        "4111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3_000)]
    actual = [
        [span[:3] for span in spans if span.by_rule]
        for spans in find_personal_data(model, texts)
    ]
    assert actual == list(map(plain_rule_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(RULES)


@pytest.mark.parametrize(
    "piece", ["1", "1 ", "1.", "a", "a.", "a@", "+1(", "f:", "Mr. "]
)
def test_scans_adversarial_text_in_linear_time(model, piece):
    start_time = time.process_time()
    find_personal_data(model, [f"1.1.1.{piece * 40_000} @", f"x@{piece * 40_000}"])
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_rows_and_redacts_pii(spark, model):
    pii_text = "🙂\n" * 200_000 + "Mail jo@example.org or call 555-010-4477."
    scanned_df = scan_personal_data(
        make_documents_df(
            spark, [*make_edge_case_rows(), (60, pii_text)], "spans redacted other"
        ),
        model,
    )
    expected = [
        *make_edge_case_rows(),
        (60, "🙂\n" * 200_000 + "Mail [EMAIL] or call [PHONE]."),
    ]
    assert_rows(
        scanned_df.select("doc_id", "redacted", "other"),
        [(*row, "extra") for row in expected],
    )
    assert_rows(scan_personal_data(make_documents_df(spark, []), model), [])
    assert (
        generate_synthetic_examples(make_documents_df(spark, []), count=5).count() == 5
    )


@pytest.mark.parametrize(
    "examples",
    [[], [(None, None), ("call 555-010-4477", [None, ("phone", None, None)])]],
)
def test_falls_back_to_rules_without_valid_training_examples(spark, examples):
    model = fit_pii_model(make_df(spark, examples, EXAMPLES_SCHEMA))
    assert [
        span.kind
        for span in find_personal_data(model, ["jo@example.org, 555-010-4477"])[0]
    ] == ["email"]


def test_job_matches_reference_regexes_and_does_not_flag_clean_documents(
    spark, data_root
):
    texts = dict(sample_rows(data_root))
    findings = jobs.personal_data_findings(spark, str(data_root / "sf0.01")).collect()
    assert len(findings) == len(texts) and any(row.spans for row in findings)
    for doc_id, *counts, digest, all_spans in findings:
        expected_spans = plain_rule_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(all_spans.split(",")) and bool(
            all_spans
        ) == bool(expected_spans)
