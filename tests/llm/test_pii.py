"""Tests for PII detection and redaction. All addresses, numbers, names and credentials are synthetic."""

import random
import re
from collections import Counter

import pytest

from rehome.llm.pii import find_pii, fit_span_classifier, redact
from rehome.llm.weak_supervision import BASE_RATE, estimate_reliabilities, fit_logistic
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    uses_python_udf,
    to_document_rows,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"@.+-_ (9é😀\n",
    "a",
    "b.c",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "0007",
    "+1 (555) 010",
    "4111 1111 1111 1111",
]

TEXTS = {
    "é😀 write to kim.lee@mail.example.com.": "é😀 write to [EMAIL].",
    "\ufeff203.0.113.7\ufeff or 203.0.113.700": "\ufeff[IP]\ufeff or 203.0.113.700",
    "4111-1111-1111-1111, order 4111111111111112": "[CARD], order 4111111111111112",
    "+1 (202) 555-0143 or call me at 202-555-0199": "[PHONE] or call me at [LOCAL_PHONE]",
    "SSN: 123-45-6789, ISBN 123-45-6789": "SSN: [NATIONAL_ID], ISBN 123-45-6789",
    "password=3f9a0c77be12d4 in commit 3f9a0c77be12d4": "password=[SECRET] in commit 3f9a0c77be12d4",
    "ask Dr. Quill or Mary Tamsin about Plain Words": "ask [NAME] or [NAME] about Plain Words",
    "Dear Oriel Quill, yes. Ask Mary Tamsin": "Dear [NAME], yes. Ask [NAME]",
    "root@203.0.113.7 in version 2.0 of 1999": "[EMAIL] in version 2.0 of 1999",
}


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(documents(spark, [*enumerate(TEXTS), *edge_case_rows()]))


def test_reliabilities_are_recovered_without_labels():
    rng = random.Random(0)
    true_reliabilities = [0.95, 0.75, 0.85, 0.8]
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = 1 if rng.random() < BASE_RATE else -1
        votes = [
            true_label if rng.random() < reliability else -true_label
            for reliability in true_reliabilities
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    estimated = estimate_reliabilities(
        list(pattern_counts), list(pattern_counts.values()), 4
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_fits_soft_targets():
    coefficients = fit_logistic(
        [[1, 0], [1, 1]], [0.2689, 0.8808], [1e4, 1e4], [0, 0], iterations=300
    )
    assert coefficients == pytest.approx([-1, 3], abs=0.01)


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "01.0.00255.9 1.2.3.256",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += ["a@b.c 1.2.3.4, " * 3000]
    result_df = find_pii(documents(spark, enumerate(texts)), classifier).select(
        "doc_id", "spans"
    )
    assert not uses_python_udf(result_df)
    for doc_id, spans in result_df.collect():
        assert [span[:3] for span in spans if span.is_base] == find_base_spans(
            texts[doc_id]
        ), texts[doc_id]


def test_redacts_detected_pii_and_preserves_edge_case_rows(spark, classifier):
    redacted_df = redact(
        documents(spark, [*enumerate(TEXTS), *edge_case_rows()]), classifier
    )
    assert_rows_equal(
        redacted_df, to_document_rows([*enumerate(TEXTS.values()), *edge_case_rows()])
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert find_pii(docs_df, fit_span_classifier(docs_df)).collect() == []
