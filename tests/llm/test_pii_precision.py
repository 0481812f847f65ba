"""Precision and recall tests for classifier-detected PII spans. All names, numbers and credentials are synthetic."""

import random
import string
from collections import Counter

import pytest

from rehome.llm.pii import find_pii, fit_span_classifier
from rehome.llm.pii_labelers import EXTENDED_KINDS
from rehome.llm.weak_supervision import PRIOR_RELIABILITY
from tests.llm.corpora import documents

# Half of the given names do not appear in any gazetteer.
GIVEN_NAMES = "Maria David Sophie Ahmed Oriel Tavish Nuala Bram".split()
FAMILY_NAMES = "Quill Tamsin Varga Okafor Lindqvist".split()
NON_PERSON_NAMES = [
    "Plain Words",
    "North Harbour",
    "Annual Report",
    "Green Valley",
    "Open Source",
    "Mary Street",
]

# Prefixes for (positive, hard negative) examples of each kind. Both lists include a prefix with no context cue.
CONTEXT_PREFIXES = {
    "local_phone": (
        ["call me at", "phone:", "fax", "and"],
        ["order", "serial number", "invoice", "lot"],
    ),
    "national_id": (
        ["SSN:", "taxpayer number", "social security number", "and"],
        ["ISBN", "order", "serial", "lot"],
    ),
    "secret": (
        ["password =", "token:", "api_key", "and"],
        ["commit", "checksum", "build", "file"],
    ),
    "name": (["Dear", "signed", "patient", "and"], ["in", "the", "near", "and"]),
}


def generate_candidate(rng, kind, is_pii):
    def randint(low, high):
        return rng.randint(low, high)

    if kind == "local_phone":
        area_code_format = rng.choice(["({}) ", "{}-"]) if is_pii else "{}-"
        return f"{area_code_format.format(randint(200, 999))}555-0{randint(100, 199)}"
    if kind == "national_id":
        return f"{randint(100, 665 if is_pii else 999)}-{randint(10, 99)}-{randint(1000, 9999)}"
    if kind == "secret":
        prefix = rng.choice(["ghp_", ""]) if is_pii else ""
        return f"{prefix}a1{''.join(rng.choices(string.hexdigits[:16], k=30))}"
    return (
        f"{rng.choice(GIVEN_NAMES)} {rng.choice(FAMILY_NAMES)}"
        if is_pii
        else rng.choice(NON_PERSON_NAMES)
    )


def generate_labelled_texts(seed, count):
    """Return texts containing one candidate span each, along with the ground-truth PII spans."""
    rng, texts, spans = random.Random(seed), [], set()
    for doc_id in range(count):
        kind = rng.choice(list(CONTEXT_PREFIXES))
        is_pii = rng.random() < 0.5
        prefix = f"it says {rng.choice(CONTEXT_PREFIXES[kind][not is_pii])} "
        value = generate_candidate(rng, kind, is_pii)
        texts.append((doc_id, f"{prefix}{value} and no more"))
        if is_pii:
            spans.add((kind, doc_id, len(prefix), len(prefix + value)))
    return texts, spans


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(documents(spark, generate_labelled_texts(0, 4000)[0]))


@pytest.fixture(scope="module")
def held_out_scores(spark, classifier):
    texts, true_spans = generate_labelled_texts(1, 4000)
    rows = (
        find_pii(documents(spark, texts), classifier)
        .select("doc_id", "spans")
        .collect()
    )
    predicted_spans = {
        (span.kind, doc_id, span.start, span.end)
        for doc_id, spans in rows
        for span in spans
        if not span.is_base
    }
    true_positives, predicted_positives, actual_positives = (
        Counter(span[0] for span in spans)
        for spans in (predicted_spans & true_spans, predicted_spans, true_spans)
    )
    return {
        kind: (
            true_positives[kind] / predicted_positives[kind],
            true_positives[kind] / actual_positives[kind],
        )
        for kind in EXTENDED_KINDS
    }


def test_context_labeler_reliabilities_are_learned_from_overlapping_votes(classifier):
    for labeler in ("context_cue", "context_distractor"):
        assert classifier.reliabilities[labeler] != pytest.approx(
            PRIOR_RELIABILITY, abs=0.02
        )


@pytest.mark.parametrize("kind", EXTENDED_KINDS)
def test_classifier_spans_meet_precision_and_recall_thresholds(
    held_out_scores, record_property, kind
):
    precision, recall = held_out_scores[kind]
    record_property("precision_and_recall", f"{kind} {precision:.3f} {recall:.3f}")
    assert precision >= 0.75 and recall >= 0.7
