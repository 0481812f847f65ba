import random
import re

import pytest

from rehome.llm import licenses
from rehome.llm.license_templates import PHRASES, TEMPLATES
from rehome.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import documents, edge_case_rows, random_text, uses_python_udf
from tests.support import assert_rows_equal


def tokenize(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def matches_by_brute_force(words, templates, percent):
    candidates = []
    for label, template_words in ((label, tokenize(text)) for label, text in templates):
        ngram_size, stride = min(len(template_words), 2), next(
            2**power for power in range(3, 30) if 2**power >= len(template_words)
        )
        template_ngrams, doc_ngrams = (
            list(zip(*[tokens[offset:] for offset in range(ngram_size)]))
            for tokens in (template_words, words)
        )
        for start in range(0, max(len(words) - stride, 1), stride):
            matched_ngrams = set(template_ngrams).intersection(
                doc_ngrams[start : start + 2 * stride]
            )
            if 100 * len(matched_ngrams) >= percent * len(set(template_ngrams)):
                candidates.append(
                    (
                        start,
                        start + 2 * stride,
                        matched_ngrams,
                        label,
                        len(matched_ngrams) / len(set(template_ngrams)),
                    )
                )
    return {
        (start, *match)
        for start, end, matched_ngrams, *match in candidates
        if not any(
            start < other[1] and other[0] < end and matched_ngrams < other[2]
            for other in candidates
        )
    }


def scan_by_brute_force(rows, templates, percent):
    for doc_id, text in rows:
        words = tokenize(text)
        phrase_matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        yield doc_id, len(words), sorted(phrase_matches), sorted(
            matches_by_brute_force(words, templates, percent)
        )


@pytest.mark.parametrize(
    "percent, broadcast_tokens", [(30, 0), (50, 999), (80, 999), (100, 999)]
)
def test_candidate_filters_preserve_all_matches(
    spark, monkeypatch, percent, broadcast_tokens
):
    monkeypatch.setattr(licenses, "BROADCAST_TOKENS", broadcast_tokens)
    rng = random.Random(percent)

    def generate_text(num_words):
        return " ".join(
            rng.choices(
                [f"w{n}" for n in range(40)], [1 / n for n in range(1, 41)], k=num_words
            )
        )

    templates = [
        (f"t{i % 9}", generate_text(rng.randint(3, 14))) for i in range(12)
    ] + [("alone", "w30")]
    rows = [(doc_id, generate_text(rng.randint(0, 90))) for doc_id in range(150)]
    rows += [
        (i, f"{generate_text(i)} {text} {generate_text(9)}")
        for i, (_, text) in enumerate(templates * 2, 150)
    ]
    expected = list(scan_by_brute_force(rows, templates, percent))
    assert any(matches for *_, matches in expected)
    assert_rows_equal(
        scan_licenses(documents(spark, rows), templates, percent=percent), expected
    )


def test_license_notices_and_edge_case_rows(spark):
    rng = random.Random(0)
    reformatted_bsd = (
        dict(TEMPLATES)["bsd"].upper().replace(" ", "\n * ").replace("FORMS", "FORM")
    )
    texts = [
        f"{random_text(rng, 5000)} {reformatted_bsd} {random_text(rng, 70)}",
        "Licensed under CC BY-NC 4.0. All rights reserved; ALL_RIGHTS_RESERVED, accby, cc éby",
        "Released under the Example License.",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = scan_licenses(documents(spark, rows))
    actual = result_df.collect()
    assert not uses_python_udf(result_df)
    assert_rows_equal(actual, scan_by_brute_force(rows, TEMPLATES, 90))
    assert {(row.doc_id, match.label) for row in actual for match in row.matches} == {
        (0, "bsd"),
        (1, "cc-by-nc"),
    }


def test_notice_matches_only_its_own_label_regardless_of_other_templates(spark):
    rng = random.Random(1)
    cc_notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    cases = {
        cc_notice.format(""): {"cc-by"},
        cc_notice.format("-NoDerivatives"): {"cc-by-nd"},
        cc_notice.format("-NonCommercial"): {"cc-by-nc"},
        cc_notice.format("-NonCommercial-ShareAlike"): {"cc-by-nc-sa"},
        "The MIT student was released under caution after driving without a license": set(),
        f" {random_text(rng, 200)} ".join(
            ["released under", "under the", "the MIT", "MIT license"]
        ): set(),
        **{text: {label} for label, text in TEMPLATES},
    }
    prefixes = [random_text(rng, num_words) for num_words in range(32)]
    rows = [
        (doc_id, f"{prefix} {text} {random_text(rng, 99)}")
        for doc_id, text in enumerate(cases)
        for prefix in prefixes
    ]
    actual = scan_licenses(
        documents(spark, rows), [*TEMPLATES, ("long", random_text(rng, 1000, "east"))]
    ).collect()
    assert_rows_equal(actual, scan_by_brute_force(rows, TEMPLATES, 90))
    assert all(
        {match.label for match in row.matches} == list(cases.values())[row.doc_id]
        for row in actual
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="each with a word"):
        scan_licenses(documents(spark, []), [("blank", "...")])
