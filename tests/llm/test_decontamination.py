import random
import unicodedata
from collections import Counter
from itertools import product
from math import log

import numpy as np
import pytest

from rehome.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from rehome.llm.retrieval import K1, B, Bm25Index
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    to_document_rows,
)
from tests.support import assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.4, 0.7])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = random.Random(0)

    def sample_terms(count):
        return rng.choices(range(60), [1 / rank for rank in range(1, 61)], k=count)

    entries = [Counter(sample_terms(rng.randint(1, 25))) for _ in range(400)]
    doc_freq = Counter(term for entry in entries for term in entry)
    mean_length = sum(map(Counter.total, entries)) / 400

    def score(entry, query):
        length_norm = K1 * (1 - B + B * entry.total() / mean_length)
        idf = {
            term: log(1 + (400 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            for term in query
        }
        return sum(
            idf[term] * entry[term] * (K1 + 1) / (entry[term] + length_norm)
            for term in query
        )

    index = Bm25Index(
        [np.array(list(entry.elements()), np.uint64) for entry in entries]
    )
    for query in (set(sample_terms(rng.randint(1, 30))) | {999} for _ in range(25)):
        normalized_scores = {
            i: score(entry, query) / score(entry, entry)
            for i, entry in enumerate(entries)
        }
        _, terms = index.known(np.array(list(query), np.uint64))
        expected = {
            i: value for i, value in normalized_scores.items() if value >= threshold
        }
        assert dict(index.search(terms.tolist(), threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 20])
def test_finds_leaks_regardless_of_position_and_formatting(spark, shard_bytes):
    rng = random.Random(1)
    sizes = [(30, 12), (150, 90), (4, 1), (20, 0), (1, 1)]
    items = [
        (i, *(random_text(rng, words) or None for words in size))
        for i, size in enumerate(sizes)
    ]
    (_, question, answer), item_texts = items[0], [
        f"{question} {answer or ''}" for _, question, answer in items
    ]
    words = item_texts[0].split()
    offset_cases = [
        (
            f"{random_text(rng, offset)} {item_texts[0]} {random_text(rng, 9)}",
            [(0, 1, 1)],
        )
        for offset in range(0, 140, 7)
    ]
    cases = [
        *offset_cases,
        (
            f"{random_text(rng, 40_000)} {item_texts[1]}\n{item_texts[2]}",
            [(1, 1, 1), (2, 1, 1)],
        ),
        (",\n".join(words).upper(), [(0, 1, 1)]),
        (" ".join([*words[:10], "changed", *words[11:]]), [(0, 29 / 30, 1)]),
        (question, [(0, 1, 0)]),
        (item_texts[3], [(3, 1, None)]),
        (" ".join(words[:14]), []),
        (" ".join(sorted(words)), []),
        (item_texts[4], [(4, 1, 1)]),
        (" ".join(item_texts[2].split()[:2]), []),
        (" ".join(item_texts[2].split()[2:]), []),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    benchmark = create_df(spark, ITEMS_SCHEMA, [*items, items[0], (None, None, None)])
    result = (
        find_leaks(docs, benchmark, shard_bytes=shard_bytes)
        .select("doc_id", "leaks")
        .collect()
    )
    actual = [
        [(leak.item_id, *leak[2:]) for leak in leaks] for _, leaks in sorted(result)
    ]
    assert actual == [expected for _, expected in cases]


def leaks_by_brute_force(text, items, rule):
    """Score every section against every passage, then verify the overlap of pairs that reach the threshold."""

    def ngrams(words, size):
        return list(zip(*[words[offset:] for offset in range(size)]))

    words = text.split()
    sections = []
    best_matches = {}
    for item_id, question, answer in items:
        item_words = f"{question} {answer}".split()
        for start in {
            min(start, max(len(item_words) - rule.stride, 0))
            for start in range(0, len(item_words), rule.stride)
        }:
            terms = Counter(
                ngrams(
                    item_words[start : start + rule.stride],
                    min(rule.term_words, len(item_words)),
                )
            )
            sections.append((terms, item_id, item_words, len(question.split())))
    doc_freq = Counter(term for terms, *_ in sections for term in terms)
    mean_length = sum(terms.total() for terms, *_ in sections) / len(sections)
    for (terms, item_id, item_words, question_len), start in product(
        sections, range(0, len(words), rule.stride)
    ):
        length_norm = K1 * (1 - B + B * terms.total() / mean_length)
        weights = {
            t: log((len(sections) + 1) / (doc_freq[t] + 0.5)) * n / (n + length_norm)
            for t, n in terms.items()
        }
        passage = set(
            ngrams(
                words[start : start + 2 * rule.stride],
                min(rule.term_words, len(item_words)),
            )
        )
        score = round(
            sum(weights[term] for term in passage & terms.keys())
            / sum(weights.values()),
            6,
        )
        ngram_size = min(rule.run_words, len(item_words))
        context = set(
            ngrams(
                words[
                    max(start - len(item_words), 0) : start
                    + 2 * rule.stride
                    + len(item_words)
                ],
                ngram_size,
            )
        )
        matched = {
            i + j
            for i, ngram in enumerate(ngrams(item_words, ngram_size))
            if ngram in context
            for j in range(ngram_size)
        }
        overlaps = sum(i < question_len for i in matched) / question_len, sum(
            i >= question_len for i in matched
        ) / (len(item_words) - question_len)
        has_min_overlap = (
            min(overlaps) >= rule.both_parts or max(overlaps) >= rule.one_part
        )
        if (
            score >= rule.threshold
            and has_min_overlap
            and len(matched) >= min(rule.min_words, len(item_words))
        ):
            best_matches[item_id] = max(
                best_matches.get(item_id, ()), (len(matched), score, *overlaps)
            )
    return sorted((item_id, *leak[1:]) for item_id, leak in best_matches.items())


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 20])
def test_leaks_and_scores_match_brute_force_for_any_shard_size(spark, shard_bytes):
    rng = random.Random(3)
    rule = LeakConfig(stride=16)
    prefix = random_text(rng, 8)
    items = [
        (i, f"{prefix} {random_text(rng, rng.randint(1, 30))}", random_text(rng, i + 1))
        for i in range(20)
    ]
    items += [(20, random_text(rng, 1), random_text(rng, 1))]
    texts = []
    for _, question, answer in items * 5:
        edited = replace_random_words(
            rng, f"{question} {answer}", rng.randint(0, 2)
        ).split()[rng.choice([0, 0, 9]) :]
        texts.append(
            " ".join(
                [
                    random_text(rng, rng.randint(0, 40)),
                    *edited,
                    random_text(rng, rng.randint(0, 9)),
                ]
            )
        )
    expected = [
        (i, "row", leaks_by_brute_force(text, items, rule))
        for i, text in enumerate(texts)
    ]
    assert 50 < sum(bool(row[-1]) for row in expected) < len(texts)
    result = find_leaks(
        documents(spark, enumerate(texts)),
        create_df(spark, ITEMS_SCHEMA, items),
        rule,
        shard_bytes,
    )
    assert_rows_equal(result.select("doc_id", "row", "leaks"), expected)


def test_finds_leaks_in_unicode_variants_and_scripts_without_spaces(spark):
    # These benchmark items are synthetic.
    question = "Which café's first rule - never posted - is known along the whole Große Straße?"
    items = [
        (1, question, "None."),
        (2, "世界上最长的纸飞机跑道在哪里？", "在云朵小学"),
        (3, "Quux?", None),
    ]
    typeset = (
        question.replace(" ", chr(0xA0))
        .replace("'", "’")
        .replace("-", "—")
        .replace("fi", "ﬁ")
    )
    cases = {
        f"“{typeset}”…None": [1],
        unicodedata.normalize("NFD", question.upper()).replace(
            "KNOWN", f"KNO{chr(0xAD)}WN"
        )
        + " NONE": [1],
        "他问:世界上最长的纸飞机跑道在哪里?在云朵小学。然后走了": [2],
        "世界上的小学": [],
        "so, ｑｕｕｘ!": [3],
    }
    result = find_leaks(
        documents(spark, enumerate(cases)),
        create_df(spark, ITEMS_SCHEMA, items),
        LeakConfig(threshold=1),
    )
    assert_rows_equal(
        result.selectExpr(
            "text", "filter(leaks, leak -> leak.question_overlap = 1).item_id"
        ),
        cases.items(),
    )


@pytest.mark.parametrize(
    "percent_edited, least_recall", [(5, 0.99), (10, 0.99), (15, 0.9)]
)
def test_recall_on_edited_copies(spark, percent_edited, least_recall):
    rng = random.Random(4)
    items = [
        (i, random_text(rng, rng.randint(10, 60)), random_text(rng, rng.randint(1, 30)))
        for i in range(1000)
    ]
    texts = [f"{question} {answer}" for _, question, answer in items]
    copies = [
        replace_random_words(rng, text, round(len(text.split()) * percent_edited / 100))
        for text in texts
    ]
    rows = [
        (i, f"{random_text(rng, i % 200)} {copy} {random_text(rng, 50)}")
        for i, copy in enumerate(copies)
    ]
    result = (
        find_leaks(documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items))
        .select("doc_id", "leaks.item_id")
        .collect()
    )
    assert all(leaked_ids in ([], [doc_id]) for doc_id, leaked_ids in result)
    assert sum(len(leaked_ids) for _, leaked_ids in result) >= least_recall * len(items)


def test_drops_contaminated_rows_and_preserves_edge_cases(spark):
    item = (1, random_text(random.Random(2), 20, "east"), "yes")
    docs = documents(spark, [*edge_case_rows(), (1, f"{item[1]}? Yes.")])
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [item])),
        to_document_rows(edge_case_rows()),
    )


def test_empty_input(spark):
    assert (
        find_leaks(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a b c", "d")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d")]), create_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_splits_item_text_into_question_and_answer(spark):
    texts = enumerate(["Who? Why? Because.", "aa bb cc dd ee", "whole", "", None])
    assert_rows_equal(
        split_items(create_df(spark, "item_id bigint, text string", texts)),
        [
            (0, "Who? Why?", " Because."),
            (1, "aa bb cc ", "dd ee"),
            (2, "whole", ""),
            (3, "", ""),
            (4, None, None),
        ],
    )
