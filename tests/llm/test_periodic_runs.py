import random
import re
from itertools import product

import numpy as np
import pytest

from rehome.llm.periodic_runs import collapse_runs, find_runs
from rehome.llm.squares import find_primitive_squares
from tests.llm.corpora import (
    colliding_words,
    documents,
    edge_case_rows,
    random_text,
    to_document_rows,
)
from tests.support import assert_rows_equal


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def periodic_runs_by_brute_force(words, min_repeats, min_words):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    smallest_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            smallest_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in smallest_periods.items()),
        key=lambda run: run[::2],
    )


def collapse_runs_by_brute_force(text, min_repeats=4, min_words=6):
    words = tokenize(text)
    runs = periodic_runs_by_brute_force(words, min_repeats, min_words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for i, word in enumerate(words) if i not in dropped_indices),
    )


def nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    return [
        word
        for _ in range(2)
        for word in nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def test_runs_from_primitive_squares_match_brute_force():
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    nested = [nested_repeats(rng, 3) for _ in range(40)]
    for words in [
        *product("ab", repeat=11),
        *product("abc", repeat=7),
        *fibonacci,
        *nested,
    ]:
        run_lengths = {
            (start, period): length
            for start, length, period in find_primitive_squares(words)
        }
        runs = [
            (start, run_lengths[start, period], period)
            for start, period in sorted(run_lengths)
        ]
        assert runs == periodic_runs_by_brute_force(list(words), 2, 2)


def test_runs_match_known_examples(spark):
    rows = [
        (1, "x a b\ta b\na b a b a y"),
        (2, "a a a a a"),
        (3, "a a a a a a A"),
        (4, "a b a b a b a"),
    ]
    assert_rows_equal(
        find_runs(documents(spark, rows)),
        [
            (1, 11, [(1, 9, 2)], "x a b y"),
            (2, 5, [], rows[1][1]),
            (3, 7, [(0, 6, 1)], "a A"),
            (4, 7, [], rows[3][1]),
        ],
    )


@pytest.mark.parametrize("min_repeats, min_words", [(4, 6), (2, 1), (3, 20)])
def test_runs_match_brute_force(spark, min_repeats, min_words):
    rng, (word_a, word_b) = random.Random(1), colliding_words()
    texts = [" ".join(nested_repeats(rng, rng.randint(0, 3))) for _ in range(150)]
    texts += ["a a a"] * 3 + [f"{word_a} {word_b} " * 3]
    texts += [random_text(rng, 9) + f" {random_text(rng, 700)}" * 4, "é\u00a0é " * 5000]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = [
        (doc_id, *collapse_runs_by_brute_force(text, min_repeats, min_words))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_runs(documents(spark, rows), min_repeats, min_words), expected
    )


def test_finds_run_spanning_multiple_slices_without_shuffle(spark):
    repeated_text = random_text(random.Random(2), 70_000)
    result_df = find_runs(
        documents(spark, [(1, f"first {' '.join([repeated_text] * 5)} last")])
    )
    assert_rows_equal(
        result_df, [(1, 350_002, [(1, 350_000, 70_000)], f"first {repeated_text} last")]
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_collapsing_changes_only_texts_with_runs(spark):
    collapsed_df = collapse_runs(
        documents(
            spark,
            [(1, "so\n" + "on and " * 9), (2, " left\talone "), *edge_case_rows()],
        )
    )
    assert_rows_equal(
        collapsed_df,
        to_document_rows([(1, "so on and"), (2, " left\talone "), *edge_case_rows()]),
    )


def test_empty_input(spark):
    assert find_runs(documents(spark, [])).collect() == []
