import random

import numpy as np
import pytest

from rehome.llm.gru import PADDING, ByteNetwork
from rehome.llm.languages import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from rehome.llm.queries import document_languages, read_table
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, random_text
from tests.support import create_df, sample_site_path


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 30, lang), lang)
        for lang in ["north"] * 500 + ["south", "east"] * 20
    ]
    rows += [
        (None, "north"),
        ("", "south"),
        ("123", "digits"),
        (random_text(rng, 30), None),
        rows[0],
    ]
    return fit_language_model(
        create_df(spark, "text string, lang string", rows), max_examples=90, steps=60
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *[weight.astype(float) for weight in ByteNetwork.untrained(3, 2, rng).weights()]
    )
    symbols = np.array([[1, 2], [3, 1], [2, PADDING], [1, PADDING]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, labels, [0, 1]])[
            symbols != PADDING
        ].mean()

    for weight, gradient in zip(
        network.weights(), network.gradients(symbols, labels), strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = ByteNetwork.untrained(4, 3, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))
    padded = network.probabilities(np.array([[1], [2], [3], [PADDING], [PADDING]]))
    assert padded[:3, :, 0] == pytest.approx(unpadded[:, :, 0], abs=1e-6)
    assert not np.allclose(unpadded[1, :, 0], unpadded[1, :, 1]) and not np.allclose(
        unpadded[1, :, 0], unpadded[1, :, 2]
    )


def test_unseen_documents_are_classified_using_full_text(spark, model):
    rng = random.Random(1)
    cases = [(random_text(rng, 8, lang), lang) for lang in SYLLABLES for _ in range(20)]
    cases.append(
        (f"{random_text(rng, 3000)} {random_text(rng, 6000, 'south')}", "south")
    )
    predictions = (
        identify_languages(
            documents(spark, enumerate(text for text, _ in cases)), model
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert 0.55 < predictions[-1].score < 0.8


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, edge_case_rows()), model
    ).collect()
    assert model.languages == sorted(SYLLABLES) and len(predictions) == len(
        edge_case_rows()
    )
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {900, 901, 902, 903}
    assert all(0 <= row.score <= 1 and row.key == "key" for row in predictions)


def test_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(
        create_df(spark, "text string, lang string", [])
    )
    assert (
        identify_languages(documents(spark, [(1, "word")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy_on_the_sample_corpus(spark):
    data_dir = sample_site_path("sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.95
    )


def reference_language_probabilities(network, text):
    def softsign(values):
        return values / (1 + abs(values))

    def iter_logits(direction, window):
        state = np.zeros(network.recurrent.shape[-1])
        for byte in window:
            inputs = network.embedding[direction, :, byte]
            hidden_projection = state @ network.recurrent[direction]
            update_gate, reset_gate = (
                softsign(inputs[:2] + hidden_projection[:2]) + 1
            ) / 2
            state = update_gate * state + (1 - update_gate) * softsign(
                inputs[2] + reset_gate * hidden_projection[2]
            )
            yield network.readout[direction] @ state

    encoded, total = text.encode(), 0
    for window in (
        encoded[start : start + WINDOW_BYTES]
        for start in range(0, len(encoded), WINDOW_BYTES)
    ):
        for byte, forward, backward in zip(
            window, iter_logits(0, window), reversed(list(iter_logits(1, window[::-1])))
        ):
            exp_logits = np.exp(forward + backward + network.bias)
            total += exp_logits / exp_logits.sum() * (byte > 127 or chr(byte).isalpha())
    return total / total.sum()


def test_predictions_match_reference_implementation(spark, model):
    rng = random.Random(5)
    texts = [
        f"{random_text(rng, num_words)}, 12 {random_text(rng, 40 - num_words, 'east')}"
        for num_words in range(0, 40, 3)
    ] + ["a"]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected_probs = reference_language_probabilities(model.network, row.text)
        assert (row.lang_pred, row.score) == (
            model.languages[expected_probs.argmax()],
            pytest.approx(expected_probs.max(), abs=1e-4),
        )


def test_tie_resolves_to_first_language(spark):
    uniform_network = ByteNetwork.untrained(4, 2, np.random.default_rng(0))
    uniform_network.readout[:] = 0
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]),
        LanguageModel(["first", "second"], uniform_network),
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("first", 0.5)]
