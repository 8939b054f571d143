"""Tests for the toxicity model. The toxic tokens are synthetic nonsense words."""

import numpy as np
import pytest

from clickmill.llm import gru
from clickmill.llm.queries import document_toxicity
from clickmill.llm.samples import Sample
from clickmill.llm.toxicity import STRIDE_WORDS, WINDOW_WORDS, fit_toxicity_model, train
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import make_df, read_rows, collect_sorted_rows


def make_toxic_text(generator, num_words, position):
    words = generator.words(num_words)
    words[position] = f"grxwf{words[position][:2]}"
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    generator = TextGenerator()
    texts = [generator.text(80) for _ in range(160)]
    texts += [make_toxic_text(generator, 80, position) for position in range(80)]
    return train(Sample(texts, np.repeat([0, 1], [160, 80])))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(array.astype(float) for array in gru.Network.random(3, 2, rng))
    )
    inputs = rng.standard_normal((5, 4, 3))
    logit_grads = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]

    param_grads, input_grads = gru.backward(
        network, gru.forward(network, inputs, mask, True), logit_grads
    )

    for array, grads in zip((*network, inputs), (*param_grads, input_grads)):
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                array[index] += delta
                losses.append(gru.forward(network, inputs, mask).logits @ logit_grads)
            assert grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_toxic_token_at_any_position_without_false_positives(model):
    generator = TextGenerator(1)

    assert (
        model.predict(
            [make_toxic_text(generator, 100, position) for position in range(100)]
        )["score"].min()
        > 0.5
    )
    assert (
        model.predict([generator.text(num_words) for num_words in range(100)])[
            "score"
        ].max()
        < 0.5
    )


def test_detects_unseen_spelling_from_character_features(model):
    assert model.predict([f"{TextGenerator(2).text(50)} GRXWFy!"])["score"] > 0.5


def test_sliding_windows_cover_last_word_of_long_text(model):
    num_words = WINDOW_WORDS + 5000 * STRIDE_WORDS

    predictions = model.predict([make_toxic_text(TextGenerator(3), num_words, -1), ""])

    assert predictions["windows"].tolist() == [5001, 1]
    assert predictions["toxic_windows"].tolist() == [1, 0]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [TextGenerator(4).text(5), make_toxic_text(TextGenerator(5), 40, 0), ""]

    unbatched_scores = [model.predict([text])["score"][0] for text in texts]

    assert model.predict(texts)["score"] == pytest.approx(unbatched_scores, abs=1e-6)


def test_scores_all_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "grxwf")
    labels_df = make_df(
        spark, "doc_id long, label int", [(1, 0), (2, None), (4, 1), (4, 1), (None, 0)]
    )

    scores = collect_sorted_rows(
        docs_df.select(fit_toxicity_model(docs_df, labels_df).score("text")["score"])
    )

    assert [0 <= score <= 1 for (score,) in scores] == [True] * 8


def test_model_fitted_on_empty_table_predicts_neutral_score(spark):
    model = fit_toxicity_model(
        documents(spark, []), make_df(spark, "doc_id long, label int", [])
    )

    assert collect_sorted_rows(documents(spark, []).select(model.score("text"))) == []
    assert model.predict(["words"])["score"] == [0.5]


def test_held_out_precision_and_recall_meet_threshold(spark, large_store):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_store, "labels")}

    held_out_rows = document_toxicity(spark, large_store).where("held_out").collect()

    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in held_out_rows
        if row.doc_id in labels
    ]
    y_pred, y_true = np.transpose(predictions_and_labels)
    assert y_pred[y_true == 1].mean() >= 0.9 and y_true[y_pred == 1].mean() >= 0.9
