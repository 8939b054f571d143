"""Quality classifier tests using deliberately corrupted prose as low-quality examples."""

import zlib

import numpy as np
import pytest

from clickmill.llm.quality import FtrlParams, fit_quality_model, vectorize_texts, train
from clickmill.llm.queries import document_quality
from clickmill.llm.samples import Sample
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import make_df, read_rows, collect_sorted_rows


def make_labelled_sample(seed, count):
    generator, texts = TextGenerator(seed), []
    for _ in range(count):
        words = generator.words(40)
        prose = " ".join(f"of the {word}" for word in words)
        texts += [
            prose,
            prose.replace("of the", "the of"),
            " | ".join(words),
            f"{words[0]} " * 50,
        ]
    return Sample(texts, np.array([1, 0, 0, 0] * count))


def test_detects_unseen_low_quality_text_by_symbols_repetition_and_word_order():
    model = train(make_labelled_sample(seed=0, count=60))
    held_out = make_labelled_sample(seed=1, count=30)

    assert ((model.predict(held_out.texts) >= 0.5) == held_out.labels).all()


def test_l1_penalty_produces_sparse_weights():
    sample = make_labelled_sample(seed=0, count=60)

    assert 20 * len(train(sample).features) < len(
        train(sample, FtrlParams(l1=0)).features
    )


def test_ftrl_weights_minimise_regularised_loss():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.4, l2=0.2)
    grid = np.linspace(-3, 3, 6001)
    for linear_term, squared_grad_sum in [(2.0, 1.0), (-5.0, 4.0), (0.3, 0.1)]:
        curvature = (ftrl.beta + squared_grad_sum**0.5) / ftrl.alpha + ftrl.l2
        losses = linear_term * grid + ftrl.l1 * abs(grid) + curvature * grid**2 / 2

        assert ftrl.weights(linear_term, squared_grad_sum) == pytest.approx(
            grid[losses.argmin()], abs=0.001
        )


def test_vectors_have_unit_norm_and_are_independent_of_batch():
    features, values = vectorize_texts(["a b", "", "b, a b"])

    assert features.sizes.tolist() == [3, 0, 6]
    assert features.holding(values**2).reduce() == pytest.approx([1, 0, 1])
    assert (features.rows()[2] == vectorize_texts(["b, a b"])[0].values).all()


def test_scores_edge_case_rows_and_long_text(spark):
    docs_df = make_edge_case_documents(spark, "good plain prose " * 100_000)
    labels_df = make_df(
        spark, "doc_id long, label int", [(1, 0), (2, None), (4, 1), (4, 1), (None, 0)]
    )

    scores = collect_sorted_rows(
        docs_df.select(fit_quality_model(docs_df, labels_df).score("text"))
    )

    assert [score > 0.5 for (score,) in scores] == [False] * 4 + [True] * 4


def test_model_trained_on_empty_input_predicts_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), make_df(spark, "doc_id long, label int", [])
    )

    assert collect_sorted_rows(documents(spark, []).select(model.score("text"))) == []
    assert model.predict(["words"]) == [0.5]


def test_held_out_accuracy_on_sample_store(spark, medium_store):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_store, "labels")
    }

    predictions = document_quality(spark, medium_store).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97
