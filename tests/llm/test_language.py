"""Language identification tests using synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from clickmill.llm.language import fit_language_model, train
from clickmill.llm.queries import document_languages
from clickmill.llm.samples import Sample
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import read_rows, collect_sorted_rows

# The first two languages differ only in syllable frequency.
SYLLABLES = {
    "north": "ka ka ka lo mi su te",
    "south": "ka lo mi su te te te",
    "east": "жа ви ро ну",
}


def make_language_sample(seed, count, words):
    generators = {
        lang: TextGenerator(seed + len(syllables), syllables)
        for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (generator.text(words), lang)
        for lang, generator in generators.items()
        for _ in range(count)
    ]
    return Sample([text for text, _ in rows], np.array([lang for _, lang in rows]))


@pytest.fixture(scope="module")
def model():
    return train(make_language_sample(seed=0, count=64, words=150))


def test_distinguishes_similar_languages_in_long_texts(model):
    texts, languages = make_language_sample(seed=100, count=50, words=40)

    predictions = model.predict(texts)

    assert (predictions["language"] == languages).all() and not predictions[
        "rejected"
    ].any()


def test_scores_are_calibrated_on_short_texts(model):
    texts, languages = make_language_sample(seed=200, count=1500, words=1)

    predictions = model.predict(texts, min_score=0.9)

    is_correct = predictions["language"] == languages
    assert is_correct.mean() < 0.9 <= is_correct[~predictions["rejected"]].mean()
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.04)


def test_rejects_unknown_scripts_and_marks_text_without_letters_undetermined(model):
    predictions = model.predict(["αυτό είναι κάτι άλλο kalomi", "文", "12 + 34 …", ""])

    assert predictions["rejected"].all()
    assert set(predictions["language"][:2]) <= set(SYLLABLES)
    assert list(predictions["language"][2:]) == ["und", "und"]


def test_prediction_reflects_entire_long_text(model):
    text = TextGenerator(1, SYLLABLES["north"]).text(30_000) + TextGenerator(
        1, SYLLABLES["east"]
    ).text(150_000)

    assert model.predict([text])["language"] == ["east"]


def test_returns_prediction_for_each_edge_case_row(spark):
    docs_df = make_edge_case_documents(spark, "kalomi sute").withColumn(
        "lang", when(col("doc_id") < 5, "xx")
    )

    prediction_col = fit_language_model(docs_df).identify("text")

    predictions = collect_sorted_rows(
        docs_df.select(prediction_col.alias("answer")).select("answer.*")
    )
    assert predictions == [("und", 0.0, True)] * 4 + [("xx", 1.0, False)] * 4


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("xx"))

    model = fit_language_model(empty_df)

    assert collect_sorted_rows(empty_df.select(model.identify("text"))) == []
    assert model.predict(["words"])["language"] == ["und"]


def test_held_out_accuracy_on_sample_store(spark, medium_store):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_store, "documents")
    }

    predictions = document_languages(spark, medium_store).collect()

    held_out = [
        row for row in predictions if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    ]
    assert len(predictions) == len(languages) and held_out == [
        row for row in predictions if row.held_out
    ]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in predictions]) <= 0.01
