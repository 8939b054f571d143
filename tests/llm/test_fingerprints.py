import pytest
from pyspark.sql.functions import col

from clickmill.llm.fingerprints import (
    ScaledSketch,
    serialize_sketch,
    deserialize_sketch,
    estimate_jaccard,
)
from tests.llm.corpus import TextGenerator, documents, make_edge_case_documents
from tests.support import make_df, collect_sorted_rows

SKETCH = ScaledSketch()


def compute_sketches(spark, sketch=SKETCH, **texts):
    texts_df = make_df(spark, ", ".join(f"{name} string" for name in texts), [texts])
    return texts_df.select(*(sketch.of(name).alias(name) for name in texts))


def test_sketch_contains_all_hashes_up_to_threshold(spark):
    text = TextGenerator().text(4004)
    [(all_hashes,)] = collect_sorted_rows(
        compute_sketches(spark, ScaledSketch(scale=1), text=text)
    )

    [(sketch,)] = collect_sorted_rows(compute_sketches(spark, text=text))

    assert len(all_hashes) == 4000 and len(sketch) == pytest.approx(500, rel=0.15)
    assert sketch == [value for value in all_hashes if value <= SKETCH.threshold]


def test_containment_detects_short_text_in_long_text(spark):
    generator = TextGenerator()
    shared_text = generator.text(1500)
    texts = {
        "short": f"{shared_text} {generator.text(500)}",
        "long": f"{generator.text(150_000)} {shared_text}",
    }

    short_in_long, long_in_short, jaccard = (
        compute_sketches(spark, **texts)
        .select(
            SKETCH.containment("short", "long"),
            SKETCH.containment("long", "short"),
            estimate_jaccard("short", "long"),
        )
        .first()
    )

    assert short_in_long == pytest.approx(0.75, abs=0.08)
    assert long_in_short == pytest.approx(0.01, abs=0.003) and jaccard <= long_in_short


@pytest.mark.parametrize("size", [1, 3, 400])
def test_merged_sketch_equals_sketch_of_concatenated_texts(spark, size):
    generator = TextGenerator(size)
    sketch = ScaledSketch(words=1)
    first = generator.text(size)
    second = generator.text(2)

    sketches_df = compute_sketches(
        spark, sketch, first=first, second=second, both=f"{first} {second}"
    )

    merged, expected = sketches_df.select(
        sketch.merge("first", "second"), "both"
    ).first()
    assert merged == expected != []


def test_computes_document_containment_in_merged_sketch(spark):
    generator = TextGenerator()
    parts = [generator.text(600) for _ in range(3)]
    texts = [f"{parts[0]} {parts[1]}", f"{parts[0]} {parts[2]}", parts[2], None]

    def make_sketches_df(texts):
        return documents(spark, texts).withColumn("sketch", SKETCH.of("text"))

    result_df = SKETCH.containment_in(
        make_sketches_df(texts), SKETCH.merge_all(make_sketches_df(parts[:2] * 2))
    )

    expected_containment = [
        pytest.approx(1, abs=0.02),
        pytest.approx(0.5, abs=0.1),
        0,
        None,
    ]
    assert collect_sorted_rows(result_df) == list(enumerate(expected_containment))


def test_jaccard_distinguishes_short_texts_and_matches_empty_texts(spark):
    sketches_df = compute_sketches(
        spark, yes="Yes", again=" yes\n", no="no", empty="", missing=None
    )
    pairs = [("yes", "again"), ("yes", "no"), ("yes", "empty"), ("empty", "missing")]

    assert sketches_df.select(*(estimate_jaccard(*pair) for pair in pairs)).first() == (
        1,
        0,
        0,
        1,
    )


def test_sketch_serialization_round_trips_for_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, TextGenerator().text(200)).withColumn(
        "sketch", SKETCH.of("text")
    )

    assert (
        docs_df.where(
            deserialize_sketch(serialize_sketch("sketch")) == col("sketch")
        ).count()
        == 8
    )
    assert collect_sorted_rows(documents(spark, []).select(SKETCH.of("text"))) == []
