from collections import Counter

from clickmill.llm.samples import SampleLimits, sample_labelled_texts
from tests.llm.corpus import documents
from tests.support import make_df


def labelled(spark, labels):
    return make_df(spark, "doc_id long, label int", enumerate(labels))


def test_sample_respects_limits_and_returns_untruncated_labelled_texts(spark):
    texts = ["x" * 500, *(f"text {i:03}" for i in range(99))]
    docs_df = documents(spark, texts)
    labels_df = labelled(spark, [1] * 50 + [None] * 10)

    row_limited = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(rows=5, text_bytes=10_000)
    )
    byte_limited = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(rows=1000, text_bytes=100)
    )

    assert len(row_limited.texts) == 5
    assert len(byte_limited.texts) == 12 and set(byte_limited.texts) <= set(texts[1:50])
    assert (
        sample_labelled_texts(
            docs_df.repartition(7), labels_df, SampleLimits(1000, 100)
        ).texts
        == byte_limited.texts
    )


def test_balanced_sample_deduplicates_texts_and_keeps_minority_class(spark):
    texts = ["copy"] * 300 + [f"text {i}" for i in range(610)]
    docs_df = documents(spark, texts)
    labels_df = labelled(spark, [0] * 900 + [1] * 10)

    sample = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(60, 10_000), balanced=True
    )

    assert Counter(sample.labels) == {0: 50, 1: 10}
    assert len(set(sample.texts)) == 60
