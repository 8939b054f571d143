from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from clickmill.llm import jaccard
from clickmill.llm.jaccard import drop_near_duplicates, similar_documents
from clickmill.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    TextGenerator,
    documents,
    reference_connected_components,
    make_edge_case_documents,
)
from tests.support import read_rows, collect_sorted_rows


def brute_force_jaccard_clusters(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if (overlap := len(shingles[src] & shingles[dst]))
        and overlap
        >= Fraction(threshold) * (len(shingles[src]) + len(shingles[dst]) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in sorted(shingles)
    ]


def make_near_duplicates(generator):
    """Generate texts of varying length with their copies, chained edits and truncations."""
    texts = []
    for num_words in (1, 2, 4, 9, 30, 60, 60, 200):
        variants = [generator.text(num_words)]
        for _ in range(14):
            parent = generator.random.choice(variants)
            truncated = parent[: len(parent) * 9 // 10]
            edited = generator.edited(parent, 1)
            variants.append(
                generator.random.choice([parent.title(), truncated, *[edited] * 4])
            )
        texts += variants
    return dict(zip(generator.random.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.3"), (2, "1")]
)
def test_edges_and_clusters_match_brute_force(spark, width, threshold):
    texts = make_near_duplicates(TextGenerator(width, syllables="a b c"))

    result_df = similar_documents(documents(spark, texts), width, float(threshold))

    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(
        texts, width, threshold
    )


def test_tiling_skewed_group_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SLICE_SETS", 16)
    generator = TextGenerator()
    original = generator.text(110)
    near_duplicates = [generator.edited(original, i % 4) for i in range(240)]
    texts = dict(
        enumerate(
            near_duplicates + [generator.text(50) + original[:200] for _ in range(60)]
        )
    )

    actual = collect_sorted_rows(similar_documents(documents(spark, texts), 4, 0.85))

    assert actual == brute_force_jaccard_clusters(texts, 4, "0.85")
    assert max(n_links for *_, n_links in actual) > 100


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(41)]
    texts = [words[:20], words[:17], words[20:41], words[20:37]]

    result_df = similar_documents(documents(spark, map(" ".join, texts)), 1, 0.85)

    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows_and_long_text(spark):
    docs_df = make_edge_case_documents(spark, " ".join(map(str, range(200_004))))

    assert collect_sorted_rows(similar_documents(docs_df)) == [
        *((doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)),
        *((doc_id, 200_000, 4, 1) for doc_id in (4, 5)),
    ]


def test_keeps_first_document_per_cluster_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark, "one text")

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "group") == [
        (doc_id, "group") for doc_id in (1, 2, 3, 4)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(similar_documents(documents(spark, []))) == []


def test_sample_store_clusters_match_brute_force(spark, small_store):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_store, "documents")}

    assert collect_sorted_rows(
        near_duplicate_groups(spark, small_store)
    ) == brute_force_jaccard_clusters(texts, 4, "0.85")
