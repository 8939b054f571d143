from itertools import combinations

import numpy as np
import pytest

from clickmill.llm import lines, tiles
from clickmill.llm.arrays import Ragged
from clickmill.llm.lines import LineSimilarityConfig, deduplicate_lines
from clickmill.llm.minhash import MinHash
from clickmill.llm.queries import documents_without_repeated_lines
from tests.llm.corpus import (
    TextGenerator,
    documents,
    reference_connected_components,
    make_edge_case_documents,
)
from tests.support import read_rows, collect_sorted_rows


def brute_force_line_dedup(texts):
    shingles = {
        (doc_id, line_no): {
            normalized[start : start + 7]
            for start in range(max(len(normalized) - 6, 1))
        }
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
        if (normalized := line.strip().lower())
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if 0.7 < len(a) / len(b) < 1.4 and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    duplicates = {
        line_id
        for line_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
        if line_id != component_id
    }
    return [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (doc_id, n) not in duplicates
            ),
        )
        for doc_id, text in sorted(texts.items())
    ]


def test_keeps_first_occurrence_of_near_duplicate_lines(spark):
    generator = TextGenerator()
    boilerplate = generator.text(30)
    unique_line = generator.text(30)
    texts = {
        7: f"{boilerplate}!\n\nHome\n{unique_line}",
        -2: f"home\n{boilerplate}\n  HOME \nHomes\n",
        9: f"{boilerplate.upper()}",
    }

    result_df = deduplicate_lines(documents(spark, texts))

    assert collect_sorted_rows(result_df) == [
        (-2, f"home\n{boilerplate}\nHomes\n", [2]),
        (7, f"\n{unique_line}", [0, 2]),
        (9, "", [0]),
    ]


@pytest.mark.parametrize("slice_lines", [256, 4], ids=["whole groups", "sliced groups"])
def test_deduplication_of_chained_edits_matches_brute_force(
    spark, monkeypatch, slice_lines
):
    monkeypatch.setattr(lines, "SLICE_LINES", slice_lines)
    monkeypatch.setattr(tiles, "LINKS_PER_TASK", 50)
    generator, all_lines = TextGenerator(slice_lines), []
    for num_words, num_copies in [(12, 20), (25, 260), (60, 20)]:
        variants = [generator.text(num_words)]
        for _ in range(num_copies):
            parent = generator.random.choice(variants[:30])
            variants.append(generator.edited(parent, generator.random.randrange(4)))
        all_lines += variants
    generator.random.shuffle(all_lines)
    texts = {doc_id: "\n".join(all_lines[doc_id::40]) for doc_id in range(40)}

    result_df = deduplicate_lines(documents(spark, texts))

    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force_line_dedup(
        texts
    )


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_lsh_meets_expected_recall_at_similarity_threshold(size):
    config, num_pairs = LineSimilarityConfig(), 2000
    unions = np.random.default_rng(size).integers(
        1 << 32, size=(num_pairs, size), dtype=np.uint32
    )
    paired_sets = [
        Ragged.of(unions[:, size // 10 :]),
        Ragged.of(unions[:, : -size // 10]),
    ]
    minhash = MinHash(config.bands, config.band_rows)

    assert np.equal(*map(minhash.signatures, paired_sets)).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert (
        np.equal(*map(minhash.band_keys, paired_sets)).any(axis=1).mean()
        >= config.recall - 0.002
    )


def test_handles_edge_case_rows_and_long_text(spark):
    line = " ".join(map(str, range(100_000)))
    docs_df = make_edge_case_documents(spark, f"{line}\n{line}." + "\nagain" * 20_000)

    result_df = deduplicate_lines(docs_df)

    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    expected_texts = [None, "", " \n\t", f"{line}\nagain", ""]
    expected = [(doc_id, text, "line") for doc_id, text in enumerate(expected_texts, 1)]
    assert collect_sorted_rows(result_df, "doc_id", "text", "line") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(deduplicate_lines(documents(spark, []))) == []


def test_sample_store_line_deduplication_matches_brute_force(spark, small_store):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_store, "documents")}

    result_df = documents_without_repeated_lines(spark, small_store)

    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force_line_dedup(
        texts
    )
