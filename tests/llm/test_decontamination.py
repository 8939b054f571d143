"""Decontamination tests using synthetic benchmark items."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmill.llm.alignment import smith_waterman
from clickmill.llm.decontamination import (
    SCORING,
    find_benchmark_leaks,
    decontaminate,
    flag_leaks,
)
from clickmill.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    reference_tokenize,
)
from tests.support import make_df, read_rows, collect_sorted_rows


def benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def test_detects_exact_edited_and_partial_leaks_but_not_short_phrases(spark):
    generator = TextGenerator()
    item = generator.text(40)
    long_item = generator.text(300)
    prefix = f"İ😀 {generator.text(200)}\n"
    words = item.split()
    passages = [
        item,
        "; ".join(words).upper(),
        generator.every_nth_replaced(item, 4),
        generator.edited(item, 6),
        " ".join(long_item.split()[100:115]),
        " ".join(words[:7]),
        " ".join(sorted(words)),
    ]
    docs_df = documents(
        spark, [f"{prefix}{passage}\n{generator.text(200)}" for passage in passages]
    )

    leaks = collect_sorted_rows(
        find_benchmark_leaks(
            docs_df, benchmark(spark, [item, long_item, generator.text(30)])
        )
    )

    assert [row[:2] for row in leaks] == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)]
    assert leaks[0][2:] == (1.0, len(prefix), len(prefix) + len(item))
    assert leaks[1][2] == 1.0 and 0.5 < leaks[2][2] < 1 and 0.5 < leaks[3][2] < 1


def test_detects_partial_leak_repeated_across_many_documents(spark):
    generator = TextGenerator()
    half_item = generator.text(12)
    texts = [
        f"{generator.text(20)} {half_item if doc_id % 3 == 0 else ''}"
        for doc_id in range(900)
    ]
    items_df = benchmark(spark, [f"{half_item} {generator.text(12)}"])

    leaks_df = find_benchmark_leaks(documents(spark, texts), items_df)

    assert collect_sorted_rows(leaks_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 900, 3)
    ]


def test_ignores_template_shared_by_many_items(spark):
    generator = TextGenerator()
    template = generator.text(15)
    items = [f"{template} {generator.text(20)}" for _ in range(40)]

    leaks_df = find_benchmark_leaks(
        documents(spark, [template, items[7]]), benchmark(spark, items)
    )

    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(1, 7)]


@pytest.mark.parametrize("questions", [15, 16, 40])
def test_shared_passage_matches_all_items_with_high_overlap(spark, questions):
    generator = TextGenerator()
    passage = generator.text(200)
    question_lengths = [300] + [15] * (questions - 1)
    items_df = benchmark(
        spark, [f"{passage} {generator.text(length)}" for length in question_lengths]
    )
    docs_df = documents(
        spark,
        [f"{generator.text(30)} {passage} {generator.text(30)}", generator.text(200)],
    )

    leaks_df = find_benchmark_leaks(docs_df, items_df).where("score > 0.9")

    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, item_id) for item_id in range(1, questions)
    ]


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    item = "what is the made up answer"
    docs_df = make_edge_case_documents(
        spark, " ".join(map(str, range(200_000))) + f" {item}"
    )
    rows = [(8, item), (8, item), (9, item), (1, None), (2, "")]
    rows += [(3, "?"), (4, "7"), (None, "1 2 3")]
    items_df = make_df(spark, "item_id long, text string", rows).withColumn(
        "doc_id", lit(1)
    )

    flagged_df = flag_leaks(docs_df, items_df)

    assert flagged_df.columns == [*docs_df.columns, "leaks", "contaminated"]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "leaks.item_id"
    ) == [
        *((doc_id, False, []) for doc_id in (1, 2, 3)),
        *((doc_id, True, [8]) for doc_id in (4, 5)),
    ]


def test_decontaminate_handles_empty_inputs(spark):
    assert decontaminate(documents(spark, ["a b c"]), benchmark(spark, [])).count() == 1
    assert (
        collect_sorted_rows(
            decontaminate(documents(spark, []), benchmark(spark, ["a b c"]))
        )
        == []
    )


def test_sample_store_leaks_match_brute_force_alignment(spark, small_store):
    def read_token_hashes(table, id_column):
        rows = read_rows(small_store, table)
        return {
            row[id_column]: np.array([*map(hash, reference_tokenize(row["text"]))])
            for row in rows
        }

    items = read_token_hashes("benchmark", "item_id").values()
    expected = []
    for doc_id, doc_hashes in sorted(read_token_hashes("documents", "doc_id").items()):
        alignments = [
            (smith_waterman(item, doc_hashes, SCORING)[0] / 2, len(item))
            for item in items
        ]
        scores = [
            word_score / length
            for word_score, length in alignments
            if word_score >= min(length / 2, 13)
        ]
        expected.append((doc_id, bool(scores), max(scores, default=0.0)))

    result_df = benchmark_contamination(spark, small_store)

    assert collect_sorted_rows(result_df, "doc_id", "contaminated", "score") == expected
    assert any(contaminated for _, contaminated, _ in expected)
