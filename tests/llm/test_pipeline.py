import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from clickmill.schemas import LONG, STRING, record
from clickmill.scratch import materialize
from tests.llm.corpus import TextGenerator, make_edge_case_documents
from tests.support import append_file, collect_sorted_rows

# Synthetic benchmark item for these tests.
BENCHMARK_ITEM = TextGenerator(9).text(30)


@pytest.fixture
def store(tmp_path):
    append_file(
        tmp_path / "benchmark.parquet",
        record(item_id=LONG, text=STRING),
        [(0, BENCHMARK_ITEM)],
    )
    return tmp_path


def write_documents(store, texts):
    schema = record(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
    rows = [(doc_id, text, "xx", None, len(text)) for doc_id, text in enumerate(texts)]
    append_file(store / "documents.parquet", schema, rows)


def iter_stage_outputs(spark, docs_df, store):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(store)), name)
        yield docs_df


def test_each_stage_drops_expected_documents_before_packing(spark, store):
    generator = TextGenerator()
    article = generator.text(200)
    footer = generator.text(20)
    note = generator.text(40)
    words = article.split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, 200, 20)
    )
    texts = [
        article,
        f"{generator.text(40)}\n{footer}",
        f"{note}\n{footer}!",
        "1 + 2",
        article,
    ]
    write_documents(
        store,
        [
            *texts,
            rewrapped,
            f"{generator.text(99)} {generator.edited(BENCHMARK_ITEM, 3)}",
        ],
    )
    docs_df = spark.read.parquet(str(store / "documents.parquet"))

    *filtered_dfs, packed_df = iter_stage_outputs(spark, docs_df, store)

    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in filtered_dfs
    ]
    assert doc_ids_by_stage == [
        [0, 1, 2, 4, 5, 6],
        [0, 1, 2, 5, 6],
        [0, 1, 2, 6],
        [0, 1, 2],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert collect_sorted_rows(filtered_dfs[-1])[2] == (2, note, "xx", None, len(note))
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_all_stages_handle_edge_case_rows(spark, store):
    extra_columns = {"lang": lit("xx"), "removed_lines": lit(7), "a.b": lit(8)}
    docs_df = make_edge_case_documents(spark, TextGenerator().text(20_000)).withColumns(
        extra_columns
    )

    *filtered_dfs, packed_df = iter_stage_outputs(spark, docs_df, store)

    assert (
        collect_sorted_rows(filtered_dfs[-1])
        == collect_sorted_rows(docs_df.where("doc_id = 4"))[:1]
    )
    assert set(collect_sorted_rows(packed_df, "doc_id")) == {(4,)}


def test_empty_input_returns_no_sequences(spark, store):
    write_documents(store, [])

    assert collect_sorted_rows(corpus_pipeline.run(spark, str(store))) == []
