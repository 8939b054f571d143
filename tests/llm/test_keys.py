from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import keys
from clickmill.llm.arrays import Ragged, mix_bits
from clickmill.llm.documents import deduplicate_by_id
from clickmill.llm.workspace import workspace
from clickmill.scratch import get_scratch_root
from clickmill.storage import Storage, join
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_documents
from tests.support import make_df, collect_sorted_rows

HOT_KEY = 0


@pytest.fixture
def keyed(spark, monkeypatch):
    """Build documents with random keys, about a third of them ``HOT_KEY``, in many small blocks."""
    monkeypatch.setattr(keys, "GROUP_KEYS", 50)
    rng = Random(1)
    rows = [
        (
            doc_id,
            [
                rng.choice([HOT_KEY, *rng.sample(range(400), 2)])
                for _ in range(num_keys)
            ],
        )
        for doc_id, num_keys in zip(range(-30, 30), rng.choices(range(20), k=60))
    ]
    return rows, make_df(spark, "doc_id long, keys array<long>", rows).repartition(
        5, "doc_id"
    )


def test_map_with_counts_passes_global_key_counts_to_each_block(keyed):
    rows, docs_df = keyed

    def extract_keys(block):
        return Ragged.of(
            [mix_bits(np.array(row, np.uint64)) for row in block["keys"].to_pylist()]
        )

    def build_output(block, block_keys, counts):
        return pa.table(
            {"doc_id": block["doc_id"], "counts": block_keys.holding(counts).to_lists()}
        )

    result_df = keys.map_with_counts(
        docs_df, 600, extract_keys, build_output, "doc_id long, counts array<long>"
    )

    counts = Counter(key for _, doc_keys in rows for key in doc_keys)
    assert collect_sorted_rows(result_df) == [
        (doc_id, [counts[key] for key in doc_keys]) for doc_id, doc_keys in rows
    ]


def test_each_duplicate_key_references_its_first_occurrence(keyed):
    rows, docs_df = keyed

    def iter_postings(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            hashes = mix_bits(np.array(row["keys"], np.uint64))
            positions = np.arange(len(hashes))
            yield keys.Postings.of(
                hashes, np.full(len(hashes), row["doc_id"]), positions
            )

    def build_output(duplicates):
        return pa.table(duplicates._asdict()).drop("key")

    schema = "doc_id long, place int, first_doc_id long, first_place int"
    result_df = keys.map_duplicates(docs_df, 600, iter_postings, build_output, schema)

    first_occurrences, expected = {}, []
    for doc_id, doc_keys in rows:
        for position, key in enumerate(doc_keys):
            if first_occurrences.setdefault(key, (doc_id, position)) != (
                doc_id,
                position,
            ):
                expected.append((doc_id, position, *first_occurrences[key]))
    assert collect_sorted_rows(result_df) == expected


def test_deduplicate_by_id_keeps_max_text_and_drops_null_ids(spark):
    deduplicated_df = deduplicate_by_id(make_edge_case_documents(spark, "text"))

    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text")[3:] == [
        (4, "text"),
        (5, "text"),
    ]


def test_workspace_cleans_up_only_its_own_tables(spark):
    scratch_dir = join(get_scratch_root(spark), "clickmill")
    storage = Storage(spark, scratch_dir)
    storage.make_folder(join(scratch_dir, "of-another-job"))
    entries_before = storage.entries(scratch_dir)

    with workspace(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert len(storage.entries(scratch_dir)) == len(entries_before) + 1

    assert storage.entries(scratch_dir) == entries_before
