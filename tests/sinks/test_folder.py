from collections import Counter
from unittest import mock

import pytest

from clickmill import storage
from clickmill.schemas import LONG, record
from clickmill.sinks.external import ExternalTable
from clickmill.sinks.folder import CommitId, ParquetFolder
from clickmill.storage import Storage
from tests.support import crashing, crashing_between_moves, make_df, collect_sorted_rows

SCHEMA = record(day=LONG, amount=LONG)
ROWS = [(1, 10), (1, 10), (2, 20), (3, 30)]


@pytest.fixture
def open_folder(spark, tmp_path):
    return lambda: ParquetFolder(spark, str(tmp_path / "table"), SCHEMA, ["day"])


def test_append_is_idempotent_per_commit_id(spark, open_folder):
    for batch_id in (0, 0, 1):
        open_folder().append(make_df(spark, SCHEMA, ROWS), CommitId("job", batch_id))

    assert collect_sorted_rows(open_folder().read()) == sorted(ROWS * 2)


def test_plain_parquet_reader_sees_only_published_rows(spark, open_folder):
    folder = open_folder()
    folder.append(make_df(spark, SCHEMA, ROWS), CommitId("job", 0))
    folder.stage(make_df(spark, SCHEMA, ROWS), CommitId("job", 1))

    assert collect_sorted_rows(spark.read.parquet(folder.path), "day", "amount") == ROWS
    assert folder.read().schema == SCHEMA


@pytest.mark.parametrize("moves", [None, 0, 1, 2], ids="unrecorded 0 1 2".split())
def test_retry_completes_interrupted_append(spark, open_folder, moves):
    df = make_df(spark, SCHEMA, ROWS)
    with crashing(Storage, "move") if moves is None else crashing_between_moves(moves):
        open_folder().append(df, CommitId("job", 0))

    open_folder().append(df, CommitId("job", 0))

    assert collect_sorted_rows(open_folder().read()) == ROWS


def test_driver_filesystem_calls_do_not_grow_with_file_count(spark, open_folder):
    def count_fs_calls(num_days):
        folder = open_folder()
        folder._storage._fs = spy = mock.Mock(wraps=folder._storage._fs)
        folder.append(
            make_df(spark, SCHEMA, [(day, 0) for day in range(num_days)]),
            CommitId("job", num_days),
        )
        return Counter(call[0] for call in spy.method_calls)

    assert count_fs_calls(2) == count_fs_calls(30) == count_fs_calls(40)
    assert open_folder().read().count() == 72


@pytest.mark.parametrize(
    "schemes", [storage.ARROW_SCHEMES, {}], ids=["in tasks", "through Hadoop"]
)
def test_append_handles_special_characters_in_path(
    spark, tmp_path, monkeypatch, schemes
):
    monkeypatch.setattr(storage, "ARROW_SCHEMES", schemes)
    folder = ParquetFolder(spark, str(tmp_path / "späť 100%"), SCHEMA, ["day"])

    folder.append(make_df(spark, SCHEMA, ROWS), CommitId("job", 0))

    assert collect_sorted_rows(folder.read()) == ROWS


def test_external_table_applies_column_mapping(spark, tmp_path):
    table = ExternalTable(
        "parquet", {"path": str(tmp_path)}, columns={"amount": "total"}
    )

    table.write(make_df(spark, SCHEMA, ROWS))

    assert spark.read.parquet(str(tmp_path)).columns == ["day", "total"]
    assert collect_sorted_rows(table.read(spark), "day", "amount") == ROWS
