from random import Random

import pytest
from pyspark.sql.functions import col

from clickmill.schemas import LONG, STRING, record
from clickmill.sinks import keyed
from clickmill.sinks.folder import CommitId
from clickmill.sinks.keyed import KeyedTable
from clickmill.storage import Storage
from tests.support import crashing, make_df, collect_sorted_rows


@pytest.fixture
def open_table(spark, tmp_path):
    schema = record(day=LONG, name=STRING, amount=LONG)
    return lambda: KeyedTable(spark, str(tmp_path), schema, ["day", "name"], col("day"))


@pytest.fixture
def table(open_table):
    return open_table()


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, "day long, name string, amount long, deleted boolean", records
    )


def test_new_table_is_empty(table):
    assert table.read().columns == ["day", "name", "amount"]
    assert collect_sorted_rows(table.read()) == []


def test_upserts_and_deletes_match_dict_semantics(table, rows, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    rng, expected = Random(0), {}
    keys = [(day, name) for day in (-1, 0, 5) for name in (None, "", "a")]
    for _ in range(8):
        sampled_keys = rng.sample(keys, 4)
        changes = [(*key, rng.randrange(9), rng.random() < 0.3) for key in sampled_keys]
        table.upsert(rows(*changes))
        expected |= {change[:2]: change for change in changes}

        assert set(collect_sorted_rows(table.read())) == {
            row[:3] for row in expected.values() if not row[3]
        }
        assert max(map(len, table.version().layers.values())) <= 3


def test_add_applies_each_commit_once_per_writer(table, rows):
    for commit_id in [
        CommitId("a", 0),
        CommitId("a", 1),
        CommitId("a", 1),
        CommitId("a", 0),
        CommitId("b", 0),
    ]:
        table.add(rows((1, None, 10)), ["amount"], commit_id)

    assert collect_sorted_rows(table.read()) == [(1, None, 30)]


def test_interrupted_write_has_no_effect_until_retried(table, open_table, rows):
    table.upsert(rows((1, "a", 1)))
    with crashing(Storage, "create_json"):
        table.add(rows((1, "a", 5), (2, "a", 5)), ["amount"], CommitId("job", 0))
    assert collect_sorted_rows(open_table().read()) == [(1, "a", 1)]

    open_table().add(rows((1, "a", 5), (2, "a", 5)), ["amount"], CommitId("job", 0))

    assert collect_sorted_rows(table.read()) == [(1, "a", 6), (2, "a", 5)]


def test_replace_preserves_other_partitions_and_existing_snapshots(table, rows):
    table.upsert(rows((1, "a", 1), (2, "a", 2), (3, "a", 3)))
    snapshot_df = table.read()

    table.replace(rows((1, "b", 9)), partitions=[2])

    assert collect_sorted_rows(table.read()) == [(1, "b", 9), (3, "a", 3)]
    assert collect_sorted_rows(snapshot_df) == [(1, "a", 1), (2, "a", 2), (3, "a", 3)]


def test_lookup_prunes_partitions_by_key(table, rows):
    table.upsert(rows((1, "a", 1), (1, "b", 2), (2, "a", 3)))
    table.upsert(rows((1, "a", 4)))

    result_df = table.lookup(rows((1, "a"), (1, "absent")))

    assert collect_sorted_rows(result_df) == [(1, "a", 4)]
    assert all("part=1" in file for file in result_df.inputFiles())


def test_writer_cleans_up_only_its_own_data(open_table, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 2)
    open_table().replace(rows((1, "a", 0)))
    initial_dirs = set((tmp_path / "data").iterdir())

    writer = open_table()
    for amount in range(1, 5):
        writer.replace(rows((1, "a", amount)))

    remaining_dirs = set((tmp_path / "data").iterdir())
    assert initial_dirs < remaining_dirs and len(remaining_dirs - initial_dirs) == 2
    assert collect_sorted_rows(writer.read()) == [(1, "a", 4)]


def test_compaction_skips_large_layer_and_preserves_deletes(table, rows, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    table.upsert(rows(*((1, str(i), i) for i in range(20_000))))
    [large_layer] = table.version().layers["1"]

    for change in [(1, "0", 0, True), (1, "1", -1), (1, "2", -2)]:
        table.upsert(rows(change))

    assert table.version().layers["1"][:-1] == [large_layer]
    assert collect_sorted_rows(table.read().where("amount <= 0")) == [
        (1, "1", -1),
        (1, "2", -2),
    ]


def test_superseded_lists_stale_paths_from_previous_writers(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 2)
    for day in (2, 1, 1, 1):
        open_table().replace(rows((day, "a", 0)))
    table = open_table()

    data_dir, *version_paths = table.superseded()

    assert [path[-6:] for path in version_paths] == ["1.json", "2.json"]
    assert not any(data_dir in file for file in table.read().inputFiles())


def test_empty_and_superseded_writes_leave_no_orphan_directories(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 1)
    for changes in ([(1, "a", 1)], [], [(1, "a", 2)]):
        table.upsert(rows(*changes))

    assert len(list((tmp_path / "data").iterdir())) == 2
    assert collect_sorted_rows(table.read()) == [(1, "a", 2)]
