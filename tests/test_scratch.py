from pathlib import Path
from unittest import mock

import pytest

from clickmill import scratch
from clickmill.storage import Storage


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))

    df = scratch.materialize(spark.range(3), "numbers")
    scratch.cut_lineage(df)

    assert all(checkpoint_dir in file for file in df.inputFiles())
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)


def test_storage_discards_only_managed_paths(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    managed_path = storage.new_path(str(tmp_path))
    external_path = str(tmp_path / "foreign")
    for path in (managed_path, external_path):
        storage.make_folder(path)
        storage.discard(path)

    assert storage.entries(str(tmp_path)) == ["foreign"]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = str(tmp_path / "marker.json")
    storage.create_json(path, {"writer": "é"})

    with pytest.raises(FileExistsError):
        storage.create_json(path, {"writer": "second"})

    assert storage.read_json(path) == {"writer": "é"}
