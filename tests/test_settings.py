from pathlib import Path

import pytest

from clickmill.settings import Settings
from clickmill.sources.topics import FolderTopics, KafkaTopics

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


def test_example_settings_file_is_valid():
    settings = Settings.from_file(str(EXAMPLE_SETTINGS_PATH))

    assert isinstance(settings.message_topics(), KafkaTopics)
    assert settings.offsets_mirror.columns == {"partition_id": "partition"}
    assert settings.sliding_window() == (12_000, 4000)


def test_paths_default_to_warehouse_subdirectories():
    settings = Settings(warehouse_path="hdfs:///store/")

    assert settings.checkpoint("consumer") == "hdfs:///store/checkpoints/consumer"
    assert settings.message_topics() == FolderTopics("hdfs:///store/topics")


def test_missing_path_error_includes_setting_name():
    with pytest.raises(ValueError, match="landing_path"):
        Settings().landing()


@pytest.mark.parametrize("entry", ["landing_pth = 'x'", "batch_interval_ms = 0"])
def test_invalid_entry_error_includes_setting_name(tmp_path, entry):
    (tmp_path / "bad.toml").write_text(entry)

    with pytest.raises((TypeError, ValueError), match=entry.split()[0]):
        Settings.from_file(str(tmp_path / "bad.toml"))
