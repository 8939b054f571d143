"""Tests for topic sources. The broker address is a placeholder; no test connects to it."""

import json

import pytest

from clickmill.functions.buckets import arrival_ms
from clickmill.schemas import TOPIC_MESSAGE
from clickmill.sources import topics
from clickmill.sources.topics import FolderTopics, KafkaTopics, StartPosition
from tests.support import make_df, collect_sorted_rows

KAFKA = KafkaTopics(
    "broker.invalid:9092", ["web", "kiosk"], {"maxOffsetsPerTrigger": "10"}
)


def test_new_kafka_stream_subscribes_from_latest_offset(spark):
    assert KAFKA.read_options(KAFKA.newest(spark)) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "web,kiosk",
        "startingOffsets": "latest",
    }
    assert KAFKA.read_options()["startingOffsets"] == "earliest"


def test_resumed_kafka_stream_is_assigned_logged_partitions():
    options = KAFKA.read_options(
        StartPosition({"web": {"0": 25, "3": 2**33}}, resumed=True)
    )

    assert "subscribe" not in options
    assert json.loads(options["assign"]) == {"web": [0, 3]}
    assert json.loads(options["startingOffsets"]) == {"web": {"0": 25, "3": 2**33}}


def test_unconfigured_topic_in_offset_log_is_not_assigned():
    options = KAFKA.read_options(
        StartPosition({"web": {"0": 1}, "retired": {"0": 9}}, resumed=True)
    )
    assert json.loads(options["assign"]) == {"web": [0]}

    options = KAFKA.read_options(StartPosition({"retired": {"0": 9}}, resumed=True))
    assert options["startingOffsets"] == "latest"


def test_kafka_source_limits_offsets_per_trigger_by_default():
    options = KafkaTopics("broker.invalid:9092", ["web"]).read_options()
    assert options["maxOffsetsPerTrigger"] == str(topics.MAX_MESSAGES_PER_BATCH)


def test_kafka_producer_requires_all_acks():
    assert KAFKA.write_options()["kafka.acks"] == "all"


def test_converts_kafka_records_to_topic_message_schema(spark):
    schema = """key binary, value binary, topic string, partition int, offset long,
        timestamp timestamp, timestampType int"""
    records_df = make_df(spark, schema, [(None, "é".encode(), "web", 1, 7, 5, 1)])

    messages_df = topics.from_kafka_records(records_df)

    assert messages_df.schema == TOPIC_MESSAGE
    epoch_ms_df = messages_df.withColumn("appended_at", arrival_ms())
    assert collect_sorted_rows(epoch_ms_df) == [("web", 1, 7, None, "é", 5)]


def test_folder_topic_offsets_increase_in_publish_order(spark, tmp_path):
    folder_topics = FolderTopics(str(tmp_path), topics=["web"])
    for value in "ab":
        rows = [("web", None, value)] * 20 + [("other", None, value)]
        folder_topics.publish(
            make_df(spark, "topic string, msg_key string, msg_value string", rows)
        )

    values_by_offset = dict(
        collect_sorted_rows(folder_topics.read(spark), "msg_offset", "msg_value")
    )

    assert list(values_by_offset.values()) == ["a"] * 20 + ["b"] * 20


def test_collect_offsets_raises_when_partition_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(topics, "MAX_PARTITIONS", 1)
    offsets_df = topics.offsets_to_df(spark, {"web": {"0": 1, "1": 1}}, "position")

    with pytest.raises(ValueError, match="more than 1 partitions"):
        topics.collect_offsets(offsets_df, "position")
