from clickmill.functions.buckets import arrival_ms
from clickmill.schemas import TOPIC_MESSAGE
from clickmill.sources import tables
from clickmill.streaming.replay import Replay
from clickmill.streaming.runner import for_each_batch
from tests.support import make_df


def test_replay_batches_only_by_arrival_time_and_can_be_paused(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    arrival_times = [90, 0, 45, 44, 45, 10, 61]
    rows = [
        ("web", 0, offset, None, None, ts) for offset, ts in enumerate(arrival_times)
    ]
    topics = warehouse.settings.message_topics()
    replay = Replay(
        make_df(spark, TOPIC_MESSAGE, rows), topics, slice_ms=31, pauses_ms=[45]
    )
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(ts for (ts,) in batch_df.select(arrival_ms()).collect()))

    job = for_each_batch(
        replay.stream(), warehouse.settings.checkpoint("record"), record_batch
    )

    replay.run(job, until_ms=45)
    assert batches == [[0, 10], [44]]
    replay.run(job)
    assert batches[2:] == [[45, 45, 61], [90]]
