"""Replay of archived messages through streaming jobs in arrival order."""

import math
from collections import deque
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.functions.buckets import arrival_ms, floor_to
from clickmill.sources.topics import FolderTopics
from clickmill.storage import Storage, join
from clickmill.streaming import runner


class Replay:
    """Replays an archive into a topic folder, one arrival-time slice per micro-batch.

    Slices are written in one pass, without a shuffle, to a hidden staging directory in the folder.
    They start at multiples of ``slice_ms`` and at the timestamps in ``pauses_ms``, so a replay
    produces the same batches on any cluster.
    """

    def __init__(
        self,
        messages: DataFrame,
        topics: FolderTopics,
        slice_ms: int,
        pauses_ms: Sequence[int] = (),
    ):
        self._spark = messages.sparkSession
        self.topics = replace(topics, bounded_batches=False)
        self._storage = Storage(self._spark, topics.path)
        self._held = self._storage.new_path(join(topics.path, "_held"))

        slice_start = floor_to(arrival_ms(), slice_ms)
        for pause_ms in pauses_ms:
            slice_start = greatest(
                slice_start, when(arrival_ms() >= pause_ms, pause_ms)
            )
        messages.withColumn("begins", slice_start).write.partitionBy("begins").parquet(
            self._held
        )
        partition_dirs = self._storage.entries(self._held)
        self._waiting = deque(
            sorted(int(name.removeprefix("begins=")) for name in partition_dirs)
        )

    def stream(self) -> DataFrame:
        """Return all messages as a stream, for jobs that do not need starting offsets."""
        return self.topics.stream(self._spark)

    def run(
        self,
        *jobs: DataStreamWriter,
        until_ms: float = math.inf,
        idle_batches: bool = False,
    ) -> list[StreamingQuery]:
        """Start the jobs, replay the messages up to the pause at ``until_ms``, then stop the jobs.

        If no jobs are given, the messages accumulate in the topic as a backlog.
        """
        with ExitStack() as stack:
            queries = []
            for job in jobs:
                queries.append(
                    runner.start(self._spark, job, idle_batches=idle_batches)
                )
                stack.callback(runner.finish, queries[-1])
            while True:
                for query in queries:
                    query.processAllAvailable()
                if not self._waiting or self._waiting[0] >= until_ms:
                    return queries
                dir_name = f"begins={self._waiting.popleft()}"
                self._storage.move(
                    join(self._held, dir_name), join(self.topics.path, dir_name)
                )
