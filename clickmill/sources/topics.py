"""Message topic sources backed by Kafka, a Parquet directory (no broker needed) or an archive.

All sources return the ``schemas.TOPIC_MESSAGE`` schema.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from clickmill.schemas import TOPIC_PARTITION_COLUMNS, TOPIC_MESSAGE
from clickmill.sources.tables import (
    create_file_stream_reader,
    read_table,
    stream_messages,
)
from clickmill.storage import Storage, join

# Offsets by topic and partition ID, in the format of Kafka's ``startingOffsets`` option.
Offsets = dict[str, dict[str, int]]

# Caps the size of collected and broadcast offset maps. Exceeds what a Kafka cluster can hold.
MAX_PARTITIONS = 1_000_000
# Default ``maxOffsetsPerTrigger``, which limits the batch size when processing a Kafka backlog.
MAX_MESSAGES_PER_BATCH = 20_000_000


def collect_offsets(rows: DataFrame, offset: str) -> Offsets:
    """Collect one offset per topic and partition."""
    offset_rows = (
        rows.select(*TOPIC_PARTITION_COLUMNS, offset)
        .limit(MAX_PARTITIONS + 1)
        .collect()
    )
    if len(offset_rows) > MAX_PARTITIONS:
        raise ValueError(f"found offsets of more than {MAX_PARTITIONS} partitions")
    offsets: Offsets = {}
    for topic, partition_id, position in sorted(offset_rows):
        offsets.setdefault(topic, {})[str(partition_id)] = position
    return offsets


@dataclass(frozen=True)
class StartPosition:
    """Starting offsets for a stream that has no checkpoint.

    A resumed stream reads only the partitions in ``offsets``. A new stream also reads partitions
    that are added later, from their earliest offset.
    """

    offsets: Offsets
    resumed: bool


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. The ``spark-sql-kafka`` package must be on the classpath."""

    brokers: str
    topics: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def newest(self, spark: SparkSession) -> StartPosition:
        """Return a start position that skips the backlog. Kafka resolves it at stream startup."""
        return StartPosition({}, resumed=False)

    def positions(self, spark: SparkSession, checkpoint: str, batch: int) -> Offsets:
        """Return a batch's end offsets for all subscribed partitions, including idle ones.

        These match the end offsets in the query progress. Spark logs them before a batch runs.
        """
        offset_log_entry = Storage(spark, checkpoint).read_bytes(
            join(checkpoint, "offsets", batch)
        )
        return json.loads(offset_log_entry.splitlines()[-1])

    def read_options(self, start: StartPosition | None = None) -> dict[str, str]:
        """Build the Kafka source options, ignoring saved offsets of other (e.g. retired) topics."""
        if not self.topics:
            raise ValueError("name at least one topic to subscribe to")
        options = {"maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH), **self.options}
        options["kafka.bootstrap.servers"] = self.brokers
        saved_offsets = start.offsets if start else {}
        offsets = {
            topic: saved_offsets[topic]
            for topic in self.topics
            if topic in saved_offsets
        }
        if offsets:
            assignment = {
                topic: list(map(int, partitions))
                for topic, partitions in offsets.items()
            }
            options["assign"] = json.dumps(assignment)
            options["startingOffsets"] = json.dumps(offsets)
        else:
            options["subscribe"] = ",".join(self.topics)
            options["startingOffsets"] = "latest" if start else "earliest"
        return options

    def write_options(self) -> dict[str, str]:
        """Build the Kafka sink options, requiring acknowledgement from all in-sync replicas."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
        }

    def stream(
        self, spark: SparkSession, start: StartPosition | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, or from the earliest offsets if it is None."""
        reader = spark.readStream.format("kafka").options(**self.read_options(start))
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Write rows of ``topic``, ``msg_key`` and ``msg_value`` to Kafka."""
        records = messages.select("topic", "msg_key", "msg_value").toDF(
            "topic", "key", "value"
        )
        records.write.format("kafka").options(**self.write_options()).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``schemas.TOPIC_MESSAGE``."""
    kafka_columns = ("topic", "partition", "offset", "key", "value", "timestamp")
    mapping = zip(kafka_columns, TOPIC_MESSAGE, strict=True)
    return records.select(
        [col(src).cast(dst.dataType).alias(dst.name) for src, dst in mapping]
    )


class _ParquetTopics(ABC):
    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    @abstractmethod
    def _stream_all(self, spark: SparkSession) -> DataFrame:
        """Stream all retained and future messages."""

    def newest(self, spark: SparkSession) -> StartPosition:
        """Return a start position that skips all currently retained messages."""
        end_offset = (F.max("msg_offset") + 1).alias("end_offset")
        end_offsets_df = (
            self.read(spark).groupBy(*TOPIC_PARTITION_COLUMNS).agg(end_offset)
        )
        return StartPosition(
            collect_offsets(end_offsets_df, "end_offset"), resumed=False
        )

    def positions(self, spark: SparkSession, checkpoint: str, batch: int) -> Offsets:
        """Return no offsets, since file sources expose partitions only through their messages."""
        return {}

    def stream(
        self, spark: SparkSession, start: StartPosition | None = None
    ) -> DataFrame:
        """Stream messages from ``start``, or from the earliest offsets if it is None."""
        messages = self._stream_all(spark)
        if start is None or not start.offsets:
            return messages
        start_offsets_df = offsets_to_df(spark, start.offsets, "first_offset")
        joined_df = messages.join(
            broadcast(start_offsets_df),
            list(TOPIC_PARTITION_COLUMNS),
            "inner" if start.resumed else "left",
        )
        is_at_or_after_start = col("msg_offset") >= coalesce(
            "first_offset", "msg_offset"
        )
        return joined_df.where(is_at_or_after_start).drop("first_offset")


@dataclass(frozen=True)
class ArchivedTopics(_ParquetTopics):
    """A data directory's ``topic_messages`` table, streamed in place with no ordering guarantee."""

    data_dir: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.data_dir, "topic_messages")

    def _stream_all(self, spark: SparkSession) -> DataFrame:
        return stream_messages(spark, self.data_dir)


@dataclass(frozen=True)
class FolderTopics(_ParquetTopics):
    """Topics backed by a directory of Parquet files. Reads all topics if ``topics`` is empty."""

    path: str
    topics: Sequence[str] = ()
    partitions: int = 8
    bounded_batches: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``topic``, ``msg_key`` and ``msg_value``. Unsafe for concurrent writers.

        Offsets are increasing but not consecutive, as in a compacted Kafka topic.
        """
        max_offset = (
            self.read(messages.sparkSession).agg(F.max("msg_offset")).first()[0]
        )
        first_offset = 0 if max_offset is None else max_offset + 1
        records = messages.withColumns(
            {
                "partition_id": (spark_partition_id() % self.partitions).cast("long"),
                "msg_offset": monotonically_increasing_id() + first_offset,
                "appended_at": date_trunc("millisecond", current_timestamp()),
            }
        )
        records.select(*TOPIC_MESSAGE.names).write.mode("append").parquet(self.path)

    def _stream_all(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, create_file_stream_reader(spark, self.bounded_batches))

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        Storage(spark, self.path).make_folder(self.path)
        messages = reader.schema(TOPIC_MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )
        return (
            messages.where(col("topic").isin(*self.topics)) if self.topics else messages
        )


Topics = KafkaTopics | FolderTopics | ArchivedTopics


def offsets_to_df(spark: SparkSession, offsets: Offsets, offset: str) -> DataFrame:
    """Convert a non-empty offset map to a DataFrame. The inverse of ``collect_offsets``."""
    rows = [
        {"topic": topic, "partition_id": int(partition_id), offset: position}
        for topic, partitions in offsets.items()
        for partition_id, position in partitions.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
