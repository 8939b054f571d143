"""Deployment settings, loaded from a TOML file."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from clickmill.functions.buckets import DAY_MS, MINUTE_MS, SECOND_MS
from clickmill.sinks.external import ExternalTable
from clickmill.sources.topics import FolderTopics, KafkaTopics
from clickmill.storage import join


@dataclass(frozen=True)
class Settings:
    """Source, sink and stream timing settings for the jobs. Durations are in milliseconds."""

    app_name: str = "clickmill"
    spark_conf: Mapping[str, str] = field(default_factory=dict)

    # JSON Lines file or directory read by the batch jobs.
    landing_path: str | None = None
    # Parquet files or directories for the typed activity history and the product catalogue.
    history_path: str | None = None
    catalogue_path: str | None = None
    # Parquet directory where another consumer appends snapshots of its running totals.
    snapshots_path: str | None = None
    # Root directory for the lake and all tables.
    warehouse_path: str | None = None
    # Root directory for streaming checkpoints. Defaults to a subdirectory of the warehouse.
    checkpoint_path: str | None = None
    watched_products: Sequence[int] = (1001, 1002)

    # Kafka brokers and extra connector options. Without brokers, file-based topics are used.
    brokers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    topic_path: str | None = None
    # Topics to consume (for file-based topics, empty means all) and the topic to publish to.
    topics: Sequence[str] = ()
    publish_topic: str = "web-activity"
    # If no offsets are saved, start from the latest offset instead of the earliest.
    skip_backlog: bool = True

    batch_interval_ms: int = 4 * SECOND_MS
    window_ms: int = 12 * SECOND_MS
    slide_ms: int = 4 * SECOND_MS
    # A key's running totals are evicted from state after this period of inactivity.
    idle_timeout_ms: int = 90 * MINUTE_MS
    # Maximum gap between event time and arrival time before an activity counts as late or early.
    lateness_ms: int = 90 * MINUTE_MS
    # Maximum lag of one partition behind the others, measured by broker timestamp.
    arrival_skew_ms: int = 0
    # Keep adding to a key's stored totals even after its state has timed out.
    continue_stored_totals: bool = False
    # Span of arrival time covered by each batch when replaying archived messages.
    replay_slice_ms: int = DAY_MS

    # External tables kept in sync with the hourly totals and the offset log.
    totals_mirror: ExternalTable | None = None
    offsets_mirror: ExternalTable | None = None

    def __post_init__(self) -> None:
        names = (
            "batch_interval_ms",
            "window_ms",
            "slide_ms",
            "idle_timeout_ms",
            "replay_slice_ms",
        )
        for name in names:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load a TOML file whose keys match this class's fields. Unknown keys raise an error."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for name in config.keys() & {"totals_mirror", "offsets_mirror"}:
            config[name] = ExternalTable(**config[name])
        return cls(**config)

    def landing(self) -> str:
        return self._required("landing_path")

    def history(self) -> str:
        return self._required("history_path")

    def catalogue(self) -> str:
        return self._required("catalogue_path")

    def snapshots(self) -> str:
        return self._required("snapshots_path")

    def table(self, name: str) -> str:
        """Return the path of a warehouse table."""
        return join(self._required("warehouse_path"), name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return join(self.checkpoint_path or self.table("checkpoints"), stream_name)

    def message_topics(self) -> KafkaTopics | FolderTopics:
        """Return Kafka topics if brokers are configured, otherwise file-based topics."""
        if self.brokers:
            return KafkaTopics(self.brokers, self.topics, self.kafka_options)
        return FolderTopics(self.topic_path or self.table("topics"), self.topics)

    def sliding_window(self) -> tuple[int, int]:
        """Return the window and slide durations, which must be multiples of the batch interval."""
        if (
            self.window_ms % self.batch_interval_ms
            or self.slide_ms % self.batch_interval_ms
        ):
            raise ValueError(
                "window_ms and slide_ms must be multiples of batch_interval_ms"
            )
        return self.window_ms, self.slide_ms

    def _required(self, name: str) -> str:
        if getattr(self, name) is None:
            raise ValueError(f"this job needs the setting {name}")
        return getattr(self, name)
