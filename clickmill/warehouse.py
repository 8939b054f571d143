"""Names, schemas, keys and partitioning of all tables that the jobs maintain."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import BinaryType, StructType

from clickmill import schemas
from clickmill.functions.buckets import DAY_MS, HOUR_MS, floor_div
from clickmill.schemas import ACTION_COUNTS, INT, LONG, STRING, TOPIC_PARTITION, record
from clickmill.scratch import new_scratch_path
from clickmill.settings import Settings
from clickmill.sinks.folder import CommitId, ParquetFolder
from clickmill.sinks.keyed import KeyedTable
from clickmill.sinks.lake import Lake
from clickmill.sinks.mirror import TableMirror

# Open carts have no time period to partition by, so they are bucketed by user ID.
CART_PARTITIONS = 8
# Metadata key in the hourly totals that records the consumer's last committed batch.
LAST_BATCH = "last_consumed_batch"


class Warehouse:
    """The tables under ``settings.warehouse_path``. Each table is created on first write."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, settings: Settings = Settings()
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(
            spark,
            replace(settings, warehouse_path=new_scratch_path(spark, "warehouse")),
        )

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.settings.table("lake"))

    @cached_property
    def hourly_totals(self) -> KeyedTable:
        """The speed layer's serving table, partitioned by day.

        ``run_count`` is the number of times a key's counts started from zero, ``last_batch_ms``
        identifies their source snapshot, and ``seen_ms`` is when the consumer last incremented
        them. Jobs that do not track these columns leave them null.
        """
        value_schema = record(
            ACTION_COUNTS, run_count=LONG, last_batch_ms=LONG, seen_ms=LONG
        )
        return self._by_epoch_hour("hourly_totals", value_schema)

    @cached_property
    def totals_mirror(self) -> TableMirror:
        """The replica of the hourly totals in an external store, if one is configured."""
        return TableMirror(
            self.hourly_totals, schemas.HOURLY_TOTALS, self.settings.totals_mirror
        )

    @cached_property
    def daily_totals(self) -> KeyedTable:
        """The batch layer's serving table, partitioned by day.

        Distinct counts are not additive, so ``visitor_count`` is null in incrementally merged rows
        until their day is next rebuilt.
        """
        value_schema = record(ACTION_COUNTS, visitor_count=LONG)
        return self._keyed(
            "daily_totals", schemas.DAILY_KEY, value_schema, _epoch_day("day_ms")
        )

    @cached_property
    def aged_totals(self) -> KeyedTable:
        """Rollups of the speed layer's closed days, each built from ``hour_rows`` hourly rows."""
        value_schema = record(ACTION_COUNTS, hour_rows=LONG)
        return self._keyed(
            "aged_totals", schemas.DAILY_KEY, value_schema, _epoch_day("day_ms")
        )

    @cached_property
    def visitor_sketches(self) -> KeyedTable:
        """Mergeable sketches of distinct visitors per product and day."""
        key_schema = record(product_id=LONG, day_ms=LONG)
        value_schema = record(activity_count=LONG, visitors=BinaryType())
        return self._keyed(
            "visitor_sketches", key_schema, value_schema, _epoch_day("day_ms")
        )

    @cached_property
    def offset_log(self) -> ParquetFolder:
        """Offset ranges per partition and consumer batch."""
        schema = record(schemas.OFFSET_RANGE, message_count=LONG, activity_count=LONG)
        return self._folder("offset_log", schema)

    @cached_property
    def arrival_ranges(self) -> KeyedTable:
        """Offset ranges appended per partition and batch interval."""
        key_schema = record(TOPIC_PARTITION, batch_ms=LONG)
        value_schema = record(from_offset=LONG, until_offset=LONG, message_count=LONG)
        return self._keyed(
            "arrival_ranges", key_schema, value_schema, _epoch_hour("batch_ms")
        )

    @cached_property
    def position_log(self) -> ParquetFolder:
        """Offset ranges of all partitions, including idle ones, for each non-empty interval."""
        range_schema = record(
            batch_ms=LONG, from_offset=LONG, until_offset=LONG, message_count=LONG
        )
        return self._folder("position_log", record(TOPIC_PARTITION, range_schema))

    @cached_property
    def dead_letters(self) -> ParquetFolder:
        schema = record(
            TOPIC_PARTITION, msg_offset=LONG, msg_value=STRING, reason=STRING
        )
        return self._folder("dead_letters", schema)

    @cached_property
    def price_alerts(self) -> ParquetFolder:
        message_schema = record(
            TOPIC_PARTITION, msg_offset=LONG, product_id=LONG, user_id=LONG
        )
        schema = record(message_schema, retail_price=INT, list_price=INT, alert=STRING)
        return self._folder("price_alerts", schema)

    @cached_property
    def landed_activities(self) -> ParquetFolder:
        return self._folder("landed_activities", schemas.ACTIVITY)

    @cached_property
    def landing_ledger(self) -> ParquetFolder:
        """Ingestion statistics per batch and landing file."""
        counts_schema = record(
            file_name=STRING, line_count=LONG, valid_count=LONG, invalid_count=LONG
        )
        schema = record(counts_schema, min_time_stamp=LONG, max_time_stamp=LONG)
        return self._folder("landing_ledger", schema)

    @cached_property
    def live_totals(self) -> KeyedTable:
        """Running totals for keys that have not reached the idle timeout."""
        return self._by_epoch_hour("live_totals", ACTION_COUNTS)

    @cached_property
    def unexpiring_totals(self) -> KeyedTable:
        return self._by_epoch_hour("unexpiring_totals", ACTION_COUNTS)

    @cached_property
    def deduplicated_totals(self) -> KeyedTable:
        return self._by_epoch_hour("deduplicated_totals", ACTION_COUNTS)

    @cached_property
    def hourly_visitors(self) -> KeyedTable:
        value_schema = record(activity_count=LONG, visitor_estimate=LONG)
        return self._by_epoch_hour("hourly_visitors", value_schema)

    @cached_property
    def watermarked_totals(self) -> KeyedTable:
        key_schema = record(product_id=LONG, referrer=STRING, hour_ms=LONG)
        return self._keyed(
            "watermarked_totals", key_schema, ACTION_COUNTS, _epoch_day("hour_ms")
        )

    @cached_property
    def open_hours(self) -> KeyedTable:
        """Partial totals for hours not yet finalized in ``closed_hours``."""
        key_schema = record(product_id=LONG, referrer=STRING, hour_ms=LONG)
        return self._keyed(
            "open_hours", key_schema, ACTION_COUNTS, _epoch_hour("hour_ms")
        )

    @cached_property
    def closed_hours(self) -> ParquetFolder:
        key_schema = record(product_id=LONG, referrer=STRING, hour_ms=LONG)
        return self._folder("closed_hours", record(key_schema, ACTION_COUNTS))

    @cached_property
    def late_activities(self) -> ParquetFolder:
        """Activities that arrived, or were read, after their hourly window had closed."""
        message_schema = record(TOPIC_PARTITION, msg_offset=LONG)
        return self._folder(
            "late_activities", record(message_schema, schemas.ACTIVITY_SCALARS)
        )

    @cached_property
    def sliding_counts(self) -> KeyedTable:
        key_schema = record(window_start_ms=LONG, product_id=LONG)
        return self._keyed(
            "sliding_counts", key_schema, ACTION_COUNTS, _epoch_hour("window_start_ms")
        )

    @cached_property
    def window_snapshots(self) -> KeyedTable:
        key_schema = record(record(window_end_ms=LONG), schemas.HOURLY_KEY)
        value_schema = record(record(batch_ms=LONG), ACTION_COUNTS)
        return self._keyed(
            "window_snapshots", key_schema, value_schema, _epoch_hour("window_end_ms")
        )

    @cached_property
    def open_carts(self) -> KeyedTable:
        key_schema = record(user_id=LONG, product_id=LONG)
        value_schema = record(add_count=LONG, first_added_ms=LONG, max_price=INT)
        return self._keyed(
            "open_carts",
            key_schema,
            value_schema,
            pmod("user_id", lit(CART_PARTITIONS)),
        )

    @cached_property
    def cart_conversions(self) -> ParquetFolder:
        schema = record(
            user_id=LONG, product_id=LONG, cart_ms=LONG, purchase_ms=LONG, wait_ms=LONG
        )
        return self._folder("cart_conversions", schema)

    def finish_last_change(self) -> None:
        """Sync the lake, the offset log and the mirror with the committed hourly totals."""
        if last_batch := self.hourly_totals.version().notes.get(LAST_BATCH):
            self.lake.publish(CommitId(*last_batch))
            self.offset_log.publish(CommitId(*last_batch))
        self.totals_mirror.catch_up()

    @contextmanager
    def changing_totals(self) -> Iterator[KeyedTable]:
        """Yield the hourly totals, syncing dependent tables before and after the block."""
        self.finish_last_change()
        yield self.hourly_totals
        self.totals_mirror.catch_up()

    def ledger(self, writer: str) -> ParquetFolder:
        """Return the table of landing entries claimed by a batch job, with their load numbers."""
        return self._folder(f"{writer}_ledger", record(entry=STRING, load_no=LONG))

    def _folder(self, name: str, schema: StructType) -> ParquetFolder:
        return ParquetFolder(self.spark, self.settings.table(name), schema)

    def _keyed(
        self,
        name: str,
        key_schema: StructType,
        value_schema: StructType,
        partition_expr: Column,
    ) -> KeyedTable:
        path = self.settings.table(name)
        return KeyedTable(
            self.spark,
            path,
            record(key_schema, value_schema),
            key_schema.names,
            partition_expr,
        )

    def _by_epoch_hour(self, name: str, value_schema: StructType) -> KeyedTable:
        return self._keyed(
            name, schemas.HOURLY_KEY, value_schema, floor_div("epoch_hour", 24)
        )


def _epoch_day(millis_col: str) -> Column:
    return floor_div(millis_col, DAY_MS)


def _epoch_hour(millis_col: str) -> Column:
    return floor_div(millis_col, HOUR_MS)
