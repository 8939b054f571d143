"""Export the typed activity history as JSON Lines."""

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from clickmill.functions.buckets import hour_label
from clickmill.functions.wire import activity_json, to_json_line
from clickmill.schemas import ACTIVITY, LONG, STRING, record
from clickmill.storage import join

log = logging.getLogger(__name__)

_DUMP_KEY_SCHEMA = record(product_id=LONG, referrer=STRING, hour_label=LONG)
_DUMP_VALUE_TYPES = {
    field.name: field.dataType
    for field in ACTIVITY
    if field.name not in _DUMP_KEY_SCHEMA.names
}
_DUMP_LINE_SCHEMA = record(key=_DUMP_KEY_SCHEMA, **_DUMP_VALUE_TYPES)


def append_json_lines(activities: DataFrame, path: str) -> None:
    """Append activities to a directory of text files in the wire format, one per line."""
    activities.select(activity_json()).write.mode("append").text(path)


def dump_with_keys(activities: DataFrame, base_dir: str) -> str:
    """Write activities with their report key to a new timestamped directory and return its path."""
    path = join(base_dir, time.time_ns() // 1_000_000)
    key = struct("product_id", "referrer", hour_label()).alias("key")
    observation = Observation()
    lines = activities.select(to_json_line(struct(key, *_DUMP_VALUE_TYPES)))
    lines.observe(observation, count("*").alias("records")).write.text(path)
    log.info("dumped %d records to %s", observation.get["records"], path)
    return path


def summarize_dump(spark: SparkSession, path: str) -> DataFrame:
    """Return the record count and price sum for each key in a dump."""
    records = spark.read.schema(_DUMP_LINE_SCHEMA).json(path, mode="FAILFAST")
    grouped = records.select("key.*", "retail_price").groupBy(*_DUMP_KEY_SCHEMA.names)
    return grouped.agg(
        count("*").alias("record_count"), F.sum("retail_price").alias("price_sum")
    )
