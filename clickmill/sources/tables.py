"""Readers for the source tables, each a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickmill import schemas
from clickmill.storage import Storage, join

TABLE_SCHEMAS = {
    "activities": schemas.ACTIVITY,
    "activity_lines": schemas.LANDING_LINE,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "offset_log": schemas.OFFSET_RANGE,
    "hourly_totals": schemas.HOURLY_TOTALS,
    "state_snapshots": schemas.STATE_SNAPSHOT,
    "products": schemas.PRODUCT,
    "shoppers": schemas.SHOPPER,
    "promo_trials": schemas.PROMO_TRIAL,
}
_FEED_POSITION_COLUMNS = {"activity_lines": "line_no", "topic_messages": "msg_offset"}

BATCH_BYTES_PER_CORE = 256 << 20
# JSON compresses well, so feeds below this size get too few partitions for parallel parsing.
SMALL_FEED_BYTES_PER_CORE = 8 << 20
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed activity history."""
    return read_table(spark, data_dir, "activities")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a full table directly from its files, with no ordering guarantee.

    Jobs that depend on arrival order use ``clickmill.streaming.replay`` instead.
    """
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = _path(data_dir, f"{{{name}}}")
    return create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(pattern)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw JSON strings, repartitioning small inputs for parallel parsing."""
    return _repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived messages, repartitioning small inputs for parallel parsing."""
    name = "topic_messages"
    return _repartition_if_small(stream_table(spark, data_dir, name), data_dir, name)


def create_file_stream_reader(
    spark: SparkSession, bounded: bool = True
) -> DataStreamReader:
    """Create a stream reader with no file age limit. If ``bounded``, cap the bytes per trigger."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes) if bounded else reader


def _path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def _repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a small feed across all cores. Large feeds are returned without a shuffle."""
    spark = df.sparkSession
    path = _path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if Storage(spark, path).size(path) >= SMALL_FEED_BYTES_PER_CORE * cores:
        return df
    return df.repartition(cores, _FEED_POSITION_COLUMNS[name])
