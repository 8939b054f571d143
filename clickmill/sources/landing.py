"""Readers for the landing directory, where web servers deliver JSON Lines files.

Each entry is either a text file or a ``file_name=<name>`` subdirectory holding the part files of
one large file. Entries must be created atomically and never modified afterwards.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from clickmill.scratch import materialize
from clickmill.sources.tables import create_file_stream_reader
from clickmill.storage import Storage, join, escape_glob

# Split on line feeds only, since a carriage return is valid whitespace in JSON.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Spark's placeholder for a null or empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(
    spark: SparkSession, path: str, entries: Collection[str] | None = None
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from a file, landing directory or selected entries."""
    paths = (
        [path]
        if entries is None
        else [join(path, escape_glob(name)) for name in entries]
    )
    return _select_line_columns(spark.read.options(**_TEXT_OPTIONS).text(paths))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    Tasks number the lines in their own blocks, so only per-block counts are shuffled by file.
    """
    block = struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    lines = _select_line_columns(
        spark.read.options(**_TEXT_OPTIONS).text(path), block
    ).withColumn("read_no", monotonically_increasing_id())
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("read_no").alias("last_read_no")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.select(
        "block", (last_line_no - col("last_read_no")).alias("shift")
    )
    return lines.join(materialize(offsets, "line-shifts"), "block").select(
        "file_name", (col("read_no") + col("shift")).alias("line_no"), "line_text"
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines like ``read_lines``, processing each file once on arrival regardless of age."""
    return _select_line_columns(
        create_file_stream_reader(spark).options(**_TEXT_OPTIONS).text(path)
    )


def list_landing_entries(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty entries of a landing directory in an ``entry`` column."""
    files = Storage(spark, path).files(path)
    return files.select(substring_index("file", "/", 1).alias("entry")).distinct()


def restore_landing_folder(lines: DataFrame, path: str) -> str:
    """Restore archived ``file_name`` and ``line_text`` rows to a new landing directory.

    Each file is written as part files, so no shuffle is needed and no task handles a whole file.
    """
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(path)
    return path


def _select_line_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    partition_value = regexp_extract(
        "_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1
    )
    # Paths are percent-encoded as URIs. Partition values are also encoded on write, so decode twice.
    name = (
        when(partition_value == "", _unescape(col("_metadata.file_name")))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(_unescape(_unescape(partition_value)))
    )
    return df.select(
        name.alias("file_name"), col("value").alias("line_text"), *extra_columns
    )


def _unescape(encoded: Column) -> Column:
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
