"""Batch backfill and compaction jobs for the data lake."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    substring_index,
    xxhash64,
    zeroifnull,
)

from clickmill.jobs.loading import load_new_files
from clickmill.scratch import materialize
from clickmill.session import get_shuffle_partition_count
from clickmill.sinks.lake import LAKE_PARTITION_COLUMNS, Lake
from clickmill.storage import join
from clickmill.warehouse import Warehouse

# Bounds on the target row count of a compacted file; the upper bound is around 100 MB.
MIN_FILE_ROWS, MAX_FILE_ROWS = 200_000, 20_000_000
# Approximate number of small files to compact and replace per commit.
FILES_PER_SWAP = 20_000

_BACKFILL, _COMPACTION = "backfill", "compaction"


def backfill(warehouse: Warehouse) -> int:
    """Load the landing files that are not yet in the lake and return the file count."""
    return load_new_files(
        warehouse, warehouse.lake.recover(_BACKFILL), warehouse.lake.archive
    )


def compact(
    lake: Lake, hours: range | None = None, file_rows: int | None = None
) -> DataFrame:
    """Compact small files in all partitions, or only in ``hours``, and return the files scanned.

    Small files are packed into bins of about ``file_rows`` rows and each bin is rewritten by one
    task, so a hot partition is spread across many tasks. The bin size defaults to the rows per core.
    Large files and single-file bins are skipped. An interrupted run is completed first.
    """
    lake.recover(_COMPACTION)
    rows = lake.read() if hours is None else lake.read_partitions(hours)
    file_stats = materialize(count_rows_per_file(rows), "lake-files")
    file_rows = file_rows or _rows_per_core(file_stats)

    partition_window = Window.partitionBy(*LAKE_PARTITION_COLUMNS).orderBy("file")
    row_offset = F.sum("row_count").over(partition_window) - col("row_count")
    bins = materialize(
        file_stats.where(col("row_count") * 2 < file_rows)
        .withColumn("bin", floor(row_offset / file_rows))
        .withColumn(
            "peers", count("*").over(Window.partitionBy(*LAKE_PARTITION_COLUMNS, "bin"))
        )
        .where(col("peers") > 1)
        .select(*LAKE_PARTITION_COLUMNS, "file", "bin"),
        "lake-bins",
    )
    num_groups = math.ceil(bins.count() / FILES_PER_SWAP)
    for group in range(num_groups):
        in_group = (
            pmod(xxhash64(*LAKE_PARTITION_COLUMNS, "bin"), lit(num_groups)) == group
        )
        _compact_bins(lake, bins.where(in_group).select("file", "bin"))
    return file_stats


def _compact_bins(lake: Lake, bins: DataFrame) -> None:
    paths = [join(lake.path, row.file) for row in bins.collect()]
    if paths:
        rows = with_file_path(lake.read_paths(paths))
        commit_id = lake.recover(_COMPACTION)
        compacted = rows.join(bins, "file").repartition(
            get_shuffle_partition_count(lake.spark), *LAKE_PARTITION_COLUMNS, "bin"
        )
        lake.stage(compacted, commit_id, replaces=bins)
        lake.publish(commit_id)


def with_file_path(rows: DataFrame) -> DataFrame:
    """Add ``file``, the path relative to the lake root, to rows read directly from the lake."""
    return rows.withColumn("file", substring_index("_metadata.file_path", "/", -3))


def count_rows_per_file(rows: DataFrame) -> DataFrame:
    """Return one row per lake file, with its partition columns and ``row_count``."""
    return (
        with_file_path(rows)
        .groupBy(*LAKE_PARTITION_COLUMNS, "file")
        .agg(count("*").alias("row_count"))
    )


def partition_summary(rows: DataFrame) -> DataFrame:
    """Return per-partition validation metrics: row, distinct user and file counts, and price sum."""
    return (
        with_file_path(rows)
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("visitor_count"),
            F.sum("retail_price").alias("price_sum"),
            count_distinct("file").alias("file_count"),
        )
    )


def _rows_per_core(file_stats: DataFrame) -> int:
    total_rows = file_stats.agg(zeroifnull(F.sum("row_count"))).first()[0]
    rows_per_core = (
        total_rows // file_stats.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS)
