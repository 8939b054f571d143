"""Skew-resistant ordered window functions that avoid processing a whole key in one task.

Each key's rows are split into contiguous blocks, such as ten minutes of a shopper's clicks. Each
block is windowed independently, and only one or two rows per block enter the per-key window.
``block`` must be non-decreasing along ``order``, and ``order`` must be unique within a key;
aggregate duplicate rows first, which also bounds the block size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from clickmill.functions.buckets import MINUTE_MS, trunc_div
from clickmill.scratch import materialize

# At this size, a hot key with a third of a month's rows has about 0.01% of them in each block.
BLOCK_MS = 10 * MINUTE_MS


def time_block(timestamp_col: str = "time_stamp") -> Column:
    """Return the default block ID expression for time-ordered rows."""
    return trunc_div(timestamp_col, BLOCK_MS)


def with_lag_and_lead(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous`` and ``next``: the per-key lag and lead of a non-null ``value``, or null."""
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    with_neighbors = df.withColumn("_block", block).select(
        *df.columns,
        lag(value).over(block_window).alias("previous"),
        lead(value).over(block_window).alias("next"),
    )
    is_boundary = col("previous").isNull() | col("next").isNull()
    key_window = Window.partitionBy(*key).orderBy(*order)
    boundary_rows = with_neighbors.where(is_boundary).select(
        *df.columns,
        coalesce("previous", lag(value).over(key_window)).alias("previous"),
        coalesce("next", lead(value).over(key_window)).alias("next"),
    )
    return with_neighbors.where(~is_boundary).unionByName(boundary_rows)


def with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``running``: the per-key cumulative aggregate of ``value``, including the current row.

    ``agg_func`` must be able to merge its own partial results, as ``sum`` and ``min`` can.
    """
    with_blocks = df.withColumns({"_block": block, "_value": value})
    prior_blocks = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each block with a row holding the aggregate of all preceding blocks.
    seed_rows = (
        with_blocks.groupBy(*key, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(prior_blocks), "_opens": lit(True)}
        )
    )
    running_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(desc_nulls_last("_opens"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("running", agg_func("_value").over(running_window))
        .where(col("_opens").isNull())
        .select(*df.columns, "running")
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``position``, the 1-based global row number when sorted by ``order``."""
    # Range boundaries are sampled, so materialize the blocks before they are read twice.
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    numbered = with_running_aggregate(
        materialize(partitioned, "ranges"), [], col("_range"), order, F.sum, lit(1)
    )
    return numbered.select(*df.columns, col("running").alias("position"))
