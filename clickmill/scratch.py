"""Helpers for materializing intermediate results to storage that survives executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import is_local
from clickmill.storage import join


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return join(get_scratch_root(spark), "clickmill", f"{prefix}-{uuid.uuid4().hex}")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    Unlike a checkpoint, a table supports column pruning and has size statistics, which Spark
    uses to choose between broadcast and shuffle joins downstream.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession, prefix))


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to at most two partitions per core to avoid writing small files."""
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
