"""Temporary tables for operators whose intermediate results are about as large as the corpus."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from clickmill.scratch import save_table, get_scratch_root
from clickmill.session import configured
from clickmill.storage import Storage, join

Store = Callable[[DataFrame], DataFrame]

_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared scratch storage and returns the table.

    Tables are written to a temporary directory that is deleted on exit. Use ``materialize`` for
    results that must outlive the context.
    """
    parent_dir = join(get_scratch_root(spark), "clickmill")
    storage = Storage(spark, parent_dir)
    table_ids = count()
    temp_dir = storage.new_path(parent_dir)
    try:
        with configured(spark, _SPARK_CONF):
            yield lambda df: save_table(df, join(temp_dir, next(table_ids)))
    finally:
        storage.discard(temp_dir)
