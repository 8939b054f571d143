"""Helpers for creating and temporarily configuring the Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Observation, SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


def get_session(
    app_name: str = "clickmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``conf`` and ``spark-submit`` override the SQL defaults.

    The Spark UI is disabled unless ``conf`` enables it.
    """
    session_conf = {"spark.ui.enabled": "false", **(conf or {})}
    spark = (
        SparkSession.builder.config(map=session_conf).appName(app_name).getOrCreate()
    )
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count to use when adaptive execution cannot choose one."""
    configured_count = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured_count is not None:
        return int(configured_count)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def observing(spark: SparkSession) -> Iterator[Observation]:
    """Yield an observation that an action in the block populates even if its result is empty.

    Disables AQE empty relation propagation, which would drop empty stages and their metrics.
    """
    conf_key = "spark.sql.adaptive.optimizer.excludedRules"
    excluded_rules = filter(
        None, [spark.conf.get(conf_key, None), _EMPTY_RELATION_RULE]
    )
    with configured(spark, {conf_key: ",".join(excluded_rules)}):
        yield Observation()
