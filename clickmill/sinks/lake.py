"""Data lake of all valid activities, stored as Parquet partitioned by epoch hour and product."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.buckets import epoch_hour
from clickmill.schemas import ACTIVITY_FACTS, LAKE_ROW
from clickmill.session import configured
from clickmill.sinks.folder import CommitId, ParquetFolder
from clickmill.storage import join

LAKE_PARTITION_COLUMNS = ("epoch_hour", "product_id")

# Coalescing shuffle partitions would not reduce the file count, and one task would write them all.
_DISABLE_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class Lake(ParquetFolder):
    """Stores each activity's scalar fields, with the timestamp replaced by its epoch hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LAKE_ROW, LAKE_PARTITION_COLUMNS)

    def archive(self, activities: DataFrame, commit_id: CommitId) -> None:
        """Append activities unless this commit has already been applied."""
        self.stage_activities(activities, commit_id)
        self.publish(commit_id)

    def stage_activities(self, activities: DataFrame, commit_id: CommitId) -> None:
        """Stage activities in a single pass without publishing them.

        Rebalancing sends a typical partition to one task (one file) and splits skewed partitions.
        """
        df = activities.select(epoch_hour(), *ACTIVITY_FACTS.names)
        with configured(df.sparkSession, _DISABLE_COALESCE_CONF):
            self.stage(df.hint("rebalance", *LAKE_PARTITION_COLUMNS), commit_id)

    def read_partitions(
        self, hours: Iterable[int], products: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given hours and products without listing or scanning other partitions."""
        pattern = join(self.path, f"epoch_hour={_build_brace_glob(hours)}")
        if products is not None:
            pattern = join(pattern, f"product_id={_build_brace_glob(products)}")
        return self.read_paths(self._storage.glob(pattern))


def _build_brace_glob(values: Iterable[int]) -> str:
    return "{" + ",".join(str(value) for value in sorted(set(values))) + "}"
