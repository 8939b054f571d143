"""A plain Parquet directory sink with exactly-once batch appends."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace
from pyspark.sql.types import StructType

from clickmill.storage import Storage, base_name, join

# Commit records retained per writer. Only the latest commit can be retried, so old ones can expire.
MAX_COMMIT_RECORDS = 100

_REPLACES = "_replaces"


class CommitId(NamedTuple):
    """Idempotency key for a write. Commit numbers increase monotonically per writer."""

    writer: str
    number: int


class ParquetFolder:
    """An append-only table that any Parquet reader can open. Supports one writer at a time.

    Each commit is written to a hidden staging directory and recorded in the commit log, then tasks
    move its files into the table. A recorded commit is never rewritten, and an interrupted move is
    completed on retry. Unlike Spark's streaming file sink, this lets streams, restarted streams and
    batch jobs share the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._storage = Storage(spark, path)

    def read(self) -> DataFrame:
        """Read the full table, applying the declared schema to data and partition columns."""
        return self.read_paths([self.path] if self._storage.exists(self.path) else [])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories or files of the table."""
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def append(self, df: DataFrame, commit_id: CommitId) -> None:
        """Append ``df`` unless this commit has already been applied."""
        self.stage(df, commit_id)
        self.publish(commit_id)

    def stage(
        self, df: DataFrame, commit_id: CommitId, replaces: DataFrame | None = None
    ) -> None:
        """Write ``df`` to a staging directory and record the commit without publishing it.

        ``replaces`` lists the files this commit rewrites, as table-relative paths in ``file``.
        """
        if self._storage.exists(self._record_path(commit_id)):
            return
        staging_dir = self._storage.new_path(join(self.path, "_staged"))
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            staging_dir
        )
        if replaces is not None:
            replaces.select("file").write.parquet(join(staging_dir, _REPLACES, "files"))
        self._storage.create_json(
            self._record_path(commit_id), {"staged": base_name(staging_dir)}
        )
        expired_commit_id = CommitId(
            commit_id.writer, commit_id.number - MAX_COMMIT_RECORDS
        )
        self._storage.discard(self._record_path(expired_commit_id))

    def publish(self, commit_id: CommitId) -> None:
        """Move a commit's remaining staged files into the table.

        Replaced files are moved out of each partition just before its new files are moved in.
        They are kept under ``_replaced``, where the table owner manages their retention.
        """
        if not self._storage.exists(self._record_path(commit_id)):
            return
        staging_id = self._storage.read_json(self._record_path(commit_id))["staged"]
        staging_dir = join(self.path, "_staged", staging_id)
        if not self._storage.exists(staging_dir):
            return
        is_rewrite = self._storage.exists(join(staging_dir, _REPLACES))
        if (
            is_rewrite
            or self.partition_by
            or len(files := self._storage.entries(staging_dir)) > 1
        ):
            self._storage.move_all(self.path, self._moves(staging_id, is_rewrite))
        elif files:
            self._storage.move(join(staging_dir, files[0]), join(self.path, files[0]))
        self._storage.discard(staging_dir)

    def recover(self, writer: str) -> CommitId:
        """Complete the writer's last commit if it was interrupted and return its next commit ID."""
        latest_record_path = self._storage.last(
            join(self.path, "_changes", writer, "*.json")
        )
        if latest_record_path is None:
            return CommitId(writer, 0)
        commit_number = int(base_name(latest_record_path).removesuffix(".json"))
        self.publish(CommitId(writer, commit_number))
        return CommitId(writer, commit_number + 1)

    def _record_path(self, commit_id: CommitId) -> str:
        return join(
            self.path, "_changes", commit_id.writer, f"{commit_id.number:012d}.json"
        )

    def _moves(self, staging_id: str, is_rewrite: bool) -> DataFrame:
        def build_file_path(parent_dir: str) -> Column:
            return concat(lit(f"{parent_dir}/{staging_id}/"), "file")

        staging_dir = join(self.path, "_staged", staging_id)
        cores = self.spark.sparkContext.defaultParallelism
        staged_moves = self._storage.files(staging_dir).withColumns(
            {
                "source": build_file_path("_staged"),
                "target": col("file"),
                "step": lit(2),
            }
        )
        if not is_rewrite:
            return staged_moves.coalesce(cores)
        replaced = self.spark.read.schema("file string").parquet(
            join(staging_dir, _REPLACES, "files")
        )
        moves = staged_moves.union(
            replaced.select("file", "file", build_file_path("_replaced"), lit(1))
        )
        partition_dir = regexp_replace("file", "[^/]+$", "")
        return moves.repartition(cores, partition_dir).sortWithinPartitions(
            partition_dir, "step"
        )
