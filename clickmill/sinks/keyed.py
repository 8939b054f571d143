"""Primary-key tables that support upserts using only Parquet files on shared storage."""

from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when, zeroifnull
from pyspark.sql.types import BooleanType, StructType

from clickmill.operators.joins import join_as_struct, null_safe_semi_join
from clickmill.schemas import LONG, record
from clickmill.scratch import cached
from clickmill.sinks.folder import CommitId
from clickmill.storage import Storage, base_name, join

# A partition's newest layers are compacted when its layer count exceeds this limit.
MAX_LAYERS = 8
# Versions retained for in-flight readers: 30 minutes of four-second batches.
KEPT_VERSIONS = 450


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the layer directories of each partition, plus writer metadata."""

    number: int = 0
    layers: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def includes(self, commit_id: CommitId | None) -> bool:
        return (
            commit_id is not None
            and self.notes.get(commit_id.writer, -1) >= commit_id.number
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Supports one writer at a time.

    An upsert writes only the changed rows, as a new layer in each affected partition, and reads
    return the latest row per key. A write commits atomically by creating a small version file, so
    an interrupted job leaves the table unchanged and a DataFrame stays pinned to the snapshot it
    was read from. ``partition`` must be an integer expression derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition: Column,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = tuple(key)
        self._partition = coalesce(partition, lit(0)).alias("part")
        self._stored_schema = record(schema, deleted=BooleanType(), version=LONG)
        self._storage = Storage(spark, path)
        self._written: deque[TableVersion] = deque()
        self._new_folders: set[str] = set()

    def version(self) -> TableVersion:
        """Return the current version. Version 0 means the table has never been written."""
        path = self._storage.last(join(self.path, "versions", "*.json"))
        return TableVersion(**self._storage.read_json(path)) if path else TableVersion()

    def partitions(self) -> list[int]:
        return sorted(map(int, self.version().layers))

    def read(
        self,
        partitions: Collection[int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: current)."""
        return self._rows(version or self.version(), partitions).select(
            *self.schema.names
        )

    def read_outcomes(self, since: TableVersion) -> DataFrame:
        """Read current rows with an ``outcome``: 'kept', 'updated' or 'inserted' since a version."""
        previous_df = self._rows(since).select(*self.key, "version")
        outcome = (
            when(col("version") <= since.number, "kept")
            .when(col("before").isNull(), "inserted")
            .otherwise("updated")
        )
        joined_df = join_as_struct(
            self._rows(self.version()), previous_df, self.key, "before"
        )
        return joined_df.select(*self.schema.names, outcome.alias("outcome"))

    def upsert(
        self,
        rows: DataFrame,
        commit_id: CommitId | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows`` unless this commit has already been applied. Keys must be unique.

        A row whose optional ``deleted`` column is true deletes its key. Missing columns are null.
        """
        current = self.version()
        if current.includes(commit_id):
            return
        new_layers = self._write(rows.withColumn("version", lit(current.number + 1)))
        layers = dict(current.layers)
        for part, dirs in new_layers.items():
            layers[part] = layers.get(part, []) + dirs
        to_compact = {
            part: layers[part] for part in new_layers if len(layers[part]) > MAX_LAYERS
        }
        if to_compact:
            layers = _exclude_partitions(
                layers, set(map(int, to_compact))
            ) | self._merge_newest(to_compact)
        if commit_id is not None:
            metadata = {**(metadata or {}), commit_id.writer: commit_id.number}
        self._commit(
            TableVersion(
                current.number + 1, layers, {**current.notes, **(metadata or {})}
            )
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        commit_id: CommitId | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Join ``rows`` to the existing rows by key, apply ``merge_fn`` and upsert the result.

        ``merge_fn`` receives the existing row in the struct column ``stored`` (null for new keys).
        """
        if self.version().includes(commit_id):
            return
        with cached(rows) as batch_df:
            joined_df = join_as_struct(
                batch_df, self.lookup(batch_df), self.key, "stored"
            )
            self.upsert(merge_fn(joined_df), commit_id, metadata)

    def add(
        self,
        rows: DataFrame,
        sum_columns: Sequence[str],
        commit_id: CommitId | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``rows``, adding their values in ``sum_columns`` to the existing values."""
        sums = {name: col(name) + zeroifnull(f"stored.{name}") for name in sum_columns}
        self.merge(
            rows, lambda joined_df: joined_df.withColumns(sums), commit_id, metadata
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the existing rows for the given keys.

        Only the partitions containing those keys are scanned. If ``keys`` is small enough to
        broadcast, non-matching rows are also filtered out before any shuffle.
        """
        current = self.version()
        parts = (
            keys.select(self._partition).distinct().collect() if current.layers else []
        )
        return self._rows(current, {row.part for row in parts}, keys).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame, partitions: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        current = self.version()
        new_layers = self._write(rows.withColumn("version", lit(current.number + 1)))
        layers = _exclude_partitions(current.layers, partitions) | new_layers
        self._commit(TableVersion(current.number + 1, layers, current.notes))

    def detach(self, partitions: Collection[int], writer: str) -> None:
        """Detach partitions from the table, keeping them accessible through ``detached``."""
        current = self.version()
        remaining = _exclude_partitions(current.layers, partitions)
        detached = {
            part: dirs for part, dirs in current.layers.items() if part not in remaining
        }
        metadata = {
            **current.notes,
            writer: asdict(TableVersion(current.number, detached)),
        }
        self._commit(TableVersion(current.number + 1, remaining, metadata))

    def detached(self, writer: str) -> TableVersion:
        """Return the writer's last detached partitions, as of the version before the detach."""
        return TableVersion(**self.version().notes.get(writer, {}))

    def superseded(self) -> list[str]:
        """List expired version files and the data directories that only they reference.

        Writers only clean up their own output, so the table owner must delete these paths,
        such as those left by earlier processes.
        """
        version_paths = self._storage.glob(join(self.path, "versions", "*.json"))
        expired = version_paths[:-KEPT_VERSIONS]
        oldest_retained = version_paths[-KEPT_VERSIONS:][:1]
        expired_dirs, retained_dirs = (
            set().union(
                *(
                    _get_referenced_folders(
                        TableVersion(**self._storage.read_json(path))
                    )
                    for path in paths
                )
            )
            for paths in (expired, oldest_retained)
        )
        return [
            join(self.path, "data", name)
            for name in sorted(expired_dirs - retained_dirs)
        ] + expired

    def _merge_newest(self, layers: Mapping[str, list[str]]) -> dict[str, list[str]]:
        """Compact the newest layers of each partition.

        Compaction starts at the oldest layer that is no larger than all newer layers combined, or
        covers the last two layers if there is none. This limits write amplification: a large layer
        is rewritten only after a comparable number of bytes has been written on top of it.
        """
        retained, to_compact = {}, {}
        for part, dirs in layers.items():
            sizes = [
                self._storage.size(self._layer_path(layer_dir, part))
                for layer_dir in dirs
            ]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(dirs) - 2)
            retained[part], to_compact[part] = dirs[:start], dirs[start:]
        tombstone_parts = [int(part) for part, dirs in retained.items() if dirs]
        compacted = self._write(
            self._rows(TableVersion(0, to_compact), with_deletions=tombstone_parts)
        )
        layers = {
            part: dirs + compacted.get(part, []) for part, dirs in retained.items()
        }
        return {part: dirs for part, dirs in layers.items() if dirs}

    def _layer_path(self, layer_dir: str, part: str) -> str:
        return join(self.path, "data", layer_dir, f"part={part}")

    def _rows(
        self,
        version: TableVersion,
        partitions: Collection[int] | None = None,
        keys: DataFrame | None = None,
        with_deletions: Collection[int] = (),
    ) -> DataFrame:
        def scan(paths: Sequence[str]) -> DataFrame:
            stored_df = self.spark.read.schema(self._stored_schema).parquet(*paths)
            return (
                null_safe_semi_join(stored_df, keys, self.key)
                if paths and keys is not None
                else stored_df
            )

        single_layer_paths, multi_layer_paths = [], []
        for part, dirs in version.layers.items():
            if partitions is None or int(part) in partitions:
                paths = [self._layer_path(layer_dir, part) for layer_dir in dirs]
                (single_layer_paths if len(paths) == 1 else multi_layer_paths).extend(
                    paths
                )
        df = scan(single_layer_paths)
        if multi_layer_paths:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("version"))
            )
            latest_df = (
                scan(multi_layer_paths)
                .withColumn("age", row_num)
                .where("age = 1")
                .drop("age")
            )
            df = df.unionByName(latest_df)
        is_live = ~col("deleted").eqNullSafe(True)
        return df.where(is_live | self._partition.isin(*with_deletions))

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        layer_dir = self._storage.new_path(join(self.path, "data"))
        self._new_folders.add(base_name(layer_dir))
        output_df = rows.to(self._stored_schema).select("*", self._partition)
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(layer_dir)
        parts = (
            name.removeprefix("part=") for name in self._storage.entries(layer_dir)
        )
        return {part: [base_name(layer_dir)] for part in parts}

    def _commit(self, version: TableVersion) -> None:
        """Commit a version, then clean up this writer's expired versions and unreferenced data."""
        self._storage.create_json(self._version_path(version), asdict(version))
        unused, self._new_folders = (
            self._new_folders - _get_referenced_folders(version),
            set(),
        )
        self._written.append(version)
        if len(self._written) > KEPT_VERSIONS:
            expired = self._written.popleft()
            self._storage.discard(self._version_path(expired))
            unused |= _get_referenced_folders(expired) - _get_referenced_folders(
                self._written[0]
            )
        for layer_dir in unused:
            self._storage.discard(join(self.path, "data", layer_dir))

    def _version_path(self, version: TableVersion) -> str:
        return join(self.path, "versions", f"{version.number:012d}.json")


def _exclude_partitions(
    layers: Mapping[str, list[str]], partitions: Collection[int]
) -> dict[str, list[str]]:
    return {part: dirs for part, dirs in layers.items() if int(part) not in partitions}


def _get_referenced_folders(version: TableVersion) -> set[str]:
    return {layer_dir for dirs in version.layers.values() for layer_dir in dirs}
