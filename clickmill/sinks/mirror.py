"""Incremental replication of a keyed warehouse table to an external store."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickmill.operators.joins import join_as_struct
from clickmill.sinks.external import ExternalTable
from clickmill.sinks.folder import CommitId
from clickmill.sinks.keyed import KeyedTable, TableVersion
from clickmill.storage import Storage, join

# Format name for mirroring to the directory in the ``path`` option instead of an external store.
FOLDER = "folder"


class TableMirror:
    """Replicates the changes made to a table since the last successful sync.

    Writers call ``catch_up`` before and after each commit, so a partially failed sync is retried
    in full before newer changes are sent. Spark connectors cannot delete rows, so deleted keys
    are sent as tombstones with ``deleted`` set to true.
    """

    def __init__(
        self, table: KeyedTable, schema: StructType, target: ExternalTable | None
    ):
        """Mirror the columns in ``schema``. ``table`` must only use partition-level deletes."""
        self._table = table
        self._columns = schema.names
        self._target = target
        if target and target.format == FOLDER:
            path = target.options["path"]
            self._target = KeyedTable(table.spark, path, schema, table.key, lit(0))
        self._receipts = join(table.path, "mirrored")
        self._storage = Storage(table.spark, self._receipts)

    def read(self) -> DataFrame:
        """Read the mirrored rows, excluding tombstones."""
        if isinstance(self._target, KeyedTable):
            return self._target.read()
        return (
            self._target.read(self._table.spark).where(~col("deleted")).drop("deleted")
        )

    def catch_up(self) -> None:
        """Sync the mirror to the table's current version. No-op if no target is configured."""
        if self._target is None:
            return
        checkpoint = self._storage.last(join(self._receipts, "*.json"))
        synced = (
            TableVersion(**self._storage.read_json(checkpoint))
            if checkpoint
            else TableVersion()
        )
        current = self._table.version()
        if current.number == synced.number:
            return
        changes_df = self._changes(synced, current).select(*self._columns, "deleted")
        if isinstance(self._target, KeyedTable):
            self._target.upsert(changes_df, CommitId("mirror", current.number))
        else:
            self._target.write(changes_df)
        self._storage.create_json(self._receipt(current), asdict(current))
        self._storage.discard(self._receipt(synced))

    def _changes(self, synced: TableVersion, current: TableVersion) -> DataFrame:
        """Return the upserts and tombstones between two versions.

        Upserts come from newly added layers. Tombstones are generated for keys that no longer
        exist in rewritten or dropped partitions.
        """
        new_layers, rewritten_parts = {}, set()
        for part in synced.layers.keys() | current.layers.keys():
            synced_dirs, current_dirs = synced.layers.get(part, []), current.layers.get(
                part, []
            )
            if new_dirs := [name for name in current_dirs if name not in synced_dirs]:
                new_layers[part] = new_dirs
            if synced_dirs and synced_dirs[0] not in current_dirs:
                rewritten_parts.add(int(part))
        upserts = self._table.read(version=TableVersion(0, new_layers)).withColumn(
            "deleted", lit(False)
        )
        joined_df = join_as_struct(
            self._table.read(rewritten_parts, synced), upserts, self._table.key, "now"
        )
        tombstones = (
            joined_df.where(col("now").isNull())
            .drop("now")
            .withColumn("deleted", lit(True))
        )
        return upserts.union(tombstones) if rewritten_parts else upserts

    def _receipt(self, version: TableVersion) -> str:
        return join(self._receipts, f"{version.number:012d}.json")
