"""Utilities for listing, renaming and writing marker files on any Spark-supported file system."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

# Maps Hadoop URI schemes to Arrow's, for the file systems that Arrow can open on executors.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def join(root: str, *parts: object) -> str:
    """Join a path or URI with single slashes."""
    return "/".join([root.rstrip("/"), *(str(part).strip("/") for part in parts)])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _to_arrow_uri(uri: str) -> str | None:
    """Convert a Hadoop URI to Arrow's, or return None if Arrow lacks the file system or library."""
    scheme, _, rest = uri.partition(":")
    try:
        fs.FileSystem.from_uri(arrow_uri := f"{ARROW_SCHEMES[scheme]}:{rest}")
    except (KeyError, OSError, pa.ArrowException):
        return None
    return arrow_uri


class Storage:
    """Wrapper around the Hadoop file system for ``root``. Handles metadata only."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a Hadoop glob."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def last(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a Hadoop glob, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def entries(self, directory: str) -> list[str]:
        """List the names in a directory, excluding those Spark ignores (leading ``_`` or ``.``)."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def files(self, directory: str) -> DataFrame:
        """Recursively list non-empty, visible files with Spark, as relative paths in ``file``."""
        prefix = join(self._fs.makeQualified(self._path(directory)).toString(), "")
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        relative_path = substr("path", lit(len(prefix) + 1))
        return reader.load(escape_glob(directory)).select(relative_path.alias("file"))

    def move_all(self, root: str, moves: DataFrame) -> None:
        """Rename each ``source`` that still exists to its ``target``, both relative to ``root``.

        Renames run on the executors, in row order within each partition. Falls back to the driver
        if Arrow cannot open the file system.
        """
        uri = _to_arrow_uri(
            self._fs.makeQualified(self._path(root)).toUri().toASCIIString()
        )
        if uri is None:
            for source, target in moves.select("source", "target").toLocalIterator():
                if self.exists(join(root, source)):
                    self.make_folder(join(root, target.rpartition("/")[0]))
                    self.move(join(root, source), join(root, target))
            return

        def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = fs.FileSystem.from_uri(uri)
            for row in (row for batch in batches for row in batch.to_pylist()):
                source = f"{base_path}/{row['source']}"
                target = f"{base_path}/{row['target']}"
                if arrow_fs.get_file_info(source).is_file:
                    arrow_fs.create_dir(target.rpartition("/")[0])
                    arrow_fs.move(source, target)
            yield from ()

        moves.mapInArrow(rename_files, "moved long").collect()

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def create_json(self, path: str, content: Any) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(path):
            raise FileExistsError(f"another writer has already created {path}")
        self.move(temp_path, path)
        self._made.add(path)

    def new_path(self, directory: str) -> str:
        """Return a unique path in ``directory`` and track it so that ``discard`` can delete it."""
        path = join(directory, uuid.uuid4().hex)
        self._made.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path created by this instance. A no-op for any other path."""
        if path in self._made:
            self._made.remove(path)
            self._fs.delete(self._path(path), True)
