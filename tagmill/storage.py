"""Path and small-file utilities backed by the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop file system folder. Paths without a scheme use the session's `fs.defaultFS`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str) -> object:
        return self._path_type(f"{self.uri}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        statuses = self._system.listStatus(self._child("")) if self.has("") else []
        return sorted(status.getPath().getName() for status in statuses)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._child(name))

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively."""
        self._system.delete(self._child(name), True)


class CommitLog:
    """A single-writer commit log, stored as numbered JSON entries in a folder.

    Data is written before the entry that references it, so each commit is atomic. No files are
    renamed, because object stores implement a rename as a copy.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def _size(self) -> int:
        """Count the entries using binary search to avoid listing the folder."""

        def is_missing(index: int) -> bool:
            return not self._folder.has(f"{index}.json")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )

    def latest(self) -> dict:
        """Return the latest entry, skipping partial writes, or an empty dict if there is none."""
        for index in reversed(range(self._size())):
            try:
                return json.loads(self._folder.read(f"{index}.json"))
            except ValueError:
                continue
        return {}

    def append(self, entry: dict) -> None:
        self._folder.create(f"{self._size()}.json", json.dumps(entry).encode())
