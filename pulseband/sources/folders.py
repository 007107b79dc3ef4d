"""Folder operations and small durable state on any Hadoop-compatible file system."""

import json
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._root)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def holders_of(self, name: str) -> list[str]:
        """List the subfolders that contain a file or folder called `name`."""
        return [
            status.getPath().getParent().getName()
            for status in self._fs.globStatus(self._child(f"*/{name}"))
        ]

    def names(self, pattern: str = "*") -> list[str]:
        """List the base names of the files and folders whose relative paths match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def files(self, name: str) -> list[str]:
        """Recursively list the relative paths of the files at or under `name`, skipping hidden ones as Spark does."""
        if not self.has(name):
            return []
        if self._fs.getFileStatus(self._child(name)).isFile():
            return [name]
        children = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return [
            file
            for child in children
            if not child.startswith(("_", "."))
            for file in self.files(f"{name}/{child}")
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or folder called `name` exists in this folder."""
        return self._fs.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._fs.create(self._child(name), True)) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of the files in a subfolder, which determines the order a stream reads them in."""
        for status in self._fs.listStatus(self._child(name)):
            self._fs.setTimes(status.getPath(), mtime_ms, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder within this folder. Raise `OSError` if the target exists or the move fails."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def publish(self, name: str, new_name: str) -> None:
        """Rename idempotently, doing nothing if the source is missing or the target already exists."""
        if self.has(name) and not self.has(new_name):
            self.rename(name, new_name)

    def claim(self, name: str, new_name: str) -> bool:
        """Try to move a uniquely named, non-empty subfolder to a target that other processes may be racing for.

        Exactly one process succeeds and gets True. The others get False and keep their source folder.
        """
        if self.has(new_name):
            return False
        target = self._child(new_name)
        nested_path = f"{new_name}/{name.rpartition('/')[2]}"
        self._fs.mkdirs(target.getParent())
        moved = self._fs.rename(self._child(name), target)
        # If another process won the race, Hadoop nests the source inside the existing target, so move it back.
        if self.has(nested_path):
            self.rename(nested_path, name)
            return False
        if not self.has(new_name):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")
        return moved

    def discard(self, name: str) -> None:
        """Recursively delete a subfolder. Use only for uniquely named folders that the caller created in this run."""
        self._fs.delete(self._child(name), True)


class HighWaterMark:
    """A durable, monotonically increasing number starting at 0, stored as a marker file's name for atomic updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def value(self) -> int:
        return max(map(int, self._folder.names("[0-9]*")), default=0)

    def raise_to(self, new_value: int) -> None:
        if new_value > (current := self.value()):
            self._folder.touch(str(current))
            self._folder.rename(str(current), str(new_value))


class JsonStateFile:
    """A small, durable, single-writer JSON object. Writes alternate between two files so that updates are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._version = HighWaterMark(spark, path)

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        version = self._version.value()
        return (
            json.loads(self._folder.read(f"turn-{version % 2}.json")) if version else {}
        )

    def write(self, state: dict) -> None:
        version = self._version.value() + 1
        self._folder.write(f"turn-{version % 2}.json", json.dumps(state).encode())
        self._version.raise_to(version)
