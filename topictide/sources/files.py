"""File operations that Spark's readers and writers lack, for any file system Spark is configured to use.

Publishing staged data relies on an atomic rename, as Spark's own streaming checkpoints do. ``put`` does not.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize the existence check and the rename within this process.
_RENAME_LOCK = threading.Lock()


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("no folder is named")
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._at("")).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._system.mkdirs(self._at(""))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self) -> StagingPath:
        """Return a new hidden staging path."""
        return StagingPath(self, f"_drafts/{uuid.uuid4().hex}")

    def put(self, name: str, text: str) -> None:
        """Write a small file in place. Atomic on object stores; elsewhere a failure may leave a partial file."""
        stream = self._system.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        staging = self.draft()
        self.put(staging.name, text)
        if staging.publish(name):
            return True
        staging.discard()
        return False

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class StagingPath:
    """A randomly named staging file or directory owned by this process. No other path is ever moved or deleted."""

    def __init__(self, directory: HadoopDirectory, name: str):
        self.folder = directory
        self.name = name
        self.path = directory / name

    def publish(self, target: str, subpath: str = "") -> bool:
        """Atomically rename the staging path, or one of its entries, to ``target``. Return False if it exists."""
        fs = self.folder._system
        destination = self.folder._at(target)
        with _RENAME_LOCK:
            if fs.exists(destination):
                return False
            fs.mkdirs(destination.getParent())
            if fs.rename(self.folder._at(f"{self.name}/{subpath}"), destination):
                return True
        if fs.exists(destination):
            return False
        raise OSError(f"could not move {self.path} to {self.folder / target}")

    def discard(self) -> None:
        """Delete any remaining staged data."""
        self.folder._system.delete(self.folder._at(self.name), True)
