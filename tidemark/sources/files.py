"""Directory operations on any Hadoop-compatible file system available to the Spark session."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, subpath: str = "") -> bool:
        """Return whether ``subpath`` (by default, this directory) exists."""
        return self._files.exists(self._child(subpath))

    def names(self, subpath: str = "") -> list[str]:
        """List the sorted entry names directly under ``subpath`` (by default, this directory)."""
        if not self.has(subpath):
            return []
        entries = self._files.listStatus(self._child(subpath))
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, subpath: str = "") -> None:
        """Create the directory ``subpath`` (by default, this directory) if it does not exist."""
        self._files.mkdirs(self._child(subpath))

    def write_note(self, subpath: str, text: str = "") -> None:
        """Write a small text file at ``subpath``, failing if it already exists."""
        with closing(self._files.create(self._child(subpath), False)) as stream:
            stream.write(text.encode())

    def read_note(self, subpath: str) -> str | None:
        """Read the small text file at ``subpath``, or return None if it does not exist."""
        if not self.has(subpath):
            return None
        with closing(self._files.open(self._child(subpath))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def address(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._child("")).toString()

    def _child(self, subpath: str):
        return self._to_hadoop(f"{self.path}/{subpath}")


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, deleted no later than Spark shutdown."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stage-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._child(""))

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._child(""), True)
        self._files.cancelDeleteOnExit(self._child(""))
