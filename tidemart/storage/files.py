"""Small-file I/O and directory listings on the cluster's configured file system."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or a mounted disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def is_on_mounted_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def has_match(self) -> bool:
        """Return whether any file matches this path as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> list[str]:
        """Return the sorted names that match this path as a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last name in :meth:`matches` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_file = HadoopPath(
            self._spark, f"{posixpath.dirname(self._text)}/_draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self._text)

    def move_to(self, destination: str) -> None:
        """Rename this file or directory. The destination must not already exist."""
        target = HadoopPath(self._spark, destination)
        if target.exists():
            raise FileExistsError(destination)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self._text} to {destination}")
