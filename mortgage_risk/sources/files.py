"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the session's Hadoop file systems: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. If two writers race, one gets an error."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path)
        try:
            with closing(stream):
                stream.write(text.encode())
            if self._system.getUri().getScheme() == "file":
                # A local rename would overwrite a concurrent writer's file; a hard link fails.
                os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            elif self.exists() or not self._system.rename(temp_path, self._path):
                raise FileExistsError(self._path.toString())
        finally:
            self._system.delete(temp_path, False)

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard_temporary_folder(self) -> None:
        """Delete the directory now, but only if this application created it as a temporary one."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)
