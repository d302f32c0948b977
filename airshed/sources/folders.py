"""Folder operations and small control files on any file system that Spark can access."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_type(os.fspath(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def child(self, name: str) -> str:
        """Return the location of `name` within this folder."""
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this folder."""
        matches = self._files.globStatus(self._path_type(self._path, pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.location) + 1 :] for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file. Fails if the file already exists."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another run has written {self.child(name)}")

    def move_to(self, location: str) -> None:
        """Rename this folder to `location`, which must be unused and on the same file system."""
        target_path = self._path_type(location)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise FileExistsError(f"{self.location} cannot become {location}")

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._path_type(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()
