"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopDirectory:
    """A directory on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString().rstrip("/")

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory URI, formatted to match the prefix of Spark's ``_metadata.file_path``."""
        return self._locate().toUri().toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or subdirectory exists. Checks this directory if ``name`` is omitted."""
        return self._fs.exists(self._locate(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        return sorted(self._matches(pattern))

    def search(self, subdir: str, pattern: str) -> Iterator[str]:
        """Search ``subdir`` recursively, lazily yielding relative paths whose basename matches ``pattern``."""
        glob_prefix = escape_glob(subdir)
        while any(self._matches(f"{glob_prefix}/*")):
            yield from self._matches(f"{glob_prefix}/{pattern}")
            glob_prefix += "/*"

    def _matches(self, pattern: str) -> Iterator[str]:
        statuses = (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return (
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: HadoopDirectory, new_name: str) -> None:
        """Move a file or directory within the same file system. The destination must not exist."""
        destination = target._locate(new_name)
        if target.exists(new_name):
            raise FileExistsError(f"{target.path}/{new_name}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._locate(name), destination):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )


class TempDirectory(HadoopDirectory):
    """A uniquely named temporary directory. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        self._fs.delete(self._locate(), True)
