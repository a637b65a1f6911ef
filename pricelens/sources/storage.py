"""Helpers for small metadata files and directories on any file system that Spark can access."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop file system. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location}/{name}")

    def __str__(self) -> str:
        return self._location

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in any process."""
        return self._files.makeQualified(self._path).toString()

    def arrow_uri(self) -> str:
        """Return the URI for tasks that use Arrow, mapping Hadoop's s3a scheme to s3."""
        return quote(self.qualified().replace("s3a://", "s3://", 1), safe=":/@")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = StoragePath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "StoragePath") -> None:
        """Rename this file or directory. Raises FileExistsError if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or ()
