"""A thin wrapper around the Hadoop FileSystem API, using the Spark session's configuration."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the latest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def to_glob_pattern(path: str) -> str:
    """Return an exact-match glob, so a stream can watch a file or a directory not yet created."""
    parent, slash, name = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path).rpartition("/")
    return f"{parent}{slash}{{{name}}}"


class Folder:
    """A path on a Hadoop-compatible filesystem."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._hadoop("fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, with its scheme, for use by a catalog or other host."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Fetch the names of all direct children at once. Empty if the directory is missing."""
        if not self.exists():
            return []
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def size_bytes(self) -> int:
        """Return the total size of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._inside(name))

    def mark(self, name: str) -> None:
        """Write an empty marker file, creating the directory if needed."""
        self._files.create(self._inside(name), True).close()

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a path under this directory. Return False if the source no longer exists."""
        try:
            moved = self._files.rename(self._inside(name), self._inside(new_name))
        except Py4JJavaError:
            if self.has(name):
                raise
            return False
        if not moved and self.has(name):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")
        return moved

    def discard(self) -> None:
        """Recursively delete a temporary directory created by this application."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Schedule a temporary directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    def _inside(self, name: str):
        return self._path.suffix(f"/{name}")

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{name}")
