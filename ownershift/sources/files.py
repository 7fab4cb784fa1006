"""File and directory operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def last_match(self) -> str | None:
        """Treat the path as a glob and return the last matching name in sorted order, if any."""
        matches = self._storage.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._storage.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def rename_if_free(self, target: HadoopPath) -> bool:
        """Rename to ``target`` if it does not exist, and return whether the rename succeeded."""
        return not target.exists() and self._storage.rename(self._path, target._path)

    def delete(self) -> None:
        self._storage.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._storage.deleteOnExit(self._path)
