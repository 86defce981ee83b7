"""File operations for table storage on any file system that Spark supports."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from coverlake.session import max_batch_bytes


def file_stream(spark: SparkSession, *, bounded: bool = True) -> DataStreamReader:
    """Return a stream reader that processes every file once, regardless of its age.

    By default, Spark ignores files more than a week older than the newest one it has seen.
    If ``bounded``, a backlog is split into micro-batches, so a failure reprocesses only one.
    """
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
        if bounded
        else reader
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths matching the glob ``pattern``."""
        statuses = self._system.globStatus(self._path(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching basename, or None, avoiding a JVM round trip per match."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(text.encode())

    def unlisted_files(self, folder: str) -> Iterator[tuple[str, int, bool]]:
        """Recursively list the hidden or empty files under ``folder``, which Spark's readers skip.

        Yields the URI, the modification time in milliseconds, and whether the file is hidden.
        """
        root = self.absolute(folder).rstrip("/")
        pattern = f"{folder}/*"
        while statuses := self._system.globStatus(self._path(pattern)):
            # Stringify each directory level in bulk, so only candidates need further JVM calls.
            listing = self._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0")
            for index, status_text in enumerate(listing.split("\0")):
                if (
                    re.search(r"/[._]|length=0\b", status_text)
                    and statuses[index].isFile()
                ):
                    status = statuses[index]
                    uri = statuses[index].getPath().toUri()
                    is_hidden = bool(
                        re.search(r"/\.|/_[^/=]*(/|$)", uri.getPath()[len(root) :])
                    )
                    if is_hidden or not status.getLen():
                        yield uri.toString(), status.getModificationTime(), is_hidden
            pattern += "/*"

    def absolute(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or authority."""
        return self._system.makeQualified(self._path(path)).toUri().getPath()

    def parquet_layout(self, uri: str) -> tuple[int, int]:
        """Return the size in bytes and the row group count of the Parquet file at ``uri``."""
        parquet = self._jvm.org.apache.parquet.hadoop
        path = self._path(self._jvm.java.net.URI(uri))
        file = parquet.util.HadoopInputFile.fromPath(path, self._system.getConf())
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return file.getLength(), reader.getRowGroups().size()

    def make_folder(self, path: str) -> None:
        """Create ``path`` and its parents unless they exist."""
        self._system.mkdirs(self._path(path))

    def publish(self, staging_path: str, path: str) -> None:
        """Commit a completed write by atomically renaming ``staging_path`` to ``path``."""
        source = self._path(staging_path)
        target = self._path(path)
        self._system.mkdirs(target.getParent())
        renamed = not self._system.exists(target) and self._system.rename(
            source, target
        )
        # If the target was created concurrently, Hadoop moves the source folder inside it.
        if not renamed or self.exists(f"{path}/{source.getName()}"):
            raise FileExistsError(
                f"Could not publish {path}; is another job writing this table?"
            )
