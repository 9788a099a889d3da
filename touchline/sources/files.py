"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from touchline.session import make_unique_path


@dataclass(frozen=True)
class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def first_match(self, pattern: str) -> "Location | None":
        """Return an arbitrary entry in this folder that matches a glob pattern, or None if nothing matches."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path)
        return self / statuses[0].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def read_text(self) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        fs, path = self._resolve_unchecked()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file via a temp file and rename, so an interruption preserves the old contents."""
        fs, path = self._resolve_unchecked()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            # On HDFS, renaming over an existing file requires the FileContext API.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            gateway = self.spark.sparkContext._gateway
            options = gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, path, options
            )

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _resolve_unchecked(self) -> tuple[JavaObject, JavaObject]:
        """Resolve to the raw file system, since a local checksum sidecar cannot be renamed atomically with its file."""
        fs, path = self._resolve()
        while is_instance_of(
            self.spark.sparkContext._gateway,
            fs,
            "org.apache.hadoop.fs.FilterFileSystem",
        ):
            fs = fs.getRawFileSystem()
        return fs, path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Create a uniquely named folder under the shared folder and delete it on exit."""
    folder = Location(spark, make_unique_path(spark, "scratch"))
    folder.make_folder()
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)
