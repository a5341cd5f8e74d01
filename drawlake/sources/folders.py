"""Path operations for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

# Spark's readers treat names with these prefixes as hidden and skip them.
_HIDDEN = ("_", ".")


class Location:
    """A file or folder path. Handles only metadata and small text files; Spark tasks read and write the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def parent(self) -> Location:
        return Location(self.spark, self.qualified().rsplit("/", 1)[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[Location]:
        """List the non-hidden entries, sorted by name. Return an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [self / name for name in names if not name.startswith(_HIDDEN)]

    def staging(self) -> Location:
        """Return a unique staging path inside this folder, hidden from Spark's readers."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist. Atomic on HDFS and POSIX file systems."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def merge_into(self, target: Location) -> bool:
        """Move non-hidden contents into `target`, preserving relative paths. Can be resumed after a crash.

        A subfolder missing from `target` is moved in a single rename. Return True if any such folder was added.
        """
        file_system = self._file_system
        has_new_folders = False
        for status in file_system.listStatus(self._hadoop_path):
            source = status.getPath()
            name = source.getName()
            if name.startswith(_HIDDEN):
                continue
            is_folder = status.isDirectory()
            if is_folder and (target / name).exists():
                has_new_folders |= (self / name).merge_into(target / name)
            elif file_system.rename(source, target._hadoop_path.suffix(f"/{name}")):
                has_new_folders |= is_folder
            else:
                raise OSError(f"could not move {self.path}/{name} to {target.path}")
        return has_new_folders

    def write_note(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def s3_settings(endpoint: str) -> dict[str, str]:
    """Return `s3a://` session settings for a self-hosted object store, using the default credential providers."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
