"""File and directory utilities for any Hadoop-compatible file system."""

import hashlib
import secrets
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

PARQUET_CODEC = "zstd"
# Merges and publishes rewrite entire tables, so a high compression level is worth the cost.
TABLE_OPTIONS = {
    "compression": PARQUET_CODEC,
    "parquet.compression.codec.zstd.level": "9",
}


def fingerprint(*values: object) -> str:
    """Return a short hash of plain values that is stable across runs."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer with its own staging directory.

    Appends normally share a staging directory, so the next append would also commit the completed
    task output of a killed job. A random application attempt ID prevents that.
    """
    attempt_id = secrets.randbelow(1 << 31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Location:
    """A path on the cluster file system, for schemas, markers and directories, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def any_name(self, subdir: str) -> str | None:
        """Return an arbitrary file name in a subdirectory, stable while its files are unchanged."""
        entries = self._system.listStatus(self._path.suffix(f"/{subdir}"))
        return entries[0].getPath().getName() if len(entries) else None

    def empty_files(self) -> list[str]:
        """Recursively list the non-hidden, zero-byte files under this directory."""
        empty_paths, pending_dirs = [], [self._path]
        while pending_dirs:
            for entry in self._system.listStatus(pending_dirs.pop()):
                is_dir = entry.isDirectory()
                if (is_dir or not entry.getLen()) and entry.getPath().getName()[
                    0
                ] not in "._":
                    (pending_dirs if is_dir else empty_paths).append(entry.getPath())
        return sorted(path.toUri().toString() for path in empty_paths)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this directory matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def once(self, action: Callable[[], None]) -> None:
        """Run ``action`` unless this marker file exists, and create the marker on success."""
        if not self.exists():
            action()
            self.write_text("")

    def create_atomically(self, text: str) -> None:
        """Create this file atomically, so a crash never leaves it partially written."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not create {target.path}")


class ManagedFolder(Location):
    """A uniquely named directory owned by this process, and so the only kind safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._path, True)
