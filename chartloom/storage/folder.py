"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set the writer to append mode with its own temporary attempt directory.

    Hadoop's output committer commits everything in the temporary directory for its attempt id. That
    id defaults to 0, so files left by a killed run would otherwise be committed by the next one.
    """
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def file_version() -> Column:
    """Hash the path, size and modification time of a row's source file. Reads no data columns."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*(f"_metadata.{field}" for field in metadata_fields))


@dataclass(frozen=True)
class Folder:
    """A path on the cluster's shared storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        file_system, path = self.hadoop()
        file_system.mkdirs(path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        file_system, path = self.hadoop()
        return file_system.getContentSummary(path).getLength()

    def modified_at(self) -> datetime:
        """Return the modification time of the file or folder at this path."""
        file_system, path = self.hadoop()
        return datetime.fromtimestamp(
            file_system.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def discard(self) -> None:
        """Delete the folder recursively. Use only for working folders created by the current run."""
        file_system, path = self.hadoop()
        file_system.delete(path, True)

    def _listing(self) -> Iterator[str]:
        file_system, path = self.hadoop()
        if file_system.exists(path):
            yield from (
                status.getPath().getName() for status in file_system.listStatus(path)
            )

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(self._listing())

    def any_data_file(self) -> str | None:
        """Return the name of any Spark part file in the folder, or None if there is none."""
        return next(
            (name for name in self._listing() if name.startswith("part-")), None
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        return (self / name).exists()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it can never be partially written."""
        file_system, path = (self / name).hadoop()
        file_system.createNewFile(path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the Parquet table `name`, overwriting any previous output, and read it back."""
        table = self / name
        rows.write.mode("overwrite").parquet(table.path, compression="zstd")
        return table.read(rows.schema)
