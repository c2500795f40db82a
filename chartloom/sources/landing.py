"""Batch and streaming readers for the landing zone of downloads and service responses."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from os import PathLike
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chartloom.functions import alias_columns
from chartloom.schemas import LANDING_SCHEMAS
from chartloom.service import get_service_config
from chartloom.storage.folder import Folder, file_version

DOWNLOADS_TABLE = "chart_files"
LOOKUP_LOG_TABLES = ("track_responses", "artist_responses", "feature_responses")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GLOB_CHARACTER = re.compile(r"[][*?{}]")


class MissingInputError(RuntimeError):
    """Raised when a job's required input is missing."""


def _as_downloads(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *alias_columns(
            file_id=F.xxhash64("path"),
            file_name=F.substring_index("path", "/", -1),
            modified_at="modificationTime",
            content=F.make_valid_utf8(F.col("content").cast("string")),
        )
    )


def _scan_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.format("binaryFile").schema(_FILE_SCHEMA).load(paths)


@dataclass(frozen=True)
class LandingZone:
    """A folder with one `<name>.parquet` file or folder per landing table.

    Downloads may also be stored as raw files in a `chart_files` folder. They are then read with the
    schema of the `chart_files` table, so jobs handle both layouts the same way. Streaming reads
    defer zero-byte files, since they may be populated later.
    """

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        if self._has_plain_files(name):
            return self._plain_files([f"{self.root}/{DOWNLOADS_TABLE}"])
        return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landing table as a stream that processes each file once."""
        # By default, Spark skips new files with a timestamp over a week older than the latest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._has_plain_files(name):
            csv_reader = reader.option("pathGlobFilter", "*.csv")
            return _as_downloads(
                _scan_files(csv_reader, f"{self.root}/{DOWNLOADS_TABLE}")
            )
        # File streams require a folder or a glob. This glob matches either a file or a folder.
        return reader.schema(LANDING_SCHEMAS[name]).parquet(
            f"{self.root}/{{{name}.parquet}}"
        )

    def named_files(self, files: Iterable[str] | str) -> DataFrame:
        """Read chart files by path, or by name from the download folder. All files must exist."""
        files = set(map(str, [files] if isinstance(files, str | PathLike) else files))
        paths = {file for file in files if Folder(self.spark, file).exists()}
        missing, dfs = files - paths, []
        if paths:
            dfs.append(
                self._plain_files([_GLOB_CHARACTER.sub(r"\\\g<0>", p) for p in paths])
            )
        if names := {file for file in missing if "/" not in file}:
            dfs.append(self[DOWNLOADS_TABLE].filter(F.col("file_name").isin(names)))
            missing -= {
                row.file_name
                for row in dfs[-1].select("file_name").distinct().collect()
            }
        if missing:
            raise MissingInputError(f"No such chart file: {', '.join(sorted(missing))}")
        return reduce(DataFrame.union, dfs).dropDuplicates(["file_id"])

    def versions(self, *names: str) -> dict[str, str]:
        """Return a fingerprint per landing table, computed from its files and the service config."""

        def list_file_versions(name: str) -> DataFrame:
            is_raw = self._has_plain_files(name)
            version = (
                F.xxhash64("file_id", "modified_at", "content")
                if is_raw
                else file_version()
            )
            return self[name].select(*alias_columns(name=F.lit(name), file=version))

        files_df = reduce(DataFrame.union, map(list_file_versions, names)).distinct()
        fingerprint = F.hex(
            F.xxhash64(F.bit_xor("file"), F.lit(repr(get_service_config())))
        )
        fingerprint_rows = files_df.groupBy("name").agg(fingerprint).collect()
        return dict.fromkeys(names, "empty") | dict(fingerprint_rows)

    def _has_plain_files(self, name: str) -> bool:
        return name == DOWNLOADS_TABLE and Folder(self.spark, str(self.root)).has(
            DOWNLOADS_TABLE
        )

    def _plain_files(self, paths: list[str]) -> DataFrame:
        """Read raw files, adding rows for zero-byte files, which Spark lists but does not load."""
        files_df = _scan_files(self.spark.read, paths)
        path_rows = [
            (unquote(file).replace(":///", ":/", 1),) for file in files_df.inputFiles()
        ]
        skipped_df = self.spark.createDataFrame(path_rows, "path string").join(
            files_df, "path", "left_anti"
        )
        empty_file_rows = [
            (path, Folder(self.spark, path).modified_at(), 0, b"")
            for (path,) in skipped_df.collect()
        ]
        return _as_downloads(
            files_df.union(self.spark.createDataFrame(empty_file_rows, _FILE_SCHEMA))
        )
