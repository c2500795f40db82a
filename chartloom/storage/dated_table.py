"""Tables partitioned by chart date, so each week can be read and overwritten independently."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.operators import Keys, to_key_list
from chartloom.operators.joins import lookup_join
from chartloom.schemas import CHART_KEY, OTHER_FEATURES_COL
from chartloom.session import get_shuffle_partitions
from chartloom.storage.exports import JSON_OPTIONS, from_json_line, to_json_line
from chartloom.storage.folder import Folder, with_isolated_append

_PARTITION_PREFIX = "chart_date="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": JSON_OPTIONS | {"compression": "gzip"},
}


def collect_chart_dates(rows: DataFrame) -> set[date]:
    """Collect the distinct chart dates to the driver. Dates are low-cardinality, so this is safe."""
    return {row.chart_date for row in rows.select("chart_date").distinct().collect()}


def _chart_date_in(dates: Iterable[date]) -> Column:
    dates = set(dates)
    chart_date = F.col("chart_date")
    return chart_date.isin(sorted(dates - {None})) | (
        chart_date.isNull() & (None in dates)
    )


def _sort_for_write(rows: DataFrame) -> DataFrame:
    """Sort within partitions by date, then by track to improve compression."""
    track_cols = [name for name in ("track_id", "uri") if name in rows.columns]
    return rows.sortWithinPartitions("chart_date", *track_cols[:1])


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer Parquet or gzipped JSON Lines table partitioned by `chart_date`.

    In JSON Lines, the entries of an `other_features` map are flattened into top-level fields.

    Rows are shuffled by date before writing. Set `placed` to skip the shuffle when they are already
    in partitions of bounded size, as produced by `operators.layout`. Each task then writes one file
    for each date it holds.
    """

    folder: Folder
    schema: StructType
    file_format: str = "parquet"
    placed: bool = False

    def dates(self) -> set[date]:
        """List the chart dates that have a partition, with None for the null partition."""
        names = (
            name for name in self.folder.names() if name.startswith(_PARTITION_PREFIX)
        )
        values = (name.removeprefix(_PARTITION_PREFIX) for name in names)
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the table without dynamic JSON fields, pruning partitions to `dates` if given."""
        schema = self.schema
        if self._is_open:
            schema = StructType(
                [field for field in schema if field.name != OTHER_FEATURES_COL]
            )
        rows = self.folder.spark.read.load(
            self.folder.create().path,
            self.file_format,
            schema,
            **_FORMAT_OPTIONS[self.file_format],
        ).select(*schema.names)
        return rows if dates is None else rows.filter(_chart_date_in(dates))

    def read_whole(self, dates: Iterable[date]) -> DataFrame:
        """Like `read`, but parse any dynamic JSON fields back into `other_features`."""
        if not self._is_open:
            return self.read(dates)
        if not self.dates():
            return self.folder.spark.createDataFrame([], self.schema)
        reader = self.folder.spark.read.schema("value string, chart_date string")
        fields = from_json_line("value", self._declared, OTHER_FEATURES_COL)
        rows = reader.text(self.folder.path).select(
            F.col("chart_date").cast("date"), *fields
        )
        return rows.filter(_chart_date_in(dates)).select(*self.schema.names)

    def beside(self, purpose: str) -> Folder:
        """Return a sidecar metadata folder outside the table path, so readers never scan it."""
        parent, _, name = self.folder.path.rstrip("/").rpartition("/")
        return Folder(self.folder.spark, parent or ".") / purpose / name

    def replace_dates(self, rows: DataFrame, covered: DataFrame | None = None) -> None:
        """Overwrite the date partitions present in `rows`, leaving the others untouched.

        `covered` is the input that `rows` was derived from. An existing partition whose date is in
        `covered` but not in `rows` is truncated.
        """
        self._finish_interrupted_rewrites()
        existing_dates = self.dates()
        stale_dates = (
            existing_dates & collect_chart_dates(covered)
            if existing_dates and covered is not None
            else set()
        )
        self._overwrite(rows, stale_dates, self.placed)

    def unwritten(self, rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """Return the rows whose `key` is not in the table yet. `key` must include the chart date."""
        self._finish_interrupted_rewrites()
        if not self.dates():
            return rows
        return lookup_join(
            rows, self.read(collect_chart_dates(rows)).select(*key), key, "left_anti"
        )

    def append(self, rows: DataFrame, key: tuple[str, ...]) -> None:
        """Append the rows. Rows with the same `key` share a file, so the write is atomic per key.

        If `placed` is set, all rows of a key must already be in the same Spark partition.
        """
        rows = rows.select(*self.schema.names)
        bucket = F.pmod(F.xxhash64(*key), self._files_per_date())
        partitioned = (
            _sort_for_write(rows)
            if self.placed
            else rows.repartition("chart_date", bucket)
        )
        with_isolated_append(self._writer(partitioned)).partitionBy("chart_date").save(
            self.folder.path
        )

    def replace_charts(
        self, rows: DataFrame, charts: DataFrame, key: Keys = CHART_KEY
    ) -> None:
        """Replace the market weeks in `charts` with `rows`, preserving other markets' rows.

        All `rows` must belong to those weeks. A custom `key` may identify another subset of a date.

        Overwriting a partition is not atomic, and the partition holds the only copy of the other
        markets' rows. The new data is therefore staged first, and the next write to the table
        republishes it if this one is interrupted.
        """
        self._finish_interrupted_rewrites()
        existing_dates = self.dates()
        affected_dates = (
            existing_dates & collect_chart_dates(charts) if existing_dates else set()
        )
        if not affected_dates:
            self._overwrite(rows, set(), self.placed)
            return
        unchanged_rows = lookup_join(
            self.read_whole(affected_dates),
            charts.select(*to_key_list(key)),
            key,
            "left_anti",
        )
        staging_dir = self._rewrites / uuid.uuid4().hex
        unchanged_rows.unionByName(rows).write.parquet((staging_dir / "rows").path)
        staging_dir.mark("staged")
        self._publish(staging_dir, affected_dates)
        file_system, staged_path = (staging_dir / "rows").hadoop()
        file_system.deleteOnExit(staged_path)

    @property
    def _rewrites(self) -> Folder:
        return self.beside("_rewrites")

    @property
    def _is_open(self) -> bool:
        return self.file_format == "json" and OTHER_FEATURES_COL in self.schema.names

    @property
    def _declared(self) -> StructType:
        return StructType(
            [f for f in self.schema if f.name not in ("chart_date", OTHER_FEATURES_COL)]
        )

    def _files_per_date(self) -> int:
        """Return a bucket count high enough that appending a few dates uses all shuffle tasks."""
        return max(get_shuffle_partitions(self.folder.spark) // 8, 1)

    def _finish_interrupted_rewrites(self) -> None:
        for staging_dir in (self._rewrites / name for name in self._rewrites.names()):
            if not staging_dir.has("published") and staging_dir.has("staged"):
                self._publish(staging_dir, set())

    def _publish(self, staging_dir: Folder, stale_dates: set[date]) -> None:
        self._overwrite(
            (staging_dir / "rows").read(self.schema), stale_dates, placed=False
        )
        staging_dir.mark("published")

    def _overwrite(self, rows: DataFrame, stale_dates: set[date], placed: bool) -> None:
        rows = rows.select(*self.schema.names)
        partition_dirs = [
            self.folder / f"{_PARTITION_PREFIX}{day or _NULL_PARTITION}"
            for day in stale_dates
        ]
        old_files = {folder: folder.any_data_file() for folder in partition_dirs}
        # Rebalancing writes one file for a small date and splits a large one across many tasks.
        (
            self._writer(
                _sort_for_write(rows)
                if placed
                else rows.hint("rebalance", "chart_date")
            )
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("chart_date")
            .save(self.folder.path)
        )
        # Dynamic overwrite skips partitions with no new rows. Truncate any whose old file remains.
        for folder, old_file in old_files.items():
            if old_file and folder.has(old_file):
                self._writer(rows.drop("chart_date").limit(0)).mode("overwrite").save(
                    folder.path
                )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self._is_open:
            json_line = to_json_line(self._declared.names, OTHER_FEATURES_COL).alias(
                "value"
            )
            rows = rows.select(json_line, *{"chart_date"} & set(rows.columns))
        writer = rows.write.format("text" if self._is_open else self.file_format)
        return writer.options(**_FORMAT_OPTIONS[self.file_format])


def save_by_date(
    rows: DataFrame,
    folder: Folder,
    covered: DataFrame | None = None,
    file_format: str = "parquet",
    placed: bool = False,
) -> DataFrame:
    """Overwrite the date partitions of `rows` in the table at `folder` and read the table back."""
    table = DatePartitionedTable(folder, rows.schema, file_format, placed)
    table.replace_dates(rows, covered)
    return table.read()
