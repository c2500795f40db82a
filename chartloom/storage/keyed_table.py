"""Atomic, exactly-once batch upserts into Parquet."""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chartloom.storage.folder import Folder

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, upserted in numbered batches.

    `combine` merges rows of the table's schema into one row per key, and must be commutative and
    associative. The table consists of at most `max_segments` segment folders, listed in the latest
    commit marker. Each batch adds a segment containing only its own keys. When the limit is
    exceeded, the newest segments are compacted. An older segment is included only once the newer
    ones add up to its size, so small batches never rewrite a large table.

    Superseded segments created by this writer are deleted immediately. Those from earlier runs are
    overwritten by later batches, so the number of folders stays bounded.
    """

    folder: Folder
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]
    max_segments: int = 8
    _made: set[Folder] = field(default_factory=set, init=False, repr=False)

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._state()[0]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        segments = self._state()[1]
        return (
            self.combine(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows`, which must be unique per key, unless `batch_id` is already committed."""
        last_batch_id, segments = self._state()
        if batch_id <= last_batch_id:
            return
        segments.append(self._write(rows, segments))
        if len(segments) > self.max_segments:
            start = self._first_to_fold(segments)
            segments[start:] = [
                self._write(self.combine(self._scan(segments[start:])), segments)
            ]
        commit_name = "_".join([f"{batch_id:012d}", *map(str, segments)])
        (self.folder / _COMMITS_DIR).mark(commit_name)
        for superseded in self._made - set(map(self._segment, segments)):
            superseded.discard()
            self._made.remove(superseded)
        self._made.add(self.folder / _COMMITS_DIR / commit_name)

    def _state(self) -> tuple[int, list[int]]:
        latest_commit = max((self.folder / _COMMITS_DIR).names(), default="-1")
        batch_id, *segments = map(int, latest_commit.split("_"))
        return batch_id, segments

    def _segment(self, segment_id: int) -> Folder:
        return self.folder / f"segment_{segment_id}"

    def _write(self, rows: DataFrame, active_segments: list[int]) -> int:
        free_id = next(
            segment_id for segment_id in count() if segment_id not in active_segments
        )
        self.folder.save(f"segment_{free_id}", rows)
        self._made.add(self._segment(free_id))
        return free_id

    def _first_to_fold(self, segments: list[int]) -> int:
        sizes = [self._segment(segment_id).size() for segment_id in segments]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return start

    def _scan(self, segments: list[int]) -> DataFrame:
        paths = [self._segment(segment_id).path for segment_id in segments]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
