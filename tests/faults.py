"""Helpers for injecting faults into jobs and inspecting their output files."""

import gzip
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(owner: type, method: str, when: Callable[..., bool]):
    """Inject a crash at the first `method` call matching `when`, and expect the block to raise."""
    original = getattr(owner, method)

    def crash_on_match(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, crash_on_match)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks held by executors."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def list_data_files(folder: Path) -> set[Path]:
    """List data files under a folder. Spark names them uniquely, so a rewrite changes the set."""
    return set(folder.rglob("part-*"))


def _read_bytes(file: Path) -> bytes:
    return (
        gzip.decompress(file.read_bytes())
        if file.suffix == ".gz"
        else file.read_bytes()
    )


def read_output_text(folder: Path) -> str:
    """Return the concatenated text of all data files under a folder."""
    return "".join(
        _read_bytes(file).decode() for file in sorted(list_data_files(folder))
    )


def read_json_lines(folder: Path) -> list[dict]:
    """Read the records from all JSON Lines files under a folder."""
    return [json.loads(line) for line in read_output_text(folder).split("\n") if line]


def rewritten(folder: Path, action: Callable[[], object]) -> set[str]:
    """Run `action` and return the subfolders whose data files changed, excluding metadata."""
    files_before = list_data_files(folder)
    action()
    changed_dirs = {
        file.parent.relative_to(folder)
        for file in files_before ^ list_data_files(folder)
    }
    return {
        str(path)
        for path in changed_dirs
        if not any(part.startswith("_") for part in path.parts)
    }


def match_stage_marker(stage: str) -> Callable[..., bool]:
    """Return a `stopping_at` predicate that matches the stage's completion marker."""
    return lambda folder, name: folder.path.endswith(stage) and "finished" in name


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        yield plans
