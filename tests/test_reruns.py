"""Tests that incremental reruns match a full refresh and rewrite only the affected output."""

from datetime import UTC, datetime
from functools import partial

import pytest
from tests.compare import values
from tests.faults import rewritten, written_plans
from tests.landing import (
    answer,
    chart_file,
    chart_line,
    chart_row,
    feature_batch,
    track,
    week,
)
from tests.options import CONFIGURED_JOBS


def partition_paths(table: str, *week_numbers: int) -> set[str]:
    return {f"{table}/chart_date={week(week_no)}" for week_no in week_numbers}


def add_late_data(landing) -> None:
    """Add new and backfilled weeks, a correction, and responses with seq below any existing one."""
    received_in_march = {"received_at": datetime(2025, 3, 2, tzinfo=UTC)}
    landing.add(
        "chart_rows",
        chart_row("t2", 1, 51),
        chart_row("t7", 4, 3),
        chart_row("t1", 1, 2, "bb"),
    )
    landing.add("chart_files", chart_file(chart_line("t3", 1), week_no=1))
    landing.add(
        "track_responses",
        answer(track("t2", "a2"), seq=-2, **received_in_march),
        answer(track("t1"), seq=-1),
    )
    landing.add("artist_responses", answer({"id": "a2"}, seq=-1, **received_in_march))
    received_in_august = {"received_at": datetime(2025, 8, 1, tzinfo=UTC)}
    landing.add("artist_responses", answer({"id": "a3"}, seq=-2, **received_in_august))
    landing.add("feature_responses", feature_batch({"id": "t9", "tempo": 90}, seq=-1))


def test_trend_refresh_reads_and_writes_only_dates_around_a_change(spark, stocked, out):
    run_refresh = partial(
        rewritten,
        out,
        partial(CONFIGURED_JOBS["trend_mart_refresh"], spark, stocked.path, out),
    )
    run_refresh()
    assert run_refresh() == set()
    stocked.add("chart_files", chart_file(chart_line("t1", 1), week_no=6))
    with written_plans() as plans:
        assert run_refresh() == partition_paths("trend_mart", 6, 7)
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "chart_rows.parquet" in line
    ]
    # Exclude scans that only discover new files, since they read no columns.
    data_scans = [scan for scan in scans if not scan.endswith("ReadSchema: struct<>")]
    assert data_scans and all(
        f"In(chart_date, [{week(3)}," in scan for scan in data_scans
    )
