"""Shared fixtures: a local Spark session and sample data directories."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from chartloom.session import build_session
from tests.landing import (
    LandingFolder,
    answer,
    chart_file,
    chart_line,
    chart_row,
    feature_batch,
    track,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The remaining settings reduce startup overhead for thousands of tiny stages.
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("chartloom tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def stocked(landing):
    """Populate the landing folder: two markets, eight weeks, a gap, a correction and a backfill."""
    landing.add(
        "chart_rows",
        *(
            chart_row(f"t{rank}", rank, week_no, market, streams=100 * week_no + rank)
            for market in ("aa", "bb")
            for week_no in range(8)
            for rank in (1, 2, 3)
            if (market, week_no) != ("bb", 2)
        ),
    )
    landing.add(
        "chart_files",
        chart_file(chart_line("t2", 1), week_no=1),
        chart_file(chart_line("t1", 1), chart_line("t9", 2), week_no=2, market="bb"),
    )
    timestamps = [datetime(2025, month, 1, tzinfo=UTC) for month in (9, 3, 3, 6)]
    for i, received_at in enumerate(timestamps):
        track_payload = track("t1", "a1", popularity=i)
        landing.add("track_responses", answer(track_payload, received_at=received_at))
        artist_payload = {"id": f"a{i % 2}", "popularity": i, "images": []}
        landing.add("artist_responses", answer(artist_payload, received_at=received_at))
    landing.add("feature_responses", feature_batch({"id": "t1"}, None))
    return landing
