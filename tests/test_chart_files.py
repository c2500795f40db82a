"""Tests for ingesting downloaded chart files. The malformed files are synthetic."""

import csv
import io
import os
from datetime import timedelta

from chartloom.plans import downloads
from chartloom.streaming.charts import stream_chart_ingest
from tests.compare import values
from tests.landing import NOON, chart_file, chart_line, chart_row, week


def test_titles_with_special_characters_are_preserved(spark, landing):
    titles = [
        'NHÓM "A", B',
        'Bài "Một"',
        "One, Two",
        "01.50",
        "夜曲",
        "NA",
        " a\\",
        '"',
    ]
    titles.append('x"' * 40_000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        (rank, "u", "a", title, "", 1, -1, 1, 2**40)
        for rank, title in enumerate(titles, 1)
    )
    landing.add("chart_files", chart_file(buffer.getvalue()))
    loaded_df = downloads.chart_file_load(spark, landing.path)
    assert values(loaded_df, "line_no", "track_name") == list(enumerate(titles, 2))
    assert set(values(loaded_df, "source", "previous_rank", "streams")) == {
        (None, -1, 2**40)
    }


def test_invalid_lines_and_files_are_quarantined_and_valid_rows_loaded(
    spark, landing, out
):
    lines = [
        '1,"unclosed',
        chart_line("t2", 2),
        "",
        "3,u,a,t,s,1,1,1,1.2M",
        f"{2**31},,,,,,,,",
    ]
    landing.add(
        "chart_files",
        chart_file(*lines, chart_line("t6", 6)),
        chart_file(week_no=1),
        chart_file(week_no=2, content="<html>"),
        chart_file(chart_line("t1", 1), file_name="regional-aa-weekly-2025-02-30.csv"),
        chart_file(chart_line("t1", 1), file_name="notes.txt"),
    )
    for _ in range(2):
        assert values(
            downloads.chart_file_load(spark, landing.path, out), "line_no"
        ) == [3, 7]
    assert values(
        spark.read.parquet(str(out / "chart_file_quarantine")), "line_no", "reason"
    ) == [
        *(
            (None, reason)
            for reason in ("bad_header", "no_rows", "not_chart", "undated")
        ),
        (2, "malformed_line"),
        (5, "malformed_line"),
        (6, "bad_number"),
    ]


def test_newer_invalid_file_counts_as_latest_but_not_current(spark, landing):
    later = NOON + timedelta(hours=1)
    landing.add(
        "chart_files",
        chart_file(chart_line("old", 1), file_id=1),
        chart_file(chart_line("new", 1), "junk", file_id=2),
        chart_file(content="", modified_at=later, file_id=3),
    )
    audit_df = downloads.chart_file_audit(spark, landing.path)
    assert values(audit_df, "file_id", "status", "good_lines", "bad_lines") == [
        (1, "superseded", 1, 0),
        (2, "current", 1, 1),
        (3, "bad_header", 0, 0),
    ]
    assert downloads.latest_snapshot(spark, landing.path).isEmpty()


def test_csv_directory_supports_batch_and_streaming_ingestion(spark, landing, out):
    chart_dir = landing.root / "chart_files"
    chart_dir.mkdir()

    def write_chart_file(name: str, track_id: str, offset_minutes: int) -> None:
        (chart_dir / name).write_bytes(
            chart_file(chart_line(track_id, 1))["content"].encode()
        )
        os.utime(chart_dir / name, (NOON.timestamp() + 60 * offset_minutes,) * 2)

    write_chart_file("regional-aa-weekly-2025-01-02.csv", "first", 0)
    write_chart_file("regional-aa-weekly-2025-01-09.csv.crdownload", "unfinished", 1)
    assert values(stream_chart_ingest(spark, landing.path, out), "track_id") == [
        "first"
    ]

    write_chart_file("regional-aa-weekly-2025-01-02 (1).csv", "sửa", 2)
    write_chart_file("regional-aa-weekly-2025-01-02 (2).csv", "restored", -1_000_000)
    ingested_df = stream_chart_ingest(spark, landing.path, out)
    assert values(ingested_df, "track_id") == ["first", "restored", "sửa"]
    assert values(
        downloads.chart_file_load(spark, landing.path), "source_file", "uri"
    ) == [("regional-aa-weekly-2025-01-02 (1).csv", "music:track:sửa")]


def test_download_run_lists_only_missing_weeks_as_pending(spark, landing, out):
    landing.add("chart_rows", chart_row("t1", 1), chart_row("t1", 1))
    landing.add("chart_files", chart_file(week_no=1), chart_file(week_no=1))
    saturday = week(2) + timedelta(days=2)
    manifest_df = downloads.chart_download_run(
        spark, landing.path, out, saturday, weeks=3
    )
    assert values(manifest_df, "week_index", "state") == list(
        enumerate(("missing", "downloaded", "archived"))
    )
    assert values(spark.read.parquet(str(out / "fetch_list")), "url") == [
        "https://charts.music.example/view/regional-aa-weekly/2025-01-16"
    ]


def test_empty_file_is_audited_and_snapshot_does_not_fall_back_to_older_file(
    spark, landing
):
    chart_dir = landing.root / "chart_files"
    chart_dir.mkdir()
    older_file = chart_dir / "regional-aa-weekly-2025-01-02 100% é+.csv"
    older_file.write_bytes(chart_file(chart_line("t1", 1))["content"].encode())
    os.utime(older_file, (NOON.timestamp(),) * 2)
    (chart_dir / "regional-aa-weekly-2025-01-09 (1).csv").touch()
    assert values(
        downloads.chart_file_audit(spark, landing.path), "chart_date", "status"
    ) == [
        (week(0), "current"),
        (week(1), "bad_header"),
    ]
    assert downloads.latest_snapshot(spark, landing.path).isEmpty()
