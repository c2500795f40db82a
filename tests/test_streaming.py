"""Streams give the batch answer whatever the arrival order, batch size and restarts."""

from functools import partial

from chartloom.session import run_concurrently
from chartloom.storage.folder import Folder
from chartloom.streaming import charts, lookups, plays
from tests.awkward import EdgeCaseDataGenerator
from tests.compare import assert_matches_reference_sql, values
from tests.faults import list_data_files, stopping_at
from tests.landing import chart_file, chart_line, chart_row, feature_batch, week

STREAMING_JOBS = [
    charts.stream_chart_ingest,
    charts.stream_track_standing,
    lookups.stream_feature_upsert,
    lookups.stream_search_dedup,
    lookups.stream_lookup_health,
    plays.stream_weekly_plays,
]


def test_a_batch_that_is_repeated_after_a_stop_counts_once(spark, landing, out):
    EdgeCaseDataGenerator(seed=2).fill(landing)

    def check(job):
        folder = out / job.__name__
        job(spark, landing.path, folder, files_per_batch=2)
        # Without its commit record, Spark takes the last batch for unfinished and runs it again.
        for record in [
            *folder.glob("*/checkpoint/commits/1"),
            *folder.glob("*/*/commits/.1.crc"),
        ]:
            record.unlink()
        assert_matches_reference_sql(
            job, job(spark, landing.path, folder), landing.path
        )
        assert list(folder.glob("*/checkpoint/commits/1"))

    run_concurrently(spark, *(partial(check, job) for job in STREAMING_JOBS))


def test_a_report_resent_in_a_later_run_is_dropped(spark, landing, out):
    report = {"market": "aa", "played_on": week(0), "track_id": "t1", "plays": 5}
    landing.add("play_reports", *[report | {"report_id": 1}] * 2)
    with stopping_at(Folder, "save", lambda *_: True):
        plays.stream_weekly_plays(spark, landing.path, out)
    landing.add(
        "play_reports",
        report | {"report_id": 1},
        report | {"report_id": 2, "plays": -1},
    )
    totals = plays.stream_weekly_plays(spark, landing.path, out)
    assert values(totals, "reports", "plays", "late_plays") == [(2, 4, 4)]


def test_a_better_row_or_a_backfill_corrects_the_standing(spark, landing, out):
    landing.add("chart_rows", chart_row("t1", 9, 5, streams=10))
    charts.stream_track_standing(spark, landing.path, out)
    landing.add(
        "chart_rows",
        chart_row("t1", 4, 5, streams=30),
        chart_row("t1", 1, 0, streams=100),
    )
    standing = charts.stream_track_standing(spark, landing.path, out)
    assert values(standing) == [("aa", "t1", week(0), week(5), 2, 1, 4, 130)]


def test_an_older_response_never_overwrites_and_an_idle_run_writes_nothing(
    spark, landing, out
):
    landing.add("feature_responses", feature_batch({"id": "t1", "tempo": 2}, seq=20))
    lookups.stream_feature_upsert(spark, landing.path, out)
    landing.add(
        "feature_responses",
        feature_batch({"id": "t1", "tempo": 1, "energy": 1}, seq=10),
    )
    lookups.stream_feature_upsert(spark, landing.path, out)
    files = list_data_files(out)
    table = lookups.stream_feature_upsert(spark, landing.path, out)
    assert values(table, "seq", "tempo", "energy", "records") == [(20, 2.0, None, 2)]
    assert list_data_files(out) == files


def test_ingest_quarantines_bad_files_and_lines(spark, landing, out):
    landing.add(
        "chart_files", chart_file(chart_line("t1", 1), "junk"), chart_file(content=None)
    )
    assert values(charts.stream_chart_ingest(spark, landing.path, out), "line_no") == [
        2
    ]
    quarantine = spark.read.parquet(str(out / "chart_ingest" / "quarantine"))
    assert values(quarantine, "reason") == ["bad_header", "malformed_line"]
