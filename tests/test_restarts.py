"""Idempotency and recovery tests: stateful jobs reach the same state after crashes and reruns."""

import shutil
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from chartloom.plans.archive import chart_archive_merge, chart_clean
from chartloom.plans.catalog import track_catalog_upsert
from chartloom.plans.enrichment import chart_features_export
from chartloom.plans.trends import trend_mart_refresh
from chartloom.plans.warehouse import warehouse_load
from chartloom.storage.folder import Folder
from chartloom.storage.keyed_table import KeyedTable
from tests.compare import assert_matches_reference_sql, values
from tests.faults import list_data_files, stopping_at
from tests.landing import (
    answer,
    chart_file,
    chart_line,
    chart_row,
    track,
    week,
)
from tests.options import CONFIGURED_JOBS, MIDYEAR

artist_catalog_upsert = CONFIGURED_JOBS["artist_catalog_upsert"]
track_info_resume = CONFIGURED_JOBS["track_info_resume"]


def test_merge_does_not_rewrite_partitions_without_source_files(spark, stocked, out):
    chart_archive_merge(spark, stocked.path, out)
    files_before = list_data_files(out / "chart_archive" / f"chart_date={week(5)}")
    merged_df = chart_archive_merge(spark, stocked.path, out)
    assert_matches_reference_sql(chart_archive_merge, merged_df, stocked.path)
    assert (
        list_data_files(out / "chart_archive" / f"chart_date={week(5)}") == files_before
    )


def test_crash_during_partition_overwrite_preserves_other_markets(spark, stocked, out):
    chart_archive_merge(spark, stocked.path, out)
    stocked.add("chart_files", chart_file(chart_line("t3", 1), week_no=1))
    with stopping_at(Folder, "mark", lambda _, name: name == "published"):
        chart_archive_merge(spark, stocked.path, out)
    # Simulate a crash after the old files are deleted but before the new ones are in place.
    for file in list_data_files(out / "chart_archive" / f"chart_date={week(1)}"):
        file.unlink()
    merged_df = chart_archive_merge(spark, stocked.path, out)
    assert_matches_reference_sql(chart_archive_merge, merged_df, stocked.path)


def test_correction_without_tracks_clears_trends_for_its_week(spark, landing, out):
    landing.add("chart_rows", chart_row("t1", 1, 0), chart_row("t1", 1, 1))
    landing.add("chart_files", chart_file("1,,,,,,,,"))
    trends_df = trend_mart_refresh(spark, landing.path, out)
    assert values(trends_df, "chart_date", "stream_growth", "from_file") == [
        (week(1), None, False)
    ]


def test_track_upsert_resumes_and_picks_up_late_arriving_data(spark, stocked, out):
    with stopping_at(KeyedTable, "upsert", lambda _, batch, rows: batch == 1):
        track_catalog_upsert(spark, stocked.path, out)
    march_files = list_data_files(out / "track_catalog" / "segment_0")
    for _ in range(2):
        catalog_df = track_catalog_upsert(spark, stocked.path, out)
        assert values(catalog_df, "popularity", "versions") == [(3, 4)]
    assert march_files and march_files < list_data_files(out)

    late_timestamp = datetime(2025, 3, 20, tzinfo=UTC)
    stocked.add("track_responses", answer(track("t1"), received_at=late_timestamp))
    catalog_df = track_catalog_upsert(spark, stocked.path, out)
    assert values(catalog_df, "popularity", "versions") == [(None, 5)]


def test_artist_upsert_drops_images_and_rerun_writes_nothing(spark, stocked, out):
    artist_catalog_upsert(spark, stocked.path, out)
    files_before = list_data_files(out)
    catalog_df = artist_catalog_upsert(spark, stocked.path, out)
    assert_matches_reference_sql(artist_catalog_upsert, catalog_df, stocked.path)
    assert list_data_files(out) == files_before
    documents = values(spark.read.parquet(str(out / "*" / "segment_*")), "document")
    assert documents and not any("images" in document for document in documents)

    for artist in ({"id": "a0", "popularity": 9}, {"id": "a2"}):
        stocked.add("artist_responses", answer(artist, received_at=MIDYEAR))
    catalog_df = artist_catalog_upsert(spark, stocked.path, out)
    assert values(catalog_df, "artist_id", "change") == [
        ("a0", "updated"),
        ("a1", "unchanged"),
        ("a2", "inserted"),
    ]


def test_warehouse_load_is_idempotent(spark, stocked, out):
    warehouse_load(spark, stocked.path, out)
    assert_matches_reference_sql(
        warehouse_load, warehouse_load(spark, stocked.path, out), stocked.path
    )
    rejected_df = spark.read.parquet(str(out / "rejected" / "feature"))
    assert values(rejected_df, "reason") == ["null_element"]


def test_chart_clean_keeps_or_quarantines_every_row(spark, landing, out):
    rows = [
        chart_row("t1", 1),
        chart_row("t1", 2),
        chart_row(None, 3),
        chart_row("t4", 4),
    ]
    landing.add("chart_rows", *rows, *rows[:3])
    assert values(chart_clean(spark, landing.path, out), "rank", "copies") == [
        (1, 4),
        (4, 1),
    ]
    quarantine_df = spark.read.parquet(str(out / "chart_clean_quarantine"))
    assert values(quarantine_df, "rank", "reason", "dropped") == [
        (1, "loaded_twice", 1),
        (2, "listed_twice", 2),
        (3, "no_track_id", 2),
    ]


def make_counter_table(spark, out, max_segments: int) -> KeyedTable:
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return KeyedTable(
        Folder(spark, str(out)), "id bigint, n bigint", sum_by_id, max_segments
    )


def make_unit_counts(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=1).withColumn(
        "n", F.lit(1).cast("bigint")
    )


def test_keyed_table_applies_batches_exactly_once_across_compactions_and_crashes(
    spark, out
):
    assert make_counter_table(spark, out, 2).read().isEmpty()
    for batch_id in (0, 1, 0, 2, 3, 1):
        make_counter_table(spark, out, 2).upsert(batch_id, make_unit_counts(spark, 2))
    table = make_counter_table(spark, out, 2)
    with stopping_at(Folder, "mark", lambda *_: True):
        table.upsert(4, make_unit_counts(spark, 2))
    assert (table.last_batch(), values(table.read())) == (3, [(0, 4), (1, 4)])
    for batch_id in range(4, 10):
        make_counter_table(spark, out, 2).upsert(batch_id, make_unit_counts(spark, 2))
    assert values(table.read()) == [(0, 10), (1, 10)]
    assert len(list(out.glob("segment_*"))) <= 4


def test_compaction_skips_large_segment_and_deletes_stale_segments(spark, out):
    table = make_counter_table(spark, out, 8)
    table.upsert(0, make_unit_counts(spark, 100_000))
    large_segment_files = list_data_files(out)
    for batch_id in range(1, 31):
        table.upsert(batch_id, make_unit_counts(spark, 1))
    assert values(table.read().groupBy("n").count()) == [(1, 99_999), (31, 1)]
    (commit,) = (out / "_commits").glob("0*")
    active_segments = {
        f"segment_{segment_id}" for segment_id in commit.name.split("_")[1:]
    }
    assert (
        large_segment_files < list_data_files(out)
        and {folder.name for folder in out.glob("segment_*")} == active_segments
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (chart_features_export, "chart_features"),
        (track_info_resume, "saved_track_info"),
    ],
)
def test_append_ignores_uncommitted_files_from_killed_run(
    spark, stocked, out, job, table
):
    job(spark, stocked.path, out / "finished")
    # A run killed before the job commit leaves the output of its completed tasks here.
    orphaned_task_dir = (
        out / "killed" / table / "_temporary" / "0" / "task_0_0001_m_000000"
    )
    shutil.copytree(
        out / "finished" / table, orphaned_task_dir, ignore=shutil.ignore_patterns("_*")
    )
    assert_matches_reference_sql(
        job, job(spark, stocked.path, out / "killed"), stocked.path
    )
