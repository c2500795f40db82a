"""Tests that jobs minimize shuffles of full chart rows and keep their output small."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chartloom.jobs import JOBS
from chartloom.operators import layout
from tests.compare import values
from tests.faults import list_data_files, read_output_text
from tests.landing import answer, chart_row, track


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk_exchanges(node) -> Iterator[str]:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield from node.schema().fieldNames()
    for child in _seq_to_list(node.children()):
        yield from _walk_exchanges(child)


@contextmanager
def shuffled_columns() -> Iterator[list[str]]:
    """Record the columns shuffled by writes inside the block, once per shuffle."""
    columns = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        columns.extend(list(_walk_exchanges(df._jdf.queryExecution().executedPlan())))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield columns


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 6,000 rows, each duplicated, with a third sharing one track ID.

    Also sets the target task size to 1,000 rows.
    """
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(layout, "HOT_ROWS", 250)
    df = spark.range(6000).selectExpr(
        "string(id div 12) AS market",
        "date '2025-01-02' AS chart_date",
        "id % 12 AS rank",
        "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 50 > 0 THEN string(id % 700) END AS track_id",
    )
    return df.union(df)


@pytest.mark.parametrize("largest_group", [100, 100_000])
def test_reduced_join_splits_hot_key_without_losing_rows(
    spark, skewed, monkeypatch, largest_group
):
    monkeypatch.setattr(layout, "LARGEST_GROUP", largest_group)
    lookup_df = spark.range(600).selectExpr(
        "string(id % 500) AS track_id", "id AS answer"
    )
    joined_df = layout.reduced_join(skewed, lookup_df, "track_id")
    expected_df = skewed.distinct().join(lookup_df, "track_id", "left")
    assert sorted(joined_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_artist_export_shuffles_chart_rows_once_and_compresses_output(
    spark, landing, out
):
    landing.add("chart_rows", *(chart_row("t1", 1, market=f"m{i}") for i in range(200)))
    landing.add("track_responses", answer(track("t1", "a1")))
    landing.add("artist_responses", answer({"id": "a1", "name": "Someone"}))
    with shuffled_columns() as shuffled:
        assert JOBS["chart_artists_export"](spark, landing.path, out).count() == 200
    assert shuffled.count("streams") == 1
    assert (
        sum(file.stat().st_size for file in list_data_files(out))
        < len(read_output_text(out)) / 10
    )


def test_two_pass_feature_export_shuffles_full_chart_rows_once(spark, stocked, out):
    with shuffled_columns() as shuffled:
        assert (
            JOBS["chart_features_export"](spark, stocked.path, out, passes=2).count()
            == 15
        )
    assert shuffled.count("streams") == 1
    assert {file.suffix for file in list_data_files(out)} == {".gz"}


def test_merge_shuffles_archive_once(spark, stocked, out):
    with shuffled_columns() as shuffled:
        assert JOBS["chart_archive_merge"](spark, stocked.path, out).count() == 45
    assert shuffled.count("streams") == 1


def test_trend_refresh_task_count_scales_with_archive_size(
    spark, landing, out, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 20)
    landing.add("chart_rows", *(chart_row("t1", 1, market=f"m{i}") for i in range(240)))
    JOBS["trend_mart_refresh"](spark, landing.path, out)
    mart_df = spark.read.parquet(str(out / "trend_mart"))
    rows_per_file = values(mart_df.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == 240 and max(rows_per_file) <= 40


@pytest.mark.parametrize(("largest_group", "gathered"), [(100, False), (100_000, True)])
def test_colocation_is_skipped_for_oversized_key(
    skewed, monkeypatch, largest_group, gathered
):
    monkeypatch.setattr(layout, "LARGEST_GROUP", largest_group)
    assert (layout.colocate_by_key(skewed, "track_id") is not skewed) == gathered


def test_hit_drivers_shuffles_entries_only_by_track_artist_and_chart(spark, stocked):
    with shuffled_columns() as shuffled:
        assert set(values(JOBS["hit_drivers"](spark, stocked.path), "scope")) == {
            "overall"
        }
    assert shuffled.count("streams") == 3


def test_warehouse_load_compresses_raw_zone_and_shuffles_chart_rows_once(
    spark, stocked, out
):
    with shuffled_columns() as shuffled:
        counts_df = JOBS["warehouse_load"](spark, stocked.path, out)
    assert values(counts_df.filter("target = 'chart'"), "raw_rows", "loaded_rows") == [
        (45, 45)
    ]
    assert shuffled.count("market") == 1
    assert {file.suffix for file in list_data_files(out / "raw")} == {".gz"}


def test_chart_clean_shuffles_chart_rows_once_per_output(spark, stocked, out):
    with shuffled_columns() as shuffled:
        assert JOBS["chart_clean"](spark, stocked.path, out).count() == 45
    # The third shuffle contains only the dropped rows, to count their duplicates.
    assert shuffled.count("streams") == 3 and "out_of_order" not in shuffled
