"""Tests for the enrichment exports: output rows, written files and rerun behavior."""

from datetime import UTC, datetime

from chartloom.plans import enrichment
from tests.compare import values
from tests.faults import list_data_files, read_json_lines, read_output_text
from tests.landing import answer, chart_row, feature_batch, track, week
from tests.options import MIDYEAR


def test_artist_export_distinguishes_each_type_of_lookup_miss(spark, landing):
    landing.add(
        "chart_rows",
        chart_row("t1", 1),
        chart_row("t1", 1),
        chart_row(None, 2, uri="https://open.music.example/track/t2?si=x"),
        chart_row("unknown", 3),
        chart_row("uncredited", 4),
        chart_row("t5", 5),
        chart_row(None, 6),
        chart_row("moved", 7),
    )
    landing.add(
        "track_responses",
        answer(track("t1", "a1", "a2")),
        answer(track("t2", "a3")),
        answer(track("uncredited")),
        answer(track("t5", None, "a1")),
        answer(track("t9", "a1"), request_id="moved"),
    )
    landing.add("artist_responses", answer({"id": "a1"}), answer({"id": "a2"}))
    result_df = enrichment.chart_artists_export(spark, landing.path)
    assert values(
        result_df, "rank", "credit_pos", "artist_id", "track_found", "artist_found"
    ) == [
        (1, 0, "a1", True, True),
        (1, 1, "a2", True, True),
        (2, 0, "a3", True, False),
        (3, -1, "", False, False),
        (5, 1, "a1", True, True),
        (6, -1, "", False, False),
        (7, -1, "", False, False),
    ]


def test_artist_files_embed_full_payload_except_images(spark, landing, out):
    artist = {
        "id": "a1",
        "name": "Sơn 🌙",
        "followers": None,
        "tour": {"stops": [1, 2.5, None]},
    }
    landing.add("chart_rows", chart_row("t1", 1, streams=None))
    landing.add("track_responses", answer(track("t1", "a1")))
    landing.add("artist_responses", answer(artist | {"images": [{"url": "u"}]}))
    enrichment.chart_artists_export(spark, landing.path, out)
    partition_dir = out / "chart_artists" / f"chart_date={week(0)}"
    (record,) = read_json_lines(partition_dir)
    assert (record["artist"], record["streams"], record["fetched_at"]) == (
        artist,
        None,
        "2025-01-02",
    )
    assert "Sơn 🌙" in read_output_text(partition_dir)


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, landing, out):
    landing.add("chart_rows", chart_row("t1", 1, 0), chart_row("t1", 1, 1))
    landing.add("track_responses", answer(track("t1", "a1")))
    enrichment.chart_artists_export(spark, landing.path, out)
    first_week_files = list_data_files(out / "chart_artists" / f"chart_date={week(0)}")

    landing.add("track_responses", answer(track("t1", "a2")))
    result_df = enrichment.chart_artists_export(spark, landing.path, out, as_of=week(1))
    assert values(result_df, "chart_date", "artist_id") == [
        (week(0), "a1"),
        (week(1), "a2"),
    ]

    landing.add("track_responses", answer(track("t1")))
    result_df = enrichment.chart_artists_export(spark, landing.path, out, as_of=week(1))
    assert values(result_df, "chart_date", "artist_id") == [(week(0), "a1")]
    assert (
        list_data_files(out / "chart_artists" / f"chart_date={week(0)}")
        == first_week_files
    )


def test_track_info_joins_on_request_id_and_ignores_later_failure(spark, landing, out):
    landing.add(
        "chart_rows", chart_row("old", 1), chart_row("old", 2), chart_row("unknown", 3)
    )
    landing.add(
        "track_responses",
        answer(track("new", album=None, duration_ms=5), request_id="old"),
        {"request_id": "old", "status": 404},
    )
    result_df = enrichment.track_info_export(spark, landing.path, out)
    assert values(result_df, "chart_uri", "track_id", "duration_ms") == [
        ("music:track:old", "new", 5)
    ]
    assert read_json_lines(out / "track_info")[0]["album_name"] is None


def test_features_are_appended_once_and_keep_unknown_fields(spark, landing, out):
    landing.add("chart_rows", chart_row("t1", 1), chart_row("t2", 2))
    features = {
        "id": "t1",
        "tempo": 100,
        "source": "analyzer",
        "time_signature": 4,
        "rank": "low",
    }
    landing.add("feature_responses", feature_batch(features, None, features))
    enrichment.chart_features_export(spark, landing.path, out)
    initial_files = list_data_files(out)
    assert [
        (record["time_signature"], record["rank"], record["rank_y"])
        for record in read_json_lines(out)
    ] == [(4, 1, "low")] * 2

    newer_batch = feature_batch({"id": "t1", "tempo": 1}, {"id": "t2", "tempo": 2})
    landing.add("feature_responses", newer_batch)
    result_df = enrichment.chart_features_export(spark, landing.path, out)
    assert values(
        result_df, "track_id", "feature_pos", "tempo", "source_x", "source_y"
    ) == [
        ("t1", 0, 100.0, "Label", "analyzer"),
        ("t1", 2, 100.0, "Label", "analyzer"),
        ("t2", 1, 2.0, "Label", None),
    ]
    assert initial_files < list_data_files(out)


def test_saved_track_info_is_never_updated_or_duplicated(spark, landing, out):
    after_first_run = datetime(2025, 10, 1, tzinfo=UTC)
    landing.add(
        "chart_rows", chart_row("t1", 1), chart_row("t2", 2), chart_row("t3", 3)
    )
    landing.add(
        "track_responses",
        answer(track("t1", duration_ms=1)),
        answer(track("t1", duration_ms=2), received_at=after_first_run),
        answer(track("t2", duration_ms=3), received_at=after_first_run),
    )
    for _ in range(2):
        saved_df = enrichment.track_info_resume(spark, landing.path, out, MIDYEAR)
        rows = values(saved_df, "request_id", "saved_in_run", "duration_ms")
        assert rows == [("t1", 1, 1), ("t2", 2, 3)]


def test_mart_joins_do_not_double_count_streams(spark, landing):
    duplicate_track_rows = (chart_row("t1", 1, streams=10), chart_row("t1", 2))
    landing.add("chart_rows", *duplicate_track_rows, chart_row("t2", 3, streams=5))
    landing.add("track_responses", *[answer(track("t1", "b", "a", "b"))] * 3)
    landing.add(
        "artist_responses", *[answer({"id": "a", "followers": {"total": 7}})] * 3
    )
    mart_df = enrichment.track_week_mart(spark, landing.path)
    assert values(
        mart_df, "track_id", "streams", "artist_count", "artist_ids", "max_followers"
    ) == [
        ("t1", 10, 2, "b, a", 7),
        ("t2", 5, 0, "", None),
    ]


def test_id_batches_are_filled_despite_rank_gaps(spark, landing):
    rows = [chart_row(f"t{rank}", rank) for rank in range(1, 25, 2)]
    landing.add("chart_rows", *rows, chart_row(None, 2), rows[0])
    batches_df = enrichment.feature_id_batches(spark, landing.path)
    assert values(batches_df, "batch_no", "ids") == [
        (0, "t1,t3,t5,t7,t9"),
        (1, "t11,t13,t15,t17,t19"),
        (2, "t21,t23"),
    ]
