"""Tests for chart reports on small archives with hand-computed expected results."""

import math
from datetime import UTC, datetime, time, timedelta

from pytest import approx

from chartloom.plans import (
    archive,
    catalog,
    downloads,
    enrichment,
    network,
    shares,
    trends,
)
from tests.compare import values
from tests.landing import answer, chart_file, chart_line, chart_row, track, week


def make_track_history(
    track_id: str, weekly_streams: list[int | None], rank: int = 1, market: str = "aa"
) -> list[dict]:
    """Build one chart row per week starting at week 0, skipping weeks whose streams are None."""
    return [
        chart_row(track_id, rank, week_no, market, streams=streams)
        for week_no, streams in enumerate(weekly_streams)
        if streams is not None
    ]


def test_growth_requires_previous_week_and_rolling_mean_skips_missing_weeks(
    spark, landing
):
    landing.add("chart_rows", *make_track_history("t1", [100, 150, None, 50, 100]))
    trends_df = trends.chart_trends(spark, landing.path)
    assert values(trends_df, "chart_date", "stream_growth", "mean_streams_4w") == [
        (week(0), None, 100),
        (week(1), 0.5, 125),
        (week(3), None, 100),
        (week(4), 1.0, 100),
    ]


def test_chart_run_ends_when_track_is_absent_but_not_when_chart_is_missing(
    spark, landing
):
    landing.add(
        "chart_rows",
        *make_track_history("t1", [1, None, 2, None, 4]),
        chart_row(None, 1, 3),
    )
    assert values(
        trends.chart_runs(spark, landing.path), "run_no", "streams", "is_open"
    ) == [
        (1, 3, False),
        (2, 4, True),
    ]


def test_lifecycle_computes_half_life_and_decay_when_streams_halve_weekly(
    spark, landing
):
    landing.add("chart_rows", *make_track_history("t1", [100, 800, 400, 200, 0]))
    lifecycle_df = trends.track_lifecycle(spark, landing.path)
    assert values(lifecycle_df, "top_date", "half_life_days", "weekly_decay") == [
        (week(1), 7, approx(math.log(0.5)))
    ]


def test_spike_requires_three_weeks_of_history_and_twice_the_trailing_mean(
    spark, landing
):
    landing.add(
        "chart_rows",
        *make_track_history("t1", [10, 20, 30, 40], market="aa"),
        *make_track_history("t1", [10, 10, 10, 90], market="bb"),
        *make_track_history("t1", [10, 20, 30, 39], market="cc"),
        *make_track_history("t1", [0, 10, 10, 90], market="dd"),
    )
    spikes_df = trends.viral_spikes(spark, landing.path)
    assert values(spikes_df, "market", "ratio", "spiking_markets") == [
        ("aa", 2, 2),
        ("bb", 9, 2),
    ]


def test_missing_chart_weeks_do_not_reduce_retention(spark, landing):
    landing.add(
        "chart_rows",
        *make_track_history("t1", [1, None, 1]),
        *make_track_history("t2", [1], rank=2),
    )
    assert values(trends.debut_retention(spark, landing.path)) == [
        ("2025-01", 2, 2, 1, 0.5)
    ]


def test_cross_market_spread_breaks_origin_ties_by_debut_rank(spark, landing):
    debuts = {"aa": (9, 0), "bb": (2, 0), "cc": (1, 1), "dd": (1, 4), "ee": (1, 5)}
    rows = (
        chart_row("t1", rank, week_no, market)
        for market, (rank, week_no) in debuts.items()
    )
    landing.add("chart_rows", *rows)
    assert values(trends.cross_market_spread(spark, landing.path)) == [
        ("t1", week(0), "bb", 5, 4, 17.5, 2, week(0))
    ]


def test_chart_from_plays_deduplicates_reports_and_counts_only_charted_weeks(
    spark, landing
):
    def make_report(report_id, track_id, day_offset, plays):
        played_on = week(0) + timedelta(days=day_offset)
        return dict(
            report_id=report_id,
            market="aa",
            played_on=played_on,
            track_id=track_id,
            plays=plays,
        )

    landing.add(
        "play_reports",
        *[make_report(1, "b", 0, 5)] * 2,
        make_report(2, "a", -6, 5),
        make_report(3, "a", 1, 9),
        make_report(4, "a", 7, -8),
        make_report(5, "b", 7, 2),
        make_report(6, "a", 8, 1),
    )
    charts_df = trends.chart_from_plays(spark, landing.path, size=1)
    assert values(
        charts_df, "chart_date", "track_id", "previous_rank", "weeks_on_chart"
    ) == [
        (week(0), "a", -1, 1),
        (week(1), "b", -1, 1),
        (week(2), "a", -1, 2),
    ]


def test_artist_share_fully_credits_each_artist_without_double_counting_total(
    spark, landing
):
    streams = {"duet": 60, "solo": 30, "unknown": 10}
    rows = (
        chart_row(track_id, rank, streams=streams[track_id])
        for rank, track_id in enumerate(streams, 1)
    )
    landing.add("chart_rows", *rows)
    tracks = (track("duet", "a", "b", "a"), track("solo", "c"))
    landing.add("track_responses", *map(answer, tracks))
    rows = shares.artist_stream_share(spark, landing.path)
    assert values(rows, "artist_id", "share", "artist_rank") == [
        ("a", 0.6, 1),
        ("b", 0.6, 1),
        ("c", 0.3, 3),
    ]


def test_label_share_normalizes_case_and_whitespace(spark, landing):
    labels = enumerate(("Ärzte", " ÄRZTE ", "ärzte", None), 1)
    for rank, label in labels:
        landing.add("chart_rows", chart_row(f"t{rank}", rank, source=label, streams=5))
    shares_df = shares.label_stream_share(spark, landing.path)
    assert values(shares_df, "label", "share", "concentration") == [
        ("", 0.25, 0.625),
        ("ärzte", 0.75, 0.625),
    ]


def test_followers_as_of_join_includes_responses_through_end_of_chart_date(
    spark, landing
):
    end_of_day = datetime.combine(week(1), time.max, UTC)
    landing.add("chart_rows", *make_track_history("t1", [1, 1, None, None, None, 1]))
    landing.add("track_responses", answer(track("t1", None, "a1")))
    landing.add(
        "artist_responses",
        answer({"id": "a1"}, received_at=end_of_day + timedelta(microseconds=1)),
        answer({"id": "a1", "followers": {"total": 7}}, received_at=end_of_day),
    )
    followers_df = enrichment.artist_followers_as_of(spark, landing.path)
    assert values(followers_df, "chart_date", "followers", "followers_4w_ago") == [
        (week(0), None, None),
        (week(1), 7, None),
        (week(5), None, 7),
    ]


def test_artist_history_creates_new_version_when_values_revert(spark, landing):
    for popularity in (1, 1, None, None, 1):
        landing.add(
            "artist_responses",
            answer({"id": "a1", "popularity": popularity}),
            {"request_id": "a1", "status": 500},
        )
    history_df = catalog.artist_history(spark, landing.path)
    versions = values(history_df, "version", "popularity", "lookups")
    assert versions == [(1, 1, 2), (2, None, 2), (3, 1, 1)]


def test_correction_appears_in_diff_and_replaces_entire_weekly_chart(spark, landing):
    archived_rows = (
        chart_row(track_id, rank, streams=500) for rank, track_id in enumerate("abc", 1)
    )
    landing.add("chart_rows", *archived_rows, chart_row("a", 1, market="bb"))
    lines = (chart_line("a", 1), chart_line("b", 4), chart_line("d", 2))
    landing.add("chart_files", chart_file(*lines))
    diff = values(
        downloads.chart_revision_diff(spark, landing.path), "track_id", "change"
    )
    assert dict(diff) == {"b": "changed", "c": "removed", "d": "added"}
    assert values(
        archive.chart_archive_merge(spark, landing.path), "market", "rank", "origin"
    ) == [
        ("aa", 1, "file"),
        ("aa", 2, "file"),
        ("aa", 4, "file"),
        ("bb", 1, "archive"),
    ]


def test_recording_groups_link_tracks_transitively_by_isrc_and_redirect(spark, landing):
    def make_isrc_response(track_id, isrc, **kwargs):
        return answer(track(track_id, external_ids={"isrc": isrc}), **kwargs)

    landing.add(
        "track_responses",
        make_isrc_response("c", "zz-1", request_id="a"),
        make_isrc_response("d", "ZZ 1"),
        make_isrc_response("d", "ZZ2"),
        make_isrc_response("e", "ZZ2"),
        make_isrc_response("x", "-"),
        make_isrc_response("y", ""),
    )
    assert values(network.recording_groups(spark, landing.path)) == [
        *((track_id, "a", 4) for track_id in "acde"),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
