"""Hand-computed report tests on small inputs covering ties, nulls and boundary values."""

import math
from datetime import UTC, datetime, timedelta

from pytest import approx

from chartloom.plans import (
    archive,
    catalog,
    downloads,
    enrichment,
    files,
    network,
    shares,
    trends,
)
from chartloom.plans import search as searches
from tests.compare import values
from tests.landing import (
    NOON,
    answer,
    chart_file,
    chart_line,
    chart_row,
    feature_batch,
    search_page,
    search,
    track,
    week,
)

DAY = timedelta(days=1)


def play_report(track_id: str | None, play_count: int | None, **overrides) -> dict:
    return {
        "market": "aa",
        "played_on": week(0),
        "track_id": track_id,
        "plays": play_count,
    } | overrides


def test_week_coverage_counts_back_from_latest_thursday(spark, landing):
    landing.add("chart_rows", chart_row(None, 1, 1), chart_row(None, 1, 1))
    runs = [
        ("aa", week(2), 3),
        ("aa", week(2) - DAY, 1),
        ("aa", week(2), 0),
        ("zz", week(1), 1),
    ]
    columns = ("run_id", "market", "as_of", "weeks")
    landing.add(
        "chart_requests", *(dict(zip(columns, (n, *run))) for n, run in enumerate(runs))
    )
    assert values(downloads.week_coverage(spark, landing.path)) == [
        (0, "aa", week(2), 3, 1, "2025-01-16,2025-01-02", 1 / 3),
        (1, "aa", week(1), 1, 1, "", 1),
        (2, "aa", week(2), 0, 0, "", None),
        (3, "zz", week(1), 1, 0, "2025-01-09", 0),
    ]


def test_new_snapshots_are_detected_by_file_name_with_ties_broken_by_highest_id(
    spark, landing
):
    landing.add("chart_rows", chart_row("t1", 1))
    landing.add(
        "chart_files",
        chart_file(chart_line("corrected", 1)),
        chart_file("2,,,,,,,,", file_name="regional-aa-weekly-2025-01-02 (1).csv"),
        chart_file(chart_line("loser", 3), week_no=1),
        chart_file(chart_line("winner", 4), week_no=1),
        chart_file(week_no=1, content=None),
    )
    snapshots_df = downloads.new_snapshots(spark, landing.path)
    assert values(snapshots_df, "rank", "uri") == [(2, None), (4, "music:track:winner")]


def test_latest_snapshot_lists_artist_credits_with_placeholder_for_missing_uri(
    spark, landing
):
    landing.add(
        "chart_files",
        chart_file(chart_line("t9", 1)),
        chart_file(chart_line("t1", 1), "2,,,,,,,,"),
    )
    landing.add("track_responses", answer(track("t1", "a1", None, "a2")))
    landing.add("artist_responses", answer({"id": "a2", "followers": {"total": 0}}))
    credits_df = files.latest_snapshot_artists(spark, landing.path)
    columns = ("line_no", "credit_pos", "artist_id", "artist_found", "artist_followers")
    assert values(credits_df, *columns) == [
        (2, 0, "a1", False, None),
        (2, 2, "a2", True, 0),
        (3, -1, "", False, None),
    ]


def test_quality_report_counts_each_issue_type(spark, landing):
    bad_rows = [chart_row("t1", 1)] * 2 + [
        chart_row("t1", 2, streams=None),
        chart_row(None, 5),
    ]
    just_before_midnight = datetime(2025, 1, 16, 23, 59, tzinfo=UTC)
    landing.add(
        "chart_rows", *bad_rows, chart_row("t1", 1, 2, landed_at=just_before_midnight)
    )
    assert values(archive.chart_quality_report(spark, landing.path)) == [
        ("aa", week(0), 4, 1, 2, 1, 1, 1, 2, None, False),
        ("aa", week(2), 1, 0, 0, 0, 0, 0, 0, 14, True),
    ]


def test_history_audit_flags_only_conflicts_not_explained_by_missing_weeks(
    spark, landing
):
    landing.add(
        "chart_rows",
        chart_row("t1", 3, 0, peak_rank=1, previous_rank=9, weeks_on_chart=20),
        chart_row("t1", 5, 1, peak_rank=4, previous_rank=4, weeks_on_chart=1),
        chart_row("t1", 3, 2, peak_rank=3, previous_rank=None, weeks_on_chart=3),
        chart_row("t1", 2, 4, peak_rank=None, previous_rank=7, weeks_on_chart=None),
    )
    assert values(
        archive.chart_history_audit(spark, landing.path).drop("market", "track_id")
    ) == [
        (week(0), 3, 3, 1, -1, False, False, False),
        (week(1), 5, 3, 2, 3, True, True, True),
        (week(2), 3, 3, 3, 5, False, False, False),
        (week(4), 2, 2, 4, -1, False, False, False),
    ]


def test_track_id_parsing_rules_differ_on_whitespace_urls_and_other_formats(
    spark, landing
):
    uris = [
        "music:track:a",
        "music:track:a",
        "music:track:b ",
        "open.music.example/track/c?x",
    ]
    uris += ["x:d", "", None]
    landing.add(
        "chart_rows", *(chart_row(None, rank, uri=uri) for rank, uri in enumerate(uris))
    )
    assert values(archive.normalize_track_ids(spark, landing.path)) == [
        ("", "", "", "other", True, 1),
        ("music:track:a", "a", "a", "uri", True, 2),
        ("music:track:b ", "b ", "b", "uri", False, 1),
        (uris[3], uris[3], "c", "link", False, 1),
        ("x:d", "d", "x:d", "other", False, 1),
    ]


def test_complete_enrichment_requires_all_artists_and_features(spark, landing):
    streams = {"full": 30, "half": 30, "moved": 60, "alone": None}
    landing.add(
        "chart_rows",
        *(chart_row(t, rank, streams=streams[t]) for rank, t in enumerate(streams, 1)),
    )
    landing.add("chart_rows", chart_row("full", 1, 1, streams=0))
    documents = (track("full", "a1"), track("half", "a1", "a2"), track("alone"))
    landing.add(
        "track_responses",
        *map(answer, documents),
        answer(track("new"), request_id="moved"),
    )
    landing.add("artist_responses", answer({"id": "a1"}))
    landing.add("feature_responses", feature_batch({"id": "full"}, {"id": "half"}))
    assert values(enrichment.enrichment_coverage(spark, landing.path)) == [
        ("aa", week(0), 4, 3, 1, 1, 2, 1, 0.25),
        ("aa", week(1), 1, 1, 0, 1, 1, 1, None),
    ]


def test_missing_features_are_batched_by_best_rank_then_id(spark, landing):
    ranks = {
        "known": 1,
        "b": 2,
        "c": 3,
        "d": 4,
        "e": 5,
        "f": 10,
        "g": 11,
        "a": 50,
        "h": 51,
        None: 52,
    }
    landing.add(
        "chart_rows",
        *(chart_row(*entry) for entry in ranks.items()),
        chart_row("a", 2, 1),
    )
    landing.add("feature_responses", feature_batch({"id": "known"}, None))
    assert values(enrichment.missing_feature_batches(spark, landing.path)) == [
        ("rest", 0, "h", 1, 51),
        ("top10", 0, "a,b,c,d,e", 5, 2),
        ("top10", 1, "f", 1, 10),
        ("top50", 0, "g", 1, 11),
    ]


def test_feature_rows_preserve_positions_duplicates_and_unrequested_ids(spark, landing):
    records = ({"id": "t1", "tempo": 0}, None, {"id": "t1"}, {"id": "t"}, {"tempo": 5})
    landing.add("feature_responses", feature_batch(*records, request_ids="t1,t2"))
    landing.add("feature_responses", feature_batch(*records, status=500))
    features_df = catalog.audio_feature_rows(spark, landing.path)
    assert values(features_df, "feature_pos", "id", "tempo", "was_requested") == [
        (0, "t1", 0, True),
        (2, "t1", None, True),
        (3, "t", None, False),
        (4, None, 5, False),
    ]


def test_field_profile_distinguishes_null_from_missing(spark, landing):
    next_day = NOON + DAY
    documents = (
        {"id": "a", "new": None},
        {"id": "a", "new": 0},
        {"id": None, "new": 1},
    )
    landing.add("artist_responses", answer({"id": "a"}))
    for document in documents:
        landing.add(
            "artist_responses", answer(document, request_id="a", received_at=next_day)
        )
    assert values(catalog.response_field_profile(spark, landing.path)) == [
        (
            "artist",
            "id",
            3,
            0,
            0,
            *(to_naive_local(timestamp) for timestamp in (NOON, next_day)),
        ),
        ("artist", "new", 2, 1, 1, to_naive_local(next_day), to_naive_local(next_day)),
    ]


def to_naive_local(timestamp: datetime) -> datetime:
    return timestamp.astimezone().replace(tzinfo=None)


def test_lookup_retry_sequence_ends_on_success_or_404(spark, landing):
    attempts = [
        (429, 0),
        (None, 10),
        (200, 30),
        (200, 30),
        (404, 40),
        (500, 50),
        (500, 50),
    ]
    landing.add(
        "track_responses",
        *(
            answer(track("t1"), status=s, received_at=NOON + timedelta(0, t))
            for s, t in attempts
        ),
    )
    assert values(catalog.lookup_retry_report(spark, landing.path)) == [
        ("track", "answered", 1, 1, 0, 0),
        ("track", "answered", 3, 1, 30, 30),
        ("track", "not_found", 1, 1, 0, 0),
        ("track", "open", 2, 1, 0, 0),
    ]


def test_type_totals_use_last_page_of_latest_search(spark, landing):
    search_types = ("track", "track", "artist", "album")
    requests = (
        search(n, query_text="q", search_type=t, batch_size=1)
        for n, t in enumerate(search_types)
    )
    landing.add("search_requests", *requests)
    landing.add(
        "search_responses",
        search_page(0, 0, [{}], total=99),
        search_page(1, 0, [None], more=True, total=5),
        search_page(1, 1, [{}], total=4),
        search_page(2, 0, [{}], key="artists"),
    )
    totals_df = searches.search_type_totals(spark, landing.path)
    assert values(totals_df, "search_id", "collected", "total_available") == [
        (1, 2, 4),
        (2, 1, 0),
        (3, 0, 0),
    ]


def test_progress_can_exceed_target_and_is_complete_when_target_is_zero(spark, landing):
    landing.add("search_requests", search(1, max_items=80), search(2))
    landing.add(
        "search_responses",
        search_page(1, 0, [None] * 50, more=True, total=80),
        search_page(1, 50, [{}], total=34),
        search_page(2, 0, []),
    )
    assert values(searches.search_progress(spark, landing.path)) == [
        (1, 1, 50, 80, 62.5, 1),
        (1, 2, 51, 34, 150, 2),
        (2, 1, 0, 0, 100, 0),
    ]


def test_artist_export_defaults_missing_fields_and_preserves_nulls(spark, landing):
    images = [{"url": "first"}, {"url": "second"}]
    full_artist = {
        "id": "a",
        "name": "Ana",
        "genres": ["x", None, "x"],
        "followers": {"total": 2**40},
    }
    full_artist |= {
        "popularity": 0,
        "external_urls": {"web": "link"},
        "images": images,
        "uri": "u",
    }
    items = [
        full_artist,
        None,
        {"images": []},
        {"id": "a", "name": None, "popularity": None},
    ]
    landing.add("search_requests", search(1, search_type="artist"))
    landing.add("search_responses", search_page(1, 0, items, key="artists"))
    assert values(searches.search_artists_export(spark, landing.path)) == [
        (1, 0, "a", "Ana", "x, x", 2**40, 0, "link", "first", "u"),
        (1, 2, "", "", "", 0, 0, "", "", ""),
        (1, 3, "a", None, "", 0, None, "", "", ""),
    ]


def test_album_export_concatenates_artists_and_keeps_dates_as_strings(spark, landing):
    artists = [{"name": "A, B"}, {"name": None}, {"name": "A, B"}]
    full_album = {
        "id": "r",
        "name": "R",
        "album_type": "single",
        "artists": artists,
        "release_date": "0000",
    }
    items = [
        full_album,
        None,
        {"total_tracks": None, "images": [{}, {"url": "second"}]},
    ]
    landing.add("search_requests", search(1, search_type="album"))
    landing.add("search_responses", search_page(1, 0, items, key="albums"))
    assert values(searches.search_albums_export(spark, landing.path)) == [
        (1, 0, "r", "R", "single", "A, B, A, B", "0000", 0, "", "", ""),
        (1, 2, "", "", "", "", "", None, "", "", ""),
    ]


def add_track_searches(landing) -> None:
    """Add two searches returning tracks a, b (no popularity), c (null popularity) and d (twice)."""
    a, d = (
        {"id": name, "name": name, "popularity": 60, "duration_ms": 1000}
        for name in "ad"
    )
    landing.add("search_requests", search(1), search(2))
    landing.add(
        "search_responses",
        search_page(2, 0, [a, d | {"popularity": 99}]),
        search_page(
            1,
            0,
            [
                None,
                d,
                {"id": "b"},
                {"id": "c", "popularity": None, "duration_ms": 4000},
            ],
        ),
    )


def test_summary_treats_missing_metrics_as_zero_and_ignores_nulls(spark, landing):
    add_track_searches(landing)
    assert values(searches.dataset_summary(spark, landing.path)) == [
        (1, 4, 40, 60, 1.5)
    ]


def test_top_tracks_break_popularity_ties_by_first_occurrence(spark, landing):
    add_track_searches(landing)
    for top_n, expected in ((1, "d"), (10, "dab")):
        top_tracks_df = searches.dataset_top_tracks(spark, landing.path, top_n)
        assert values(top_tracks_df, "place", "track_id") == [*enumerate(expected, 1)]


def test_preview_skips_null_items_and_keeps_duplicates(spark, landing):
    add_track_searches(landing)
    preview_df = searches.search_preview(spark, landing.path, places=2)
    assert values(preview_df, "search_id", "place", "track_name", "popularity") == [
        (1, 1, "d", 60),
        (1, 2, "", 0),
        (2, 1, "a", 60),
        (2, 2, "d", 99),
    ]


def test_uncharted_finds_require_charted_artist_and_uncharted_track_in_market(
    spark, landing
):
    landing.add(
        "chart_rows",
        chart_row("t1", 7),
        chart_row("t2", 7, 1),
        chart_row("find", 1, market="bb"),
    )
    landing.add("track_responses", answer(track("t1", "a1")), answer(track("t2", "a2")))
    candidate = track("find", "a1", "a2", "a2", None, name="Find")
    landing.add("search_requests", search(1), search(2))
    items = [candidate, candidate, None, track("t1", "a1"), track("stranger", "a3")]
    landing.add(
        "search_responses",
        search_page(1, 0, items),
        search_page(2, 0, [candidate | {"popularity": 5}]),
    )
    assert values(searches.uncharted_finds(spark, landing.path)) == [
        ("aa", "find", "Find", None, 2, 7, 2)
    ]


def test_global_chart_breaks_ties_by_id_and_ignores_previous_ranks_below_cutoff(
    spark, landing
):
    rows = [
        ("b", 1, 0, "aa", 5),
        ("b", 2, 0, "bb", 5),
        ("a", 1, 0, "bb", 10),
        ("c", 2, 0, "aa", None),
    ]
    rows += [("c", 1, 1, "aa", 9), ("b", 2, 1, "aa", None)]
    landing.add("chart_rows", *(chart_row(*row[:4], streams=row[4]) for row in rows))
    assert values(trends.global_chart(spark, landing.path, size=2)) == [
        (week(0), "a", 1, 10, 1, 1, "bb", -1),
        (week(0), "b", 2, 10, 2, 1, "aa", -1),
        (week(1), "b", 2, 0, 1, 0, "aa", 2),
        (week(1), "c", 1, 9, 1, 1, "aa", -1),
    ]


def test_weekly_movers_break_ties_by_rank_and_exclude_re_entries_from_debuts(
    spark, landing
):
    previous_ranks = {1: 4, 2: 5, 3: 9, 4: 1, 5: 5, 6: None, 8: -1}
    landing.add(
        "chart_rows",
        *(chart_row(f"t{r}", r, previous_rank=p) for r, p in previous_ranks.items()),
    )
    landing.add("chart_rows", chart_row("back", 7, weeks_on_chart=2))
    movers_df = trends.weekly_movers(spark, landing.path, places=2)
    assert values(movers_df, "category", "place", "track_id", "rank_change") == [
        ("climber", 1, "t3", 6),
        ("climber", 2, "t1", 3),
        ("debut", 1, "t8", None),
        ("faller", 1, "t4", -3),
    ]


def test_turnover_requires_consecutive_weeks(spark, landing):
    tracks_by_week = {0: "abcd", 1: "bae", 2: "f", 4: "f"}
    rows = (
        chart_row(t, rank, n)
        for n in tracks_by_week
        for rank, t in enumerate(tracks_by_week[n], 1)
    )
    landing.add("chart_rows", *rows)
    landing.add("chart_rows", chart_row(None, 9, 1), chart_row("a", 10, 1))
    assert values(trends.chart_turnover(spark, landing.path)) == [
        ("aa", week(1), 2, 1, 2, 1 / 3, 1, 3),
        ("aa", week(2), 0, 1, 3, 1, None, 1),
    ]


def test_play_chart_agreement_reranks_shared_tracks(spark, landing):
    ranks = {"a": 1, "c": 10, "b": 11, "published": 12}
    landing.add(
        "chart_rows",
        *(chart_row(*entry) for entry in ranks.items()),
        chart_row("a", 1, 1),
    )
    play_counts = {
        "played": 9,
        "a": 5,
        "b": 5,
        "c": 1,
        "zero": 0,
        None: 7,
        "published": None,
    }
    landing.add(
        "play_reports",
        *(play_report(*c) for c in play_counts.items()),
        play_report("a", 1, played_on=week(0) + DAY),
    )
    assert values(trends.play_chart_agreement(spark, landing.path)) == [
        ("aa", week(0), 4, 4, 3, 2, approx(0.5)),
        ("aa", week(1), 1, 1, 1, 1, None),
    ]


def test_rollup_counts_distinct_tracks_at_each_level(spark, landing):
    rows = [(10, 4, "aa", " Big", 1), (11, 4, "bb", "BIG", 2), (1, 5, "aa", None, None)]
    landing.add(
        "chart_rows",
        *(chart_row("t1", *row[:3], source=row[3], streams=row[4]) for row in rows),
    )
    assert values(shares.label_month_rollup(spark, landing.path)) == [
        (0, "*", "*", "*", 3, 2, 1, 3),
        (1, "2025-01", "*", "*", 2, 1, 1, 3),
        (1, "2025-02", "*", "*", 1, 1, 1, 0),
        (2, "2025-01", "big", "*", 2, 1, 1, 3),
        (2, "2025-02", "", "*", 1, 1, 1, 0),
        (3, "2025-01", "big", "aa", 1, 1, 1, 1),
        (3, "2025-01", "big", "bb", 1, 0, 1, 2),
        (3, "2025-02", "", "aa", 1, 1, 1, 0),
    ]


def test_genre_trends_count_track_once_per_genre(spark, landing):
    rows = [("t1", 1, 0, 30), ("t2", 2, 0, 10), ("t2", 1, 3, None), ("t1", 1, 4, 5)]
    landing.add("chart_rows", *(chart_row(*row[:3], streams=row[3]) for row in rows))
    landing.add("track_responses", answer(track("t1", "a1", "a2")))
    genres = {"a1": ["Pop ", None], "a2": ["pop", "rap"]}
    landing.add(
        "artist_responses", *(answer({"id": a, "genres": genres[a]}) for a in genres)
    )
    rows = shares.genre_trends(spark, landing.path)
    assert values(
        rows, "chart_date", "genre", "entries", "streams", "share", "share_4w_ago"
    ) == [
        (week(0), "", 1, 10, 0.25, None),
        (week(0), "pop", 1, 30, 0.75, None),
        (week(0), "rap", 1, 30, 0.75, None),
        (week(3), "", 1, 0, None, None),
        (week(4), "pop", 1, 5, 1, 0.75),
        (week(4), "rap", 1, 5, 1, 0.75),
    ]


def test_release_age_band_boundaries(spark, landing):
    release_dates = [
        *(str(week(0) - age * DAY) for age in (-1, 0, 27, 28, 364, 365)),
        "2025",
        "2024-02-30",
        None,
    ]
    for rank, release_date in enumerate(release_dates, 1):
        landing.add("chart_rows", chart_row(f"t{rank}", rank, streams=1))
        landing.add(
            "track_responses",
            answer(track(f"t{rank}", album={"release_date": release_date})),
        )
    assert values(
        shares.release_age_mix(spark, landing.path), "age_band", "tracks", "share"
    ) == [
        ("catalog", 1, 1 / 9),
        ("new", 3, 3 / 9),
        ("recent", 2, 2 / 9),
        ("unknown", 2, 2 / 9),
        ("unreleased", 1, 1 / 9),
    ]


def test_audio_feature_averages_are_weighted_by_positive_streams_and_ignore_nulls(
    spark, landing
):
    rows = [(1, 30, 100), (2, 30, None), (3, 0, 999), (10, 10, 200), (11, None, 50)]
    landing.add(
        "chart_rows",
        *(chart_row(f"t{r}", r, streams=s) for r, s, _ in rows),
        chart_row("x", 12),
    )
    landing.add(
        "feature_responses",
        feature_batch(*({"id": f"t{r}", "tempo": t} for r, _, t in rows)),
    )
    feature_trends_df = shares.audio_feature_trends(spark, landing.path)
    assert values(feature_trends_df, "band", "entries", "with_features", "tempo") == [
        ("rest", 2, 1, None),
        ("top10", 4, 4, 125),
    ]


def test_correlation_requires_three_tracks_and_nonzero_variance(spark, landing):
    rows = [(1, 10, 1, 0.5), (2, 100, 1, None), (3, 1000, 4, 0.25), (4, 0, 99, 0.9)]
    landing.add(
        "chart_rows", *(chart_row(f"t{r}", r, streams=s) for r, s, _, _ in rows)
    )
    records = (
        {"id": f"t{r}", "tempo": t, "energy": e, "valence": 0.5} for r, _, t, e in rows
    )
    landing.add("feature_responses", feature_batch(*records))
    assert values(shares.feature_stream_correlation(spark, landing.path)) == [
        ("aa", "energy", 2, 0.375, None),
        ("aa", "tempo", 3, 2, approx(math.sqrt(3) / 2)),
        ("aa", "valence", 3, 0.5, None),
    ]


def test_heavy_hitter_threshold_is_inclusive(spark, landing):
    duplicate_report = play_report("a", 30, report_id=-1)
    other_reports = [
        play_report("b", 20, market=None),
        play_report("b", 10),
        play_report("b", -9),
        play_report("c", 29),
        play_report("d", 11),
    ]
    landing.add(
        "play_reports",
        duplicate_report,
        duplicate_report,
        *other_reports,
        play_report(None, 500),
    )
    heavy_hitters_df = shares.approx_heavy_tracks(spark, landing.path, min_share=0.3)
    assert values(heavy_hitters_df) == [
        (week(0), "a", 100, 30),
        (week(0), "b", 100, 30),
    ]


def test_collaborations_count_distinct_markets_per_artist_pair_across_lineups(
    spark, landing
):
    landing.add(
        "chart_rows", *(chart_row("t1", 5, 1, f"m{n}", streams=1) for n in range(130))
    )
    landing.add("chart_rows", chart_row("t2", 2, 0, "m0", streams=None))
    landing.add("chart_rows", chart_row("t3", 9, 2, "x", streams=7))
    documents = (
        track("t1", "b", "a", "b"),
        track("t2", "a", "b", "c", None),
        track("t3", "a", "b"),
    )
    landing.add(
        "track_responses", *map(answer, documents), answer(track("uncharted", "c", "d"))
    )
    assert values(network.artist_collaborations(spark, landing.path)) == [
        ("a", "b", 3, 131, 132, 137, 2, week(0)),
        ("a", "c", 1, 1, 1, 0, 2, week(0)),
        ("b", "c", 1, 1, 1, 0, 2, week(0)),
    ]


def test_recording_chart_sums_streams_by_isrc_and_breaks_ties_by_best_rank(
    spark, landing
):
    streams = {"top": 10, "second": 9, "r2": 6, "r1": 4, "unknown": None}
    landing.add(
        "chart_rows",
        *(chart_row(t, rank, streams=streams[t]) for rank, t in enumerate(streams, 1)),
    )
    isrcs = {"r1": "ab-1", "r2": "AB1", "top": "", "second": ""}
    landing.add(
        "track_responses",
        *(answer(track(t, external_ids={"isrc": isrcs[t]})) for t in isrcs),
    )
    assert values(
        network.recording_chart(spark, landing.path).drop("market", "chart_date")
    ) == [
        ("r1", 2, 3, 10, 2),
        ("second", 1, 2, 9, 3),
        ("top", 1, 1, 10, 1),
        ("unknown", 1, 5, 0, 4),
    ]
