"""Tests for resolving artist display names to artist IDs."""

from pyspark.sql import functions as F

from chartloom.operators.name_matching import match_artist_names
from chartloom.plans.enrichment import artist_name_matching
from chartloom.sources.landing import LandingZone
from chartloom.sources.responses import track_credits
from tests.compare import values
from tests.landing import answer, chart_row, track


def test_handles_commas_spelling_variants_and_ambiguous_or_unknown_names(
    spark, landing
):
    names = {
        "band": "Rock, Paper, Scissors",
        "duo": "Salt, Rock",
        "salt": "Salt",
        "son": "Sơn Tùng",
        "famous": "Twin",
        "local": "Twin",
    }
    followers = {"famous": {"total": 1000}}
    artists = (
        {
            "id": artist_id,
            "name": names[artist_id],
            "followers": followers.get(artist_id),
        }
        for artist_id in names
    )
    landing.add("artist_responses", *map(answer, artists))
    tracks = (track("t1", "local", "guest"), track("t2", "famous"))
    landing.add("track_responses", *map(answer, tracks))
    landing.add(
        "chart_rows",
        chart_row("t1", 1, artist_names="Salt"),
        *[chart_row("lost", 2, artist_names="Salt, Rock, Paper, Scissors")] * 2,
        chart_row(None, 3, artist_names="son  TUNG, Nobody, Name guest"),
        chart_row("lost", 4, artist_names="Twin"),
        chart_row("lost", 5, artist_names="Twin", market="bb"),
        chart_row("lost", 6, artist_names=None),
        chart_row("lost", 7, artist_names=" "),
    )
    matched_df = artist_name_matching(spark, landing.path)
    assert values(
        matched_df, "rank", "name_pos", "artist_id", "match", "candidates"
    ) == [
        (2, 0, "salt", "exact", 1),
        (2, 1, "band", "exact", 1),
        (3, 0, "son", "folded", 1),
        (3, 1, None, "unmatched", 0),
        (3, 2, "guest", "exact", 1),
        (4, 0, "local", "exact", 2),
        (5, 0, "famous", "exact", 2),
    ]


def test_recovers_held_out_artist_credits(spark, sample):
    landing_zone = LandingZone(spark, sample)
    responses_df = landing_zone["track_responses"]
    is_held_out = F.crc32("request_id") % 4 == 0
    remaining_df = responses_df.filter(~is_held_out)
    matched_df = match_artist_names(
        landing_zone["chart_rows"], remaining_df, landing_zone["artist_responses"]
    )
    predicted = set(values(matched_df, "track_id", "artist_id"))
    expected = set(values(track_credits(responses_df.filter(is_held_out))))
    common_ids = {track_id for track_id, _ in predicted} & {
        track_id for track_id, _ in expected
    }
    predicted = {
        (track_id, artist_id)
        for track_id, artist_id in predicted
        if track_id in common_ids and artist_id
    }
    expected = {
        (track_id, artist_id)
        for track_id, artist_id in expected
        if track_id in common_ids
    }
    assert len(common_ids) > 100
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))
