"""Tests for parsing API responses. The malformed bodies here are synthetic."""

from chartloom.plans.catalog import (
    audio_feature_rows,
    lookup_manifest,
    lookup_rejects,
    track_catalog_upsert,
)
from chartloom.plans.enrichment import chart_artists_export
from tests.compare import values
from tests.landing import answer, chart_row, feature_batch, track

MALFORMED_BODIES = [
    '{"id":"a"',
    '{"id":"a","artists":[',
    '{"id":"a"} x',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"}]',
    '{"id":"a"},{"id":"b"}',
    "{'id':'a'}",
    '{"id":"a",}',
    '{"id":"a","x":NaN}',
    '[{"id":"a"}]',
    "null",
    '"id"',
    "",
    None,
]


def test_quarantines_bodies_that_are_not_a_single_valid_json_object(
    spark, landing, out
):
    landing.add(
        "track_responses",
        *({"request_id": "a", "body": body} for body in MALFORMED_BODIES)
    )
    rejects_df = lookup_rejects(spark, landing.path, out)
    assert values(rejects_df, "reason", "recovered") == [("unreadable", False)] * len(
        MALFORMED_BODIES
    )
    quarantine_df = spark.read.parquet(str(out / "lookup_quarantine"))
    assert set(values(quarantine_df, "body")) == set(MALFORMED_BODIES)


def test_type_mismatch_nulls_field_without_dropping_record(spark, landing):
    landing.add(
        "track_responses", answer({"popularity": "high", "id": "t1", "name": "Song"})
    )
    catalog_df = track_catalog_upsert(spark, landing.path)
    assert values(catalog_df, "track_id", "track_name", "popularity") == [
        ("t1", "Song", None)
    ]


def test_work_list_contains_only_ids_pending_fetch(spark, landing, out):
    track_ids = ("known", "gone", "moved", "throttled")
    landing.add(
        "chart_rows",
        *(chart_row(track_id, rank) for rank, track_id in enumerate(track_ids, 1))
    )
    landing.add(
        "track_responses",
        answer(track("known", "a1")),
        answer(track("elsewhere", "a2"), request_id="moved"),
        {"request_id": "gone", "status": 404},
        {"request_id": "throttled", "status": 429},
    )
    assert dict(values(lookup_manifest(spark, landing.path, out), "id", "state")) == {
        **dict(zip(track_ids, ("resolved", "not_found", "relinked", "to_fetch"))),
        "a1": "to_fetch",
    }
    assert values(spark.read.parquet(str(out / "lookup_work_list")), "url") == [
        "https://api.music.example/v1/artists/a1",
        "https://api.music.example/v1/tracks/throttled",
    ]


def test_malformed_feature_element_does_not_affect_rest_of_batch(spark, landing):
    body = '{"audio_features": [{"id": "a", "tempo": "fast"}, 7, [], {"id": "b", "tempo": 90}]}'
    landing.add("feature_responses", feature_batch(body=body))
    features_df = audio_feature_rows(spark, landing.path)
    assert values(features_df, "feature_pos", "id", "tempo") == [
        (0, "a", None),
        (3, "b", 90),
    ]


def test_duplicate_json_key_resolves_to_last_value_across_jobs(spark, landing):
    landing.add("chart_rows", chart_row("t1", 1))
    landing.add("track_responses", answer(track("t1", "a1")))
    body = '{"id": "a1", "followers": {"total": 1, "total": 2}}'
    landing.add("artist_responses", {"request_id": "a1", "body": body})
    assert values(chart_artists_export(spark, landing.path), "artist_followers") == [2]
    assert lookup_rejects(spark, landing.path).isEmpty()
