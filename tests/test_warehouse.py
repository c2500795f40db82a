"""Hand-computed tests for file enrichment, backfills, the star schema and catalog consolidation."""

from datetime import date

import pytest

from chartloom.operators import star
from chartloom.plans.downloads import market_backfill_run
from chartloom.plans.files import latest_snapshot_artists, named_file_enrichment
from chartloom.plans.warehouse import (
    StarSchemaValidationError,
    catalog_consolidation,
    warehouse_star_build,
)
from chartloom.sources.landing import MissingInputError
from tests.compare import values
from tests.faults import read_json_lines
from tests.landing import (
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


def test_named_file_enrichment_takes_date_from_file_name_and_overwrites_per_file(
    spark, landing, out
):
    file_names = ["notes.csv", "top 2025-13-45.csv"]
    landing.add(
        "chart_files",
        *(chart_file(chart_line("t1", 1), file_name=name) for name in file_names)
    )
    landing.add("track_responses", answer(track("t1", "a1", "a2")))
    landing.add("artist_responses", answer({"id": "a1"}))
    landing.add(
        "feature_responses",
        feature_batch({"id": "t1", "mode": 1, "key": 0, "bars": None}),
    )
    report_df = named_file_enrichment(
        spark, landing.path, out, file_names, run_date=date(2030, 1, 1)
    )
    assert values(report_df.drop("file_id")) == [
        (2, 1, fetched_at, "t1", 1, 2, 1, "key,mode")
        for fetched_at in ("2025-13-45", "2030-01-01")
    ]
    output_dir = out / "named_files"
    assert {
        line["fetched_at"] for line in read_json_lines(output_dir / "track_info")
    } == {"", "2025-13-45"}

    landing.add("track_responses", answer(track("t1")))
    landing.add("feature_responses", feature_batch({"id": "t1", "mode": 2}))
    assert values(
        named_file_enrichment(spark, landing.path, out, file_names[:1]), "artist_rows"
    ) == [0]
    assert [
        line["source_file"] for line in read_json_lines(output_dir / "chart_artists")
    ] == file_names[1:] * 2
    assert sorted(
        line["mode"] for line in read_json_lines(output_dir / "chart_features")
    ) == [1, 2]
    with pytest.raises(MissingInputError, match="gone.csv"):
        named_file_enrichment(spark, landing.path, out, [*file_names, "gone.csv"])


@pytest.mark.parametrize("job", [named_file_enrichment, latest_snapshot_artists])
def test_latest_file_is_exported_with_embedded_artist_documents(
    spark, landing, out, job
):
    landing.add(
        "chart_files",
        chart_file(chart_line("old", 1)),
        chart_file(chart_line("t1", 1), week_no=1),
    )
    landing.add("track_responses", answer(track("t1", "a1")))
    landing.add("artist_responses", answer({"id": "a1", "name": "Sơn", "images": []}))
    assert values(job(spark, landing.path, out), "fetched_at") == ["2025-01-09"]
    embedded_artists = [
        line["artist"] for line in read_json_lines(out) if "artist" in line
    ]
    assert embedded_artists == [{"id": "a1", "name": "Sơn"}]


def test_backfill_loads_only_requested_weeks_missing_from_archive(spark, landing, out):
    landing.add("chart_rows", *[chart_row("t1", 1, streams=None)] * 2)
    lines = (chart_line("t1", 1, 5), chart_line("t2", 1, 50), chart_line("t3", 2, 7))
    landing.add(
        "chart_files", *(chart_file(*lines, week_no=n, file_id=n) for n in (0, 1, 5))
    )
    landing.add("chart_files", chart_file("junk", week_no=2))
    requests = [("aa", 3), ("aa", 1), ("AA", 1), ("aa", 0)]
    landing.add(
        "chart_requests",
        *({"market": m, "as_of": week(2), "weeks": n} for m, n in requests)
    )
    assert values(market_backfill_run(spark, landing.path, out)) == [
        ("AA", week(2), 1, "fetch", None, 0, 0),
        ("aa", week(0), 1, "kept", None, 1, 0),
        ("aa", week(1), 1, "loaded", 1, 2, 12),
        ("aa", week(2), 2, "fetch", None, 0, 0),
    ]
    assert values(spark.read.parquet(str(out / "backfill" / "coverage"))) == [
        ("AA", 0, 1),
        ("aa", 2, 3),
    ]
    assert spark.read.parquet(str(out / "backfill" / "chart_archive")).count() == 3


def test_fact_row_is_counted_once_per_dimension_member(spark, landing):
    rows = [("t1", 1, 0, "aa", 10), ("t1", 1, 1, "bb", 5)]
    rows += [("t2", 2, 1, "aa", 1), ("t3", 3, 1, "aa", None)]
    landing.add("chart_rows", *(chart_row(*row[:4], streams=row[4]) for row in rows))
    landing.add(
        "track_responses",
        answer(track("t1", "a1", "a1", name="One", album={"id": "r", "name": "Old"})),
        answer(track("t2", "a1", "a2", album={"id": "r", "name": "New"})),
        answer(track("uncharted", "a9", album={"id": "r", "name": "Newest"})),
    )
    landing.add("artist_responses", answer({"id": "a1", "name": "Ana"}))
    assert values(warehouse_star_build(spark, landing.path)) == [
        ("album", "r", "New", False, 3, 2, 2, week(0), 16),
        ("artist", "a1", "Ana", False, 3, 2, 2, week(0), 16),
        ("artist", "a2", None, True, 1, 1, 1, week(1), 1),
        ("track", "t1", "One", False, 2, 1, 2, week(0), 15),
        ("track", "t2", None, False, 1, 1, 1, week(1), 1),
        ("track", "t3", None, True, 1, 1, 1, week(1), 0),
    ]


def test_star_schema_validation_rejects_duplicate_and_orphaned_keys(
    spark, stocked, monkeypatch
):
    original_dimensions = star.dimensions

    def build_invalid_dimensions(*sources):
        dimensions = original_dimensions(*sources)
        return dimensions | {
            "artist": dimensions["artist"].limit(0),
            "track": dimensions["track"].union(dimensions["track"]),
        }

    monkeypatch.setattr(star, "dimensions", build_invalid_dimensions)
    with pytest.raises(
        StarSchemaValidationError,
        match="(?=.*track: repeated key': 3)(?=.*unknown artist_id': 1)",
    ):
        warehouse_star_build(spark, stocked.path)


def test_consolidation_prefers_whole_lookup_record_then_first_search_result(
    spark, landing, out
):
    landing.add("chart_rows", chart_row("t2", 1))
    landing.add(
        "track_responses",
        answer(track("t1", name="Old")),
        answer({"id": "t1", "x": None}),
    )
    landing.add(
        "artist_responses",
        answer({"id": "a1"}),
        answer({"id": "a2"}),
        answer({"id": ""}),
    )
    landing.add("search_requests", search(1), search(2))
    first_search_items = [
        track("t1", name="Searched"),
        None,
        track("t2", "a1", name="First"),
        track("t2"),
    ]
    landing.add(
        "search_responses",
        search_page(2, 0, [track("t2", "a2", popularity=9)]),
        search_page(1, 0, first_search_items),
    )
    assert values(catalog_consolidation(spark, landing.path, out)) == [
        ("artist", "a1", "lookup", None, None, None, 0, True),
        ("artist", "a2", "lookup", None, None, None, 0, False),
        ("track", "t1", "lookup", None, None, None, 1, False),
        ("track", "t2", "search", 1, "First", None, 3, True),
    ]
    stored_df = spark.read.parquet(str(out / "consolidated_catalog")).filter(
        "id = 't1'"
    )
    assert values(stored_df, "document") == ['{"id":"t1","x":null}']
