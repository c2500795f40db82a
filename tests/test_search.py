"""Tests for search pagination, run audit records, datasets and exports."""

import csv
import io
from datetime import datetime
from functools import partial

from chartloom.plans import search as jobs
from tests.compare import values
from tests.faults import read_json_lines, read_output_text
from tests.landing import BOM, answer, chart_row, search_page, search, track

RUN_TIME = datetime(2026, 1, 10, 8, 30, 5)


def make_full_pages(
    search_id: int, total_items: int, page_size: int, failing: int | None = None
) -> list[dict]:
    return [
        search_page(
            search_id,
            offset,
            [
                {"id": f"i{n}"}
                for n in range(offset, min(offset + page_size, total_items))
            ],
            more=offset + page_size < total_items,
            status=500 if offset == failing else 200,
        )
        for offset in range(0, total_items, page_size)
    ]


def test_offset_paging_truncates_at_limit_and_link_paging_keeps_whole_pages(
    spark, landing
):
    # (total items, page size, max items, failing offset, offset-paging count, link-paging count)
    cases = [
        (230, 50, 120, None, 120, 150),
        (70, 50, 200, None, 70, 70),
        (230, 50, 200, 50, 50, 50),
        (1050, 50, 2000, None, 1000, 1050),
        (1050, 30, 2000, None, 1020, 1050),
    ]
    for search_id, (total_items, page_size, max_items, failing, _, _) in enumerate(
        cases
    ):
        landing.add(
            "search_requests",
            search(search_id, batch_size=page_size, max_items=max_items),
        )
        landing.add(
            "search_responses",
            *make_full_pages(search_id, total_items, page_size, failing),
        )
    for job, expected_index in (
        (jobs.search_offset_paging, 4),
        (jobs.search_link_paging, 5),
    ):
        counts_df = job(spark, landing.path).groupBy("search_id").count()
        assert values(counts_df) == [
            (search_id, case[expected_index]) for search_id, case in enumerate(cases)
        ]


def test_run_audit_counts_attempts_up_to_first_success(spark, landing):
    landing.add("search_requests", search(1, batch_size=1), search(2), search(3))
    landing.add(
        "search_responses",
        *(
            search_page(1, 0, [None], more=True, total=9, status=status)
            for status in (429, 200, 503)
        ),
        *(
            search_page(1, 1, [{}], total=2, status=status)
            for status in (401, 500, 200)
        ),
        *(
            search_page(2, 0, [{}], status=status)
            for status in (429, 429, None, 502, 200)
        ),
    )
    audit_df = jobs.search_run_audit(spark, landing.path)
    columns = (
        "search_id",
        "batches",
        "retries",
        "errors",
        "total_collected",
        "total_available",
    )
    assert values(audit_df, *columns) == [
        (1, 2, 1, "2:HTTP 500", 2, 2),
        (2, 0, 2, "1:HTTP 502", 0, 0),
        (3, 0, 0, "", 0, 0),
    ]


def test_items_with_repeated_or_missing_id_count_as_duplicates(spark, landing):
    a, b, c = ({"id": item_id} for item_id in "abc")
    landing.add("search_requests", search(1), search(2))
    landing.add(
        "search_responses", search_page(2, 0, [b, c, {}]), search_page(1, 0, [a, b, a])
    )
    stats_df = jobs.search_dedup_stats(spark, landing.path)
    assert values(stats_df, "search_id", "new_items", "duplicates", "unique_total") == [
        (1, 2, 1, 2),
        (2, 1, 2, 3),
    ]


def test_csv_export_round_trips_through_standard_csv_reader(spark, landing, out):
    names = ['A "B", C', " padded ", "夜曲", "two\r\nlines", "back\\slash", "", None]
    landing.add("search_requests", search(1))
    landing.add(
        "search_responses",
        search_page(1, 0, [*({"name": name} for name in names), None, {}]),
    )
    exported_df = jobs.search_tracks_export(spark, landing.path, out, RUN_TIME)
    assert values(exported_df, "position", "track_name") == [*enumerate(names), (8, "")]
    text = read_output_text(out / "tracks_20260110_083005")
    assert text.startswith(f"{BOM}search_id,position,track_id,")
    rows = csv.DictReader(io.StringIO(text, newline=""))
    assert [row["track_name"] for row in rows] == [*names[:-1], "", ""]


def test_dataset_export_keeps_first_occurrence_per_collection(spark, landing, out):
    landing.add("search_requests", search(1), search(2), search(3, collection_id=2))
    pages = (
        search_page(search_id, 0, [track("t1", name=f"from {search_id}")])
        for search_id in (3, 2, 1)
    )
    landing.add("search_responses", *pages)
    datasets_df = jobs.search_dataset_export(spark, landing.path, out, RUN_TIME)
    assert values(datasets_df, "collection_id", "track_name") == [
        (1, "from 1"),
        (2, "from 3"),
    ]
    text = read_output_text(out / "datasets_20260110_083005" / "collection_id=2")
    assert text.startswith(f"{BOM}track_id,") and "from 3" in text


def test_raw_export_preserves_full_documents(spark, landing, out):
    items = [track("t1", "a1", name="Đêm", unheard_of={"x": [None, 1]}), None]
    landing.add("search_requests", search(1), search(2))
    landing.add("search_responses", search_page(1, 0, items))
    jobs.search_raw_export(spark, landing.path, out, RUN_TIME)
    assert [
        line["item"] for line in read_json_lines(out / "items_20260110_083005")
    ] == items
    assert "Đêm" in read_output_text(out / "items_20260110_083005")
    records = read_json_lines(out / "run_records_20260110_083005")
    assert {record["search_id"]: record["total_collected"] for record in records} == {
        1: 2,
        2: 0,
    }


def test_catalog_filter_matches_only_contiguous_substrings_even_in_long_names(
    spark, landing
):
    other_market_row = chart_row("t3", 1, market="bb")
    landing.add("chart_rows", chart_row("t1", 1), chart_row("t2", 2), other_market_row)
    names = {"t1": "é" * 200_000 + " ABCD", "t2": "abc bcd", "t3": "abcd"}
    landing.add(
        "track_responses",
        *(answer(track(track_id, name=name)) for track_id, name in names.items()),
    )
    landing.add(
        "search_requests", search(1, track="abcd"), search(2, track="Abcd"), search(3)
    )
    assert values(jobs.catalog_filter(spark, landing.path), "search_id", "item_id") == [
        (1, "t1"),
        (2, "t1"),
        (3, "t1"),
        (3, "t2"),
    ]


def test_paging_handles_very_large_result_sets(spark, landing):
    landing.add("search_requests", search(1, max_items=10**6), search(2, max_items=60))
    rate_limited_page = search_page(1, 21_000, [], status=429)
    landing.add(
        "search_responses",
        rate_limited_page,
        *make_full_pages(1, 30_000, 50, failing=25_000),
    )
    landing.add("search_responses", *make_full_pages(2, 500, 50))
    exported_df = jobs.search_raw_export(spark, landing.path)
    assert values(exported_df, "search_id", "position", "item_id") == [
        (search_id, position, f"i{position}")
        for search_id, count in ((1, 25_000), (2, 100))
        for position in range(count)
    ]
    audit_df = jobs.search_run_audit(spark, landing.path)
    assert values(audit_df, "batches", "retries", "errors") == [
        (2, 0, ""),
        (500, 1, "501:HTTP 500"),
    ]


def test_run_audit_ignores_unreachable_offsets_and_is_lazy(spark, landing):
    landing.add("search_requests", search(1))
    landing.add("search_responses", *make_full_pages(1, 120, 50))
    landing.add(
        "search_responses",
        search_page(1, 10**9, [{}]),
        search_page(99, 10**9, [], status=500),
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_count_before = scheduler.numTotalJobs()
    audit_df = jobs.search_run_audit(spark, landing.path)
    assert scheduler.numTotalJobs() == job_count_before
    assert values(audit_df, "batches", "total_collected") == [(3, 120)]


def test_malformed_item_does_not_affect_page_and_export_matches_run_record(
    spark, landing, out
):
    landing.add("search_requests", search(1))
    landing.add("search_responses", search_page(1, 0, [{"id": "a"}, 7, {"id": "b"}]))
    for job in (
        jobs.search_link_paging,
        partial(jobs.search_raw_export, out_dir=out, run_time=RUN_TIME),
    ):
        assert values(job(spark, landing.path), "position", "item_id") == [
            (0, "a"),
            (1, None),
            (2, "b"),
        ]
    (record,) = read_json_lines(out / "run_records_20260110_083005")
    assert (record["batches"], record["total_collected"]) == (1, 3)
