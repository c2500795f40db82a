"""Tests for column expressions against hand-computed values and plain Python equivalents."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from chartloom.functions import dates, ids, measures, text
from chartloom.functions.variants import field_or_default


def apply_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn("value")).collect())


def test_track_id_parses_uris_and_urls_and_preserves_other_text(spark):
    expected = {
        "music:track:t1": "t1",
        "\tmusic:track:t1 ": "t1",
        "music:track:t1 \u3000": "t1",
        "music:track:a:b": "b",
        "music:track: t1": " t1",
        "music:track:": "",
        "https://open.music.example/track/t2?si=a/b": "t2",
        "https://open.music.example/track/t2/share?to=a": "t2",
        "open.music.example/track/x?next=/track/t3": "t3",
        "music:album:x": "music:album:x",
        "MUSIC:track:x": "MUSIC:track:x",
        "  ": "",
        None: None,
    }
    assert apply_column_function(spark, ids.track_id, expected) == expected


def test_uri_tail_does_not_trim_whitespace_or_parse_urls(spark):
    expected = {
        "music:album:x ": "x ",
        "https://host/track/t": "//host/track/t",
        "t": "t",
    }
    assert apply_column_function(spark, ids.uri_tail, expected) == expected


def test_file_market_parses_only_completed_download_filenames(spark):
    expected = {
        "regional-vn2-weekly-2025-01-02 (1).csv": "vn2",
        "regional-vn-weekly-.csv": "vn",
        "regional-vn-weekly-2025-01-02.csv.crdownload": None,
        "regional-vn-weekly-2025-01-02.csv\n": None,
        "regional-VN-weekly-2025-01-02.csv": None,
    }
    assert apply_column_function(spark, ids.file_market, expected) == expected


def test_previous_and_next_chart_dates_match_only_on_thursdays(spark):
    days = [date(2023, 12, 27) + timedelta(days=offset) for offset in range(15)]
    prev_dates = apply_column_function(spark, dates.latest_chart_date, days, "date")
    next_dates = apply_column_function(spark, dates.chart_date_of, days, "date")
    for day in days:
        assert prev_dates[day].weekday() == next_dates[day].weekday() == 3
        assert prev_dates[day] <= day <= next_dates[day]
        assert (next_dates[day] - prev_dates[day]).days == (
            0 if day.weekday() == 3 else 7
        )
        assert dates.recent_chart_dates(day, 2) == [
            prev_dates[day],
            prev_dates[day] - timedelta(weeks=1),
        ]
        assert (
            dates.recent_chart_dates(day, 0) == dates.recent_chart_dates(day, -1) == []
        )


def test_release_day_completes_partial_dates_and_rejects_invalid_dates(spark):
    expected = {
        "2024": date(2024, 1, 1),
        "2024-05": date(2024, 5, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ("2023-02-29", "2024-5-1", "2024-13", "0000", "2024-05-01 ", "", None)
        ),
    }
    assert apply_column_function(spark, dates.release_day, expected) == expected


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 6, 30, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    row = (
        spark.range(1)
        .select(*(dates.to_utc_date(F.lit(ts)) for ts in timestamps))
        .first()
    )
    assert list(row) == [ts.date() for ts in timestamps]


def test_duration_seconds_matches_python_rounding_on_ties(spark):
    durations_ms = [*range(-150, 600_000, 50), 2**40 + 24]
    expected = {ms: round(ms / 1000, 1) for ms in durations_ms} | {None: None}
    assert (
        apply_column_function(spark, measures.duration_seconds, expected, "bigint")
        == expected
    )


def test_folded_name_normalizes_case_accents_and_whitespace(spark):
    spellings = ("Sơn Tùng", " SON  TUNG", "Sơn Tùng")
    assert set(apply_column_function(spark, text.folded_name, spellings).values()) == {
        "son tung"
    }


def test_field_or_default_fills_missing_fields_but_preserves_nulls(spark):
    missing_field_docs = ('{"a":{}}', '{"a":null}', "{}")
    expected = {'{"a":{"n":3}}': 3, '{"a":{"n":null}}': None} | dict.fromkeys(
        missing_field_docs, 0
    )

    def extract_field(col_name):
        return field_or_default(f"parse_json({col_name})", "a.n", "int")

    assert apply_column_function(spark, extract_field, expected) == expected
