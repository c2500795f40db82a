"""Reduce the chart archive to the grains used by reports.

The archive contains duplicate loads, and a track can be listed twice in one chart. An *entry* is a
track's best-ranked row in a chart. Both deduplication steps aggregate before the shuffle. After
that, rows per chart are bounded by the number of ranks, and rows per market and track by the
number of chart dates, so windows partitioned by either key are safe.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.dates import recent_chart_dates, utc_today
from chartloom.functions.ids import track_id
from chartloom.operators.grouping import earliest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import CHART_KEY, CHART_FIELDS, ENTRY_KEY, RANK_KEY

_NUMERIC_COLUMNS = [
    name for name, data_type in CHART_FIELDS.items() if data_type != "string"
]


def deduplicate_chart_rows(chart_rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per market, date and rank, including the given extra `columns`."""
    return chart_rows.select(*dict.fromkeys((*RANK_KEY, *columns))).distinct()


def with_track_id(chart_rows: DataFrame) -> DataFrame:
    """Add a `track_id` column parsed from `uri`. The id may be null or empty."""
    return chart_rows.withColumn("track_id", track_id("uri"))


def filter_track_rows(chart_rows: DataFrame) -> DataFrame:
    """Add `track_id` and keep the rows that have one. Duplicates are not removed."""
    # Produce the id from a generator and make it non-nullable. Otherwise every filter on it, and
    # every null check added by a downstream join, would parse the uri again.
    parsed_id = F.explode(F.array(F.coalesce(track_id("uri"), F.lit(""))))
    return chart_rows.withColumn("track_id", parsed_id).filter("track_id != ''")


def get_candidate_entries(chart_rows: DataFrame, *text_columns: str) -> DataFrame:
    """Return track rows before deduplication, with the same columns as `get_chart_entries`."""
    return filter_track_rows(chart_rows).select(
        *ENTRY_KEY, *_NUMERIC_COLUMNS, *text_columns
    )


def get_chart_entries(chart_rows: DataFrame, *text_columns: str) -> DataFrame:
    """Return the best-ranked row per market, date and track, with its metrics and `text_columns`."""
    return earliest_per_key(
        get_candidate_entries(chart_rows, *text_columns), ENTRY_KEY, "rank"
    )


def get_chart_calendar(chart_rows: DataFrame) -> DataFrame:
    """Return the distinct market and date pairs that have a chart."""
    return chart_rows.select(*CHART_KEY).distinct()


def filter_recent_weeks(
    chart_rows: DataFrame, as_of: date | None, weeks: int | None
) -> DataFrame:
    """Filter to the latest `weeks` chart dates up to `as_of`, or keep all rows if both are None.

    If only one is given, `weeks` defaults to 1 and `as_of` defaults to today.
    """
    if as_of is None and weeks is None:
        return chart_rows
    dates = recent_chart_dates(as_of or utc_today(), 1 if weeks is None else weeks)
    return chart_rows.filter(F.col("chart_date").isin(dates))


def upsert_charts(chart_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the archive, replacing whole charts by market and week."""
    unchanged_rows = lookup_join(
        chart_rows, get_chart_calendar(updates), CHART_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(updates)


def drop_superseded_rows(chart_rows: DataFrame) -> DataFrame:
    """Deduplicate rows and, in charts that have rows with `origin` 'file', keep only those."""
    from_file = F.col("origin") == "file"
    has_file = F.bool_or(from_file).over(Window.partitionBy(*CHART_KEY))
    flagged = chart_rows.distinct().withColumn("has_file", has_file)
    return flagged.filter(from_file | ~F.col("has_file")).drop("has_file")
