"""Jobs that join the charts to track, artist and audio-feature lookups.

The export and mart jobs process the full archive by default. If `weeks` or `as_of` is set, they
process only the latest `weeks` chart dates (default: 1) up to `as_of` (default: today). In both
cases they return the full stored output.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators import enrichment, marts
from chartloom.operators.archive import get_chart_entries, filter_recent_weeks
from chartloom.operators.joins import lookup_join
from chartloom.operators.name_matching import match_artist_names
from chartloom.schemas import ENTRY_KEY
from chartloom.sources.landing import LandingZone
from chartloom.sources.responses import tracks_with_artist_ids
from chartloom.storage.dated_table import (
    DatePartitionedTable,
    collect_chart_dates,
    save_by_date,
)
from chartloom.storage.folder import Folder, with_isolated_append
from chartloom.storage.workspace import materialize, resolve_output_folder

_SAVED_TRACK_INFO_SCHEMA = (
    "request_id string, saved_in_run int, seq bigint, track_id string, uri string, "
    "duration_ms bigint, explicit boolean, isrc string, album_type string, "
    "album_release_date string, album_name string"
)


def _load_track_profiles(landing: LandingZone) -> DataFrame:
    return marts.track_profiles(
        landing["track_responses"],
        landing["artist_responses"],
        landing["feature_responses"],
    )


def chart_artists_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
) -> DataFrame:
    """Export chart rows with their credited artists as JSON Lines, partitioned by chart date.

    The files embed each full artist document, excluding images. The returned rows are read back
    from the files with the embedded document dropped.
    """
    landing = LandingZone(spark, data_dir)
    charts = filter_recent_weeks(landing["chart_rows"], as_of, weeks)
    artist_enrichment = enrichment.build_artist_enrichment(
        landing["track_responses"], landing["artist_responses"]
    )
    folder = resolve_output_folder(spark, out_dir) / "chart_artists"
    return save_by_date(
        artist_enrichment.apply(charts), folder, charts, "json", placed=True
    ).drop("artist")


def track_info_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
) -> DataFrame:
    """Export each chart's track metadata as JSON Lines, partitioned by chart date.

    Writes one row per chart and distinct URI with at least one successful lookup. Responses are
    joined on the requested id, so a relinked track appears under its new id.
    """
    landing = LandingZone(spark, data_dir)
    charts = filter_recent_weeks(landing["chart_rows"], as_of, weeks)
    track_info = enrichment.build_track_enrichment(landing["track_responses"]).apply(
        charts
    )
    folder = resolve_output_folder(spark, out_dir) / "track_info"
    return save_by_date(track_info, folder, charts, "json", placed=True)


def _find_pending_chart_rows(
    table: DatePartitionedTable, charts: DataFrame, step: enrichment.Enrichment
) -> DataFrame:
    """Return candidate chart rows to append, comparing only keys to find the affected dates."""
    keyed_charts = charts.withColumn("track_id", step.chart_key)
    unwritten_keys = table.unwritten(keyed_charts.select(*ENTRY_KEY), ENTRY_KEY)
    if not table.dates():
        return charts
    lookup_ids = step.lookup.select(F.col(step.lookup_key).alias("track_id"))
    pending_keys = materialize(
        lookup_join(unwritten_keys, lookup_ids, "track_id", "left_semi")
    )
    candidate_rows = keyed_charts.filter(
        F.col("chart_date").isin(collect_chart_dates(pending_keys))
    )
    return lookup_join(candidate_rows, pending_keys, ENTRY_KEY, "left_semi")


def chart_features_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
    passes: int = 1,
) -> DataFrame:
    """Append chart rows with their audio features as JSON Lines, partitioned by chart date.

    Existing (market, week, track) keys are skipped. Feature fields not declared in the schema are
    written to the files but omitted from the result. Additional `passes` re-read the landing
    folder and append only the data that arrived during earlier passes.
    """
    landing = LandingZone(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir) / "chart_features"
    for _ in range(max(passes, 1)):
        charts = filter_recent_weeks(landing["chart_rows"], as_of, weeks)
        feature_enrichment = enrichment.build_feature_enrichment(
            landing["feature_responses"]
        )
        table = DatePartitionedTable(
            folder,
            feature_enrichment.apply(charts.limit(0)).schema,
            "json",
            placed=True,
        )
        table.append(
            feature_enrichment.apply(
                _find_pending_chart_rows(table, charts, feature_enrichment)
            ),
            ENTRY_KEY,
        )
    return table.read()


def _count_completed_runs(table: Folder) -> int:
    return len((table / "_runs").names())


def save_missing_track_info(
    chart_rows: DataFrame, track_responses: DataFrame, table: Folder
) -> None:
    """Append track metadata for ids missing from `table`, as one run of a resumable enrichment.

    Each id has a single row and files are committed atomically, so an interrupted run causes no
    data loss or duplicates.
    """
    existing_rows = table.create().read(_SAVED_TRACK_INFO_SCHEMA)
    run_number = _count_completed_runs(table) + 1
    missing_rows = enrichment.find_unsaved_track_info(
        chart_rows, track_responses, existing_rows
    )
    new_rows = missing_rows.withColumn("saved_in_run", F.lit(run_number)).select(
        *existing_rows.columns
    )
    with_isolated_append(new_rows.write).parquet(table.path)
    (table / "_runs").mark(str(run_number))


def track_info_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_at: datetime | None = None,
) -> DataFrame:
    """Load track metadata incrementally, looking up only the ids that are not yet saved.

    If `first_run_at` is set, a new table is first seeded with data that landed before that time.
    """
    landing = LandingZone(spark, data_dir)
    charts = landing["chart_rows"]
    lookups = landing["track_responses"]
    table = resolve_output_folder(spark, out_dir) / "saved_track_info"
    if first_run_at and not _count_completed_runs(table):
        save_missing_track_info(
            charts.filter(F.col("landed_at") < first_run_at),
            lookups.filter(F.col("received_at") < first_run_at),
            table,
        )
    save_missing_track_info(charts, lookups, table)
    return table.read(_SAVED_TRACK_INFO_SCHEMA)


def feature_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chart's track ids into batches of five for the audio-feature API.

    Ids stay in rank order and are not deduplicated, so concatenating a chart's batches reproduces
    its full track list.
    """
    return enrichment.build_feature_requests(LandingZone(spark, data_dir)["chart_rows"])


def missing_feature_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pending audio-feature requests, top tracks first in case the API quota runs out."""
    landing = LandingZone(spark, data_dir)
    batches = enrichment.build_missing_feature_requests(
        landing["chart_rows"], landing["feature_responses"]
    )
    return resolve_output_folder(spark, out_dir).save("feature_work_list", batches)


def track_week_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
) -> DataFrame:
    """Write one denormalized row per market, week and track with metadata, artists and features.

    This is the main table for analysis. Artists are aggregated per track before the join to avoid
    fan-out, so stream totals match the source charts exactly.
    """
    landing = LandingZone(spark, data_dir)
    charts = filter_recent_weeks(landing["chart_rows"], as_of, weeks)
    mart = marts.track_weeks(charts, _load_track_profiles(landing))
    folder = resolve_output_folder(spark, out_dir) / "track_week_mart"
    return save_by_date(mart, folder, charts, placed=True)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each chart's coverage of track, artist and audio-feature data.

    Returns one row per chart. `complete_share` is weighted by streams, because one missing hit
    distorts a report more than many missing low-ranked tracks.
    """
    landing = LandingZone(spark, data_dir)
    entries = get_chart_entries(landing["chart_rows"])
    return marts.coverage(
        entries, _load_track_profiles(landing), landing["track_responses"]
    )


def artist_followers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each chart entry to its lead artist's point-in-time metrics.

    Current follower counts already reflect a hit's success. Using only lookups received by the
    chart date avoids look-ahead bias in analyses and models.
    """
    landing = LandingZone(spark, data_dir)
    entries = marts.with_lead_artist_as_of(
        get_chart_entries(landing["chart_rows"]).select(*ENTRY_KEY),
        tracks_with_artist_ids(landing["track_responses"]),
        landing["artist_responses"],
    )
    metric_cols = ("known_at", "followers", "popularity", "followers_4w_ago")
    return entries.select(*ENTRY_KEY, "artist_id", *metric_cols)


def artist_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match artists by display name for chart rows that have no track document.

    Returns one row per such chart row and artist name, with the artist id (if matched), the match
    method and the number of artists sharing that name.
    """
    landing = LandingZone(spark, data_dir)
    return match_artist_names(
        landing["chart_rows"], landing["track_responses"], landing["artist_responses"]
    )
