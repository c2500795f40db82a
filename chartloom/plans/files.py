"""Jobs that enrich individual chart files directly, without waiting for them to be archived."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import utc_today
from chartloom.functions.variants import is_json_null
from chartloom.operators import enrichment
from chartloom.operators.joins import lookup_join
from chartloom.schemas import CHART_FIELDS, OTHER_FEATURES_COL
from chartloom.session import run_concurrently
from chartloom.sources import chart_files
from chartloom.sources.landing import DOWNLOADS_TABLE, LOOKUP_LOG_TABLES, LandingZone
from chartloom.storage.dated_table import DatePartitionedTable, collect_chart_dates
from chartloom.storage.folder import Folder
from chartloom.storage.workspace import materialize, resolve_output_folder

_LINE_KEY = ["file_id", "line_no"]
_FILE_KEY = ("market", "chart_date", "file_id")


def _replace_file_rows(folder: Folder, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Overwrite the stored rows for `files` with `rows`, and read them back."""
    table = DatePartitionedTable(folder, rows.schema, "json", placed=True)
    table.replace_charts(rows, files, "file_id")
    return lookup_join(
        table.read_whole(collect_chart_dates(files)), files, "file_id", "left_semi"
    )


def _build_line_report(
    lines: DataFrame, track_info: DataFrame, features: DataFrame, artists: DataFrame
) -> DataFrame:
    non_null_keys = F.map_keys(
        F.map_filter(OTHER_FEATURES_COL, lambda _, value: ~is_json_null(value))
    )
    extra_feature_names = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(non_null_keys)))
    )
    feature_stats = features.groupBy(_LINE_KEY).agg(
        *alias_columns(
            feature_rows=F.count("*"),
            extra_features=F.array_join(extra_feature_names, ","),
        )
    )
    artist_stats = artists.groupBy(_LINE_KEY).agg(
        *alias_columns(artist_rows=F.count("*"), artists_found=F.count("artist"))
    )
    resolved_tracks = track_info.select(
        "file_id", *alias_columns(uri="chart_uri", info_track_id="track_id")
    )
    return (
        lines.join(resolved_tracks, ["file_id", "uri"], "left")
        .join(feature_stats, _LINE_KEY, "left")
        .join(artist_stats, _LINE_KEY, "left")
        .select(
            *_LINE_KEY,
            "rank",
            "fetched_at",
            "info_track_id",
            "feature_rows",
            "artist_rows",
            "artists_found",
            "extra_features",
        )
        .fillna(0)
        .fillna("", "extra_features")
    )


def named_file_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: list[str] | str | None = None,
    name_suffix: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write track info, audio features and artists for the given chart files, regardless of date.

    `files` are paths or file names in the download folder, and all must exist. Alternatively,
    `name_suffix` selects all downloads with that suffix. If neither is set, each market's latest
    download is used. A rerun overwrites only the rows for the selected files. Artist rows from an
    undated file use `run_date` (default: today). Returns one row per valid line, summarizing the
    output written for it.
    """
    landing = LandingZone(spark, data_dir)
    output = resolve_output_folder(spark, out_dir) / "named_files"
    if files:
        selected_files = landing.named_files(files)
    elif name_suffix:
        selected_files = landing[DOWNLOADS_TABLE].filter(
            F.col("file_name").endswith(name_suffix)
        )
    else:
        selected_files = chart_files.newest_files(landing[DOWNLOADS_TABLE])
    selected_files = materialize(
        chart_files.describe_files(selected_files).drop("defect")
    )
    lines = materialize(
        chart_files.good_lines(selected_files).withColumnRenamed(
            "date_text", "fetched_at"
        )
    )
    dated_lines = lines.replace("", str(run_date or utc_today()), "fetched_at")
    steps = enrichment.build_enrichments(
        *(landing[table_name] for table_name in LOOKUP_LOG_TABLES)
    )
    enriched_dfs = {
        "track_info": steps["track_info"].apply(lines, _FILE_KEY),
        "chart_features": steps["chart_features"].apply(lines, (*_FILE_KEY, "line_no")),
        "chart_artists": steps["chart_artists"].apply(
            dated_lines, (*_FILE_KEY, "line_no")
        ),
    }
    write_tasks = (
        partial(_replace_file_rows, output / name, df, selected_files)
        for name, df in enriched_dfs.items()
    )
    return _build_line_report(dated_lines, *run_concurrently(spark, *write_tasks))


def latest_snapshot_artists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the credited artists in each market's latest download as JSON Lines per chart date.

    The files embed each artist document, excluding images. The returned rows omit the document.
    """
    landing = LandingZone(spark, data_dir)
    latest_files = materialize(chart_files.newest_files(landing[DOWNLOADS_TABLE]))
    lines = chart_files.good_lines(latest_files).withColumnRenamed(
        "date_text", "fetched_at"
    )
    artist_enrichment = enrichment.build_artist_enrichment(
        landing["track_responses"], landing["artist_responses"]
    )
    folder = resolve_output_folder(spark, out_dir) / "latest_snapshot_artists"
    return _replace_file_rows(
        folder, artist_enrichment.apply(lines, (*_FILE_KEY, "line_no")), latest_files
    ).select(
        "market",
        "line_no",
        "file_id",
        "source_file",
        "fetched_at",
        *CHART_FIELDS,
        *enrichment.CREDIT_COLUMNS,
        *enrichment.CREDITED_ARTIST_COLUMNS,
    )
