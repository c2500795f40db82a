"""Streaming jobs for chart files and chart rows."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import total
from chartloom.operators import enrichment
from chartloom.operators.archive import filter_track_rows
from chartloom.operators.grouping import earliest_per_key
from chartloom.schemas import MARKET_TRACK_KEY, CHART_KEY, ENTRY_KEY
from chartloom.session import run_concurrently
from chartloom.sources import chart_files
from chartloom.sources.landing import LandingZone
from chartloom.storage.workspace import materialize, resolve_output_folder
from chartloom.streaming.runner import run_available_batches, upsert_stream

_INGEST_COLUMNS = (
    "file_id",
    "line_no",
    "credit_pos",
    *CHART_KEY,
    "source_file",
    "rank",
    "track_id",
    "track_name",
    "streams",
    "artist_id",
    "artist_name_from_track",
    "track_found",
    "artist_found",
    "artist_followers",
)


def _parse_lines_with_credits(files: DataFrame, credits: DataFrame) -> DataFrame:
    lines = chart_files.good_lines(chart_files.usable_files(files))
    return enrichment.attach_credits(lines, credits).select(*_INGEST_COLUMNS)


def stream_chart_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich each new chart file with artist data exactly once, and quarantine invalid input.

    Incomplete downloads are ignored. Each micro-batch writes to its own output folder, which is
    overwritten if the batch is replayed.
    """
    landing = LandingZone(spark, data_dir)
    job_dir = resolve_output_folder(spark, out_dir) / "chart_ingest"
    credits = enrichment.credits_with_artists(
        landing["track_responses"], landing["artist_responses"]
    )
    # Materialized lazily by the first micro-batch, then reused by the rest.
    get_credits = cache(lambda: materialize(credits.drop("artist")))

    def write_batch(files: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: (job_dir / "rows").save(
                f"batch={batch_id}", _parse_lines_with_credits(files, get_credits())
            ),
            lambda: (job_dir / "quarantine").save(
                f"batch={batch_id}", chart_files.rejected_input(files)
            ),
        )

    is_complete = F.col("file_name").endswith(".csv")
    downloads = landing.stream("chart_files", files_per_batch).filter(is_complete)
    run_available_batches(downloads, job_dir, write_batch)
    schema = _parse_lines_with_credits(downloads, credits).schema
    return (job_dir / "rows").create().read(schema).select(*_INGEST_COLUMNS)


def _aggregate_standings(weeks: DataFrame) -> DataFrame:
    """Aggregate to one row per market and track, with at most one `history` entry per chart date."""
    return (
        earliest_per_key(weeks.select(*ENTRY_KEY, "rank", "streams"), ENTRY_KEY, "rank")
        .groupBy(*MARKET_TRACK_KEY)
        .agg(
            *alias_columns(
                first_date=F.min("chart_date"),
                last_date=F.max("chart_date"),
                weeks=F.count("*"),
                best_rank=F.min("rank"),
                latest_rank=F.max_by("rank", "chart_date"),
                total_streams=total("streams"),
                history=F.collect_list(F.struct("chart_date", "rank", "streams")),
            )
        )
    )


def _merge_standings(standings: DataFrame) -> DataFrame:
    return _aggregate_standings(
        standings.select(*MARKET_TRACK_KEY, F.inline("history"))
    )


def stream_track_standing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each track's standing per market from chart rows that may arrive out of order.

    Each standing stores its weekly history, so a reloaded or better-ranked row for an existing week
    corrects the totals instead of being double-counted.
    """
    rows = filter_track_rows(
        LandingZone(spark, data_dir).stream("chart_rows", files_per_batch)
    )
    weekly_entries = rows.select(*ENTRY_KEY, "rank", "streams")
    job_dir = resolve_output_folder(spark, out_dir) / "track_standing"
    return upsert_stream(
        weekly_entries, job_dir, _aggregate_standings, _merge_standings
    ).drop("history")
