"""Chart rankings computed from raw play reports, across markets, and by recording."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import chart_date_of, lag_by_days, chart_date_window
from chartloom.functions.measures import (
    HIT_RANK_THRESHOLD,
    safe_corr,
    coalesce_zero,
    total,
)
from chartloom.operators.grouping import top_n_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import NO_PREVIOUS_RANK, MARKET_TRACK_KEY, CHART_KEY, ENTRY_KEY

CHART_SIZE = 200


def with_chart_history(
    entries: DataFrame, peak_col: str, previous_col: str, weeks_col: str
) -> DataFrame:
    """Add columns for a track's peak rank to date, previous week's rank and weeks on chart."""
    previous_rank = F.coalesce(
        lag_by_days("rank", 7, *MARKET_TRACK_KEY), F.lit(NO_PREVIOUS_RANK)
    )
    history_window = chart_date_window(*MARKET_TRACK_KEY)
    return entries.withColumns(
        {
            peak_col: F.min("rank").over(history_window),
            previous_col: previous_rank,
            weeks_col: F.row_number().over(history_window),
        }
    )


def clean_play_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate play reports, add `chart_date` and drop rows with a null `played_on` or `columns` value.

    Reports with the same id are exact duplicates, so a plain distinct is enough and allows partial
    aggregation before the shuffle.
    """
    dated_reports = reports.withColumn("chart_date", chart_date_of("played_on"))
    for name in ("played_on", *columns):
        dated_reports = dated_reports.filter(F.col(name).isNotNull())
    return dated_reports.select("report_id", "chart_date", *columns).distinct()


def compile_charts(reports: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Rank each market's weekly top `size` tracks by plays and add the chart history columns."""
    totals = (
        clean_play_reports(reports, "market", "track_id", "plays")
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("plays").alias("streams"))
        .filter(F.col("streams") > 0)
    )
    ranked = top_n_per_key(
        totals, CHART_KEY, [F.desc("streams"), "track_id"], size, "rank"
    )
    return with_chart_history(
        ranked.select(*ENTRY_KEY, "rank", "streams"),
        "peak_rank",
        "previous_rank",
        "weeks_on_chart",
    )


def compare_charts(published: DataFrame, compiled: DataFrame) -> DataFrame:
    """Compute track overlap and rank correlation for each market and week present in both inputs."""
    ranks = published.select(*ENTRY_KEY, F.col("rank").alias("published")).join(
        compiled.select(*ENTRY_KEY, F.col("rank").alias("compiled")),
        list(ENTRY_KEY),
        "full",
    )
    in_both = F.isnotnull("published") & F.isnotnull("compiled")
    shared_rank_cols = {
        f"{side}_place": F.when(
            in_both,
            F.count_if(in_both).over(Window.partitionBy(*CHART_KEY).orderBy(side)),
        )
        for side in ("published", "compiled")
    }
    agg_exprs = alias_columns(
        published_tracks=F.count("published"),
        compiled_tracks=F.count("compiled"),
        shared=F.count_if(in_both),
        shared_top10=F.count_if(
            in_both & (F.greatest("published", "compiled") <= HIT_RANK_THRESHOLD)
        ),
        rank_correlation=safe_corr(*shared_rank_cols),
    )
    chart_stats = (
        ranks.withColumns(shared_rank_cols).groupBy(*CHART_KEY).agg(*agg_exprs)
    )
    return chart_stats.filter("published_tracks > 0 AND compiled_tracks > 0")


def rank_recordings(entries: DataFrame, recording_groups: DataFrame) -> DataFrame:
    """Re-rank each chart after aggregating the track ids that share a `group_id`."""
    agg_exprs = alias_columns(
        tracks=F.count("*"), best_rank=F.min("rank"), streams=total("streams")
    )
    rank_window = Window.partitionBy(*CHART_KEY).orderBy(F.desc("streams"), "best_rank")
    return (
        lookup_join(entries, recording_groups.filter("group_size > 1"), "track_id")
        .groupBy(*CHART_KEY, F.coalesce("group_id", "track_id").alias("group_id"))
        .agg(*agg_exprs)
        .withColumn("recording_rank", F.row_number().over(rank_window))
    )


def combine_markets(entries: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Build a global weekly chart of the top `size` tracks by streams across all markets."""
    top_market_sort_key = F.struct(
        F.col("streams").isNull(), -coalesce_zero("streams"), "market"
    )
    totals = entries.groupBy("track_id", "chart_date").agg(
        *alias_columns(
            streams=total("streams"),
            markets=F.count("*"),
            number_ones=F.count_if(F.col("rank") == 1),
            top_market=F.min_by("market", top_market_sort_key),
        )
    )
    previous_rank = F.coalesce(
        lag_by_days("global_rank", 7, "track_id"), F.lit(NO_PREVIOUS_RANK)
    )
    ranked = top_n_per_key(
        totals, "chart_date", [F.desc("streams"), "track_id"], size, "global_rank"
    )
    return ranked.select(
        "chart_date",
        "track_id",
        "global_rank",
        "streams",
        "markets",
        "number_ones",
        *alias_columns(top_market="top_market", previous_global_rank=previous_rank),
    )


def find_heavy_hitters(reports: DataFrame, min_share: float) -> DataFrame:
    """Return the tracks with at least `min_share` of a week's global plays (positive counts only).

    Deduplication already shuffles every report. Exact totals add little overhead, as they shuffle
    one row per task, week and track, so no sketch is needed.
    """
    track_plays = (
        clean_play_reports(reports.filter(F.col("plays") > 0), "track_id", "plays")
        .groupBy("chart_date", "track_id")
        .agg(F.sum("plays").alias("plays"))
    )
    weekly_totals = track_plays.groupBy("chart_date").agg(
        F.sum("plays").alias("week_plays")
    )
    return (
        lookup_join(track_plays, weekly_totals, "chart_date")
        .filter(F.col("plays") / F.col("week_plays") >= min_share)
        .select(
            "chart_date", "track_id", "week_plays", F.col("plays").alias("approx_plays")
        )
    )
