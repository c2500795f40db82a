"""Jobs that compile charts and analyze track performance over time."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import careers, rankings, trends
from chartloom.operators.archive import (
    get_chart_calendar,
    get_chart_entries,
    filter_track_rows,
)
from chartloom.operators.joins import lookup_join
from chartloom.operators.set_similarity import find_similar_sets
from chartloom.plans.tables import MergedCharts
from chartloom.schemas import CHART_KEY
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import DatePartitionedTable, collect_chart_dates
from chartloom.storage.workspace import resolve_output_folder


def _load_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandingZone(spark, data_dir)["chart_rows"]


def chart_from_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = rankings.CHART_SIZE,
) -> DataFrame:
    """Compile and save each market's weekly chart from the raw play reports.

    Resent reports are deduplicated, and late-arriving reports count toward the week of their plays.
    Ties go to the smaller track id. Peak rank, previous rank and weeks on chart are derived from
    the compiled charts themselves.
    """
    charts_df = rankings.compile_charts(
        LandingZone(spark, data_dir)["play_reports"], size
    )
    table = DatePartitionedTable(
        resolve_output_folder(spark, out_dir) / "compiled_charts", charts_df.schema
    )
    table.replace_dates(charts_df, covered=table.read())
    return table.read()


def play_chart_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published chart with the one compiled from the same week's play reports.

    The two sources count different listeners, so only tracks and ranks are compared.
    `rank_correlation` is the Spearman correlation over the shared tracks. Much lower agreement than
    in adjacent weeks suggests missing reports or a misdated file.
    """
    compiled_df = rankings.compile_charts(LandingZone(spark, data_dir)["play_reports"])
    return rankings.compare_charts(
        get_chart_entries(_load_chart_rows(spark, data_dir)), compiled_df
    )


def global_chart(
    spark: SparkSession, data_dir: str, size: int = rankings.CHART_SIZE
) -> DataFrame:
    """Rank each week's tracks by total streams across all markets.

    A track's streams count only in markets where it charted, and a market with a missing chart
    contributes nothing that week.
    """
    return rankings.combine_markets(
        get_chart_entries(_load_chart_rows(spark, data_dir)), size
    )


def chart_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's movement, rank change, stream growth and four-week moving average.

    Movement is based on the published previous rank. Growth requires an entry exactly one week
    earlier, and weeks off the chart are excluded from the average rather than treated as zero.
    """
    return trends.entry_trends(get_chart_entries(_load_chart_rows(spark, data_dir)))


def trend_mart_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the trend table and return the weeks affected by downloaded files.

    A new file or newly landed week affects its own trends and those of the next three weeks.
    Only these weeks are recomputed and overwritten, reading only the dates they depend on.
    """
    merged_charts = MergedCharts(
        LandingZone(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    merged_charts.refresh_trends()
    affected_df = trends.affected_charts(get_chart_calendar(merged_charts.downloaded))
    return lookup_join(
        merged_charts.trends.read(collect_chart_dates(affected_df)),
        affected_df,
        CHART_KEY,
        "inner",
    )


def weekly_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """List each chart's biggest climbers, biggest fallers and highest debuts.

    Ties are broken by rank. Re-entries are excluded from all three lists.
    """
    return trends.biggest_movers(
        get_chart_entries(_load_chart_rows(spark, data_dir), "track_name"), places
    )


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks that entered, left and stayed in each chart since the previous week.

    The two archived charts are compared directly, so a week that follows a gap has no row.
    """
    return trends.weekly_turnover(_load_chart_rows(spark, data_dir))


def viral_spikes(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Detect entries whose streams spike relative to their previous four weeks.

    The spike threshold is `factor` times the mean of at least three earlier weeks.
    `spiking_markets` distinguishes local spikes from global ones.
    """
    return trends.stream_spikes(
        get_chart_entries(_load_chart_rows(spark, data_dir)), factor
    )


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track's chart history in a market into its first run and its re-entries.

    A chart without the track ends a run; a week that is missing from the archive does not.
    `is_open` is true if the run extends to the market's latest chart.
    """
    chart_rows_df = _load_chart_rows(spark, data_dir)
    return careers.find_chart_streaks(
        get_chart_entries(chart_rows_df), get_chart_calendar(chart_rows_df)
    )


def track_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each track peaked and decayed in each market.

    The half-life is the time from the peak week to the first week with half its streams.
    `weekly_decay` is the slope of log streams from the peak week onward, so -0.1 is a decline of
    about 10% per week.
    """
    return careers.compute_lifecycles(
        get_chart_entries(_load_chart_rows(spark, data_dir))
    )


def debut_retention(spark: SparkSession, data_dir: str, weeks: int = 12) -> DataFrame:
    """Compute the share of each monthly debut cohort still charting in each of the next `weeks`.

    A track debuts separately in each market. It counts as retained in any week it charts, even if
    it dropped off the chart in between.
    """
    chart_rows_df = _load_chart_rows(spark, data_dir)
    return careers.compute_cohort_retention(
        get_chart_entries(chart_rows_df), get_chart_calendar(chart_rows_df), weeks
    )


def cross_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each track spread from the market where it first charted to other markets.

    Returns one row per track, with the median number of days to reach another market and the week
    in which it charted in the most markets.
    """
    return careers.compute_market_spread(
        get_chart_entries(_load_chart_rows(spark, data_dir))
    )


def market_similarity(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find all market pairs whose sets of charted tracks have a similarity of at least `threshold`.

    Uses the Jaccard similarity over all weeks: the size of the intersection divided by the size of
    the union. The result is exact.
    """
    pairs_df = find_similar_sets(
        filter_track_rows(_load_chart_rows(spark, data_dir)),
        "market",
        "track_id",
        threshold,
    )
    return pairs_df.toDF(
        "market_a", "market_b", "tracks_a", "tracks_b", "shared", "similarity"
    )
