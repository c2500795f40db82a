"""Track performance over time: chart streaks, lifecycles, retention and spread across markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import order_keys_for_sort, alias_columns
from chartloom.functions.dates import format_iso_month, chart_date_window
from chartloom.functions.measures import is_debut, total
from chartloom.operators.joins import lookup_join
from chartloom.schemas import MARKET_TRACK_KEY, CHART_KEY


def find_chart_streaks(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive chart appearances by a track in a market.

    Charts are numbered using each market's own calendar, so a week missing from the archive does
    not break a streak.
    """
    numbered_charts = calendar.select(
        *CHART_KEY,
        F.row_number().over(chart_date_window("market")).alias("chart_no"),
        F.lead("chart_date")
        .over(chart_date_window("market"))
        .isNull()
        .alias("is_latest"),
    )
    track_window = chart_date_window(*MARKET_TRACK_KEY)
    is_streak_start = (
        ~F.lag("chart_no").over(track_window).eqNullSafe(F.col("chart_no") - 1)
    )
    aggregations = alias_columns(
        start_date=F.min("chart_date"),
        end_date=F.max("chart_date"),
        weeks=F.count("*"),
        best_rank=F.min("rank"),
        streams=total("streams"),
        is_open=F.bool_or("is_latest"),
    )
    return (
        lookup_join(entries, numbered_charts, CHART_KEY)
        .withColumn("starts_run", is_streak_start)
        .withColumn("run_no", F.count_if("starts_run").over(track_window).cast("int"))
        .groupBy(*MARKET_TRACK_KEY, "run_no")
        .agg(*aggregations)
    )


def compute_lifecycles(entries: DataFrame) -> DataFrame:
    """Compute time to peak, half-life and decay rate for each market and track."""
    track_window = Window.partitionBy(*order_keys_for_sort(MARKET_TRACK_KEY))
    cleaned_entries = entries.withColumn(
        "streams", F.when(F.col("streams") > 0, F.col("streams"))
    )
    peak_sort_key = F.when(
        F.isnotnull("streams"), F.struct(-F.col("streams"), "chart_date")
    )
    peak_columns = {
        "best_rank": F.min("rank").over(track_window),
        "top_streams": F.max("streams").over(track_window),
        "top_date": F.min_by("chart_date", peak_sort_key).over(track_window),
    }
    days_since_peak = F.datediff("chart_date", "top_date")
    is_halved = (days_since_peak > 0) & (
        F.col("streams") <= F.col("top_streams") - F.col("streams")
    )
    log_streams = F.when(days_since_peak >= 0, F.log("streams"))
    best_rank_date = F.min(
        F.when(F.col("rank") == F.col("best_rank"), F.col("chart_date"))
    )
    aggregations = alias_columns(
        first_date=F.min("chart_date"),
        last_date=F.max("chart_date"),
        weeks=F.count("*"),
        best_rank=F.min("rank"),
        days_to_best=F.datediff(best_rank_date, F.min("chart_date")),
        top_streams=F.max("top_streams"),
        top_date=F.max("top_date"),
        half_life_days=F.min(F.when(is_halved, days_since_peak)),
        weekly_decay=F.when(
            F.count(log_streams) >= 3, F.regr_slope(log_streams, days_since_peak / 7)
        ),
    )
    return (
        cleaned_entries.withColumns(peak_columns)
        .groupBy(*MARKET_TRACK_KEY)
        .agg(*aggregations)
    )


def compute_cohort_retention(
    entries: DataFrame, calendar: DataFrame, weeks: int = 12
) -> DataFrame:
    """Compute the share of each monthly debut cohort that is on the chart 1 to `weeks` weeks later.

    A debut is counted for a later week only if its market has a chart that week, so gaps in the
    archive are not mistaken for churn.
    """
    track_window = chart_date_window(*MARKET_TRACK_KEY)
    cohort_entries = entries.withColumns(
        {
            "debut_date": F.first("chart_date").over(track_window),
            "debuted": F.first(is_debut()).over(track_window),
        }
    ).filter("debuted")
    days_since_debut = F.datediff("chart_date", "debut_date")
    weekly_cohorts = cohort_entries.groupBy("market", "debut_date").agg(
        F.count_if(days_since_debut == 0).alias("debuts"),
        F.array(
            *(F.count_if(days_since_debut == 7 * week) for week in range(1, weeks + 1))
        ).alias("present"),
    )
    retention_by_week = (
        weekly_cohorts.select(
            "*", F.posexplode("present").alias("weeks_after", "retained")
        )
        .withColumn("weeks_after", F.col("weeks_after") + 1)
        .withColumn("chart_date", F.date_add("debut_date", 7 * F.col("weeks_after")))
    )
    return (
        lookup_join(retention_by_week, calendar, CHART_KEY, "inner")
        .groupBy(format_iso_month("debut_date").alias("cohort"), "weeks_after")
        .agg(*alias_columns(observed=F.sum("debuts"), retained=F.sum("retained")))
        .withColumn("retention", F.col("retained") / F.col("observed"))
    )


def compute_market_spread(entries: DataFrame, early_days: int = 28) -> DataFrame:
    """Compute each track's origin market and how quickly and widely it spread to other markets.

    Markets are first aggregated to counts per track and date, so even a track that charts in
    every market has at most one row per week.
    """
    counts_by_date = (
        entries.withColumn(
            "arrives", F.row_number().over(chart_date_window(*MARKET_TRACK_KEY)) == 1
        )
        .groupBy("track_id", "chart_date")
        .agg(
            *alias_columns(
                reach=F.count("*"),
                arrivals=F.count_if("arrives"),
                best_market=F.min_by("market", F.struct("rank", "market")),
            )
        )
        .withColumn(
            "first_date", F.first("chart_date").over(chart_date_window("track_id"))
        )
    )
    lag_days = F.datediff("chart_date", "first_date")
    non_origin_debuts = F.col("arrivals") - (lag_days == 0).cast("int")
    return counts_by_date.groupBy("track_id", "first_date").agg(
        F.min_by("best_market", "chart_date").alias("origin_market"),
        F.sum("arrivals").alias("markets"),
        F.sum(F.when(lag_days <= early_days, F.col("arrivals"))).alias(
            f"markets_in_{early_days}_days"
        ),
        F.percentile(lag_days, 0.5, non_origin_debuts).alias("median_lag_days"),
        F.max("reach").alias("widest_reach"),
        F.min_by("chart_date", F.struct(-F.col("reach"), "chart_date")).alias(
            "widest_date"
        ),
    )
