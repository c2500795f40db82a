"""Breakdowns of chart streams by artist, label, genre, release age and audio feature.

The input is chart entries, which must include the `source` column for the label reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import lag_by_days, format_iso_month, release_day
from chartloom.functions.measures import safe_corr, is_hit, coalesce_zero, total
from chartloom.functions.text import normalize_category
from chartloom.operators.joins import lookup_join
from chartloom.schemas import (
    AUDIO_FEATURES,
    MARKET_TRACK_KEY,
    CHART_KEY,
    SOUND_FEATURES,
)

ROLLUP_MARKER = "*"


def _performance_aggregates() -> list[Column]:
    return alias_columns(
        tracks=F.count("*"), best_rank=F.min("rank"), streams=total("streams")
    )


def _chart_total(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy(*CHART_KEY))


def _sum_streams_once_per_entry() -> Column:
    """Sum streams over only the first exploded row of each entry, to avoid double counting."""
    return F.sum(F.when(coalesce_zero("position") == 0, F.col("streams"))).alias(
        "streams_once"
    )


def artist_shares(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each artist's streams, share and rank per chart. `tracks` must have `artist_ids`.

    Every credited artist is attributed a track's full streams, but the chart total counts them once.
    """
    credits = lookup_join(entries, tracks, "track_id").select(
        *CHART_KEY,
        "rank",
        "streams",
        F.posexplode_outer("artist_ids").alias("position", "artist_id"),
    )
    rank_window = Window.partitionBy(*CHART_KEY).orderBy(F.desc("streams"))
    return (
        credits.groupBy(*CHART_KEY, "artist_id")
        .agg(*_performance_aggregates(), _sum_streams_once_per_entry())
        .withColumn("share", F.try_divide("streams", _chart_total("streams_once")))
        .filter(F.col("artist_id").isNotNull())
        .withColumn("artist_rank", F.rank().over(rank_window))
        .drop("streams_once")
    )


def label_shares(entries: DataFrame) -> DataFrame:
    """Compute each label's share of a chart and the chart's concentration (Herfindahl index)."""
    return (
        entries.groupBy(*CHART_KEY, normalize_category("source").alias("label"))
        .agg(*_performance_aggregates())
        .withColumn("share", F.try_divide("streams", _chart_total("streams")))
        .withColumn("concentration", _chart_total(F.col("share") * F.col("share")))
        .withColumn("previous_share", lag_by_days("share", 7, "market", "label"))
        .select(
            *CHART_KEY,
            "label",
            "tracks",
            "best_rank",
            "streams",
            "share",
            "previous_share",
            "concentration",
        )
    )


def track_genres(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Collect the distinct `genres` of each track's credited artists, omitting tracks with none."""
    genres = (
        lookup_join(credits, artists, "artist_id", "inner")
        .withColumn("genre", F.explode("genres"))
        .select("track_id", normalize_category("genre").alias("genre"))
        .filter(F.col("genre") != "")
    )
    return genres.groupBy("track_id").agg(
        F.sort_array(F.collect_set("genre")).alias("genres")
    )


def genre_shares(entries: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's weekly streams and share across markets. Unknown genres map to ''."""
    exploded_genres = F.posexplode(F.coalesce("genres", F.lit([""]))).alias(
        "position", "genre"
    )
    weekly_stats = (
        lookup_join(entries, genres, "track_id")
        .select(*CHART_KEY, "track_id", "streams", exploded_genres)
        .groupBy("chart_date", "genre")
        .agg(
            *alias_columns(
                entries=F.count("*"),
                tracks=F.count_distinct("track_id"),
                markets=F.count_distinct("market"),
                streams=total("streams"),
            ),
            _sum_streams_once_per_entry(),
        )
    )
    # After aggregation each date has one row per genre, so the window partitions stay small.
    week_total = F.sum("streams_once").over(Window.partitionBy("chart_date"))
    return (
        weekly_stats.withColumn("share", F.try_divide("streams", week_total))
        .withColumn("share_4w_ago", lag_by_days("share", 28, "genre"))
        .drop("streams_once")
    )


def release_age_shares(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Break down each chart's streams by release age band. `tracks` must have `album`."""
    releases = tracks.select(
        "track_id", release_day("album.release_date").alias("released_on")
    )
    age_days = F.datediff("chart_date", "released_on")
    age_band = (
        F.when(age_days.isNull(), "unknown")
        .when(age_days < 0, "unreleased")
        .when(age_days < 28, "new")
        .when(age_days < 365, "recent")
        .otherwise("catalog")
    )
    return (
        lookup_join(entries, releases, "track_id")
        .groupBy(*CHART_KEY, age_band.alias("age_band"))
        .agg(*alias_columns(tracks=F.count("*"), streams=total("streams")))
        .withColumn("share", F.try_divide("streams", _chart_total("streams")))
    )


def label_rollup(entries: DataFrame) -> DataFrame:
    """Roll up entries, tracks and streams by month, label and market, marking subtotals with '*'."""
    dimensions = ("month", "label", "market")
    group_cols = alias_columns(
        month=format_iso_month("chart_date"),
        label=normalize_category("source"),
        market="market",
    )
    track_aggs = alias_columns(
        entries=F.count("*"),
        top10_entries=F.count_if(is_hit()),
        streams=total("streams"),
    )
    # Pre-aggregate by track so the rollup does not replicate every entry once per level.
    track_stats = entries.groupBy(*group_cols, "track_id").agg(*track_aggs)
    rollup_aggs = dict(
        entries=F.sum("entries"),
        top10_entries=F.sum("top10_entries"),
        tracks=F.count_distinct("track_id"),
        streams=F.sum("streams"),
    )
    level = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        track_stats.rollup(*dimensions)
        .agg(*alias_columns(level=level, **rollup_aggs))
        .fillna(ROLLUP_MARKER, dimensions)
        .select("level", *dimensions, *rollup_aggs)
    )


def weighted_feature_means(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Compute stream-weighted means of `SOUND_FEATURES` for each chart's top 10 and other entries."""
    weight = F.when(F.col("streams") > 0, F.col("streams").cast("double"))
    weighted_means = {
        name: F.sum(weight * F.col(name))
        / F.sum(F.when(F.col(name).isNotNull(), weight))
        for name in SOUND_FEATURES
    }
    return (
        lookup_join(entries, features.withColumn("analyzed", F.lit(True)), "track_id")
        .groupBy(*CHART_KEY, F.when(is_hit(), "top10").otherwise("rest").alias("band"))
        .agg(
            *alias_columns(
                entries=F.count("*"),
                with_features=F.count("analyzed"),
                **weighted_means,
            )
        )
    )


def audio_feature_correlations(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Correlate each audio feature with the log of a track's total streams, per market."""
    totals = (
        entries.groupBy(*MARKET_TRACK_KEY)
        .agg(F.sum("streams").alias("total"))
        .filter(F.col("total") > 0)
    )
    feature_values = (
        lookup_join(
            totals.withColumn("log_total", F.log("total")),
            features,
            "track_id",
            "inner",
        )
        .unpivot(["market", "log_total"], list(AUDIO_FEATURES), "feature", "value")
        .dropna(subset="value")
    )
    pearson_corr = safe_corr("value", "log_total")
    agg_exprs = alias_columns(
        tracks=F.count("*"), mean_value=F.avg("value"), correlation=pearson_corr
    )
    return feature_values.groupBy("market", "feature").agg(*agg_exprs)
