"""Jobs that break down streams by artist, label, genre, release age and audio features."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import rankings, shares, sketches
from chartloom.operators.archive import get_chart_entries
from chartloom.schemas import AUDIO_FEATURES, SOUND_FEATURES
from chartloom.sources import responses
from chartloom.sources.landing import LandingZone
from chartloom.storage.workspace import resolve_output_folder


def artist_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists in each chart by the total streams of their credited tracks.

    A track's streams are attributed in full to every credited artist, so a chart's shares can sum
    to more than 1.
    """
    landing = LandingZone(spark, data_dir)
    tracks_df = responses.tracks_with_artist_ids(landing["track_responses"])
    return shares.artist_shares(get_chart_entries(landing["chart_rows"]), tracks_df)


def label_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record label's stream share per chart, along with the chart's concentration.

    Labels are grouped ignoring case and surrounding whitespace. `concentration` is the Herfindahl
    index (the sum of squared shares), which is 1 if a single label accounts for the whole chart.
    """
    return shares.label_shares(
        get_chart_entries(LandingZone(spark, data_dir)["chart_rows"], "source")
    )


def label_month_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the reporting mart of streams by month, label and market, with all subtotals.

    `level` is a row's number of grouping columns, and rolled-up columns contain '*'. Distinct track
    counts are recomputed at each level because they are not additive.
    """
    rollup_df = shares.label_rollup(
        get_chart_entries(LandingZone(spark, data_dir)["chart_rows"], "source")
    )
    return resolve_output_folder(spark, out_dir).save("label_month_rollup", rollup_df)


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's global stream share, along with its share four weeks earlier.

    A track inherits the genres of all its credited artists and counts in full toward each. Tracks
    without a genre are reported under ''.
    """
    landing = LandingZone(spark, data_dir)
    genres_df = shares.track_genres(
        responses.track_credits(landing["track_responses"]),
        responses.current_artists(landing["artist_responses"], "genres"),
    )
    return shares.genre_shares(get_chart_entries(landing["chart_rows"]), genres_df)


def release_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each chart's streams into new releases, recent releases and back catalog.

    A release is 'new' for four weeks and 'recent' for a year. Tracks that chart before their
    release date are 'unreleased', and those without a valid date are 'unknown'.
    """
    landing = LandingZone(spark, data_dir)
    tracks_df = responses.current_tracks(landing["track_responses"], "album")
    return shares.release_age_shares(
        get_chart_entries(landing["chart_rows"]), tracks_df
    )


def audio_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream-weighted audio feature means for each chart's top ten and its other ranks."""
    landing = LandingZone(spark, data_dir)
    features_df = responses.current_features(
        landing["feature_responses"], *SOUND_FEATURES
    )
    return shares.weighted_feature_means(
        get_chart_entries(landing["chart_rows"]), features_df
    )


def feature_stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each audio feature and track streams, per market.

    Each track is one observation. Its total streams in the market are log-transformed so that a few
    huge hits do not dominate the result.
    """
    landing = LandingZone(spark, data_dir)
    features_df = responses.current_features(
        landing["feature_responses"], *AUDIO_FEATURES
    )
    return shares.audio_feature_correlations(
        get_chart_entries(landing["chart_rows"]), features_df
    )


def approx_label_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly sketches per label and use them to estimate its distinct tracks per quarter.

    Distinct counts are not additive across weeks, but sketches can be merged. The standard error is
    below 1%.
    """
    sketches_df = sketches.weekly_label_sketches(
        LandingZone(spark, data_dir)["chart_rows"]
    )
    saved_df = resolve_output_folder(spark, out_dir).save(
        "label_week_sketches", sketches_df
    )
    return sketches.quarterly_label_reach(saved_df)


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stream quantiles for each market's top 10, top 50 and remaining ranks.

    Each quantile is an observed value, with a rank error of at most 0.1% of the group's row count.
    Counts, minimums and maximums are exact.
    """
    return sketches.stream_quantiles(LandingZone(spark, data_dir)["chart_rows"])


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the tracks that account for at least `min_share` of a week's global plays.

    Callers may treat `approx_plays` as an estimate, although it is currently exact.
    """
    return rankings.find_heavy_hitters(
        LandingZone(spark, data_dir)["play_reports"], min_share
    )
