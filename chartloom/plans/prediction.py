"""Jobs for training and applying models on chart data and audio features."""

import logging
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.models import attribution, clustering, debuts, forecast, hits
from chartloom.models.fitting import coefficients
from chartloom.operators.archive import get_chart_entries
from chartloom.operators.neighbors import nearest_neighbors
from chartloom.schemas import SOUND_FEATURES
from chartloom.session import run_concurrently
from chartloom.sources import responses
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import collect_chart_dates
from chartloom.storage.folder import Folder
from chartloom.storage.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_HIT_MODEL_NAME = "hit_model"


def _load_sound_features(landing_zone: LandingZone) -> DataFrame:
    return responses.current_features(
        landing_zone["feature_responses"], *SOUND_FEATURES
    )


def _report_metrics(out: Folder, name: str, metrics_df: DataFrame) -> None:
    """Save and log a single-row DataFrame of model evaluation metrics."""
    log.info("%s: %s", name, out.save(name, metrics_df).first().asDict())


def hit_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save point-in-time features per chart entry, labeled by a top-ten rank within four weeks.

    Entries are excluded unless their market has all four subsequent charts, so that gaps in the
    archive never produce false negative labels.
    """
    landing_zone = LandingZone(spark, data_dir)
    examples_df = hits.training_examples(
        landing_zone["chart_rows"], _load_sound_features(landing_zone)
    )
    return resolve_output_folder(spark, out_dir).save("hit_training_set", examples_df)


def hit_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, cutoff: date
) -> DataFrame:
    """Train the hit model on data available before `cutoff` and score entries on or after it.

    Saves the model, its predictions and its ROC AUC.
    """
    out = resolve_output_folder(spark, out_dir)
    examples_df = hit_training_set(spark, data_dir, out.path)
    model = hits.train(examples_df, cutoff)
    test_df = examples_df.filter(F.col("chart_date") >= cutoff)

    def evaluate_model() -> DataFrame:
        predictions_df = out.save("hit_predictions", hits.score(model, test_df))
        _report_metrics(out, "hit_prediction_accuracy", hits.accuracy(predictions_df))
        return predictions_df

    save_model = partial(
        model.write().overwrite().save, (out / f"{_HIT_MODEL_NAME}_{cutoff}").path
    )
    return run_concurrently(spark, evaluate_model, save_model)[0]


def hit_model_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: date,
    months: int = 5,
) -> DataFrame:
    """Backtest the hit model with monthly retraining against a current-rank baseline.

    Returns one row per month with the ROC AUC of the model and the baseline. Each model is trained
    only on examples whose labels were known at the start of its month. All predictions are saved.
    """
    out = resolve_output_folder(spark, out_dir)
    start_index = first_month.year * 12 + first_month.month - 1
    cutoffs = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_index, start_index + months)
    ]
    examples_df = hit_training_set(spark, data_dir, out.path)
    predictions_df = out.save(
        "hit_backtest_scores", hits.replay_months(examples_df, cutoffs)
    )
    return hits.backtest_report(examples_df, predictions_df, cutoffs)


def hit_model_training(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train the hit model on all examples, save it in `out_dir` and return its coefficients."""
    model = hits.train(hit_training_set(spark, data_dir, out_dir))
    model.write().overwrite().save(
        (resolve_output_folder(spark, out_dir) / _HIT_MODEL_NAME).path
    )
    coefficients_sql = ", ".join(
        f"'{name}', {value!r}D" for name, value in coefficients(model).items()
    )
    return spark.sql(
        f"SELECT explode(map({coefficients_sql})) AS (feature, coefficient)"
    )


def hit_watch_list(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score each market's latest chart with the model saved in `out_dir`, and save the ranking."""
    landing_zone = LandingZone(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    archive_df = landing_zone["chart_rows"]
    model, latest_dates = run_concurrently(
        spark,
        lambda: PipelineModel.load((out / _HIT_MODEL_NAME).path),
        lambda: collect_chart_dates(hits.latest_charts(archive_df)),
    )
    recent_df = archive_df.filter(
        F.col("chart_date").isin(sorted(hits.feature_dates(latest_dates)))
    )
    candidates_df = hits.contenders(
        hits.entry_features(
            recent_df, _load_sound_features(landing_zone), "track_name"
        ),
        recent_df,
    )
    return out.save("hit_watch_list", hits.watch_list(model, candidates_df))


def hit_weekly_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain and save the hit model, then publish the watch list using the reloaded model."""
    out_dir = resolve_output_folder(spark, out_dir).path
    hit_model_training(spark, data_dir, out_dir)
    return hit_watch_list(spark, data_dir, out_dir)


def hit_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute hit predictions to chart, artist and audio features, overall and per track.

    Rows with scope 'overall' rank the features by mean effect. Rows with scope 'track' decompose
    each current candidate's log odds into per-feature contributions.
    """
    landing_zone = LandingZone(spark, data_dir)
    tracks_df = responses.tracks_with_artist_ids(landing_zone["track_responses"])
    return attribution.explain_predictions(
        landing_zone["chart_rows"],
        _load_sound_features(landing_zone),
        tracks_df,
        landing_zone["artist_responses"],
    )


def debut_hit_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date,
    first_debut: date,
    last_debut: date,
) -> DataFrame:
    """Predict which new tracks reach a top ten within eight weeks of their debut.

    Uses only audio features and release metadata. `first_debut` should be after the archive's
    first week, in which every track appears to be new, and `last_debut` should be at least eight
    weeks before the archive ends.
    """
    landing_zone = LandingZone(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    release_columns = ("duration_ms", "explicit", "album", "artists")
    tracks_df = responses.current_tracks(
        landing_zone["track_responses"], *release_columns
    )
    examples_df = debuts.build_debut_examples(
        landing_zone["chart_rows"],
        _load_sound_features(landing_zone),
        tracks_df,
        first_debut,
        last_debut,
    )
    predictions_df = out.save(
        "debut_predictions", debuts.predict(materialize(examples_df), cutoff)
    )
    _report_metrics(out, "debut_prediction_accuracy", debuts.accuracy(predictions_df))
    return predictions_df


def next_week_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, cutoff: date
) -> DataFrame:
    """Forecast next week's streams for each entry from `cutoff` onward, and save error metrics."""
    out = resolve_output_folder(spark, out_dir)
    histories_df = forecast.build_stream_histories(
        get_chart_entries(LandingZone(spark, data_dir)["chart_rows"])
    )
    forecasts_df = out.save(
        "stream_forecasts", forecast.predict(materialize(histories_df), cutoff)
    )
    _report_metrics(out, "stream_forecast_accuracy", forecast.accuracy(forecasts_df))
    return forecasts_df


def sound_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster the analyzed tracks by audio features, and save each cluster's centroid and size."""
    vectors_df = clustering.build_audio_vectors(
        _load_sound_features(LandingZone(spark, data_dir))
    )
    clustered_df = clustering.with_audio_cluster(vectors_df, clusters)
    out = resolve_output_folder(spark, out_dir)
    profiles_df = out.save("sound_profiles", clustering.sound_profiles(clustered_df))
    return clustering.compute_centroid_distances(clustered_df, profiles_df)


def similar_tracks(
    spark: SparkSession, data_dir: str, neighbors: int = 10
) -> DataFrame:
    """Find the nearest neighbors of each analyzed track by audio features.

    Distances are exact. The neighbor search is approximate, with recall typically
    above 98%.
    """
    vectors_df = clustering.build_audio_vectors(
        _load_sound_features(LandingZone(spark, data_dir))
    )
    neighbors_df = nearest_neighbors(
        vectors_df.withColumnRenamed("track_id", "id"), neighbors
    )
    return neighbors_df.withColumnRenamed("id", "track_id")


def trajectory_types(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster chart trajectories and label each track with its trajectory type.

    Returns one row per track. Each cluster is labeled 'instant hit', 'quick climber', 'slow burner',
    'evergreen' or 'brief visit' based on its trajectory length and initial chart performance.
    """
    entries_df = get_chart_entries(LandingZone(spark, data_dir)["chart_rows"])
    return clustering.cluster_trajectories(
        clustering.build_trajectory_features(entries_df), clusters
    )
