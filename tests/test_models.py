"""Tests for model accuracy on held-out weeks and for leakage of future data."""

from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartloom.definitions import get_sql_definition
from chartloom.plans import prediction
from chartloom.schemas import ENTRY_KEY, SOUND_FEATURES
from chartloom.session import run_concurrently
from chartloom.sources.landing import LandingZone
from chartloom.sources.responses import current_features
from tests.awkward import EdgeCaseDataGenerator
from tests.compare import values
from tests.landing import answer, chart_row, feature_batch, track, week
from tests.options import CONFIGURED_JOBS


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels == 1].values, scores[labels == 0].values
    )
    return (np.sign(differences).mean() + 1) / 2


def read_parquet_as_pandas(spark, path) -> pd.DataFrame:
    return spark.read.parquet(str(path)).toPandas()


@pytest.fixture(scope="module")
def on_sample(spark, sample, tmp_path_factory):
    """Run the model jobs concurrently on the sample; return each result and output directory."""

    def run_job(job_name: str, out_dir: Path) -> tuple[pd.DataFrame, Path]:
        options = {} if job_name == "hit_drivers" else {"out_dir": out_dir}
        return CONFIGURED_JOBS[job_name](spark, sample, **options).toPandas(), out_dir

    job_names = (
        "hit_prediction",
        "hit_model_backtest",
        "hit_weekly_scoring",
        "hit_drivers",
        "next_week_forecast",
    )
    tasks = [
        partial(run_job, name, tmp_path_factory.mktemp(name)) for name in job_names
    ]
    return dict(zip(job_names, run_concurrently(spark, *tasks)))


def test_hit_probabilities_meet_auc_and_brier_score_thresholds(spark, on_sample):
    scored, out_dir = on_sample["hit_prediction"]
    examples = read_parquet_as_pandas(spark, out_dir / "hit_training_set")
    assert len(scored) == (examples.chart_date >= date(2025, 9, 1)).sum()
    auc = area_under_roc(scored.label, scored.probability)
    assert auc >= area_under_roc(scored.label, -scored["rank"]) - 0.01
    assert ((scored.probability - scored.label) ** 2).mean() < 0.6 * scored.label.var()
    assert read_parquet_as_pandas(spark, out_dir / "hit_prediction_accuracy").model_auc[
        0
    ] == pytest.approx(auc)
    assert PipelineModel.load(str(out_dir / "hit_model_2025-09-01")).stages


def test_future_charts_do_not_leak_into_predictions(spark, sample, on_sample, tmp_path):
    cutoff = date(2025, 10, 16)
    landing_zone = LandingZone(spark, sample)
    perturbed_dir = tmp_path / "changed"
    is_future = F.col("chart_date") > cutoff
    perturbed_cols = {
        "rank": F.when(is_future, 201 - F.col("rank")).otherwise(F.col("rank")),
        "streams": F.when(is_future, F.col("rank")).otherwise(F.col("streams")),
    }
    landing_zone["chart_rows"].withColumns(perturbed_cols).write.parquet(
        str(perturbed_dir / "chart_rows.parquet")
    )
    landing_zone["feature_responses"].write.parquet(
        str(perturbed_dir / "feature_responses.parquet")
    )

    def get_predictions(pdf: pd.DataFrame) -> np.ndarray:
        return (
            pdf[pdf.chart_date <= cutoff]
            .sort_values(list(ENTRY_KEY))
            .iloc[:, -1]
            .to_numpy()
        )

    job_names = ("hit_prediction", "next_week_forecast")
    rerun_dfs = run_concurrently(
        spark,
        *(
            partial(CONFIGURED_JOBS[name], spark, str(perturbed_dir))
            for name in job_names
        ),
    )
    for name, rerun_df in zip(job_names, rerun_dfs):
        before = get_predictions(on_sample[name][0])
        after = get_predictions(rerun_df.toPandas())
        assert len(before) > 1000
        np.testing.assert_allclose(after, before, rtol=1e-5)


def test_backtest_metrics_can_be_recomputed_from_outputs(spark, on_sample):
    report, out_dir = on_sample["hit_model_backtest"]
    report = report.set_index("cutoff")
    examples = read_parquet_as_pandas(spark, out_dir / "hit_training_set")
    scores = read_parquet_as_pandas(spark, out_dir / "hit_backtest_scores")
    assert sorted(report.index) == [date(2025, month, 1) for month in range(7, 12)]
    for cutoff, fold in scores.groupby("cutoff"):
        row = report.loc[cutoff]
        assert row.train_rows == sum(
            (cutoff - day).days > 28 for day in examples.chart_date
        )
        assert row.test_rows == sum(
            day.replace(day=1) == cutoff for day in examples.chart_date
        )
        assert row.test_hits == fold.label.sum()
        assert row.baseline_auc == pytest.approx(
            area_under_roc(fold.label, -fold["rank"])
        )
        assert row.model_auc == pytest.approx(
            area_under_roc(fold.label, fold.probability)
        )
        assert row.model_auc >= row.baseline_auc - 0.02


def test_backtest_model_auc_is_null_for_single_class_training_data(spark, landing):
    top_ranked_rows = [chart_row("t1", 1, week_no) for week_no in range(15, 35)]
    landing.add("chart_rows", *top_ranked_rows, chart_row("t2", 50, 27))
    report_df = CONFIGURED_JOBS["hit_model_backtest"](spark, landing.path, months=2)
    assert values(report_df) == [
        (date(2025, 7, 1), 7, 6, 5, 1.0, None),
        (date(2025, 8, 1), 12, 0, 0, None, None),
    ]


def test_feature_contributions_sum_to_predicted_log_odds(on_sample):
    explanations, _ = on_sample["hit_drivers"]
    overall, tracks = (
        explanations[explanations.scope == scope] for scope in ("overall", "track")
    )
    assert set(overall.feature_group) == {"chart", "artist", "audio"}
    top_feature = overall.set_index("importance").loc[1]
    assert top_feature.feature == "rank" and top_feature.coefficient < 0
    by_track = tracks.groupby(list(ENTRY_KEY))
    assert set(by_track.size()) == {len(overall)}
    log_odds = by_track.contribution.sum() + by_track.base_log_odds.first()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), by_track.probability.first()
    )


def test_debut_model_learns_synthetic_signal(spark, landing, out):
    rng = np.random.default_rng(1)
    audio_features = rng.random((800, len(SOUND_FEATURES)))
    is_hit = audio_features[:, 1] + rng.normal(0, 0.1, len(audio_features)) > 0.7
    debut_weeks = {f"t{i}": 1 + i % 40 for i in range(len(audio_features))}
    # Every track reaches rank 1, but only the hits do so within eight weeks.
    rows = [
        chart_row(track_id, rank, debut_week + week_offset, market=track_id)
        for (track_id, debut_week), hit in zip(debut_weeks.items(), is_hit)
        for rank, week_offset in ((99, 0), (1, 8 if hit else 9))
    ]
    landing.add("chart_rows", *rows, chart_row("silent", 5, 35))
    records = (
        dict(zip(SOUND_FEATURES, vector), id=track_id)
        for track_id, vector in zip(debut_weeks, audio_features)
    )
    landing.add("feature_responses", feature_batch(*records, {"id": "silent"}))
    landing.add("track_responses", answer(track("t35", None, album=None)))
    scored = CONFIGURED_JOBS["debut_hit_prediction"](
        spark, landing.path, out
    ).toPandas()
    assert dict(zip(scored.track_id, scored.label)) == {
        track_id: hit
        for (track_id, debut_week), hit in zip(debut_weeks.items(), is_hit)
        if week(debut_week).month >= 8
    }
    auc = area_under_roc(scored.label, scored.probability)
    assert auc > 0.9
    assert read_parquet_as_pandas(spark, out / "debut_prediction_accuracy").model_auc[
        0
    ] == pytest.approx(auc)


def test_forecast_outperforms_naive_baseline(spark, on_sample):
    forecasts, out_dir = on_sample["next_week_forecast"]
    assert (
        np.isfinite(np.log(forecasts.forecast)).all()
        and forecasts.actual_next.isna().any()
    )
    model_error = np.log(forecasts.forecast / forecasts.actual_next).abs().mean()
    baseline_error = np.log(forecasts.streams / forecasts.actual_next).abs().mean()
    assert model_error < 0.95 * baseline_error
    metrics = read_parquet_as_pandas(spark, out_dir / "stream_forecast_accuracy").iloc[
        0
    ]
    assert (metrics.model_error, metrics.repeat_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_sound_clusters_recover_synthetic_groups_deterministically(spark, landing, out):
    rng = np.random.default_rng(2)
    corners = np.array(
        [[(group >> axis % 3) & 1 for axis in range(5)] for group in range(8)]
    )
    true_labels = np.r_[np.arange(400) % 8, np.zeros(200, int)]
    points = (
        0.1
        + 0.8 * corners[true_labels]
        + np.r_[rng.normal(0, 0.02, (400, 5)), np.zeros((200, 5))]
    )
    records = (
        {"id": f"{i:03d}", **dict(zip(SOUND_FEATURES, point * [1, 1, 1, 1, 200]))}
        for i, point in enumerate(points)
    )
    landing.add(
        "feature_responses",
        feature_batch(*records, {"id": "partial", "energy": 1}, None),
    )
    first_run, second_run = (
        values(prediction.sound_clusters(spark, landing.path, out)) for _ in range(2)
    )
    assert first_run == second_run
    clusters, distances = (
        np.array([row[col_index] for row in first_run]) for col_index in (1, 2)
    )
    assert len(set(zip(true_labels, clusters, strict=True))) == len(set(clusters)) == 8
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    np.testing.assert_allclose(
        distances, np.linalg.norm(points - centroids[clusters], axis=1)
    )
    profiles = read_parquet_as_pandas(spark, out / "sound_profiles").sort_values(
        "cluster"
    )
    assert profiles.tracks.tolist() == np.bincount(clusters).tolist()
    np.testing.assert_allclose(np.stack(profiles.centre), centroids)


def test_similar_tracks_scales_tempo_to_match_other_features(spark, landing):
    base_features = dict.fromkeys(SOUND_FEATURES, 0.5) | {"tempo": 100}
    overrides_by_track = {
        "a": {},
        "faster": {"tempo": 120},
        "louder": {"energy": 0.8},
        "mute": {"tempo": None},
    }
    records = (
        base_features | overrides | {"id": track_id}
        for track_id, overrides in overrides_by_track.items()
    )
    landing.add("feature_responses", feature_batch(*records))
    neighbors_df = prediction.similar_tracks(spark, landing.path).where(
        "track_id = 'a'"
    )
    assert values(neighbors_df, "place", "neighbor_id", "distance") == [
        (1, "faster", pytest.approx(0.1)),
        (2, "louder", pytest.approx(0.3)),
    ]


def test_synthetic_trajectories_are_labeled_regardless_of_scale(spark, landing):
    curves = {
        "evergreen": [95] * 20 + [100] + [95] * 30,
        "brief visit": [100, 90],
        "instant hit": [100 * 0.9**week_no for week_no in range(14)],
        "slow burner": [*range(10, 101, 10), *range(90, 30, -10)],
        "quick climber": [70, 85, 100, 90, 80, 70, 60, 50],
    }
    landing.add(
        "chart_rows",
        *(
            chart_row(
                f"{label}/{scale}",
                rank,
                week_no,
                f"m{scale}",
                streams=int(base_streams * scale**2),
            )
            for rank, (label, curve) in enumerate(curves.items(), 1)
            for scale in range(1, 9)
            for week_no, base_streams in enumerate(curve)
        ),
        chart_row("brief visit/0", 9, streams=None, weeks_on_chart=None),
    )
    actual = values(
        prediction.trajectory_types(spark, landing.path), "track_id", "trajectory"
    )
    assert len(actual) == 41 and all(
        label == track_id.partition("/")[0] for track_id, label in actual
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_jobs_without_sql_definition_handle_edge_case_and_empty_tables(
    spark, landing, tables
):
    if tables == "awkward":
        EdgeCaseDataGenerator(seed=3).fill(landing)
    weekly_scoring_steps = (prediction.hit_model_training, prediction.hit_watch_list)
    jobs = [
        j
        for j in CONFIGURED_JOBS.values()
        if not get_sql_definition(j) and j.func not in weekly_scoring_steps
    ]
    result_dfs = run_concurrently(
        spark, *(partial(job, spark, landing.path) for job in jobs)
    )
    for job, result_df in zip(jobs, result_dfs):
        pdf = result_df.toPandas()
        if "probability" in pdf and job.func is not prediction.hit_drivers:
            assert pdf.probability.between(0, 1).all()
        assert (
            tables == "awkward"
            or pdf.empty
            or job is CONFIGURED_JOBS["hit_model_backtest"]
        )
