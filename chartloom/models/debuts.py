"""Predict whether a debut reaches a top ten within eight weeks from audio and release features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import is_hit, coalesce_false
from chartloom.functions.text import non_empty
from chartloom.models.evaluation import compute_roc_auc
from chartloom.models.fitting import fit_classifier, settled_before, with_probability
from chartloom.models.hits import AUDIO_INPUTS
from chartloom.operators.archive import filter_track_rows

HORIZON_DAYS = 56

# Rank, streams and popularity are deliberately excluded to avoid target leakage.
_INPUTS = {
    **AUDIO_INPUTS,
    "minutes": "least(greatest(coalesce(duration_ms, 200000) / 60000, 0), 10)",
    "explicit": "explicit <=> true",
    "single": "album_type <=> 'single'",
    "credits": "ln(greatest(credits, 1))",
}

# Regularize strongly because hits are rare and there is only one example per track.
_REG_PARAM = 0.05


def build_debut_examples(
    chart_rows: DataFrame,
    features: DataFrame,
    tracks: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build one labelled row per track that has audio features and debuted in the date range."""
    first_hit_date = F.min(F.when(is_hit(), F.col("chart_date")))
    label = coalesce_false(
        F.datediff(first_hit_date, F.min("chart_date")) <= HORIZON_DAYS
    ).cast("int")
    debuts = (
        filter_track_rows(chart_rows)
        .groupBy("track_id")
        .agg(*alias_columns(first_date=F.min("chart_date"), label=label))
        .filter(F.col("first_date").between(start_date, end_date))
    )
    release_features = tracks.select(
        "track_id",
        "duration_ms",
        "explicit",
        "album.album_type",
        F.array_size(F.filter("artists.id", non_empty)).alias("credits"),
    )
    audio_features = features.dropna(subset="danceability")
    return debuts.join(audio_features, "track_id").join(
        release_features, "track_id", "left"
    )


def predict(examples: DataFrame, cutoff: date) -> DataFrame:
    """Train on debuts whose labels were final before `cutoff` and score those on or after it."""
    train_df = examples.filter(settled_before("first_date", HORIZON_DAYS, cutoff))
    model = fit_classifier(train_df, _INPUTS, _REG_PARAM)
    scored_df = with_probability(model, examples.filter(F.col("first_date") >= cutoff))
    return scored_df.select("track_id", "first_date", "label", "probability")


def accuracy(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the model's ROC AUC."""
    return compute_roc_auc(scored_df, model_auc=F.col("probability"))
