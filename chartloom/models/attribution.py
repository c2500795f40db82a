"""Feature attribution for the hit model, extended with lead artist features.

A feature's *contribution* is its coefficient times its deviation from the training mean, in log
odds. This is the Shapley value for a linear model (Lundberg and Lee, "A Unified Approach to
Interpreting Model Predictions", 2017). It explains the model and does not imply causation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.models import hits
from chartloom.models.fitting import (
    INPUT_PREFIX,
    coefficients,
    fit_classifier,
    intercept,
    with_probability,
)
from chartloom.operators.joins import flag_matches
from chartloom.operators.marts import with_lead_artist_as_of
from chartloom.schemas import CHART_KEY, ENTRY_KEY
from chartloom.storage.dated_table import collect_chart_dates
from chartloom.storage.workspace import materialize

# Point-in-time artist features as of the entry's chart week, with neutral defaults when missing.
_ARTIST_INPUTS = {
    "artist_known": "known_at IS NOT NULL",
    "artist_followers": "ln(1 + greatest(coalesce(followers, 100000), 0))",
    "artist_popularity": "coalesce(popularity, 50)",
    "follower_growth": "coalesce(tanh(ln(followers) - ln(followers_4w_ago)), 0)",
}
_INPUT_GROUPS = {
    "chart": hits.CHART_INPUTS,
    "artist": _ARTIST_INPUTS,
    "audio": hits.AUDIO_INPUTS,
}
_INPUTS = {
    name: sql for inputs in _INPUT_GROUPS.values() for name, sql in inputs.items()
}


def _compute_contributions(
    transformed_df: DataFrame,
    weights: dict[str, float],
    means: dict[str, float],
    *passthrough_cols: str,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with its `value` and `contribution`."""
    stack_args = ", ".join(
        f"'{name}', '{group}', {weights[name]!r}D, {means[name]!r}D, {INPUT_PREFIX}{name}"
        for group, inputs in _INPUT_GROUPS.items()
        for name in inputs
    )
    stack_expr = f"stack({len(_INPUTS)}, {stack_args}) AS (feature, feature_group, coefficient, mean, value)"
    contribution = F.col("coefficient") * (F.col("value") - F.col("mean"))
    return transformed_df.selectExpr(*passthrough_cols, stack_expr).withColumn(
        "contribution", contribution
    )


def explain_predictions(
    chart_rows: DataFrame,
    features: DataFrame,
    tracks: DataFrame,
    artist_responses: DataFrame,
) -> DataFrame:
    """Fit the model and return feature contributions, ranked by magnitude in `importance`.

    Rows with `scope` 'track' cover the entries outside the top ten of each market's latest chart.
    An entry's contributions and `base_log_odds` sum to the log odds of its `probability`. Rows with
    `scope` 'overall' hold the mean value and mean absolute contribution over the training set.
    """
    enriched_df = hits.entry_features(chart_rows, features).select(
        *hits.EXAMPLE_COLUMNS
    )
    enriched_df = with_lead_artist_as_of(enriched_df, tracks, artist_responses).drop(
        "artist_id"
    )
    entries = materialize(
        flag_matches(enriched_df, hits.full_horizons(chart_rows), CHART_KEY, "settled")
    )
    train_df = entries.filter("settled")
    model = fit_classifier(train_df, _INPUTS, hits.PENALTY)

    transformed_df = model.transform(train_df)
    mean_exprs = alias_columns(
        **{name: coalesce_zero(F.avg(INPUT_PREFIX + name)) for name in _INPUTS}
    )
    weights = coefficients(model)
    means = transformed_df.agg(*mean_exprs).first().asDict()
    base_log_odds = intercept(model) + sum(
        weights[name] * means[name] for name in _INPUTS
    )
    overall_df = (
        _compute_contributions(transformed_df, weights, means)
        .groupBy("feature", "feature_group", "coefficient")
        .agg(
            *alias_columns(
                value=F.avg("value"), contribution=F.avg(F.abs("contribution"))
            )
        )
    )
    latest_entries = entries.filter(
        F.col("chart_date").isin(collect_chart_dates(hits.latest_charts(chart_rows)))
    )
    scored_df = with_probability(model, hits.contenders(latest_entries, chart_rows))
    per_track_df = _compute_contributions(
        scored_df, weights, means, *ENTRY_KEY, "probability"
    )
    importance_window = Window.partitionBy(*ENTRY_KEY).orderBy(
        F.abs("contribution").desc(), "feature"
    )
    return per_track_df.unionByName(overall_df, allowMissingColumns=True).select(
        F.when(F.col("track_id").isNull(), "overall").otherwise("track").alias("scope"),
        *ENTRY_KEY,
        "feature",
        "feature_group",
        "coefficient",
        "value",
        "contribution",
        *alias_columns(
            importance=F.row_number().over(importance_window),
            base_log_odds=F.lit(base_log_odds),
        ),
        "probability",
    )
