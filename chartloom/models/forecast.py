"""Forecast next week's streams as this week's streams times a predicted growth factor."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import lag_by_days, chart_date_window
from chartloom.functions.measures import clamp
from chartloom.models.fitting import fit_model, settled_before
from chartloom.schemas import MARKET_TRACK_KEY, ENTRY_KEY

_HISTORY_DAYS = 35

# Viral spikes are unpredictable. Clipping the log growth label keeps these outliers from skewing
# the fit away from typical weeks.
_MAX_LOG_GROWTH = 0.5

# `growth`, `trend` and `above_mean` are measured in log streams and are null without prior weeks.
_INPUTS = {
    "growth": "least(greatest(coalesce(growth, 0), -0.4), 0.4)",
    "jump": "least(greatest(coalesce(growth, 0) - 0.4, 0), 1)",
    "trend": "least(greatest(coalesce(trend, 0), -0.4), 0.4)",
    "above_mean": "least(greatest(coalesce(above_mean, 0), -1), 1)",
    "new_or_back": "growth IS NULL",
    "youth": "1 / greatest(coalesce(weeks_on_chart, 10), 1)",
    "age": "ln(greatest(coalesce(weeks_on_chart, 10), 1))",
    "rank": "ln(greatest(rank, 1))",
}


def build_stream_histories(entries: DataFrame) -> DataFrame:
    """Return entries with positive streams, with recent trend features and `actual_next`."""
    log_streams = F.log("streams")
    trailing_window = chart_date_window(*MARKET_TRACK_KEY).rangeBetween(
        -_HISTORY_DAYS, 0
    )
    weeks_covered = (
        F.datediff("chart_date", F.first("chart_date").over(trailing_window)) / 7
    )
    return entries.filter(F.col("streams") > 0).select(
        *ENTRY_KEY,
        "rank",
        "weeks_on_chart",
        "streams",
        *alias_columns(
            growth=log_streams - lag_by_days(log_streams, 7, *MARKET_TRACK_KEY),
            trend=F.try_divide(
                log_streams - F.first(log_streams).over(trailing_window), weeks_covered
            ),
            above_mean=log_streams - F.avg(log_streams).over(trailing_window),
            actual_next=lag_by_days("streams", -7, *MARKET_TRACK_KEY),
        ),
    )


def predict(histories: DataFrame, cutoff: date) -> DataFrame:
    """Train on charts before `cutoff` and forecast streams for entries on or after it."""
    log_growth = F.log(F.col("actual_next") / F.col("streams"))
    train_df = (
        histories.filter(settled_before("chart_date", 7, cutoff))
        .dropna(subset="actual_next")
        .withColumn("label", clamp(log_growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH))
    )
    model = fit_model(
        train_df, _INPUTS, LinearRegression(solver="normal", regParam=1e-4)
    )
    scored_df = model.transform(histories.filter(F.col("chart_date") >= cutoff))
    growth_factor = (
        F.exp("prediction") if "prediction" in scored_df.columns else F.lit(1.0)
    )
    forecast = (F.col("streams") * growth_factor).alias("forecast")
    return scored_df.select(*ENTRY_KEY, "streams", "actual_next", forecast)


def accuracy(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and a no-change baseline."""
    error_exprs = {
        name: F.avg(F.abs(F.log(F.col(prediction_col) / F.col("actual_next"))))
        for name, prediction_col in {
            "model_error": "forecast",
            "repeat_error": "streams",
        }.items()
    }
    return forecasts.agg(*alias_columns(rows=F.count("actual_next"), **error_exprs))
