"""Metric expressions shared by the chart reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.dates import lag_by_days
from chartloom.schemas import NO_PREVIOUS_RANK, MARKET_TRACK_KEY

# A hit is a track at this rank or better.
HIT_RANK_THRESHOLD = 10


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(flag: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(flag, F.lit(False))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation. `x` and `y` must be null in the same rows.

    Returns null for fewer than three pairs, or if either column is constant (where `corr` fails).
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.count(x) >= 3) & both_vary, pearson)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_hit() -> Column:
    """Return whether a chart row is in the top ten."""
    return F.col("rank") <= HIT_RANK_THRESHOLD


def rank_band() -> Column:
    """Bucket a chart row by rank: 'top10', 'top50' (ranks 11 to 50) or 'rest'."""
    return (
        F.when(is_hit(), "top10").when(F.col("rank") <= 50, "top50").otherwise("rest")
    )


def is_debut() -> Column:
    """Return whether the publisher reports a row as the track's first-ever week on the chart."""
    return (F.col("previous_rank") == NO_PREVIOUS_RANK) & (F.col("weeks_on_chart") == 1)


def rank_change() -> Column:
    """Return the positions gained since the published previous rank, or null if there is none."""
    return F.when(F.col("previous_rank") > 0, F.col("previous_rank") - F.col("rank"))


def stream_growth() -> Column:
    """Return the week-over-week stream growth rate, or null without a positive baseline."""
    previous_streams = lag_by_days("streams", 7, *MARKET_TRACK_KEY)
    return F.when(previous_streams > 0, F.try_divide("streams", previous_streams) - 1)


def duration_seconds(milliseconds: ColumnOrName) -> Column:
    """Convert milliseconds to seconds, rounded to one decimal place.

    Like `printf`, this rounds the exact binary value of the quotient. `round` and `bround` use its
    decimal representation instead, which gives different results on halfway cases.
    """
    formatted = F.format_number(as_column(milliseconds) / 1000, 1)
    return F.replace(formatted, F.lit(",")).cast("double")
