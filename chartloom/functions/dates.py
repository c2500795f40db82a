"""Chart calendar helpers. A chart week runs from Friday to Thursday and is dated by its Thursday.

All functions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column, order_keys_for_sort

_THURSDAY_WEEKDAY = 3
_SECONDS_PER_DAY = 86_400


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def latest_chart_date(day: ColumnOrName) -> Column:
    """Return the latest chart date as of `day`: the last Thursday on or before it."""
    return F.date_sub(F.next_day(day, "THU"), 7)


def chart_date_of(day: ColumnOrName) -> Column:
    """Return the chart date for plays on `day`: the first Thursday on or after it."""
    return F.next_day(F.date_sub(day, 1), "THU")


def recent_chart_dates(as_of: date, weeks: int) -> list[date]:
    """Return the latest `weeks` chart dates on or before `as_of`, in descending order."""
    latest_date = as_of - timedelta(days=(as_of.weekday() - _THURSDAY_WEEKDAY) % 7)
    return [latest_date - timedelta(weeks=offset) for offset in range(weeks)]


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM-DD`."""
    return as_column(day).cast("string")


def format_iso_month(day: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring_index(format_iso_date(day), "-", 2)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a `YYYY-MM-DD` string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def release_day(text: ColumnOrName) -> Column:
    """Parse a release date of year, month or day precision, defaulting missing parts to 01."""
    length = F.length(text)
    suffix = F.when(length == 4, "-01-01").when(length == 7, "-01").otherwise("")
    return parse_iso_date(F.concat(text, suffix))


def chart_date_window(*keys: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by chart date, with range frames in days.

    Rows should be unique per key and date, so that the number of dates bounds the partition size.
    """
    return Window.partitionBy(*order_keys_for_sort(keys)).orderBy(
        F.unix_date("chart_date")
    )


def lag_by_days(value: ColumnOrName, days: int, *keys: ColumnOrName) -> Column:
    """Return the value for the same key exactly `days` earlier, or null if that date has no row."""
    return F.first(value).over(chart_date_window(*keys).rangeBetween(-days, -days))
