"""Plan download runs and report which of the requested chart weeks are already available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import format_iso_date, latest_chart_date
from chartloom.functions.ids import format_chart_file_name, chart_url
from chartloom.functions.text import concat_ordered
from chartloom.operators.archive import get_chart_calendar
from chartloom.operators.joins import flag_matches, lookup_join
from chartloom.schemas import CHART_KEY


def build_market_runs(markets: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """Create one download run per distinct `market`, all with the same `as_of` and `weeks`."""
    run_columns = alias_columns(
        run_id=F.xxhash64("market"), as_of=F.lit(as_of), weeks=F.lit(weeks)
    )
    return markets.select("market").distinct().select("market", *run_columns)


def _explode_requested_weeks(runs: DataFrame, chart_rows: DataFrame) -> DataFrame:
    """Return one row per run and requested week. A run with no weeks gets one row with a null date."""
    week_indexes = F.when(F.col("weeks") > 0, F.sequence(F.lit(0), F.col("weeks") - 1))
    requested_weeks = runs.select(
        "run_id",
        "market",
        *alias_columns(
            latest_week=latest_chart_date("as_of"),
            week_index=F.explode_outer(week_indexes),
        ),
    ).withColumn("chart_date", F.date_sub("latest_week", 7 * F.col("week_index")))
    return flag_matches(
        requested_weeks, get_chart_calendar(chart_rows), CHART_KEY, "archived"
    )


def build_download_manifest(
    runs: DataFrame, chart_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per run and week, with the chart's URL, file name and download state."""
    requested_weeks = (
        _explode_requested_weeks(runs, chart_rows)
        .filter(F.col("week_index").isNotNull())
        .withColumn("file_name", format_chart_file_name(*CHART_KEY))
    )
    state = (
        F.when(F.col("archived"), "archived")
        .when(F.col("downloaded"), "downloaded")
        .otherwise("missing")
    )
    flagged = flag_matches(
        requested_weeks, files.select("file_name").distinct(), "file_name", "downloaded"
    )
    return flagged.select(
        "run_id",
        *CHART_KEY,
        "week_index",
        *alias_columns(url=chart_url(*CHART_KEY), file_name="file_name", state=state),
    )


def build_backfill_plan(
    runs: DataFrame, chart_rows: DataFrame, current_files: DataFrame
) -> DataFrame:
    """Return one row per requested market and week, with its run count, `outcome` and file to load."""
    requested_weeks = _explode_requested_weeks(runs, chart_rows).dropna(
        subset="week_index"
    )
    run_counts = requested_weeks.groupBy(*CHART_KEY, "archived").agg(
        F.count("*").alias("runs")
    )
    unarchived_outcome = F.when(F.isnotnull("file_id"), "loaded").otherwise("fetch")
    outcome = F.when(F.col("archived"), "kept").otherwise(unarchived_outcome)
    file_to_load = F.when(~F.col("archived"), F.col("file_id"))
    with_files = lookup_join(
        run_counts, current_files.select(*CHART_KEY, "file_id"), CHART_KEY
    )
    return with_files.select(
        *CHART_KEY, "runs", *alias_columns(outcome=outcome, file_id=file_to_load)
    )


def fetch_list(manifest: DataFrame) -> DataFrame:
    """Return the charts that still need to be downloaded, deduplicated across runs."""
    return (
        manifest.filter(F.col("state") == "missing")
        .select(*CHART_KEY, "url", "file_name")
        .distinct()
    )


def compute_archive_coverage(runs: DataFrame, chart_rows: DataFrame) -> DataFrame:
    """Count how many of each run's requested weeks are archived, and list the missing dates."""
    missing_date = F.when(~F.col("archived"), format_iso_date("chart_date"))
    aggregations = alias_columns(
        requested=F.count("week_index").cast("int"),
        obtained=F.count_if("archived").cast("int"),
        missing_dates=concat_ordered(missing_date, ",", "week_index"),
    )
    return (
        _explode_requested_weeks(runs, chart_rows)
        .groupBy("run_id", "market", "latest_week")
        .agg(*aggregations)
        .withColumn("coverage", F.try_divide("obtained", "requested"))
    )
