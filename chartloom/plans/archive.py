"""Jobs that load, update, clean and validate the chart archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import latest_chart_date, recent_chart_dates, utc_today
from chartloom.operators import quality
from chartloom.plans.tables import MergedCharts
from chartloom.schemas import CHART_KEY, CHART_FIELDS
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import DatePartitionedTable, save_by_date
from chartloom.storage.refresh import landed_signatures, refresh
from chartloom.storage.workspace import resolve_output_folder


def chart_archive_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, backfilled and corrected chart files into the stored archive.

    Each file overwrites all rows for its market and week. Newly landed chart rows are also
    ingested. Unchanged chart date partitions are not rewritten.
    """
    merged = MergedCharts(
        LandingZone(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    merged.refresh_archive()
    return merged.archive.read()


def chart_week_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int = 10,
) -> DataFrame:
    """Read the latest `weeks` charts up to `as_of` from the archive, pruning other partitions.

    Weeks that have landed since the last run are ingested first. `as_of` defaults to today.
    """
    chart_rows = LandingZone(spark, data_dir)["chart_rows"]
    output = resolve_output_folder(spark, out_dir)
    archive = DatePartitionedTable(output / "landed_charts", chart_rows.schema)
    refresh(
        archive,
        landed_signatures(chart_rows, output),
        lambda changes: changes.of(chart_rows).distinct(),
    )
    as_of = as_of or utc_today()
    week_index = (F.datediff(latest_chart_date(F.lit(as_of)), "chart_date") / 7).cast(
        "int"
    )
    recent_rows = archive.read(recent_chart_dates(as_of, weeks))
    return recent_rows.select(*CHART_KEY, week_index.alias("week_index"), *CHART_FIELDS)


def chart_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per market, week and track with quality flags, and quarantine dropped rows.

    Deduplication keeps a track's best rank, and ranks are not renumbered. Implausible values are
    flagged but not modified, so each downstream analysis can decide what to filter out.
    """
    chart_rows = LandingZone(spark, data_dir)["chart_rows"]
    output = resolve_output_folder(spark, out_dir)
    cleaned = save_by_date(
        quality.clean_chart(chart_rows),
        output / "chart_clean",
        covered=chart_rows,
        placed=True,
    )
    output.save(
        "chart_clean_quarantine", quality.find_dropped_rows(chart_rows, cleaned)
    )
    return cleaned


def chart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived chart for duplicate loads, gaps, missing values and late arrival.

    Returns one row per market and week. `passed` depends only on the chart's own rows. Arrival
    delay and the gap since the previous chart are reported but do not fail the check.
    """
    return quality.build_quality_report(LandingZone(spark, data_dir)["chart_rows"])


def chart_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute peak, previous rank and weeks on chart, and flag conflicting published values.

    Returns one row per chart entry. Published values also cover weeks missing from the archive,
    so a mismatch is flagged only if no missing week could explain it.
    """
    return quality.find_history_conflicts(LandingZone(spark, data_dir)["chart_rows"])


def normalize_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the track ids parsed from each chart URI by the lookup and reporting rules.

    Track and feature lookups use the text after the last ':', while reports also strip whitespace
    and parse share links. If the two ids differ, the lookup will not match.
    """
    return quality.build_uri_report(LandingZone(spark, data_dir)["chart_rows"])
