"""Jobs that plan chart downloads, and that audit and load the downloaded files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import utc_today
from chartloom.functions.ids import format_chart_file_name, chart_url
from chartloom.operators import downloads, quality
from chartloom.schemas import CHART_KEY, CHART_FIELDS
from chartloom.session import run_concurrently
from chartloom.sources import chart_files
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import DatePartitionedTable, collect_chart_dates
from chartloom.storage.refresh import landed_signatures, refresh, signatures
from chartloom.storage.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _runs(
    landing: LandingZone, as_of: date | None, weeks: int | None, market: str | None
) -> DataFrame:
    """Return the download runs in `chart_requests`, or build them from the options if any is set."""
    if as_of is None and weeks is None and market is None:
        return landing["chart_requests"]
    requested_market = landing.spark.range(1).select(F.lit(market).alias("market"))
    markets = requested_market if market else landing["chart_rows"]
    return downloads.build_market_runs(
        markets, as_of or utc_today(), 1 if weeks is None else weeks
    )


def chart_download_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
    market: str | None = None,
) -> DataFrame:
    """Expand download runs into chart weeks, and write the missing weeks to `fetch_list`.

    Runs are read from `chart_requests` unless `as_of`, `weeks` or `market` is set. In that case
    they cover the latest `weeks` charts (default: 1) up to `as_of` (default: today) for `market`
    (default: all archived markets).
    """
    landing = LandingZone(spark, data_dir)
    runs = _runs(landing, as_of, weeks, market)
    manifest = downloads.build_download_manifest(
        runs, landing["chart_rows"], landing["chart_files"]
    )
    output = resolve_output_folder(spark, out_dir)
    manifest = output.save("download_manifest", manifest)
    output.save("fetch_list", downloads.fetch_list(manifest))
    return manifest


def market_backfill_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    weeks: int | None = None,
    market: str | None = None,
) -> DataFrame:
    """Backfill the requested weeks from downloaded files, and list the weeks still to fetch.

    Weeks are selected as in `chart_download_run`, and the market need not be archived yet. A week's
    outcome is 'kept' if it has landed chart rows, 'loaded' if it has a valid file, and 'fetch'
    otherwise. Obtained and requested week counts per market are written to `coverage`.
    """
    landing = LandingZone(spark, data_dir)
    output = resolve_output_folder(spark, out_dir) / "backfill"
    landed_rows = landing["chart_rows"]
    archived_signatures, files = run_concurrently(
        spark,
        lambda: landed_signatures(landed_rows, output),
        lambda: materialize(chart_files.current_files(landing["chart_files"])),
    )
    plan = output.save(
        "plan",
        downloads.build_backfill_plan(
            _runs(landing, as_of, weeks, market), archived_signatures, files
        ),
    )
    backfill_rows = materialize(
        chart_files.downloaded_charts(files.join(plan, "file_id", "left_semi"))
    )
    archive = DatePartitionedTable(output / "chart_archive", landed_rows.schema)
    all_rows = landed_rows.unionByName(backfill_rows)
    current_signatures = archived_signatures.unionByName(signatures(backfill_rows))
    is_obtained = F.col("outcome") != "fetch"
    download_cols = alias_columns(
        url=chart_url(*CHART_KEY), file_name=format_chart_file_name(*CHART_KEY)
    )
    coverage_aggs = alias_columns(
        obtained=F.count_if(is_obtained), requested=F.count("*")
    )
    run_concurrently(
        spark,
        lambda: refresh(
            archive, current_signatures, lambda changes: changes.of(all_rows).distinct()
        ),
        lambda: output.save(
            "fetch_list", plan.filter(~is_obtained).select(*CHART_KEY, *download_cols)
        ),
        lambda: output.save("coverage", plan.groupBy("market").agg(*coverage_aggs)),
        lambda: log.info(
            "Obtained %d of %d requested weeks", *plan.agg(*coverage_aggs).first()
        ),
    )
    rows_by_chart = archive.read(collect_chart_dates(plan.filter(is_obtained))).groupBy(
        *CHART_KEY
    )
    totals = rows_by_chart.agg(
        *alias_columns(stored_rows=F.count("*"), streams=F.sum("streams"))
    )
    return plan.join(totals, list(CHART_KEY), "left").fillna(
        0, ["stored_rows", "streams"]
    )


def week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived weeks of each download run and list the missing ones.

    Returns one row per run. Missing dates are listed in backfill order, newest first. Unknown
    markets and future dates count as missing.
    """
    landing = LandingZone(spark, data_dir)
    return downloads.compute_archive_coverage(
        landing["chart_requests"], landing["chart_rows"]
    )


def chart_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and invalid line count of each downloaded file.

    A valid file is 'current' or 'superseded'. An invalid file reports its first validation error:
    'not_chart', 'undated', 'bad_header' or 'no_rows'. Use this to debug why a week did not load.
    """
    return chart_files.audit_files(LandingZone(spark, data_dir)["chart_files"])


def chart_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the current chart files into a typed table, and quarantine unparseable input.

    The table has one row per valid line, including duplicates. Each file overwrites only the rows
    for its own market and week, so the load is idempotent.
    """
    files = LandingZone(spark, data_dir)["chart_files"]
    output = resolve_output_folder(spark, out_dir)
    current_files = chart_files.current_files(files)
    lines = chart_files.good_lines(current_files).select(
        *CHART_KEY, "line_no", *CHART_FIELDS, "source_file"
    )
    table = DatePartitionedTable(output / "chart_lines", lines.schema)
    run_concurrently(
        spark,
        lambda: table.replace_charts(lines, current_files),
        lambda: output.save("chart_file_quarantine", chart_files.rejected_input(files)),
    )
    return table.read()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each market's most recently downloaded chart file, regardless of its chart week.

    Files are selected by modification time and name, not by content. If the selected file is
    invalid, its market returns no rows, so stale data is not mistaken for the latest.
    """
    return chart_files.newest_file_lines(LandingZone(spark, data_dir)["chart_files"])


def new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded chart files whose names are not yet in the archive.

    Files are matched by name only, so a renamed copy counts as new and a correction with an
    already loaded name does not. Use `chart_revision_diff` to find corrections.
    """
    landing = LandingZone(spark, data_dir)
    return chart_files.unloaded_file_lines(
        landing["chart_files"], landing["chart_rows"]
    )


def chart_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current chart files against the weeks that are already archived.

    Returns one row per track that would be 'added', 'removed' or 'changed' in rank or streams. A
    file that matches the archive produces no rows.
    """
    landing = LandingZone(spark, data_dir)
    lines = chart_files.good_lines(chart_files.current_files(landing["chart_files"]))
    return quality.diff_chart_revisions(landing["chart_rows"], lines)
