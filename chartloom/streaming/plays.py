"""Streaming job for play reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import to_utc_date
from chartloom.functions.measures import total
from chartloom.operators.rankings import clean_play_reports
from chartloom.schemas import ENTRY_KEY
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import collect_chart_dates
from chartloom.storage.keyed_table import KeyedTable
from chartloom.storage.workspace import resolve_output_folder
from chartloom.streaming.runner import run_available_batches

# The weekly run starts on Saturday, this many days after the chart date. Later reports miss it.
LATE_AFTER_DAYS = 2

_LEDGER_SCHEMA = (
    "report_id bigint, market string, track_id string, plays bigint, received_at timestamp, "
    "batch bigint, chart_date date"
)
_SUM_COLUMNS = ("reports", "plays", "late_plays")


def _weekly_totals(reports: DataFrame) -> DataFrame:
    is_late = F.datediff(to_utc_date("received_at"), "chart_date") >= LATE_AFTER_DAYS
    late_plays = total(F.when(is_late, F.col("plays")))
    aggregations = alias_columns(
        reports=F.count("*"), plays=F.sum("plays"), late_plays=late_plays
    )
    return reports.groupBy(*ENTRY_KEY).agg(*aggregations)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ENTRY_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def stream_weekly_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly play totals per market and track, counting each report exactly once.

    Reports and their duplicates can arrive arbitrarily late, so processed ids are tracked in a
    ledger table rather than in unbounded executor state. Duplicates share a chart date, so each
    micro-batch reads only the ledger partitions for its own weeks.
    """
    job_dir = resolve_output_folder(spark, out_dir) / "weekly_plays"
    ledger = (job_dir / "counted_reports").create()
    table = KeyedTable(
        job_dir / "table",
        _weekly_totals(ledger.read(_LEDGER_SCHEMA)).schema,
        _merge_totals,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports = clean_play_reports(
            batch_df, "market", "track_id", "plays", "received_at"
        )
        if batch_id > 0:
            in_batch_weeks = F.col("chart_date").isin(
                sorted(collect_chart_dates(reports))
            )
            seen_reports = ledger.read(_LEDGER_SCHEMA).filter(
                (F.col("batch") < batch_id) & in_batch_weeks
            )
            reports = reports.join(
                seen_reports.select("report_id"), "report_id", "left_anti"
            )
        batch_dir = ledger / f"batch={batch_id}"
        writer = reports.hint("rebalance", "chart_date").write.partitionBy("chart_date")
        writer.mode("overwrite").parquet(batch_dir.path)
        table.upsert(batch_id, _weekly_totals(batch_dir.read(_LEDGER_SCHEMA)))

    run_available_batches(
        LandingZone(spark, data_dir).stream("play_reports", files_per_batch),
        job_dir,
        write_batch,
    )
    return table.read()
