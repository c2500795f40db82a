"""Cleaning and data quality checks for the chart archive."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import chart_date_window, to_utc_date
from chartloom.functions.ids import track_id, classify_uri_format, uri_tail
from chartloom.functions.measures import coalesce_false
from chartloom.functions.text import non_empty
from chartloom.operators.archive import (
    get_chart_calendar,
    get_chart_entries,
    deduplicate_chart_rows,
    filter_track_rows,
    with_track_id,
)
from chartloom.operators.grouping import earliest_per_key
from chartloom.operators.joins import flag_matches, lookup_join
from chartloom.operators.layout import colocate_by_chart
from chartloom.operators.rankings import with_chart_history
from chartloom.schemas import NO_PREVIOUS_RANK, CHART_KEY, ENTRY_KEY


def clean_chart(chart_rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per entry and flag violations of the chart's consistency rules."""
    track_rows = filter_track_rows(colocate_by_chart(chart_rows))
    entries = earliest_per_key(track_rows, ENTRY_KEY, "rank", copies=F.count("*"))
    preceding_streams = F.lag("streams").over(
        Window.partitionBy(*CHART_KEY).orderBy("rank")
    )
    return entries.select(
        *ENTRY_KEY,
        "rank",
        "artist_names",
        "track_name",
        "source",
        "peak_rank",
        F.nullif("previous_rank", F.lit(NO_PREVIOUS_RANK)).alias("previous_rank"),
        "weeks_on_chart",
        "streams",
        "copies",
        *alias_columns(
            bad_peak=~coalesce_false(F.col("peak_rank").between(1, F.col("rank"))),
            bad_weeks=~coalesce_false(F.col("weeks_on_chart") >= 1),
            bad_streams=~coalesce_false(F.col("streams") >= 1),
            out_of_order=coalesce_false(F.col("streams") >= preceding_streams),
        ),
    )


def find_dropped_rows(chart_rows: DataFrame, clean_entries: DataFrame) -> DataFrame:
    """Return the distinct rows dropped during cleaning, with a `reason` and a `dropped` count."""
    duplicated_entries = clean_entries.filter("copies > 1").select(
        *ENTRY_KEY, F.col("rank").alias("kept_rank")
    )
    return (
        lookup_join(with_track_id(chart_rows), duplicated_entries, ENTRY_KEY)
        .filter(F.col("kept_rank").isNotNull() | ~non_empty("track_id"))
        .groupBy(*chart_rows.columns, "kept_rank")
        .count()
        .selectExpr(
            *chart_rows.columns,
            """CASE
                WHEN kept_rank IS NULL THEN 'no_track_id'
                WHEN kept_rank < rank THEN 'listed_twice'
                ELSE 'loaded_twice'
            END AS reason""",
            "count - int(kept_rank <=> rank) AS dropped",
        )
        .filter("dropped > 0")
    )


def build_quality_report(chart_rows: DataFrame) -> DataFrame:
    """Return one row per chart with its defect counts and ingestion delay."""
    row_counts = chart_rows.groupBy(
        *CHART_KEY, "rank", "uri", "streams", "landed_at"
    ).count()
    non_empty_track_id = F.nullif("track_id", F.lit(""))
    defect_counts = dict(
        repeated_rows=F.sum("count") - F.count("*"),
        missing_ranks=F.greatest(F.max("rank"), F.lit(0))
        - F.count_if(F.col("rank") >= 1),
        rows_without_id=F.count("*") - F.count(non_empty_track_id),
        repeated_tracks=F.count(non_empty_track_id)
        - F.count_distinct(non_empty_track_id),
        null_streams=F.count("*") - F.count("streams"),
    )
    ingestion_delay = F.datediff(to_utc_date(F.max("landed_at")), "chart_date")
    previous_chart_date = F.lag("chart_date").over(chart_date_window("market"))
    return (
        with_track_id(row_counts)
        .groupBy(*CHART_KEY)
        .agg(
            *alias_columns(
                row_count=F.sum("count"), **defect_counts, days_to_land=ingestion_delay
            )
        )
        .withColumn(
            "days_since_previous", F.datediff("chart_date", previous_chart_date)
        )
        .withColumn(
            "passed", reduce(and_, (F.col(name) == 0 for name in defect_counts))
        )
    )


def find_history_conflicts(chart_rows: DataFrame) -> DataFrame:
    """Recompute each entry's history from the archive and flag conflicting published values.

    The publisher also counts weeks that are missing from the archive, so a better published peak
    or a higher published `weeks_on_chart` is not a conflict.
    """
    history = with_chart_history(
        get_chart_entries(chart_rows), "seen_peak", "seen_previous", "seen_weeks"
    )
    next_week_keys = get_chart_calendar(chart_rows).withColumn(
        "chart_date", F.date_add("chart_date", 7)
    )
    previous_rank_differs = F.col("previous_rank") != F.col("seen_previous")
    return flag_matches(
        history, next_week_keys, CHART_KEY, "has_previous_chart"
    ).select(
        *ENTRY_KEY,
        "rank",
        "seen_peak",
        "seen_weeks",
        "seen_previous",
        *alias_columns(
            peak_conflict=coalesce_false(F.col("peak_rank") > F.col("seen_peak")),
            weeks_conflict=coalesce_false(
                F.col("weeks_on_chart") < F.col("seen_weeks")
            ),
            previous_conflict=coalesce_false(
                F.col("has_previous_chart") & previous_rank_differs
            ),
        ),
    )


def diff_chart_revisions(chart_rows: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Return the tracks added, removed or changed between an archived chart and its revised file."""

    def prepare_side(
        df: DataFrame, other_df: DataFrame, prefix: str, *order_cols: str
    ) -> DataFrame:
        shared_chart_rows = lookup_join(
            df, get_chart_calendar(other_df), CHART_KEY, "left_semi"
        )
        return earliest_per_key(
            filter_track_rows(shared_chart_rows), ENTRY_KEY, *order_cols
        ).select(
            *ENTRY_KEY,
            F.col("rank").alias(f"{prefix}_rank"),
            F.col("streams").alias(f"{prefix}_streams"),
        )

    old_entries = prepare_side(chart_rows, file_lines, "old", "rank")
    new_entries = prepare_side(file_lines, chart_rows, "new", "rank", "line_no")
    same_rank = F.col("old_rank").eqNullSafe(F.col("new_rank"))
    same_streams = F.col("old_streams").eqNullSafe(F.col("new_streams"))
    change_type = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_entries.join(new_entries, list(ENTRY_KEY), "full")
        .filter(~(same_rank & same_streams))
        .withColumn("change", change_type)
        .select(
            *ENTRY_KEY, "change", "old_rank", "new_rank", "old_streams", "new_streams"
        )
    )


def build_uri_report(chart_rows: DataFrame) -> DataFrame:
    """Return each distinct URI with its last segment, parsed track id, format and row count."""
    parsed_cols = alias_columns(
        uri_tail=uri_tail("uri"),
        track_id=track_id("uri"),
        form=classify_uri_format("uri"),
    )
    tail_matches_id = uri_tail("uri") == track_id("uri")
    uri_counts = (
        deduplicate_chart_rows(chart_rows.filter(F.col("uri").isNotNull()), "uri")
        .groupBy("uri")
        .count()
    )
    return uri_counts.select(
        "uri",
        *parsed_cols,
        *alias_columns(rules_agree=tail_matches_id, row_count="count"),
    )
