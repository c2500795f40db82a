"""Split raw records into rows to load into the warehouse and rejected rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import total
from chartloom.functions.text import non_empty
from chartloom.operators.archive import filter_track_rows, with_track_id
from chartloom.operators.grouping import earliest_per_key, latest_per_key
from chartloom.operators.layout import colocate_by_chart
from chartloom.schemas import ARTIST_FIELDS, ENTRY_KEY, TRACK_FIELDS, to_ddl
from chartloom.sources import responses


class LoadResult(NamedTuple):
    """The deduplicated rows to load, each with its count of raw `records`, and the rejected rows."""

    loaded: DataFrame
    rejected: DataFrame


def chart_load(chart_rows: DataFrame) -> LoadResult:
    """Keep the best-ranked row per market, week and track, and reject rows without a track ID."""
    missing_id_df = (
        with_track_id(chart_rows).filter(~non_empty("track_id")).drop("track_id")
    )
    return LoadResult(
        earliest_per_key(
            filter_track_rows(colocate_by_chart(chart_rows)),
            ENTRY_KEY,
            "rank",
            records=F.count("*"),
        ),
        missing_id_df.withColumn("reason", F.lit("no_track_id")),
    )


def _build_document_load(responses_df: DataFrame, fields: dict[str, str]) -> LoadResult:
    outcomes_df = responses.lookup_outcomes(responses_df, to_ddl(fields))
    documents_df = outcomes_df.filter(F.col("reason").isNull()).select(
        "payload.*", "seq", "received_at"
    )
    return LoadResult(
        latest_per_key(documents_df, "id", "seq", records=F.count("*")),
        responses.lookup_outcomes(responses_df).dropna(subset="reason").drop("payload"),
    )


def track_load(track_responses: DataFrame) -> LoadResult:
    """Keep the latest document per track, and reject responses without a document."""
    return _build_document_load(track_responses, TRACK_FIELDS)


def artist_load(artist_responses: DataFrame) -> LoadResult:
    """Keep the latest document per artist, and reject responses without a document."""
    return _build_document_load(artist_responses, ARTIST_FIELDS)


def feature_load(feature_responses: DataFrame) -> LoadResult:
    """Keep the latest record per ID, and reject elements with no ID and responses with no array."""
    is_array_missing = F.col("elements").isNull()
    elements = F.when(is_array_missing, F.array(F.lit(None))).otherwise(
        F.col("elements")
    )
    reason = (
        F.when(
            is_array_missing,
            F.coalesce(responses.failure_reason(), F.lit("no_feature_array")),
        )
        .when(F.col("element").isNull(), "null_element")
        .otherwise("no_id")
    )
    rejected_df = (
        responses.feature_batches(feature_responses)
        .select("*", F.posexplode(elements).alias("feature_pos", "element"))
        .filter(F.col("element.id").isNull())
        .select(
            *feature_responses.columns,
            *alias_columns(
                feature_pos=F.when(~is_array_missing, F.col("feature_pos")),
                reason=reason,
            ),
        )
    )
    records_df = responses.feature_records(feature_responses)
    latest_df = latest_per_key(
        records_df, "track_id", "seq", "feature_pos", records=F.count("*")
    )
    return LoadResult(latest_df, rejected_df)


def summarize_load(target: str, load_result: LoadResult) -> DataFrame:
    """Return one row with the raw, rejected, superseded and loaded row counts for `target`."""
    outcomes_df = load_result.loaded.select(
        "records", F.lit(True).alias("loaded")
    ).union(load_result.rejected.select(F.lit(1), F.lit(False)))
    return outcomes_df.agg(
        *alias_columns(
            target=F.lit(target),
            raw_rows=total("records"),
            rejected_rows=F.count_if(~F.col("loaded")),
            superseded_rows=total(F.col("records") - 1),
            loaded_rows=F.count_if("loaded"),
        )
    )
