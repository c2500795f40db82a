"""Streaming jobs for API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.text import non_empty
from chartloom.operators import paging
from chartloom.operators.catalog import union_by_kind
from chartloom.operators.grouping import earliest_per_key, latest_per_key
from chartloom.schemas import AUDIO_FEATURES
from chartloom.sources import responses
from chartloom.sources.landing import LandingZone
from chartloom.storage.keyed_table import KeyedTable
from chartloom.storage.workspace import resolve_output_folder
from chartloom.streaming.runner import run_available_batches, upsert_stream

# Alert when more than 1 in N attempts in an hour were rate limited or failed.
ALERT_RATE_DENOMINATOR = 5

_LOG_KINDS = ("track", "artist", "feature", "search")
_DATASET_ITEM_KEY = ("collection_id", "search_type", "item_id")


def _merge_latest_features(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records, "track_id", "seq", "feature_pos", records=F.sum("records")
    )


def stream_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each track's latest audio features. A late, older response never overwrites them.

    All values come from the record with the highest `seq`, and `records` counts every record seen
    for the track.
    """

    def reduce_batch(batch_df: DataFrame) -> DataFrame:
        return _merge_latest_features(
            responses.feature_records(batch_df).withColumn("records", F.lit(1))
        )

    stream = LandingZone(spark, data_dir).stream("feature_responses", files_per_batch)
    job_dir = resolve_output_folder(spark, out_dir) / "current_features"
    table = upsert_stream(stream, job_dir, reduce_batch, _merge_latest_features)
    return table.select("track_id", "seq", *AUDIO_FEATURES, "source", "records")


def _merge_first_seen_items(items: DataFrame) -> DataFrame:
    return earliest_per_key(
        items, _DATASET_ITEM_KEY, "first_seq", "index", sightings=F.sum("sightings")
    )


def stream_search_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate search results per collection, keeping each item's first occurrence.

    Every successful attempt counts, regardless of the search's result limit. Occurrences are
    ordered by `seq`, so a late-arriving page can still provide the first one.
    """
    landing = LandingZone(spark, data_dir)

    def reduce_batch(batch_df: DataFrame) -> DataFrame:
        pages = paging.decode_pages(landing["search_requests"], batch_df)
        items = pages.select("*", F.posexplode("items").alias("index", "item")).select(
            "collection_id",
            "search_type",
            "search_id",
            "index",
            *alias_columns(
                item_id="item.id",
                item_name="item.name",
                first_seq="seq",
                sightings=F.lit(1),
            ),
        )
        return _merge_first_seen_items(items.filter(non_empty("item_id")))

    stream = landing.stream("search_responses", files_per_batch)
    job_dir = resolve_output_folder(spark, out_dir) / "collection_items"
    table = upsert_stream(stream, job_dir, reduce_batch, _merge_first_seen_items)
    return table.select(
        *_DATASET_ITEM_KEY, "first_seq", "search_id", "item_name", "sightings"
    )


def _hourly_health(attempts: DataFrame) -> DataFrame:
    reason = responses.failure_reason()
    hourly_counts = attempts.groupBy("kind", F.window("received_at", "1 hour")).agg(
        *alias_columns(
            attempts=F.count("*"),
            ok=F.count_if(reason.isNull()),
            not_found=F.count_if(reason == "not_found"),
            rate_limited=F.count_if(reason == "rate_limited"),
            no_answer=F.count_if(reason == "no_answer"),
            other_errors=F.count_if(reason == "http_error"),
        )
    )
    error_count = F.col("rate_limited") + F.col("no_answer") + F.col("other_errors")
    return (
        hourly_counts.withColumn("window", F.col("window.start"))
        .withColumnRenamed("window", "hour_start")
        .withColumn("alert", error_count * ALERT_RATE_DENOMINATOR > F.col("attempts"))
    )


def _merge_hourly_health(hours: DataFrame) -> DataFrame:
    return latest_per_key(hours, ("kind", "hour_start"), "attempts")


def stream_lookup_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly success, not-found, rate-limit and error counts for all four response logs.

    The running counts live in Spark's state store, which grows by four rows per hour regardless of
    traffic. Each micro-batch upserts only the hours it updated.
    """
    landing = LandingZone(spark, data_dir)
    logs = {
        kind: landing.stream(f"{kind}_responses", files_per_batch).select(
            "status", "received_at"
        )
        for kind in _LOG_KINDS
    }
    hourly_counts = _hourly_health(union_by_kind(**logs))
    job_dir = resolve_output_folder(spark, out_dir) / "lookup_health"
    table = KeyedTable(job_dir / "table", hourly_counts.schema, _merge_hourly_health)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            # A replayed batch must still be evaluated so that Spark can commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    run_available_batches(hourly_counts, job_dir, write_batch, "update")
    return table.read()
