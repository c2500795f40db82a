"""Jobs that maintain the track and artist tables and process the lookup logs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import format_iso_month, to_utc_date
from chartloom.operators import catalog
from chartloom.session import run_concurrently
from chartloom.sources import responses
from chartloom.sources.landing import LandingZone
from chartloom.storage.exports import timestamped_name
from chartloom.storage.folder import Folder
from chartloom.storage.keyed_table import KeyedTable
from chartloom.storage.workspace import materialize, resolve_output_folder


def _upsert_new_lookups(
    lookups: DataFrame,
    folder: Folder,
    period: Column,
    decode: Callable[..., DataFrame],
    combine: Callable[..., DataFrame],
) -> DataFrame:
    """Upsert unprocessed lookups into the table in `folder`, one batch per `period`.

    Each response's batch number is written to a batch log before any upsert runs. A response counts
    as processed once its batch commits, so it is applied exactly once even if it arrives late.
    """
    table = KeyedTable(folder, decode(lookups).schema, combine)
    batch_log = folder / "responses"
    last_batch = table.last_batch()
    if last_batch >= 0:
        processed = batch_log.read("seq bigint, batch int").filter(
            F.col("batch") <= last_batch
        )
        lookups = materialize(lookups.join(processed, "seq", "left_anti"))
    periods = sorted(value for (value,) in lookups.select(period).distinct().collect())
    if periods:
        batched_lookups = lookups.withColumn(
            "batch", last_batch + F.array_position(F.lit(periods), period)
        )
        log_writer = batched_lookups.select("seq", "batch").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        # Materialize all batches in one scan of the lookups, so each upsert reads only its partition.
        batches, _ = run_concurrently(
            folder.spark,
            lambda: materialize(
                combine(decode(batched_lookups, "batch"), "batch"), divided_by="batch"
            ),
            lambda: log_writer.parquet(
                batch_log.path, "overwrite", partitionBy="batch"
            ),
        )
        for batch_id in range(last_batch + 1, last_batch + 1 + len(periods)):
            table.upsert(
                batch_id, batches.filter(F.col("batch") == batch_id).drop("batch")
            )
    return table.read()


def track_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the track lookups into the stored track table, one batch per month.

    All of a track's columns come from its document with the highest `seq`. A restart resumes from
    the first uncommitted month, and a rerun decodes only unprocessed responses.
    """
    return _upsert_new_lookups(
        LandingZone(spark, data_dir)["track_responses"],
        resolve_output_folder(spark, out_dir) / "track_catalog",
        format_iso_month(to_utc_date("received_at")),
        catalog.track_versions,
        catalog.merge_track_versions,
    )


def artist_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_at: datetime
) -> DataFrame:
    """Load the artist table as of `first_load_at`, then merge all later lookups into it.

    Returns the merged table with each artist's changes since the initial load, which is stored as
    a separate table. A rerun decodes only unprocessed responses.
    """
    lookups = LandingZone(spark, data_dir)["artist_responses"]
    output = resolve_output_folder(spark, out_dir)
    is_incremental = F.col("received_at") >= first_load_at
    upsert_args = is_incremental, catalog.artist_versions, catalog.merge_artist_versions
    first_load, merged = run_concurrently(
        spark,
        partial(
            _upsert_new_lookups,
            lookups.filter(~is_incremental),
            output / timestamped_name("first_load", first_load_at),
            *upsert_args
        ),
        partial(_upsert_new_lookups, lookups, output / "artist_catalog", *upsert_args),
    )
    return catalog.classify_artist_changes(first_load, merged)


def artist_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each artist's name, metrics and genres.

    Versions are ordered by lookup arrival, and reverting to earlier values creates a new version.
    Failed lookups neither open nor close a version.
    """
    history = catalog.build_artist_history(
        LandingZone(spark, data_dir)["artist_responses"]
    )
    return resolve_output_folder(spark, out_dir).save("artist_history", history)


def audio_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the batched audio-feature responses into a single table.

    Rows are not deduplicated. `was_requested` distinguishes requested ids from unrequested ids
    that the API returned.
    """
    return catalog.flatten_feature_responses(
        LandingZone(spark, data_dir)["feature_responses"]
    )


def lookup_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine failed track and artist lookups, and flag those recovered by a later attempt.

    The quarantine table retains the raw response bodies. The failure reason is 'no_answer',
    'not_found', 'rate_limited', 'http_error', 'unreadable' or 'no_id'.
    """
    landing = LandingZone(spark, data_dir)
    failed_lookups = catalog.union_by_kind(
        track=catalog.find_failed_lookups(landing["track_responses"]),
        artist=catalog.find_failed_lookups(landing["artist_responses"]),
    )
    quarantined = resolve_output_folder(spark, out_dir).save(
        "lookup_quarantine", failed_lookups
    )
    return quarantined.drop("received_at", "body")


def lookup_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempt counts and wait times for track and artist lookups.

    Use this to weigh the lookups lost with a lower retry limit against the cost of a higher one.
    """
    landing = LandingZone(spark, data_dir)
    outcomes = catalog.union_by_kind(
        track=responses.lookup_outcomes(landing["track_responses"]),
        artist=responses.lookup_outcomes(landing["artist_responses"]),
    )
    return catalog.summarize_retries(outcomes)


def lookup_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of the track and artist ids the charts need, and a list of pending ids.

    An id's state is 'resolved', 'not_found', 'relinked' (to another id) or 'to_fetch'. A
    rate-limited client should request only the 'to_fetch' ids.
    """
    landing = LandingZone(spark, data_dir)
    output = resolve_output_folder(spark, out_dir)
    required_lookups = catalog.get_required_lookups(
        landing["chart_rows"], landing["track_responses"], landing["artist_responses"]
    )
    manifest = output.save("lookup_manifest", required_lookups)
    output.save(
        "lookup_work_list", manifest.filter(F.col("state") == "to_fetch").drop("state")
    )
    return manifest


def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in API responses to detect schema drift.

    Returns one row per document kind and top-level field, including undeclared fields, with its
    present, null and absent counts and when it was first and last seen.
    """
    landing = LandingZone(spark, data_dir)
    documents = catalog.union_by_kind(
        track=responses.variant_documents(landing["track_responses"]),
        artist=responses.variant_documents(landing["artist_responses"]),
        feature=responses.variant_feature_records(landing["feature_responses"]).drop(
            "feature_pos"
        ),
    )
    return catalog.profile_fields(documents)
