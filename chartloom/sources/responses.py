"""Parse track, artist and audio-feature API responses into typed rows.

A *document* is a response body with status 200 that is one complete JSON object with an id. The
*current* document for an id is the latest one containing it, regardless of which id was requested.
A *feature record* is an element of a complete body's `audio_features` that has an id.

Callers select the fields they need, and the parser skips the rest. The selection never affects
whether a body is valid: arrays are parsed as variants and cast element by element, so a malformed
element becomes null without invalidating the rest of the body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.text import non_empty
from chartloom.functions.variants import try_get_variant
from chartloom.operators.grouping import latest_per_key
from chartloom.schemas import (
    ARTIST_FIELDS,
    FEATURE_FIELDS,
    VARIANT_MAP_TYPE,
    TRACK_FIELDS,
    to_ddl,
)

# HTTP status codes that get special handling.
OK = 200
UNAUTHORIZED = 401
NOT_FOUND = 404
RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload(responses: DataFrame, data_type: str) -> DataFrame:
    """Add a `payload` column with the body parsed as `data_type`.

    The payload is null unless the status is 200 and the body is one complete JSON object.

    By default, Spark's parser returns the leading fields of a truncated body and ignores trailing
    content after a complete one. Parsing `[<body>,null]` yields two values only for a complete body.
    """
    # Typed parsing keeps the last value of a duplicate key. Variants need this setting to match.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_body = F.when(
        F.col("status") == OK, F.concat(F.lit("["), "body", F.lit(",null]"))
    )
    parsed = F.from_json(wrapped_body, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    is_complete = (F.size("_values") == 2) & F.get("_values", 1).isNull()
    return (
        # The explode stops the optimizer from re-parsing the JSON in every downstream filter.
        responses.withColumn("_values", F.explode(F.array(parsed)))
        .withColumn("payload", F.when(is_complete, F.get("_values", 0)))
        .drop("_values")
    )


def failure_reason() -> Column:
    """Map a response's HTTP status to a failure reason, or null for status 200."""
    status = F.col("status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status == NOT_FOUND, "not_found")
        .when(status == RATE_LIMITED, "rate_limited")
        .when(status != OK, "http_error")
    )


def lookup_outcomes(responses: DataFrame, fields: str = "id string") -> DataFrame:
    """Add `payload` to each track or artist lookup, and a `reason` if it is not a valid document."""
    payload_error = F.when(F.isnull("payload"), "unreadable").when(
        F.isnull("payload.id"), "no_id"
    )
    parsed = with_payload(responses, f"struct<{fields}>")
    return parsed.withColumn("reason", F.coalesce(failure_reason(), payload_error))


def _filter_successful(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status") == OK)


def _parse_documents(responses: DataFrame, fields: str) -> DataFrame:
    parsed = with_payload(_filter_successful(responses), f"struct<{fields}>")
    documents = parsed.filter(F.col("payload.id").isNotNull())
    return documents.selectExpr("* EXCEPT (status, body, payload)", "payload.*")


def track_documents(responses: DataFrame, *fields: str) -> DataFrame:
    """Return all track documents: `seq`, `request_id`, `received_at`, `track_id` and `fields`."""
    documents = _parse_documents(responses, to_ddl(TRACK_FIELDS, ("id", *fields)))
    return documents.withColumnRenamed("id", "track_id")


def artist_documents(responses: DataFrame, *fields: str) -> DataFrame:
    """Return all artist documents: `seq`, `request_id`, `received_at`, `artist_id` and `fields`."""
    documents = _parse_documents(responses, to_ddl(ARTIST_FIELDS, ("id", *fields)))
    return documents.withColumnRenamed("id", "artist_id")


def variant_documents(responses: DataFrame) -> DataFrame:
    """Return `seq`, `received_at`, `id` and `document`, a variant map of all original fields."""
    parsed = with_payload(_filter_successful(responses), VARIANT_MAP_TYPE)
    return _with_id(
        parsed.drop("request_id", "status", "body").withColumnRenamed(
            "payload", "document"
        )
    )


def _with_id(documents: DataFrame) -> DataFrame:
    with_ids = documents.withColumn(
        "id", try_get_variant(F.col("document")["id"], "string")
    )
    return with_ids.filter(F.col("id").isNotNull())


def current_tracks(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `track_id` with `fields` from its latest document."""
    documents = track_documents(responses, *fields)
    return latest_per_key(documents, "track_id", "seq").select("track_id", *fields)


def current_artists(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `artist_id` with `fields` from its latest document."""
    documents = artist_documents(responses, *fields)
    return latest_per_key(documents, "artist_id", "seq").select("artist_id", *fields)


def tracks_with_artist_ids(responses: DataFrame, *fields: str) -> DataFrame:
    """Return current tracks with their distinct credited `artist_ids`, lead artist first."""
    artist_ids = F.array_distinct(F.filter("artists.id", non_empty))
    return current_tracks(responses, "artists", *fields).select(
        "track_id", F.coalesce(artist_ids, F.array()).alias("artist_ids"), *fields
    )


def track_credits(responses: DataFrame) -> DataFrame:
    """Return one row per current track and distinct credited artist."""
    return tracks_with_artist_ids(responses).select(
        "track_id", F.explode("artist_ids").alias("artist_id")
    )


def feature_batches(
    responses: DataFrame, element_type: str = f"struct<{to_ddl(FEATURE_FIELDS)}>"
) -> DataFrame:
    """Add `elements` to each response: its parsed `audio_features` array, or null if it has none."""
    parsed = with_payload(responses, "struct<audio_features array<variant>>")
    elements = F.col("payload.audio_features").try_cast(f"array<{element_type}>")
    return parsed.withColumn("elements", elements).drop("payload")


def feature_elements(responses: DataFrame) -> DataFrame:
    """Explode non-null elements into rows of `seq`, `request_ids`, `feature_pos` and their fields."""
    elements = feature_batches(_filter_successful(responses)).select(
        "seq", "request_ids", F.posexplode("elements").alias("feature_pos", "element")
    )
    non_null_elements = elements.filter(F.col("element").isNotNull())
    return non_null_elements.select("seq", "request_ids", "feature_pos", "element.*")


def feature_records(responses: DataFrame) -> DataFrame:
    """Return all feature records: `seq`, `feature_pos`, `track_id`, audio features and `source`."""
    records = feature_elements(responses).filter(F.col("id").isNotNull())
    return records.withColumnRenamed("id", "track_id").drop("request_ids")


def variant_feature_records(responses: DataFrame) -> DataFrame:
    """Return all feature records with their original fields, in the `variant_documents` format."""
    elements = feature_batches(_filter_successful(responses), VARIANT_MAP_TYPE).select(
        "seq", "received_at", F.posexplode("elements").alias("feature_pos", "document")
    )
    return _with_id(elements)


def current_features(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `track_id` with `fields` from its latest feature record."""
    latest = latest_per_key(
        feature_records(responses), "track_id", "seq", "feature_pos"
    )
    return latest.select("track_id", *fields)
