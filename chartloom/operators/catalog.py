"""Track and artist tables built from the lookup logs, and reports on those logs."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.ids import lookup_url
from chartloom.functions.measures import coalesce_false, coalesce_zero
from chartloom.functions.text import join_array
from chartloom.functions.variants import is_json_null, try_get_variant
from chartloom.operators.archive import filter_track_rows
from chartloom.operators.enrichment import drop_image_fields
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordering import number_runs, running_total
from chartloom.schemas import FEATURE_FIELDS
from chartloom.sources import responses

# A change in any of these columns creates a new artist version.
ARTIST_STATE_COLUMNS = ("artist_name", "followers", "popularity", "genres")


def union_by_kind(**dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns, adding each keyword as a leading `kind` column."""
    tagged_dfs = (df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def track_versions(track_responses: DataFrame, *kept: str) -> DataFrame:
    """Convert each track document to a track table row, passing through the `kept` columns."""
    fields = (
        "name",
        "duration_ms",
        "popularity",
        "explicit",
        "external_ids",
        "album",
        "artists",
    )
    return responses.track_documents(track_responses, *fields).select(
        "track_id",
        "seq",
        F.col("name").alias("track_name"),
        "duration_ms",
        "popularity",
        "explicit",
        *alias_columns(
            isrc="external_ids.isrc",
            album_id="album.id",
            release_date="album.release_date",
            credit_count=coalesce_zero(F.array_size("artists")),
            versions=F.lit(1).cast("bigint"),
        ),
        *kept,
    )


def merge_track_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Return the latest version of each track, with its total version count."""
    return latest_per_key(
        versions, (*within, "track_id"), "seq", versions=F.sum("versions")
    )


def artist_versions(artist_responses: DataFrame, *kept: str) -> DataFrame:
    """Convert each artist document to an artist table row, retaining its JSON without images."""
    document = F.col("document")
    return responses.variant_documents(artist_responses).select(
        *alias_columns(
            artist_id="id",
            seq="seq",
            artist_name=try_get_variant(document["name"], "string"),
            followers=try_get_variant(document["followers"], "bigint", "total"),
            popularity=try_get_variant(document["popularity"], "int"),
            genres=join_array(try_get_variant(document["genres"], "array<string>")),
            document=F.to_json(drop_image_fields(document)),
        ),
        *kept,
    )


def merge_artist_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Return the latest version of each artist."""
    return latest_per_key(versions, (*within, "artist_id"), "seq")


def classify_artist_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each artist in `after` as 'inserted', 'updated' or 'unchanged' relative to `before`."""
    state = F.struct(*ARTIST_STATE_COLUMNS)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(state), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("artist_id", state.alias("before")), "artist_id", "left"
    )
    return joined.select(
        "artist_id", "seq", *ARTIST_STATE_COLUMNS, change_type.alias("change")
    )


def build_artist_history(artist_responses: DataFrame) -> DataFrame:
    """Build SCD Type 2 artist history: one row per period of unchanged state, versioned by `seq`."""
    fields = ("name", "followers", "popularity", "genres")
    lookups = responses.artist_documents(artist_responses, *fields).select(
        "artist_id",
        "seq",
        "received_at",
        "popularity",
        *alias_columns(
            artist_name="name", followers="followers.total", genres=join_array("genres")
        ),
    )
    aggregations = alias_columns(
        valid_from=F.min_by("received_at", "seq"), lookups=F.count("*")
    )
    periods = (
        number_runs(lookups, "artist_id", "seq", ARTIST_STATE_COLUMNS, "version")
        .groupBy("artist_id", "version", *ARTIST_STATE_COLUMNS)
        .agg(*aggregations)
        .withColumn("period", F.struct(*ARTIST_STATE_COLUMNS, "valid_from", "lookups"))
    )
    # Also emit each period under the previous version to set its valid_to without a per-artist window.
    is_same_version = F.col("back") == 0
    return (
        periods.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(
            "artist_id", (F.col("version") - F.col("back")).cast("int").alias("version")
        )
        .agg(
            F.max(F.when(is_same_version, F.col("period"))).alias("period"),
            F.max(F.when(~is_same_version, F.col("valid_from"))).alias("valid_to"),
        )
        .filter(F.col("version") > 0)
        .select("artist_id", "version", "period.*", "valid_to")
        .select(
            "artist_id",
            "version",
            *ARTIST_STATE_COLUMNS,
            "valid_from",
            "valid_to",
            "lookups",
        )
    )


def flatten_feature_responses(feature_responses: DataFrame) -> DataFrame:
    """Return one row per feature response element, flagging whether its id was requested."""
    was_requested = coalesce_false(
        F.array_contains(F.split("request_ids", ","), F.col("id"))
    )
    return responses.feature_elements(feature_responses).select(
        "seq", "feature_pos", *FEATURE_FIELDS, was_requested.alias("was_requested")
    )


def find_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return responses without a document, with the reason and whether a later attempt succeeded."""
    outcomes = responses.lookup_outcomes(lookups)
    is_failed = F.col("reason").isNotNull()
    last_successes = (
        outcomes.filter(~is_failed)
        .groupBy("request_id")
        .agg(F.max("seq").alias("answered_in"))
    )
    return lookup_join(outcomes.filter(is_failed), last_successes, "request_id").select(
        "seq",
        "request_id",
        "status",
        "reason",
        coalesce_false(F.col("answered_in") > F.col("seq")).alias("recovered"),
        "received_at",
        "body",
    )


def summarize_retries(outcomes: DataFrame) -> DataFrame:
    """Summarize lookup counts and wait times by `kind`, outcome and number of attempts.

    A lookup is a sequence of attempts for one id that ends with a document or a 404. Its outcome
    is 'open' if it has received neither.
    """
    reason = F.col("reason")
    terminal_status = F.when(reason.isNull(), "answered").when(
        reason == "not_found", reason
    )
    attempts = outcomes.select(
        "kind",
        "request_id",
        "seq",
        "received_at",
        *alias_columns(
            ending=terminal_status, ends=terminal_status.isNotNull().cast("int")
        ),
    )
    elapsed_micros = F.unix_micros(F.max("received_at")) - F.unix_micros(
        F.min("received_at")
    )
    outcome = F.coalesce(F.max("ending"), F.lit("open"))
    aggregations = alias_columns(
        lookups=F.count("*"), mean_wait_s=F.avg("wait_s"), max_wait_s=F.max("wait_s")
    )
    return (
        running_total(attempts, ("kind", "request_id"), "seq", "ends", "ended")
        .groupBy("kind", "request_id", F.col("ended") - F.col("ends"))
        .agg(
            *alias_columns(
                outcome=outcome, attempts=F.count("*"), wait_s=elapsed_micros / 1e6
            )
        )
        .groupBy("kind", "outcome", "attempts")
        .agg(*aggregations)
    )


def _get_lookup_states(required_ids: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the attempt count, last status and lookup state of each `id` in `required_ids`.

    A response applies to both the requested id and the id in its payload. A single aggregation
    handles both, so the log is parsed only once.
    """
    related_ids = F.array_distinct(F.array_compact(F.array("request_id", "payload.id")))
    is_requested_id = F.col("id") == F.col("request_id")
    history = (
        responses.lookup_outcomes(lookups)
        .withColumn("id", F.explode(related_ids))
        .groupBy("id")
        .agg(
            *alias_columns(
                attempts=F.count_if(is_requested_id),
                last_status=F.max_by("status", F.when(is_requested_id, F.col("seq"))),
                resolved=F.bool_or(F.col("id") == F.col("payload.id")),
                relinked=F.bool_or(F.col("id") != F.col("payload.id")),
            )
        )
    )
    state = (
        F.when(F.col("resolved"), "resolved")
        .when(F.col("last_status") == responses.NOT_FOUND, "not_found")
        .when(F.col("relinked"), "relinked")
        .otherwise("to_fetch")
    )
    state_columns = alias_columns(
        attempts=coalesce_zero("attempts"), last_status="last_status", state=state
    )
    return required_ids.join(history, "id", "left").select("id", *state_columns)


def get_required_lookups(
    chart_rows: DataFrame, track_responses: DataFrame, artist_responses: DataFrame
) -> DataFrame:
    """Return the lookup state of every charted track and every artist credited on one."""
    tracks = (
        filter_track_rows(chart_rows.select("uri").distinct())
        .select("track_id")
        .distinct()
    )
    credits = responses.track_credits(track_responses).join(tracks, "track_id")
    states = union_by_kind(
        track=_get_lookup_states(tracks.toDF("id"), track_responses),
        artist=_get_lookup_states(
            credits.select("artist_id").distinct().toDF("id"), artist_responses
        ),
    )
    url = lookup_url("kind", "id").alias("url")
    return states.select("kind", "id", url, "attempts", "last_status", "state")


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count how often each top-level `document` field is present, null or absent, per `kind`."""
    field_stats = (
        documents.select(
            "kind", "received_at", F.explode("document").alias("field", "value")
        )
        .groupBy("kind", "field")
        .agg(
            *alias_columns(
                present=F.count("*"),
                explicit_nulls=F.count_if(is_json_null("value")),
                first_seen=F.min("received_at"),
                last_seen=F.max("received_at"),
            )
        )
    )
    # Every document has an id, so the highest field count equals the number of documents.
    document_count = F.max("present").over(Window.partitionBy("kind"))
    return field_stats.select(
        "kind",
        "field",
        "present",
        "explicit_nulls",
        (document_count - F.col("present")).alias("absent"),
        "first_seen",
        "last_seen",
    )
