"""Enrich chart rows with track metadata, artist details and audio features from the music service.

The catalog tables are always deduplicated and joined to each other first, so the much larger chart
table needs only a single join on the track ID.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.dates import format_iso_date
from chartloom.functions.ids import track_id, uri_tail
from chartloom.functions.measures import rank_band
from chartloom.functions.text import concat_ordered, non_empty
from chartloom.functions.variants import try_get_variant
from chartloom.operators.archive import (
    deduplicate_chart_rows,
    filter_track_rows,
    with_track_id,
)
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import flag_matches, lookup_join
from chartloom.operators.layout import reduced_join
from chartloom.operators.ordering import running_total
from chartloom.schemas import CHART_KEY, CHART_FIELDS, FEATURE_FIELDS
from chartloom.sources import responses

# Columns added by `attach_credits`, in addition to the embedded artist document.
CREDIT_COLUMNS = (
    "track_id",
    "credit_pos",
    "artist_id",
    "artist_name_from_track",
    "track_found",
)
CREDITED_ARTIST_COLUMNS = (
    "artist_found",
    "artist_name",
    "artist_followers",
    "artist_popularity",
    "artist_fields",
)

# Default credit values for tracks that have no document.
_PLACEHOLDER_CREDIT = {
    "credit_pos": -1,
    "artist_id": "",
    "track_found": False,
    "artist_found": False,
}

# Maximum number of IDs the audio feature service accepts per request.
FEATURE_BATCH_SIZE = 5


@dataclass(frozen=True)
class Enrichment:
    """A `lookup` table, its join keys, and the function that joins it to chart rows."""

    lookup: DataFrame
    lookup_key: str
    chart_key: Column
    attach: Callable[[DataFrame, DataFrame, tuple[str, ...]], DataFrame]

    def apply(
        self, chart_rows: DataFrame, per: tuple[str, ...] = CHART_KEY
    ) -> DataFrame:
        """Enrich the rows, keeping the `per` columns that identify their source chart or line."""
        return self.attach(chart_rows, self.lookup, per)


def _select_with_fetched_at(chart_rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus `fetched_at`, which defaults to the chart date."""
    if "fetched_at" in chart_rows.columns:
        return chart_rows.select(*columns, "fetched_at")
    return chart_rows.select(*columns).withColumn(
        "fetched_at", format_iso_date("chart_date")
    )


def drop_image_fields(document: Column | str) -> Column:
    """Remove `images` from an artist document, preserving all other fields."""
    return F.map_filter(document, lambda key, _: key != "images")


def _current_artist_details(artist_responses: DataFrame) -> DataFrame:
    """Return each artist's latest document with its name, key metrics and field names."""
    latest_df = latest_per_key(
        responses.variant_documents(artist_responses), "id", "seq"
    )
    artist = F.col("artist")
    return latest_df.withColumn("artist", drop_image_fields("document")).select(
        *alias_columns(
            artist_id="id",
            artist_found=F.lit(True),
            artist_name=try_get_variant(artist["name"], "string"),
            artist_followers=try_get_variant(artist["followers"], "bigint", "total"),
            artist_popularity=try_get_variant(artist["popularity"], "int"),
            artist_fields=F.array_join(F.sort_array(F.map_keys(artist)), ","),
        ),
        artist,
    )


def credits_with_artists(
    track_responses: DataFrame, artist_responses: DataFrame
) -> DataFrame:
    """Return one row per credit of each current track, with the artist document as `artist`.

    Credits without an ID are dropped. A track with no remaining credits keeps one row with a null
    `credit_pos`, which distinguishes it from a track that was never found.
    """
    indexed_credits = F.transform(
        "artists", lambda credit, pos: credit.withField("pos", pos)
    )
    valid_credits = F.filter(indexed_credits, lambda credit: non_empty(credit["id"]))
    credits = (
        responses.current_tracks(track_responses, "artists")
        .select("track_id", F.lit(True), F.inline_outer(valid_credits))
        .toDF(
            "track_id",
            "track_found",
            "artist_id",
            "artist_name_from_track",
            "credit_pos",
        )
    )
    return lookup_join(credits, _current_artist_details(artist_responses), "artist_id")


def attach_credits(
    chart_rows: DataFrame,
    credits: DataFrame,
    join_fn: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Join chart rows to the output of `credits_with_artists`, giving one row per credit.

    A row whose track was not found is kept with a single placeholder credit. A row whose track was
    found but has no credits is dropped.
    """
    credited_name = F.when(
        F.col("track_found"), F.col("artist_name_from_track")
    ).otherwise("")
    return (
        join_fn(with_track_id(chart_rows), credits, "track_id")
        .filter("track_found IS NULL OR credit_pos IS NOT NULL")
        .fillna(_PLACEHOLDER_CREDIT)
        .withColumn("artist_name_from_track", credited_name)
    )


def _join_artists(
    chart_rows: DataFrame, credits: DataFrame, per: tuple[str, ...]
) -> DataFrame:
    chart_df = _select_with_fetched_at(chart_rows, *per, *CHART_FIELDS, "source_file")
    joined_df = attach_credits(chart_df, credits, reduced_join)
    lineage_cols = ("source_file", "fetched_at")
    return joined_df.select(
        *per,
        *CHART_FIELDS,
        *CREDIT_COLUMNS,
        *lineage_cols,
        *CREDITED_ARTIST_COLUMNS,
        "artist",
    )


def build_artist_enrichment(
    track_responses: DataFrame, artist_responses: DataFrame
) -> Enrichment:
    """Build the enrichment that joins distinct chart rows to their credited artists' documents."""
    credits = credits_with_artists(track_responses, artist_responses)
    return Enrichment(credits, "track_id", track_id("uri"), _join_artists)


def latest_track_metadata(track_responses: DataFrame) -> DataFrame:
    """Return the metadata from the latest track document for each `request_id`."""
    fields = ("uri", "duration_ms", "explicit", "external_ids", "album")
    metadata_df = responses.track_documents(track_responses, *fields).select(
        "request_id",
        "seq",
        "track_id",
        "uri",
        "duration_ms",
        "explicit",
        *alias_columns(
            isrc="external_ids.isrc",
            album_type="album.album_type",
            album_release_date="album.release_date",
            album_name="album.name",
        ),
    )
    return latest_per_key(metadata_df, "request_id", "seq")


def _join_track_metadata(
    chart_rows: DataFrame, answers: DataFrame, per: tuple[str, ...]
) -> DataFrame:
    chart_df = _select_with_fetched_at(chart_rows, *per, "uri").withColumnRenamed(
        "uri", "chart_uri"
    )
    keyed_df = chart_df.withColumn("request_id", uri_tail("chart_uri"))
    return reduced_join(keyed_df, answers, "request_id", "inner").select(
        *per,
        "chart_uri",
        "uri",
        "track_id",
        "duration_ms",
        "explicit",
        "isrc",
        "album_type",
        "album_release_date",
        "album_name",
        "fetched_at",
    )


def build_track_enrichment(track_responses: DataFrame) -> Enrichment:
    """Build the enrichment that yields track metadata per chart and distinct resolved URI."""
    metadata_df = latest_track_metadata(track_responses).drop("seq")
    return Enrichment(metadata_df, "request_id", uri_tail("uri"), _join_track_metadata)


def find_unsaved_track_info(
    chart_rows: DataFrame, track_responses: DataFrame, saved_df: DataFrame
) -> DataFrame:
    """Return track metadata for each charted `request_id` that is missing from `saved_df`."""
    charted_ids_df = chart_rows.select(uri_tail("uri").alias("request_id")).distinct()
    unsaved_ids_df = charted_ids_df.join(saved_df, "request_id", "left_anti")
    return latest_track_metadata(track_responses).join(
        unsaved_ids_df, "request_id", "left_semi"
    )


def _latest_feature_records(feature_responses: DataFrame) -> DataFrame:
    """Return each ID's records from the latest response containing it, with undeclared fields."""
    newest_first = Window.partitionBy("id").orderBy(F.desc("seq"))
    record = F.col("document")
    declared_fields = {
        name: try_get_variant(record[name], dtype)
        for name, dtype in FEATURE_FIELDS.items()
    }
    extra_fields = F.map_filter(record, lambda key, _: ~key.isin(*FEATURE_FIELDS))
    return (
        responses.variant_feature_records(feature_responses)
        .withColumn("age", F.rank().over(newest_first))
        .filter(F.col("age") == 1)
        .select(
            "feature_pos",
            *alias_columns(**declared_fields, other_features=extra_fields),
        )
    )


def _join_features(
    chart_rows: DataFrame, records: DataFrame, per: tuple[str, ...]
) -> DataFrame:
    chart_df = chart_rows.select(*per, *CHART_FIELDS).withColumnRenamed(
        "source", "source_x"
    )
    keyed_df = chart_df.withColumn("track_id", uri_tail("uri"))
    joined_df = reduced_join(
        keyed_df, records.withColumn("track_id", F.col("id")), "track_id", "inner"
    )
    return joined_df.select(
        *chart_df.withColumnRenamed("uri", "track_id").columns, *records.columns
    )


def build_feature_enrichment(feature_responses: DataFrame) -> Enrichment:
    """Build the enrichment that inner-joins distinct chart rows to their audio features.

    Both sides have a `source` column: the chart's becomes `source_x` and the analyzer's `source_y`.
    Feature fields that are not in the schema are kept in `other_features`.
    """
    features_df = _latest_feature_records(feature_responses).withColumnRenamed(
        "source", "source_y"
    )
    return Enrichment(features_df, "id", uri_tail("uri"), _join_features)


def build_enrichments(
    track_responses: DataFrame,
    artist_responses: DataFrame,
    feature_responses: DataFrame,
) -> dict[str, Enrichment]:
    """Build all three enrichments, keyed by output name."""
    return {
        "track_info": build_track_enrichment(track_responses),
        "chart_features": build_feature_enrichment(feature_responses),
        "chart_artists": build_artist_enrichment(track_responses, artist_responses),
    }


def build_feature_requests(
    chart_rows: DataFrame, batch_size: int = FEATURE_BATCH_SIZE
) -> DataFrame:
    """Split each chart's IDs, in rank order, into comma-separated batches of `batch_size`."""
    row_num = F.row_number().over(Window.partitionBy(*CHART_KEY).orderBy("rank"))
    ids = concat_ordered(uri_tail("uri"), ",", "rank")
    return (
        deduplicate_chart_rows(chart_rows.filter(F.col("uri").isNotNull()), "uri")
        .withColumn("batch_no", F.floor((row_num - 1) / batch_size).cast("int"))
        .groupBy(*CHART_KEY, "batch_no")
        .agg(
            *alias_columns(
                ids=ids, id_count=F.count("*").cast("int"), first_rank=F.min("rank")
            )
        )
    )


def build_missing_feature_requests(
    chart_rows: DataFrame,
    feature_responses: DataFrame,
    batch_size: int = FEATURE_BATCH_SIZE,
) -> DataFrame:
    """Split charted tracks that lack features into batches of `batch_size`, best rank first.

    Each track is requested once, however many charts it appears in. Batches are numbered within
    the `band` of their tracks' best ranks.
    """
    best_ranks_df = (
        filter_track_rows(chart_rows)
        .groupBy("track_id")
        .agg(F.min("rank").alias("rank"))
    )
    features_df = responses.current_features(feature_responses)
    missing_df = (
        flag_matches(best_ranks_df, features_df, "track_id", "analyzed")
        .filter("NOT analyzed")
        .select(
            "*",
            *alias_columns(
                band=rank_band(), priority=F.struct("rank", "track_id"), one=F.lit(1)
            ),
        )
    )
    ids = concat_ordered(F.col("track_id"), ",", "place")
    return (
        running_total(missing_df, "band", "priority", "one", "place")
        .groupBy("band", F.expr(f"(place - 1) div {batch_size}").alias("batch_no"))
        .agg(
            *alias_columns(
                ids=ids, id_count=F.count("*").cast("int"), best_rank=F.min("rank")
            )
        )
    )
