"""Build a consolidated catalog from successful lookups, falling back to search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.text import non_empty
from chartloom.functions.variants import try_get_variant
from chartloom.operators.archive import filter_track_rows
from chartloom.operators.catalog import union_by_kind
from chartloom.operators.grouping import earliest_per_key
from chartloom.operators.joins import flag_matches
from chartloom.operators.paging import (
    FULL_ITEM_TYPE,
    explode_page_items,
    replay_pagination,
)
from chartloom.sources.responses import variant_documents

_KINDS = ("track", "artist")
_KEY_COLUMNS = ("kind", "id")


def select_preferred_records(
    track_responses: DataFrame,
    artist_responses: DataFrame,
    searches: DataFrame,
    pages: DataFrame,
) -> DataFrame:
    """Select a full `document` per `kind` and `id`: the latest lookup, else the first search result."""
    documents = union_by_kind(
        track=variant_documents(track_responses),
        artist=variant_documents(artist_responses),
    )
    lookup_records = documents.select(
        *_KEY_COLUMNS,
        *alias_columns(
            origin=F.lit("lookup"),
            search_id=F.lit(None).cast("bigint"),
            place=F.bitwise_not("seq"),
            sightings=F.lit(0),
            document=F.to_json("document"),
        ),
    )
    relevant_searches = searches.filter(F.col("search_type").isin(*_KINDS))
    items = explode_page_items(
        replay_pagination(
            relevant_searches, pages, item_type=FULL_ITEM_TYPE, kinds=_KINDS
        )
    )
    search_records = items.select(
        *alias_columns(
            kind="search_type",
            id=try_get_variant("item", "string", "id"),
            origin=F.lit("search"),
            search_id="search_id",
            place="position",
            sightings=F.lit(1),
            document=F.to_json("item"),
        )
    )
    records = lookup_records.unionByName(search_records).filter(non_empty("id"))
    order_by = ("origin", "search_id", "place")
    return earliest_per_key(
        records, _KEY_COLUMNS, *order_by, sightings=F.sum("sightings")
    ).drop("place")


def consolidated_catalog(
    preferred_records: DataFrame, chart_rows: DataFrame
) -> DataFrame:
    """Add name and popularity to each record, and flag charted tracks and their artists."""
    parsed = preferred_records.withColumn("parsed", F.parse_json("document"))
    charted_tracks = filter_track_rows(chart_rows.select("uri").distinct()).select(
        F.col("track_id").alias("id")
    )
    credits = try_get_variant("parsed", "array<struct<id string>>", "artists")
    charted_artists = (
        parsed.filter("kind = 'track'")
        .join(charted_tracks, "id", "left_semi")
        .select(F.inline(credits))
    )
    attributes = alias_columns(
        name=try_get_variant("parsed", "string", "name"),
        popularity=try_get_variant("parsed", "int", "popularity"),
    )
    enriched = parsed.select(
        *_KEY_COLUMNS, "origin", "search_id", *attributes, "sightings", "document"
    )
    return flag_matches(
        enriched,
        union_by_kind(track=charted_tracks, artist=charted_artists).distinct(),
        _KEY_COLUMNS,
        "charted",
    )
