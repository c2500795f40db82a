"""Datasets built from search results, and reports on those datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.functions.text import non_empty
from chartloom.functions.variants import is_json_null
from chartloom.operators.archive import filter_track_rows
from chartloom.operators.flatten import FLAT_COLUMNS
from chartloom.operators.grouping import earliest_per_key, top_n_per_key
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordering import running_total
from chartloom.operators.paging import (
    FULL_ITEM_TYPE,
    explode_page_items,
    replay_pagination,
)
from chartloom.schemas import MARKET_TRACK_KEY, TRACK_FIELDS, to_ddl
from chartloom.storage.workspace import materialize

_OCCURRENCE_ORDER_COLUMNS = ("search_id", "position")


def _get_search_items(
    searches: DataFrame, responses: DataFrame, kind: str, item_type: str
) -> DataFrame:
    relevant_searches = searches.filter(F.col("search_type") == kind)
    attempts = replay_pagination(
        relevant_searches, responses, item_type=item_type, kinds=(kind,)
    )
    return explode_page_items(attempts)


def flatten_search_items(
    searches: DataFrame, responses: DataFrame, kind: str
) -> DataFrame:
    """Return one flattened row per non-null item for a `kind` of 'track', 'artist' or 'album'."""
    items = _get_search_items(searches, responses, kind, FULL_ITEM_TYPE).filter(
        ~is_json_null("item")
    )
    return items.select(
        "collection_id", *_OCCURRENCE_ORDER_COLUMNS, *FLAT_COLUMNS[kind]("item")
    )


def build_track_datasets(tracks: DataFrame) -> DataFrame:
    """Deduplicate flattened tracks per collection, keeping the entire row of the first occurrence."""
    valid_tracks = tracks.filter(non_empty("track_id"))
    value_columns = [
        name for name in tracks.columns if name not in _OCCURRENCE_ORDER_COLUMNS
    ]
    deduplicated = earliest_per_key(
        valid_tracks, ("collection_id", "track_id"), *_OCCURRENCE_ORDER_COLUMNS
    )
    return deduplicated.select(*value_columns, *_OCCURRENCE_ORDER_COLUMNS)


def summarize_datasets(datasets: DataFrame) -> DataFrame:
    """Compute the track count, mean and max popularity, and mean duration of each dataset."""
    return datasets.groupBy("collection_id").agg(
        *alias_columns(
            tracks=F.count("*"),
            mean_popularity=F.avg("popularity"),
            max_popularity=F.max("popularity"),
            mean_duration_s=F.avg("duration_s"),
        )
    )


def get_most_popular_tracks(datasets: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most popular tracks per dataset, breaking ties by first occurrence."""
    with_popularity = datasets.dropna(subset="popularity")
    return top_n_per_key(
        with_popularity,
        "collection_id",
        [F.desc("popularity"), *_OCCURRENCE_ORDER_COLUMNS],
        limit,
    ).select(
        "collection_id",
        "place",
        "track_id",
        "track_name",
        "artists",
        "popularity",
        "release_date",
    )


def get_first_tracks(tracks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` flattened tracks of each search, by result position."""
    return top_n_per_key(tracks, "search_id", ["position"], limit).select(
        "search_id",
        "place",
        "track_name",
        "artists",
        "album_name",
        "popularity",
        "duration_s",
    )


def compute_growth_by_search(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each search's new and duplicate items, with a running total per collection and type."""
    dataset_key = ("collection_id", "search_type")
    items = explode_page_items(replay_pagination(searches, responses))
    item_id = F.nullif("item.id", F.lit("")).alias("item_id")
    occurrences = materialize(items.groupBy(*dataset_key, "search_id", item_id).count())
    item_counts = occurrences.groupBy("search_id").agg(F.sum("count").alias("items"))
    new_item_counts = (
        occurrences.dropna(subset="item_id")
        .groupBy(*dataset_key, "item_id")
        .agg(F.min("search_id").alias("search_id"))
        .groupBy("search_id")
        .agg(F.count("*").alias("new_items"))
    )
    counts = (
        searches.join(item_counts, "search_id", "left")
        .join(new_item_counts, "search_id", "left")
        .select(
            "search_id",
            *dataset_key,
            *alias_columns(
                items=coalesce_zero("items"), new_items=coalesce_zero("new_items")
            ),
        )
        .withColumn("duplicates", F.col("items") - F.col("new_items"))
    )
    return running_total(counts, dataset_key, "search_id", "new_items", "unique_total")


def find_uncharted_tracks(
    searches: DataFrame, responses: DataFrame, chart_rows: DataFrame, credits: DataFrame
) -> DataFrame:
    """Find tracks returned for a market where they never charted but one of their artists did."""
    market = F.lower("market").alias("market")
    item_type = (
        f"struct<{to_ddl(TRACK_FIELDS, ('id', 'name', 'popularity', 'artists'))}>"
    )
    occurrences = _get_search_items(searches, responses, "track", item_type).select(
        market,
        *_OCCURRENCE_ORDER_COLUMNS,
        "item.popularity",
        *alias_columns(
            track_id="item.id",
            track_name="item.name",
            artist_ids=F.array_distinct("item.artists.id"),
        ),
    )
    first_per_search = earliest_per_key(
        occurrences.filter(non_empty("track_id")),
        (*MARKET_TRACK_KEY, "search_id"),
        "position",
    )
    search_tracks = earliest_per_key(
        first_per_search, MARKET_TRACK_KEY, "search_id", searches=F.count("*")
    )

    charted_tracks = (
        filter_track_rows(chart_rows)
        .groupBy(market, "track_id")
        .agg(F.min("rank").alias("rank"))
    )
    charted_artists = (
        lookup_join(charted_tracks, credits, "track_id", "inner")
        .groupBy("market", "artist_id")
        .agg(F.min("rank").alias("rank"))
    )
    uncharted_tracks = search_tracks.join(
        charted_tracks, list(MARKET_TRACK_KEY), "left"
    ).filter(F.col("rank").isNull())
    uncharted_credits = uncharted_tracks.drop("rank").withColumn(
        "artist_id", F.explode("artist_ids")
    )
    return (
        lookup_join(
            uncharted_credits, charted_artists, ("market", "artist_id"), "inner"
        )
        .groupBy(*MARKET_TRACK_KEY, "track_name", "popularity")
        .agg(
            *alias_columns(
                charted_artists=F.count("*"),
                best_artist_rank=F.min("rank"),
                searches=F.max("searches"),
            )
        )
    )
