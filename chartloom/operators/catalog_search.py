"""Execute structured searches against the ingested catalog using an inverted index.

Comparing every search with every track in its market would be a Cartesian product. Instead, both
tracks and searches are converted to *terms*: the ISRC, genres, year and character n-grams of the
names. Each filter requires specific terms, or any one of several for a year range. A search is
joined only to the tracks that match its most selective term group, and its full filters are then
evaluated on those candidates. The result is exact.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero, total
from chartloom.functions.text import non_empty
from chartloom.operators.archive import filter_track_rows
from chartloom.operators.grouping import earliest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.sources import responses
from chartloom.storage.workspace import materialize

_NGRAM_SIZE = 3

# Maps each substring filter to the array column of names it is matched against.
_SUBSTRING_FILTERS = {
    "track": "track_names",
    "album": "album_names",
    "artist": "artist_names",
}
_TEXT_FILTERS = (*_SUBSTRING_FILTERS, "genre", "isrc")
_FILTERS = ("market", *_TEXT_FILTERS, "year_from", "year_to")


def build_searchable_tracks(
    track_responses: DataFrame, artist_responses: DataFrame
) -> DataFrame:
    """Return one row per current track with all filterable attributes, in lowercase."""
    fields = ("name", "artists", "album", "external_ids")
    credits = F.filter("artists", lambda credit: non_empty(credit["id"]))
    tracks = responses.current_tracks(track_responses, *fields).select(
        "track_id",
        *alias_columns(
            album_id="album.id",
            artist_ids=F.array_distinct(credits["id"]),
            track_names=F.array_compact(F.array(F.lower("name"))),
            album_names=F.array_compact(F.array(F.lower("album.name"))),
            artist_names=F.transform(F.array_compact(credits["name"]), F.lower),
            track_isrc=F.lower("external_ids.isrc"),
            year=F.regexp_extract("album.release_date", r"\A\d{4}", 0).try_cast("int"),
        ),
    )
    artists = responses.current_artists(artist_responses, "genres")
    # Attach the track struct to the first credit only, so the log is parsed and shuffled once.
    exploded = tracks.select(
        "*", F.posexplode_outer("artist_ids").alias("pos", "artist_id")
    )
    track_struct = F.when(coalesce_zero("pos") == 0, F.struct(*tracks.columns))
    track_artists = exploded.select(
        "track_id", "artist_id", track_struct.alias("track")
    )
    genres = F.array_distinct(
        F.transform(F.array_compact(F.flatten(F.collect_set("genres"))), F.lower)
    )
    return (
        lookup_join(track_artists, artists, "artist_id")
        .groupBy("track_id")
        .agg(*alias_columns(track=F.first("track", ignorenulls=True), genres=genres))
        .select("track.*", "genres")
    )


def _hash_term(field: str, value: Column) -> Column:
    """Hash a field and value to a numeric term. Collisions only add a few candidates to check."""
    return F.when(value.isNotNull(), F.xxhash64(F.lit(field), value))


def _ngram_terms(field: str, text: Column, size: Column) -> Column:
    """Return the hashed terms for all character n-grams of length `size` in `text`."""
    ngram_pattern = F.format_string("(?s)(?=(.{%d})).", F.greatest(size, F.lit(1)))
    return F.transform(
        F.regexp_extract_all(text, ngram_pattern, 1),
        lambda ngram: _hash_term(field, ngram),
    )


def _ngram_size(field: str) -> Column:
    return F.when(F.length(field) > _NGRAM_SIZE, _NGRAM_SIZE).otherwise(F.length(field))


def _combine_terms(scalar_terms: list[Column], term_arrays: list[Column]) -> Column:
    """Return the distinct non-null terms, plus a wildcard term that matches every track."""
    wildcard_term = _hash_term("any", F.lit(""))
    nested_terms = F.array_compact(
        F.array(F.array_compact(F.array(wildcard_term, *scalar_terms)), *term_arrays)
    )
    return F.array_distinct(F.flatten(nested_terms))


def _required_term_groups(years: list[int]) -> Column:
    """Return a search's term groups. A matching track has exactly one term from each group."""
    terms = _combine_terms(
        [_hash_term("isrc", F.col("isrc")), _hash_term("genre", F.col("genre"))],
        [
            _ngram_terms(field, F.col(field), _ngram_size(field))
            for field in _SUBSTRING_FILTERS
        ],
    )
    years_in_range = F.expr(f"""filter(
        cast(array({", ".join(map(str, years))}) AS array<int>),
        year -> year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)
    )""")
    has_range = F.coalesce("year_from", "year_to").isNotNull()
    year_terms = F.when(
        has_range, F.transform(years_in_range, lambda year: _hash_term("year", year))
    )
    return F.array_compact(
        F.array_append(F.transform(terms, lambda t: F.array(t)), year_terms)
    )


def _track_index_terms(ngram_sizes: dict[str, list[int]]) -> Column:
    """Return a track's index terms, generating only the n-gram sizes that the searches need."""

    def name_ngram_terms(field: str, size: int) -> Column:
        names_column = _SUBSTRING_FILTERS[field]
        return F.flatten(
            F.transform(
                names_column, lambda name: _ngram_terms(field, name, F.lit(size))
            )
        )

    return _combine_terms(
        [_hash_term("isrc", F.col("track_isrc")), _hash_term("year", F.col("year"))],
        [
            F.transform("genres", lambda genre: _hash_term("genre", genre)),
            *(
                name_ngram_terms(field, size)
                for field, sizes in ngram_sizes.items()
                for size in sizes
            ),
        ],
    )


def _passes_filters() -> Column:
    def any_name_contains(field: str, names_column: str) -> Column:
        return F.exists(names_column, lambda name: name.contains(F.col(field)))

    predicates = {
        **{
            field: any_name_contains(field, names_column)
            for field, names_column in _SUBSTRING_FILTERS.items()
        },
        "genre": F.array_contains("genres", F.col("genre")),
        "isrc": F.col("track_isrc") == F.col("isrc"),
        "year_from": F.col("year") >= F.col("year_from"),
        "year_to": F.col("year") <= F.col("year_to"),
    }
    return reduce(
        and_,
        (F.col(field).isNull() | predicate for field, predicate in predicates.items()),
    )


def _filter_index_by_search_terms(
    index: DataFrame, search_terms: DataFrame
) -> DataFrame:
    return lookup_join(
        index, search_terms.select("term").distinct(), "term", "left_semi"
    )


def _find_matching_tracks(
    filters: DataFrame, tracks: DataFrame, market_tracks: DataFrame
) -> DataFrame:
    """Return one row per distinct filter set and matching track in its market."""
    sizes = filters.select(
        *(_ngram_size(field).alias(field) for field in _SUBSTRING_FILTERS)
    )
    sizes_and_years = sizes.unionByName(tracks.select("year"), allowMissingColumns=True)
    aggregations = alias_columns(
        **{name: F.collect_set(name) for name in sizes_and_years.columns}
    )
    ngram_sizes = sizes_and_years.agg(*aggregations).first().asDict()
    # Years have four digits, which bounds the size of this list.
    years = ngram_sizes.pop("year")
    term_groups = filters.select(
        "filter_id", "market", F.explode(_required_term_groups(years)).alias("demand")
    )
    search_terms = term_groups.withColumn("term", F.explode_outer("demand"))
    track_terms = tracks.select(
        "track_id", F.explode(_track_index_terms(ngram_sizes)).alias("term")
    )
    index = materialize(_filter_index_by_search_terms(track_terms, search_terms))

    group_track_counts = (
        lookup_join(search_terms, index.groupBy("term").count(), "term")
        .groupBy(*term_groups.columns)
        .agg(total("count").alias("tracks"))
    )
    most_selective = earliest_per_key(
        group_track_counts, "filter_id", "tracks", "demand"
    )
    probe_terms = materialize(
        most_selective.select("filter_id", "market", F.explode("demand").alias("term"))
    )
    market_index = lookup_join(
        market_tracks,
        _filter_index_by_search_terms(index, probe_terms),
        "track_id",
        "inner",
    )
    candidates = lookup_join(market_index, probe_terms, ("market", "term"), "inner")
    candidate_tracks = lookup_join(
        candidates.select("filter_id", "track_id"), tracks, "track_id"
    )
    return lookup_join(candidate_tracks, filters, "filter_id").filter(_passes_filters())


def execute_searches(
    searches: DataFrame, tracks: DataFrame, chart_rows: DataFrame
) -> DataFrame:
    """Return the tracks, albums or artists matching each search among its market's charted tracks.

    `tracks` is the output of `build_searchable_tracks`. Searches with identical filters are
    evaluated only once.
    """
    normalized = searches.withColumns(
        {name: F.lower(name) for name in ("market", *_TEXT_FILTERS)}
    )
    search_filters = normalized.select(
        "search_id", F.struct("search_type", *_FILTERS).alias("filters")
    )
    distinct_filters = search_filters.groupBy("filters").agg(
        F.min("search_id").alias("filter_id")
    )
    charted_tracks = filter_track_rows(chart_rows.select("market", "uri").distinct())
    market_tracks = charted_tracks.select(
        F.lower("market").alias("market"), "track_id"
    ).distinct()
    search_type = F.col("search_type")
    item_ids = (
        F.when(search_type == "track", F.array("track_id"))
        .when(search_type == "album", F.array("album_id"))
        .when(search_type == "artist", F.col("artist_ids"))
    )
    filter_results = (
        _find_matching_tracks(
            distinct_filters.select("filter_id", "filters.*"),
            materialize(tracks),
            market_tracks,
        )
        .withColumn("item_id", F.explode(item_ids))
        .filter(non_empty("item_id"))
        .groupBy("filter_id", "item_id", "search_type")
        .agg(F.count("*").alias("matching_tracks"))
    )
    search_filter_ids = lookup_join(search_filters, distinct_filters, "filters").select(
        "search_id", "filter_id"
    )
    search_results = lookup_join(
        filter_results, search_filter_ids, "filter_id", "inner"
    )
    return search_results.select(
        "search_id", "item_id", "search_type", "matching_tracks"
    )
