"""Schemas of the landing tables and the JSON documents they contain."""

from collections.abc import Iterable


def to_ddl(fields: dict[str, str], names: Iterable[str] | None = None) -> str:
    """Return a DDL string (`name type, ...`) for the named fields, or for all fields by default."""
    return ", ".join(
        f"`{name}` {fields[name]}" for name in (fields if names is None else names)
    )


# Key columns for a chart, a rank in a chart, a track in a chart, and a track in a market.
CHART_KEY = ("market", "chart_date")
RANK_KEY = (*CHART_KEY, "rank")
ENTRY_KEY = (*CHART_KEY, "track_id")
MARKET_TRACK_KEY = ("market", "track_id")

# Columns of a published chart file, in header order. `source` is the record label.
CHART_FIELDS = {
    "rank": "int",
    "uri": "string",
    "artist_names": "string",
    "track_name": "string",
    "source": "string",
    "peak_rank": "int",
    "previous_rank": "int",
    "weeks_on_chart": "int",
    "streams": "bigint",
}

# The publisher's `previous_rank` sentinel for a track that was not in the previous week's chart.
NO_PREVIOUS_RANK = -1

_RESPONSE_DDL = "status int, received_at timestamp, body string"

LANDING_SCHEMAS = {
    "chart_rows": (
        f"market string, chart_date date, {to_ddl(CHART_FIELDS)}, "
        "source_file string, landed_at timestamp"
    ),
    "chart_files": "file_id bigint, file_name string, modified_at timestamp, content string",
    "chart_requests": "run_id bigint, market string, as_of date, weeks int",
    "track_responses": f"seq bigint, request_id string, {_RESPONSE_DDL}",
    "artist_responses": f"seq bigint, request_id string, {_RESPONSE_DDL}",
    "feature_responses": f"seq bigint, request_ids string, {_RESPONSE_DDL}",
    "search_requests": (
        "search_id bigint, collection_id bigint, query_text string, search_type string, "
        "market string, track string, artist string, album string, genre string, isrc string, "
        "year_from int, year_to int, batch_size int, max_items int"
    ),
    "search_responses": f"seq bigint, search_id bigint, page_offset int, {_RESPONSE_DDL}",
    "play_reports": (
        "report_id bigint, market string, played_on date, track_id string, plays bigint, "
        "received_at timestamp"
    ),
}

TRACK_FIELDS = {
    "id": "string",
    "name": "string",
    "uri": "string",
    "preview_url": "string",
    "duration_ms": "bigint",
    "popularity": "int",
    "explicit": "boolean",
    "track_number": "int",
    "disc_number": "int",
    "artists": "array<struct<id string, name string>>",
    "album": "struct<id string, name string, album_type string, release_date string>",
    "external_ids": "struct<isrc string>",
    "external_urls": "map<string, string>",
}

ARTIST_FIELDS = {
    "id": "string",
    "name": "string",
    "uri": "string",
    "popularity": "int",
    "genres": "array<string>",
    "followers": "struct<total bigint>",
    "images": "array<struct<url string>>",
    "external_urls": "map<string, string>",
}

# Every analyzer reports the sound features; loudness is missing from older responses.
SOUND_FEATURES = ("danceability", "energy", "valence", "acousticness", "tempo")
AUDIO_FEATURES = (*SOUND_FEATURES, "loudness")
FEATURE_FIELDS = {
    "id": "string",
    **dict.fromkeys(AUDIO_FEATURES, "double"),
    "source": "string",
}

# A JSON object with arbitrary fields, for outputs that must preserve undeclared fields.
VARIANT_MAP_TYPE = "map<string, variant>"
# The variant map column that holds feature fields not declared in any schema.
OTHER_FEATURES_COL = "other_features"

# Search types supported by the service. Results are keyed by the type name with an 's' appended.
SEARCH_TYPES = ("track", "artist", "album", "playlist", "show", "episode", "audiobook")
