"""Flatten track, artist and album documents into columns for spreadsheet export.

Each function takes the name of a variant column. A missing field defaults to '', 0 or false, while
an explicit null stays null.
"""

from functools import partial

from pyspark.sql import Column

from chartloom.functions import alias_columns
from chartloom.functions.measures import duration_seconds
from chartloom.functions.text import join_array
from chartloom.functions.variants import field_or_default, try_get_variant
from chartloom.service import get_service_config


def _external_url_path() -> str:
    return f'external_urls["{get_service_config().link_key}"]'


def _concat_artist_field(document: str, field: str) -> Column:
    return join_array(
        try_get_variant(document, f"array<struct<{field} string>>", "artists")[field]
    )


def track_columns(document: str) -> list[Column]:
    """Return the 18 flattened columns of a track document."""
    get_field = partial(field_or_default, document)
    return alias_columns(
        track_id=get_field("id"),
        track_name=get_field("name"),
        artists=_concat_artist_field(document, "name"),
        artist_ids=_concat_artist_field(document, "id"),
        album_name=get_field("album.name"),
        album_id=get_field("album.id"),
        album_type=get_field("album.album_type"),
        release_date=get_field("album.release_date"),
        duration_ms=get_field("duration_ms", "bigint"),
        duration_s=duration_seconds(get_field("duration_ms", "bigint")),
        popularity=get_field("popularity", "int"),
        explicit=get_field("explicit", "boolean"),
        track_number=get_field("track_number", "int"),
        disc_number=get_field("disc_number", "int"),
        isrc=get_field("external_ids.isrc"),
        web_url=get_field(_external_url_path()),
        preview_url=get_field("preview_url"),
        uri=get_field("uri"),
    )


def artist_columns(document: str) -> list[Column]:
    """Return the 8 flattened columns of an artist document."""
    get_field = partial(field_or_default, document)
    return alias_columns(
        artist_id=get_field("id"),
        artist_name=get_field("name"),
        genres=join_array(try_get_variant(document, "array<string>", "genres")),
        followers=get_field("followers.total", "bigint"),
        popularity=get_field("popularity", "int"),
        web_url=get_field(_external_url_path()),
        image_url=get_field("images[0].url"),
        uri=get_field("uri"),
    )


def album_columns(document: str) -> list[Column]:
    """Return the 9 flattened columns of an album document."""
    get_field = partial(field_or_default, document)
    return alias_columns(
        album_id=get_field("id"),
        album_name=get_field("name"),
        album_type=get_field("album_type"),
        artists=_concat_artist_field(document, "name"),
        release_date=get_field("release_date"),
        total_tracks=get_field("total_tracks", "int"),
        web_url=get_field(_external_url_path()),
        image_url=get_field("images[0].url"),
        uri=get_field("uri"),
    )


FLAT_COLUMNS = {
    "track": track_columns,
    "artist": artist_columns,
    "album": album_columns,
}
