"""Parsing and formatting of track IDs, ISRCs, and the music service's file names and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName
from chartloom.functions.dates import format_iso_date
from chartloom.functions.text import WHITESPACE_CHARS, to_sql_literal, strip_whitespace
from chartloom.service import get_service_config

# Naming convention for downloaded chart files.
CHART_FILE_NAME_TEMPLATE = "regional-%s-weekly-%s.csv"
CHART_FILE_PATTERN = r"(?s)\Aregional-([a-z0-9]+)-weekly-.*\.csv\z"


def uri_tail(uri: ColumnOrName) -> Column:
    """Return the untrimmed text after the last ':', the ID used in track and feature lookups."""
    return F.substring_index(uri, ":", -1)


def classify_uri_format(uri: ColumnOrName) -> Column:
    """Classify a chart's track reference as 'uri', 'link' or 'other'."""
    trimmed = strip_whitespace(uri)
    config = get_service_config()
    return (
        F.when(trimmed.startswith(config.uri_prefix), "uri")
        .when(trimmed.contains(f"{config.link_host}/track/"), "link")
        .otherwise("other")
    )


def track_id(uri: str) -> Column:
    """Extract the ID from the named column's track URI or share link; just trim other values."""
    config = get_service_config()
    prefix = to_sql_literal(config.uri_prefix)
    link = to_sql_literal(f"{config.link_host}/track/")
    trimmed = f"btrim({uri}, '{WHITESPACE_CHARS}')"
    link_path = f"substring_index(substring_index({trimmed}, '/track/', -1), '?', 1)"
    ends_with_visible_ascii = (
        f"substr(binary({uri}), -1) BETWEEN binary('!') AND binary('~')"
    )
    # The first branch is a fast path that handles nearly all rows without the cost of trimming.
    return F.expr(f"""
        CASE
            WHEN startswith({uri}, {prefix}) AND {ends_with_visible_ascii}
                THEN substring_index({uri}, ':', -1)
            WHEN startswith({trimmed}, {prefix}) THEN substring_index({trimmed}, ':', -1)
            WHEN contains({trimmed}, {link}) THEN substring_index({link_path}, '/', 1)
            ELSE {trimmed}
        END
    """)


def normalize_isrc(isrc: ColumnOrName) -> Column:
    """Uppercase an ISRC and remove hyphens and spaces, returning null if the result is empty."""
    return F.nullif(F.translate(F.upper(isrc), "- ", ""), F.lit(""))


def chart_url(market: ColumnOrName, chart_date: ColumnOrName) -> Column:
    """Build the URL of the download page for a market's weekly chart."""
    return F.format_string(
        get_service_config().chart_url, market, format_iso_date(chart_date)
    )


def format_chart_file_name(market: ColumnOrName, chart_date: ColumnOrName) -> Column:
    """Build the download file name for a market's weekly chart."""
    return F.format_string(
        CHART_FILE_NAME_TEMPLATE, market, format_iso_date(chart_date)
    )


def file_market(file_name: ColumnOrName) -> Column:
    """Extract the market from a chart file name, returning null for any other file."""
    return F.nullif(F.regexp_extract(file_name, CHART_FILE_PATTERN, 1), F.lit(""))


def extract_file_date_string(file_name: ColumnOrName) -> Column:
    """Extract the first `YYYY-MM-DD` match in a file name, unvalidated, or '' if there is none."""
    return F.regexp_extract(file_name, r"\d{4}-\d{2}-\d{2}", 0)


def lookup_url(entity_type: ColumnOrName, entity_id: ColumnOrName) -> Column:
    """Build the lookup URL for a 'track' or 'artist' document."""
    return F.format_string(get_service_config().lookup_url, entity_type, entity_id)
