"""Catalog search jobs: pagination, exports and reports.

Export names are timestamped with `run_time`, which defaults to the current time.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.variants import is_json_null, try_get_variant
from chartloom.operators import catalog_search, datasets, paging
from chartloom.session import run_concurrently
from chartloom.sources.landing import LandingZone
from chartloom.sources.responses import track_credits
from chartloom.storage.exports import export_csv, export_json, timestamped_name
from chartloom.storage.workspace import resolve_output_folder


def _load_search_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    landing = LandingZone(spark, data_dir)
    return landing["search_requests"], landing["search_responses"]


def _load_flat_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.flatten_search_items(*_load_search_log(spark, data_dir), "track")


def _select_item_keys(items: DataFrame) -> DataFrame:
    key_cols = alias_columns(item_id="item.id", item_name="item.name")
    return items.select("search_id", "position", "page_offset", *key_cols)


def _export_flat(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    out_dir: str | None,
    run_time: datetime | None,
) -> DataFrame:
    items_df = datasets.flatten_search_items(
        *_load_search_log(spark, data_dir), kind
    ).drop("collection_id")
    return export_csv(
        items_df,
        resolve_output_folder(spark, out_dir) / timestamped_name(f"{kind}s", run_time),
    )


def search_offset_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each search's items by offset pagination, truncated at its cap and the offset limit.

    Only the first attempt at each page is used. A missing or invalid page ends the search, and the
    items before it are kept.
    """
    return _select_item_keys(
        paging.collect_items_by_offset(*_load_search_log(spark, data_dir))
    )


def search_link_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each search's items by following next-page links, in full pages and without retries.

    The offset limit does not apply and the last page is not truncated, so a search for 120 items
    with a page size of 50 returns 150.
    """
    attempts = paging.replay_pagination(*_load_search_log(spark, data_dir), attempts=1)
    return _select_item_keys(paging.explode_page_items(attempts))


def search_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of items collected with the total available, per query and result type.

    A large gap indicates that a query should be split or given a higher cap. If a collection
    repeats a query, its last search is used.
    """
    return paging.totals_by_type(*_load_search_log(spark, data_dir))


def search_run_audit(
    spark: SparkSession, data_dir: str, attempts: int = paging.DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """Rebuild each search's run summary from its responses: timestamps, pages, retries and errors.

    A page is tried up to `attempts` times. `retries` counts the rate-limited attempts, and
    `errors` lists unexpected statuses as '<page>:HTTP <status>'.
    """
    searches_df, responses_df = _load_search_log(spark, data_dir)
    return paging.summarize_search_runs(
        searches_df, paging.replay_pagination(searches_df, responses_df, attempts)
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's cumulative progress after every page.

    The target is the smaller of the search's cap and the total available. Pages are not truncated,
    so the percentage can exceed 100.
    """
    return paging.page_progress(
        paging.replay_pagination(*_load_search_log(spark, data_dir))
    )


def search_raw_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the raw collected items and one run summary per search as JSON Lines."""
    searches_df, responses_df = _load_search_log(spark, data_dir)
    out, run_time = resolve_output_folder(spark, out_dir), run_time or datetime.now(UTC)
    metadata_cols = ("search_id", "position", "search_type", "page_offset", "seq")
    raw_pages_df = paging.replay_pagination(
        searches_df, responses_df, item_type=paging.FULL_ITEM_TYPE
    )
    items_df = paging.explode_page_items(raw_pages_df).select(*metadata_cols, "item")
    runs_df = paging.summarize_search_runs(
        searches_df, paging.replay_pagination(searches_df, responses_df)
    )
    exported_df, _ = run_concurrently(
        spark,
        lambda: export_json(items_df, out / timestamped_name("items", run_time)),
        lambda: export_json(runs_df, out / timestamped_name("run_records", run_time)),
    )
    return exported_df.select(
        *metadata_cols,
        *alias_columns(
            is_null=is_json_null(F.col("item")),
            item_id=try_get_variant("item", "string", "id"),
            item_name=try_get_variant("item", "string", "name"),
        ),
    )


def search_tracks_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export track search results as CSV for spreadsheets."""
    return _export_flat(spark, data_dir, "track", out_dir, run_time)


def search_artists_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export artist search results as CSV for spreadsheets."""
    return _export_flat(spark, data_dir, "artist", out_dir, run_time)


def search_albums_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export album search results as CSV for spreadsheets."""
    return _export_flat(spark, data_dir, "album", out_dir, run_time)


def search_dataset_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export one CSV dataset of deduplicated tracks per collection of searches.

    Combining searches works around the result limit of a single search. Each track's entire row
    comes from its first occurrence, ordered by search and then by position.
    """
    tracks_df = datasets.build_track_datasets(_load_flat_tracks(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir) / timestamped_name(
        "datasets", run_time
    )
    return export_csv(tracks_df, folder, divided_by="collection_id")


def search_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's new and duplicate items, along with the cumulative dataset size.

    A low count of new items means that a search overlaps earlier ones in its collection. Items
    without an id count as duplicates.
    """
    return datasets.compute_growth_by_search(*_load_search_log(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the track count, popularity and mean duration of each collection.

    Tracks are deduplicated first. A missing field counts as 0, as it does in the exports, while an
    explicit null is ignored.
    """
    return datasets.summarize_datasets(
        datasets.build_track_datasets(_load_flat_tracks(spark, data_dir))
    )


def dataset_top_tracks(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List the most popular tracks in each collection.

    Ties are broken by first occurrence, so a collection never has more than `places` rows.
    """
    return datasets.get_most_popular_tracks(
        datasets.build_track_datasets(_load_flat_tracks(spark, data_dir)), places
    )


def search_preview(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """List the first tracks that each search returned."""
    return datasets.get_first_tracks(_load_flat_tracks(spark, data_dir), places)


def uncharted_finds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks in search results that have not charted in a market where their artist has.

    These are hit candidates, and any credited artist qualifies. `best_artist_rank` is the peak rank
    of the track's artists in that market, and `searches` is how often searches returned the track.
    """
    landing = LandingZone(spark, data_dir)
    return datasets.find_uncharted_tracks(
        *_load_search_log(spark, data_dir),
        landing["chart_rows"],
        track_credits(landing["track_responses"]),
    )


def catalog_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each search's field filters against the landed catalog instead of the service.

    A search covers all tracks that ever charted in its market. Track, album and artist match by
    substring, genre and ISRC match exactly, and years match by range. Matching is case-insensitive.
    """
    landing = LandingZone(spark, data_dir)
    tracks_df = catalog_search.build_searchable_tracks(
        landing["track_responses"], landing["artist_responses"]
    )
    return catalog_search.execute_searches(
        landing["search_requests"], tracks_df, landing["chart_rows"]
    )
