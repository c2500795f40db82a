"""Jobs that load the typed warehouse tables, the star schema and the consolidated catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import consolidation, loading, star
from chartloom.operators.archive import get_chart_entries
from chartloom.session import run_concurrently
from chartloom.sources.landing import LandingZone
from chartloom.storage.dated_table import DatePartitionedTable, save_by_date
from chartloom.storage.exports import export_csv, export_json
from chartloom.storage.folder import Folder
from chartloom.storage.workspace import materialize, resolve_output_folder

# Maps each warehouse table to its landing table, raw-zone writer and record classifier.
_LOAD_TARGETS = {
    "chart": ("chart_rows", export_csv, loading.chart_load),
    "track": ("track_responses", export_json, loading.track_load),
    "artist": ("artist_responses", export_json, loading.artist_load),
    "feature": ("feature_responses", export_json, loading.feature_load),
}

# Gzip is not splittable, so each file is read by a single task and must stay small.
_RAW_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}


class StarSchemaValidationError(RuntimeError):
    """Raised when a written star schema has a duplicate key or an orphaned foreign key."""


def _load_target(data: LandingZone, out: Folder, target: str) -> DataFrame:
    source, write_raw, classify_records = _LOAD_TARGETS[target]
    raw_df = write_raw(data[source], out / "raw" / source, **_RAW_WRITE_OPTIONS)
    result = classify_records(raw_df)
    warehouse = out / "warehouse"
    if "chart_date" in result.loaded.columns:
        save_loaded = partial(
            save_by_date, result.loaded, warehouse / target, raw_df, placed=True
        )
    else:
        save_loaded = partial(warehouse.save, target, result.loaded)
    save_rejected = partial((out / "rejected").save, target, result.rejected)
    return loading.summarize_load(
        target,
        loading.LoadResult(*run_concurrently(data.spark, save_loaded, save_rejected)),
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy charts and responses to a raw zone, load four typed tables and reconcile record counts.

    Every raw record is either loaded, superseded by a preferred record, or rejected with a reason.
    The counts are computed from the written tables.
    """
    data = LandingZone(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    summary_dfs = run_concurrently(
        spark, *(partial(_load_target, data, out, target) for target in _LOAD_TARGETS)
    )
    return reduce(DataFrame.union, summary_dfs)


def warehouse_star_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the charts as a validated star schema and return fact totals per dimension member.

    The facts are the chart entries, and the dimensions hold the entities they reference. A track or
    artist without a document gets an inferred member, which a later build fills in. The build fails
    if the written tables violate key uniqueness or referential integrity.
    """
    data = LandingZone(spark, data_dir)
    out = resolve_output_folder(spark, out_dir) / "star"
    entries_df = get_chart_entries(data["chart_rows"], "source")
    fact_table = DatePartitionedTable(out / "chart_facts", entries_df.schema)
    fact_table.replace_dates(entries_df, covered=fact_table.read())
    charted_tracks_df = materialize(
        star.charted_track_documents(fact_table.read(), data["track_responses"])
    )
    dimensions = star.dimensions(charted_tracks_df, data["artist_responses"])
    saved_dfs = run_concurrently(
        spark, *(partial(out.save, *item) for item in dimensions.items())
    )
    tables = {"chart_facts": fact_table.read(), **dict(zip(dimensions, saved_dfs))}
    if violations := dict(star.find_constraint_violations(tables).collect()):
        raise StarSchemaValidationError(
            f"The star schema in {out.path} breaks its rules: {violations}"
        )
    return star.dimension_member_totals(tables)


def catalog_consolidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one catalog of tracks and artists, falling back to search results for failed lookups.

    The current document takes precedence, followed by the first occurrence by search and position.
    The saved table includes each selected record's full document as JSON, with missing fields left
    unfilled.
    """
    data = LandingZone(spark, data_dir)
    sources = (
        "track_responses",
        "artist_responses",
        "search_requests",
        "search_responses",
    )
    preferred_df = materialize(
        consolidation.select_preferred_records(*(data[name] for name in sources))
    )
    catalog_df = consolidation.consolidated_catalog(preferred_df, data["chart_rows"])
    return (
        resolve_output_folder(spark, out_dir)
        .save("consolidated_catalog", catalog_df)
        .drop("document")
    )
