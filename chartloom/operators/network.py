"""Artist collaboration graphs and grouping of track ids by recording."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.ids import normalize_isrc
from chartloom.functions.measures import total
from chartloom.operators.graph import (
    connected_components,
    group_pagerank,
    count_distinct_partners,
)
from chartloom.operators.joins import lookup_join
from chartloom.operators.ordering import running_total
from chartloom.schemas import MARKET_TRACK_KEY
from chartloom.session import get_shuffle_partitions
from chartloom.storage.workspace import materialize

_ARTISTS_PER_BLOCK = 64


def _line_up_memberships(tracks: DataFrame) -> DataFrame:
    """Return one row per artist and distinct line-up, regardless of the line-up's track count."""
    line_ups = tracks.groupBy(F.sort_array("artist_ids").alias("line_up")).agg(
        *alias_columns(group=F.min("track_id"), strength=F.count("*"))
    )
    line_up_cols = alias_columns(
        size=F.array_size("line_up"), anchor=F.get("line_up", 0)
    )
    return materialize(
        line_ups.select(
            "group", "strength", *line_up_cols, F.explode("line_up").alias("node")
        )
    )


def _rollup_aggregates() -> list[Column]:
    return alias_columns(
        tracks=F.sum("tracks"),
        entries=F.sum("entries"),
        streams=total("streams"),
        best_rank=F.min("best_rank"),
        first_date=F.min("first_date"),
    )


def _line_up_totals(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate chart metrics per `line_up`. `markets` is a bitmask, with one row per 64-bit `word`."""
    market_track_stats = materialize(
        entries.groupBy(*MARKET_TRACK_KEY).agg(
            *alias_columns(
                entries=F.count("*"),
                streams=total("streams"),
                best_rank=F.min("rank"),
                first_date=F.min("chart_date"),
            )
        )
    )
    markets = market_track_stats.select("market", F.lit(1).alias("one")).distinct()
    market_bitmasks = running_total(
        markets, "one", "market", "one", "number"
    ).selectExpr(
        "market",
        "number div 64 AS word",
        "1L << int(number % 64) AS markets",
        "0 AS tracks",
    )
    agg_exprs = *_rollup_aggregates(), F.bit_or("markets").alias("markets")
    is_first_word = F.col("word") == F.min("word").over(Window.partitionBy("track_id"))
    track_stats = (
        lookup_join(market_track_stats, market_bitmasks, "market")
        .groupBy("track_id", "word")
        .agg(*agg_exprs)
        .withColumn("tracks", is_first_word.cast("int"))
    )
    multi_artist_tracks = tracks.filter(F.array_size("artist_ids") > 1)
    line_ups = multi_artist_tracks.select(
        "track_id", F.sort_array("artist_ids").alias("line_up")
    )
    return (
        track_stats.join(line_ups, "track_id")
        .groupBy("line_up", "word")
        .agg(*agg_exprs)
    )


def explode_artist_pairs(df: DataFrame) -> DataFrame:
    """Explode each row's sorted `line_up` into one row per pair with `artist_a` < `artist_b`.

    Line-ups are split into blocks, and the block pairs are repartitioned before being exploded, so
    a large line-up is distributed across all tasks.
    """
    block_size = F.lit(_ARTISTS_PER_BLOCK)
    block_pairs = (
        df.withColumn(
            "later", F.explode(F.sequence(F.lit(1), F.size("line_up"), block_size))
        )
        .withColumn("earlier", F.explode(F.sequence(F.lit(1), "later", block_size)))
        .withColumns(
            {
                side: F.slice("line_up", side, block_size)
                for side in ("earlier", "later")
            }
        )
        .drop("line_up")
    )
    return (
        block_pairs.repartition(
            get_shuffle_partitions(df.sparkSession), "earlier", "later"
        )
        .withColumn("artist_a", F.explode("earlier"))
        .withColumn("artist_b", F.explode("later"))
        .filter("artist_a < artist_b")
        .drop("earlier", "later")
    )


def aggregate_collaborations(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per artist pair that shares a chart entry. `tracks` must have `artist_ids`.

    Entries are pre-aggregated by line-up, so pairs are not regenerated for each market and track,
    and every generated pair appears in the result.
    """
    pair_key = ("artist_a", "artist_b")
    return (
        explode_artist_pairs(_line_up_totals(entries, tracks))
        .groupBy(*pair_key, "word")
        .agg(*_rollup_aggregates(), F.bit_or("markets").alias("markets"))
        .groupBy(*pair_key)
        .agg(*_rollup_aggregates(), F.sum(F.bit_count("markets")).alias("markets"))
        .select(
            *pair_key,
            "tracks",
            "markets",
            "entries",
            "streams",
            "best_rank",
            "first_date"
        )
    )


def find_artist_components(tracks: DataFrame) -> DataFrame:
    """Find each artist's connected component of collaborators. `tracks` must have `artist_ids`."""
    memberships = _line_up_memberships(tracks)
    # Linking every member to one anchor gives the same components as linking all pairs.
    edges = memberships.select("node", "anchor")
    artists = connected_components(edges).join(
        count_distinct_partners(memberships), "node"
    )
    return artists.select(
        *alias_columns(artist_id="node", circle_id="component", circle_size="size"),
        "partners"
    )


def compute_artist_pagerank(
    tracks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank, weighted by shared tracks. `tracks` must have `artist_ids`."""
    scores = group_pagerank(_line_up_memberships(tracks), iterations, damping)
    return scores.select(
        *alias_columns(artist_id="node", joint_credits="weight", influence="score")
    )


def group_tracks_by_recording(documents: DataFrame) -> DataFrame:
    """Group track ids that are connected by a shared ISRC or a redirected lookup."""
    isrc = normalize_isrc("external_ids.isrc").alias("code")
    track_lookups = materialize(
        documents.select("track_id", "request_id", isrc).distinct()
    )
    with_isrc = track_lookups.dropna(subset="code")
    anchors = with_isrc.groupBy("code").agg(F.min("track_id").alias("anchor"))
    isrc_edges = lookup_join(with_isrc, anchors, "code").select("track_id", "anchor")
    components = connected_components(
        track_lookups.select("track_id", "request_id").union(isrc_edges)
    )
    return components.select(
        *alias_columns(track_id="node", group_id="component", group_size="size")
    )
