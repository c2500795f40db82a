"""Graph jobs on artist collaborations and linked track ids."""

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators import network
from chartloom.operators.archive import get_chart_entries
from chartloom.operators.rankings import rank_recordings
from chartloom.sources.landing import LandingZone
from chartloom.sources.responses import tracks_with_artist_ids, track_documents


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chart performance for each pair of artists credited on the same charted track.

    A track with three artists counts in full for each of its three pairs.
    """
    landing = LandingZone(spark, data_dir)
    tracks = tracks_with_artist_ids(landing["track_responses"])
    return network.aggregate_collaborations(
        get_chart_entries(landing["chart_rows"]), tracks
    )


def artist_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components ("circles") of the artist collaboration graph.

    Each component is identified by its smallest artist id. An artist with no collaborations forms
    a singleton component.
    """
    return network.find_artist_components(
        tracks_with_artist_ids(LandingZone(spark, data_dir)["track_responses"])
    )


def artist_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each artist's weighted PageRank in the collaboration graph.

    The edge weight between two artists is the number of tracks that credit both. The scores sum
    to 1.
    """
    tracks = tracks_with_artist_ids(LandingZone(spark, data_dir)["track_responses"])
    return network.compute_artist_pagerank(tracks, iterations)


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the track ids that refer to the same recording.

    Two ids are linked if they share an ISRC or if a lookup for one returned the other. Use
    `group_id` to aggregate a re-release with its original.
    """
    lookups = LandingZone(spark, data_dir)["track_responses"]
    return network.group_tracks_by_recording(track_documents(lookups, "external_ids"))


def recording_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chart by recording, combining streams across all releases of a song.

    `best_rank` is the best published rank among a recording's track ids, and breaks ties in streams.
    """
    entries = get_chart_entries(LandingZone(spark, data_dir)["chart_rows"])
    return rank_recordings(entries, recording_groups(spark, data_dir))
