"""Grouping tracks by how they sound and by the shape of their chart careers."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import SOUND_FEATURES
from chartloom.storage.workspace import materialize

# Dividing beats per minute by this brings tempo to the 0-to-1 scale of the other features.
TEMPO_SCALE = 200

_SEED = 7

# Dividing log weeks by this brings lengths of time to about the 0-to-1 scale of shares.
_LOG_WEEKS_SCALE = 3


def fit_centroids(points: DataFrame, count: int) -> list[list[float]]:
    """Up to `count` k-means centres of the arrays in the column `point`, in sorted order.

    Equal points are fitted as one weighted point. They are laid out by their values and number
    alone, so the seeded search finds the same centres on every run and on any cluster.
    """
    size = points.count()
    if not size:
        return []
    tasks = math.isqrt(size // 2_000) + 1
    weighted = (
        points.groupBy("point")
        .count()
        .repartition(tasks, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )
    k_means = KMeans(
        k=count, weightCol="count", seed=_SEED, initSteps=3, maxIter=60, tol=2e-3
    )
    return sorted(centre.tolist() for centre in k_means.fit(weighted).clusterCenters())


def _squared_distances(centres: list[list[float]]) -> Column:
    def to(centre: list[float]) -> str:
        offsets = (f"(point[{axis}] - {x!r}D)" for axis, x in enumerate(centre))
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return F.expr(f"array({', '.join(map(to, centres))})").cast("array<double>")


def nearest_centroid(centres: list[list[float]]) -> Column:
    """The index of the centre that is nearest to the row's `point`."""
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def build_audio_vectors(features: DataFrame) -> DataFrame:
    """Each track that has all sound features, with these as one array `point`."""
    axes = [
        F.col(name) / (TEMPO_SCALE if name == "tempo" else 1) for name in SOUND_FEATURES
    ]
    complete = features.dropna(subset=SOUND_FEATURES)
    points = complete.select("track_id", F.array(*axes).alias("point"))
    return points.filter(F.forall("point", lambda x: F.abs(x) < float("inf")))


def with_audio_cluster(points: DataFrame, count: int) -> DataFrame:
    """Learn `count` clusters of the points, and add each track's `cluster`."""
    points = materialize(points)
    return points.withColumn("cluster", nearest_centroid(fit_centroids(points, count)))


def sound_profiles(clustered: DataFrame) -> DataFrame:
    """Each cluster's mean point, as `centre`, and its number of tracks."""
    mean = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(SOUND_FEATURES)))
    )
    return clustered.groupBy("cluster").agg(
        *alias_columns(centre=mean, tracks=F.count("*"))
    )


def compute_centroid_distances(clustered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each track with its cluster and its `distance` from that cluster's centre."""
    offsets = F.zip_with("point", "centre", lambda x, centre: x - centre)
    distance = F.sqrt(F.aggregate(offsets, F.lit(0.0), lambda total, x: total + x * x))
    members = lookup_join(clustered, profiles, "cluster")
    return members.select("track_id", "cluster", distance.alias("distance"))


def build_trajectory_features(entries: DataFrame) -> DataFrame:
    """One row per track with the shape of its career, whatever the number of its streams.

    The shape is measured in the market where the track had the most streams, so that arriving in
    further markets does not look like a rise. `opening` and `staying_power` are the first and the
    mean weekly streams as shares of the best week's. `weeks` includes the weeks that the
    publisher counted before the archive begins.
    """
    streams = F.when(F.col("streams") > 0, F.col("streams"))
    counted_on = F.when(streams.isNotNull(), F.col("chart_date"))
    peak_date = F.max_by("chart_date", F.struct(streams, -F.unix_date("chart_date")))
    careers = entries.groupBy("track_id", "market").agg(
        *alias_columns(
            streams=F.coalesce(F.sum(streams), F.lit(0)),
            weeks=F.greatest(F.count("*"), F.max("weeks_on_chart")),
            best_rank=F.min("rank"),
            weeks_to_peak=F.floor(F.datediff(peak_date, F.min("chart_date")) / 7).cast(
                "int"
            ),
            opening=F.coalesce(
                F.min_by(streams, counted_on) / F.max(streams), F.lit(1.0)
            ),
            staying_power=F.coalesce(F.avg(streams) / F.max(streams), F.lit(1.0)),
        )
    )
    home = latest_per_key(careers, "track_id", "streams", "market").drop("streams")
    return home.withColumnRenamed("market", "main_market")


def _label_trajectory_cluster(centre: list[float]) -> str:
    """What to call the careers around a centre. Two centres may earn the same name."""
    length, _, opening, _ = centre
    weeks = math.exp(length * _LOG_WEEKS_SCALE)
    if weeks >= 40:
        return "evergreen"
    if weeks < 5:
        return "brief visit"
    if opening >= 0.85:
        return "instant hit"
    return "slow burner" if opening < 0.55 else "quick climber"


def cluster_trajectories(shapes: DataFrame, count: int) -> DataFrame:
    """Learn `count` typical shapes, and add each track's `cluster`, its name and its distance."""
    spans = (
        F.log("weeks") / _LOG_WEEKS_SCALE,
        F.log1p("weeks_to_peak") / _LOG_WEEKS_SCALE,
    )
    points = materialize(
        shapes.withColumn("point", F.array(*spans, "opening", "staying_power"))
    )
    centres = fit_centroids(points, count)
    names = F.lit([_label_trajectory_cluster(centre) for centre in centres]).cast(
        "array<string>"
    )
    distance = F.sqrt(F.array_min(_squared_distances(centres)))
    return points.withColumn("cluster", nearest_centroid(centres)).select(
        *shapes.columns,
        "cluster",
        *alias_columns(trajectory=F.get(names, "cluster"), distance=distance),
    )
