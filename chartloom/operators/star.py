"""Star schema with chart facts, track, album and artist dimensions, and a credits bridge table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import total
from chartloom.functions.text import non_empty
from chartloom.operators.catalog import union_by_kind
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import MARKET_TRACK_KEY, ENTRY_KEY
from chartloom.sources import responses

DIMENSIONS = ("track", "album", "artist")

_PRIMARY_KEYS = {
    "chart_facts": ENTRY_KEY,
    "credits": ("track_id", "artist_id"),
    **{dimension: (f"{dimension}_id",) for dimension in DIMENSIONS},
}
# (referencing table, dimension) pairs. The foreign key column is `<dimension>_id`.
_FOREIGN_KEYS = (
    ("chart_facts", "track"),
    ("track", "album"),
    ("credits", "track"),
    ("credits", "artist"),
)
_TRACK_ATTRIBUTES = (
    "duration_ms",
    "popularity",
    "explicit",
    "track_number",
    "disc_number",
)


def charted_track_documents(facts: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Return each distinct track in `facts` with its latest document's `seq` and fields, if any."""
    fields = ("name", *_TRACK_ATTRIBUTES, "external_ids", "album", "artists")
    latest_docs = latest_per_key(
        responses.track_documents(track_responses, *fields), "track_id", "seq"
    )
    return facts.select("track_id").distinct().join(latest_docs, "track_id", "left")


def dimensions(charted: DataFrame, artist_responses: DataFrame) -> dict[str, DataFrame]:
    """Build the track, album and artist dimensions and the `credits` bridge table.

    Dimension members without a document are flagged as `inferred`.
    """
    inferred = F.isnull("seq").alias("inferred")
    album_id = F.nullif("album.id", F.lit("")).alias("album_id")
    albums = charted.select(
        album_id, "album.name", "album.album_type", "album.release_date", "seq"
    )
    artist_ids = F.array_distinct(F.filter("artists.id", non_empty))
    credits = charted.select(
        "track_id", F.posexplode(artist_ids).alias("billing", "artist_id")
    )
    artist_docs = responses.artist_documents(
        artist_responses, "name", "popularity", "followers", "genres"
    )
    artists = (
        credits.select("artist_id")
        .distinct()
        .join(latest_per_key(artist_docs, "artist_id", "seq"), "artist_id", "left")
    )
    followers = F.col("followers.total").alias("followers")
    return {
        "track": charted.select(
            "track_id",
            "name",
            inferred,
            album_id,
            *_TRACK_ATTRIBUTES,
            "external_ids.isrc",
        ),
        "album": latest_per_key(
            albums.dropna(subset="album_id"), "album_id", "seq"
        ).select("album_id", "name", inferred, "album_type", "release_date"),
        "artist": artists.select(
            "artist_id", "name", inferred, "popularity", followers, "genres"
        ),
        "credits": credits,
    }


def find_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each violated primary or foreign key `rule` with its `count` of violating keys."""
    violations = {
        f"{table}: repeated key": tables[table]
        .groupBy(*key)
        .count()
        .filter(F.col("count") > 1)
        for table, key in _PRIMARY_KEYS.items()
    }
    for table, dimension in _FOREIGN_KEYS:
        key = f"{dimension}_id"
        referenced_keys = tables[table].select(key).dropna().distinct()
        violations[f"{table}: unknown {key}"] = referenced_keys.join(
            tables[dimension], key, "left_anti"
        )
    labelled = (df.select(F.lit(rule).alias("rule")) for rule, df in violations.items())
    return reduce(DataFrame.union, labelled).groupBy("rule").count()


def dimension_member_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Aggregate the chart facts to one row per member of each dimension."""
    market_track_totals = (
        tables["chart_facts"]
        .groupBy(*MARKET_TRACK_KEY)
        .agg(
            *alias_columns(
                entries=F.count("*"),
                first_date=F.min("chart_date"),
                streams=total("streams"),
            )
        )
    )
    track_members = union_by_kind(
        track=tables["track"].select("track_id", F.col("track_id").alias("member_id")),
        album=tables["track"]
        .select("track_id", F.col("album_id").alias("member_id"))
        .dropna(),
        artist=tables["credits"].select(
            "track_id", F.col("artist_id").alias("member_id")
        ),
    )
    member_key = ["kind", "member_id"]
    agg_exprs = alias_columns(
        entries=F.sum("entries"),
        first_date=F.min("first_date"),
        streams=F.sum("streams"),
    )
    totals = (
        lookup_join(market_track_totals, track_members, "track_id", "inner")
        .groupBy(*member_key, "market")
        .agg(*agg_exprs)
        .groupBy(member_key)
        .agg(*agg_exprs, F.count("*").alias("markets"))
    )
    members = union_by_kind(
        **{
            kind: tables[kind].select(
                F.col(f"{kind}_id").alias("member_id"), "name", "inferred"
            )
            for kind in DIMENSIONS
        }
    )
    track_counts = track_members.groupBy(member_key).agg(F.count("*").alias("tracks"))
    return (
        members.join(totals, member_key)
        .join(track_counts, member_key)
        .select(
            F.col("kind").alias("dimension"),
            "member_id",
            "name",
            "inferred",
            "entries",
            "tracks",
            "markets",
            "first_date",
            "streams",
        )
    )
