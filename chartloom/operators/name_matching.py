"""Resolve credited artists from a chart's display text when the track has no document.

The text joins names with ', ', but a name may also contain that separator. The text is therefore
split into tokens, every n-gram is looked up among the known names, and the segmentation that
matches the most tokens is chosen. Matching uses equi-joins only. There is no edit-distance
matching, because a name one letter away from a known one is usually a different artist.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.functions.text import (
    NAME_SEPARATOR,
    folded_name,
    join_array,
    non_empty,
    strip_whitespace,
)
from chartloom.operators.archive import deduplicate_chart_rows, with_track_id
from chartloom.operators.grouping import latest_per_key
from chartloom.operators.joins import lookup_join
from chartloom.schemas import MARKET_TRACK_KEY, RANK_KEY
from chartloom.sources import responses
from chartloom.storage.workspace import materialize

# One unmatched token costs more than any number of additional segments.
_UNMATCHED_COST = 1 << 32

# Tiebreakers for artists with the same name, used when the market's own charts are inconclusive.
_TIEBREAK_COLUMNS = ("mentions", "followers", "artist_id")

_SPAN_TYPE = "struct<start int, size int, spelling string>"


def _name_match_keys(name: Column) -> Column:
    """Return the match keys for a name: exact first, then folded."""
    exact = strip_whitespace(name)
    folded = folded_name(name)
    return F.array(F.concat(F.lit("exact:"), exact), F.concat(F.lit("folded:"), folded))


def _build_name_lookup(credits_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Return one row per match key (`spelling`) and artist, from artist documents and credits."""
    document_names_df = artists_df.select(
        "artist_id", "name", F.col("followers.total").alias("followers")
    )
    names_df = (
        document_names_df.unionByName(
            credits_df.select("artist_id", "name"), allowMissingColumns=True
        )
        .groupBy("artist_id", "name")
        .agg(
            *alias_columns(
                followers=coalesce_zero(F.max("followers")), mentions=F.count("*")
            )
        )
        .filter(non_empty("artist_id") & non_empty(strip_whitespace("name")))
    )
    return (
        names_df.withColumn("spelling", F.explode(_name_match_keys(F.col("name"))))
        .groupBy("spelling", "artist_id")
        .agg(
            *alias_columns(
                artist_name=F.min("name"),
                mentions=F.sum("mentions"),
                followers=F.max("followers"),
            )
        )
    )


def _min_cost_segmentation(tokens: Column, spans: Column) -> Column:
    """Return the lowest-cost segmentation of `tokens` into known `spans` and unmatched tokens.

    Uses dynamic programming: `best[n]` is the lowest-cost segmentation of the first n tokens, built
    by extending that of a shorter prefix.
    """

    def append_best(acc: Column, end: Column) -> Column:
        def extend_prefix(span: Column) -> Column:
            prefix = acc[span["start"]]
            cost = F.when(span["spelling"].isNull(), _UNMATCHED_COST).otherwise(1)
            return F.struct(
                *alias_columns(
                    cost=prefix["cost"] + cost,
                    spans=F.array_append(prefix["spans"], span),
                )
            )

        unmatched_span = F.struct(end - 1, F.lit(1), F.lit(None)).cast(_SPAN_TYPE)
        spans_at_end = F.filter(spans, lambda span: span["start"] + span["size"] == end)
        candidates = F.transform(
            F.array_append(spans_at_end, unmatched_span), extend_prefix
        )
        return F.array_append(acc, F.array_min(candidates))

    base_case = F.array(F.struct(F.lit(0), F.array()))
    initial_value = base_case.cast(
        f"array<struct<cost bigint, spans array<{_SPAN_TYPE}>>>"
    )
    best = F.aggregate(
        F.sequence(F.lit(1), F.array_size(tokens)), initial_value, append_best
    )
    return F.element_at(best, -1)["spans"]


def _split_names(texts_df: DataFrame, name_lookup_df: DataFrame) -> DataFrame:
    """Split each distinct `artist_names` into one row per name, with its matched `spelling`."""
    tokens = F.split("artist_names", NAME_SEPARATOR)
    token_counts = F.collect_set(F.array_size(F.split("spelling", NAME_SEPARATOR)))
    ngram_sizes = sorted(name_lookup_df.agg(token_counts).first()[0]) or [1]
    ngram = join_array(F.slice(tokens, F.col("start") + 1, "size"))
    ngrams_df = (
        texts_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.array_size(tokens) - 1))
        )
        .withColumn("size", F.explode(F.lit(ngram_sizes)))
        .filter(F.col("start") + F.col("size") <= F.array_size(tokens))
        .withColumn("spelling", F.explode(_name_match_keys(ngram)))
    )
    spans_df = (
        lookup_join(
            ngrams_df,
            name_lookup_df.select("spelling").distinct(),
            "spelling",
            "left_semi",
        )
        .groupBy("artist_names")
        .agg(F.collect_list(F.struct("start", "size", "spelling")).alias("spans"))
    )
    segmentation = _min_cost_segmentation(tokens, F.coalesce("spans", F.array()))
    return (
        texts_df.join(spans_df, "artist_names", "left")
        .select("artist_names", F.posexplode(segmentation).alias("name_pos", "span"))
        .select("artist_names", "name_pos", "span.*")
        .select(
            "artist_names",
            "name_pos",
            strip_whitespace(ngram).alias("display_name"),
            "spelling",
        )
    )


def _top_artist_per_market(
    name_lookup_df: DataFrame, credits_df: DataFrame, chart_df: DataFrame
) -> DataFrame:
    """Return the artist with the most charted tracks for each market and ambiguous `spelling`."""
    ambiguous_keys_df = (
        name_lookup_df.groupBy("spelling").count().filter("count > 1").drop("count")
    )
    candidates_df = lookup_join(name_lookup_df, ambiguous_keys_df, "spelling", "inner")
    candidate_tracks_df = lookup_join(
        credits_df.drop("name").distinct(), candidates_df, "artist_id", "inner"
    )
    track_counts_df = (
        lookup_join(
            chart_df.select(*MARKET_TRACK_KEY).distinct(),
            candidate_tracks_df,
            "track_id",
            "inner",
        )
        .groupBy("market", *name_lookup_df.columns)
        .count()
    )
    return latest_per_key(
        track_counts_df, ("market", "spelling"), "count", *_TIEBREAK_COLUMNS
    )


def match_artist_names(
    chart_rows: DataFrame, track_responses: DataFrame, artist_responses: DataFrame
) -> DataFrame:
    """Return one row per name in `artist_names` for each chart row without a track document.

    `match` is 'exact', 'folded' (equal ignoring case, accents and spacing) or 'unmatched', which
    leaves `artist_id` null. `candidates` is the number of artists with that name. Ambiguous names
    resolve to the artist with the most tracks in that market's charts, then the most credits, then
    the most followers.
    """
    tracks_df = materialize(responses.current_tracks(track_responses, "artists"))
    credits_df = tracks_df.select("track_id", F.inline("artists")).withColumnRenamed(
        "id", "artist_id"
    )
    artists_df = responses.current_artists(artist_responses, "name", "followers")
    name_lookup_df = materialize(_build_name_lookup(credits_df, artists_df))

    chart_df = with_track_id(chart_rows)
    missing_track_df = lookup_join(
        chart_df, tracks_df.select("track_id"), "track_id", "left_anti"
    )
    deduplicated_df = deduplicate_chart_rows(
        missing_track_df, "track_id", "artist_names"
    )
    unresolved_df = materialize(deduplicated_df).filter(
        non_empty(strip_whitespace("artist_names"))
    )

    artist_struct = F.struct("artist_id", "artist_name")
    top_overall_df = latest_per_key(
        name_lookup_df, "spelling", *_TIEBREAK_COLUMNS, candidates=F.count("*")
    )
    overall_lookup_df = top_overall_df.select(
        "spelling", "candidates", artist_struct.alias("overall")
    )
    top_per_market_df = _top_artist_per_market(name_lookup_df, credits_df, chart_df)
    market_lookup_df = top_per_market_df.select(
        "market", "spelling", artist_struct.alias("local")
    )
    names_df = _split_names(
        unresolved_df.select("artist_names").distinct(), name_lookup_df
    )
    chart_names_df = lookup_join(
        unresolved_df,
        lookup_join(names_df, overall_lookup_df, "spelling"),
        "artist_names",
    )
    matched_df = lookup_join(chart_names_df, market_lookup_df, ("market", "spelling"))
    return matched_df.withColumn("artist", F.coalesce("local", "overall")).select(
        *RANK_KEY,
        "track_id",
        "artist_names",
        "name_pos",
        "display_name",
        "artist.*",
        F.coalesce(F.substring_index("spelling", ":", 1), F.lit("unmatched")).alias(
            "match"
        ),
        coalesce_zero("candidates").alias("candidates"),
    )
