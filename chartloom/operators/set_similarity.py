"""Exact set similarity join that avoids an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.operators.joins import lookup_join
from chartloom.storage.workspace import materialize


def _ratio_at_least(
    numerator: Column, min_ratio: Fraction, denominator: Column
) -> Column:
    """Check `numerator / denominator >= min_ratio` in integer arithmetic to avoid rounding errors."""
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _rank_items_by_frequency(members: DataFrame) -> DataFrame:
    """Add the set's `size` and `remaining`, the number of its items at least as frequent as this one.

    Items that occur in only one set are dropped, as they cannot be shared. The window runs over a
    set's distinct item frequencies rather than its items, so very large sets do not cause skew.
    """
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    with_frequency = materialize(lookup_join(members, frequencies, "item"))
    frequency_desc_window = Window.partitionBy("owner").orderBy(F.desc("frequency"))
    frequency_counts = with_frequency.groupBy("owner", "frequency").count()
    positions = frequency_counts.select(
        "owner",
        "frequency",
        F.sum("count").over(Window.partitionBy("owner")).alias("size"),
        F.sum("count").over(frequency_desc_window).alias("remaining"),
    )
    return lookup_join(
        with_frequency.filter(F.col("frequency") > 1), positions, ("owner", "frequency")
    )


def find_similar_sets(
    df: DataFrame, set_id_col: str, item_col: str, threshold: Fraction
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    Returns the set ids `a` < `b`, `size_a`, `size_b`, `shared` and `similarity`.

    Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search",
    2007). With items ordered rarest first, two similar sets must share an item early enough for
    the remaining items to reach the threshold, so only these prefixes generate candidates. Frequent
    items are counted afterwards, and only for the pairs that can still qualify.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    members = materialize(
        _rank_items_by_frequency(
            df.select(*alias_columns(owner=set_id_col, item=item_col)).distinct()
        )
    )
    remaining = F.col("remaining")
    size = F.col("size")
    in_small_prefix = _ratio_at_least(remaining, 2 * threshold / (1 + threshold), size)
    small_prefixes = members.filter(in_small_prefix).select(
        "item",
        "frequency",
        *alias_columns(small="owner", small_size="size", small_rest="remaining")
    )
    large_prefixes = members.filter(_ratio_at_least(remaining, threshold, size)).select(
        "item", *alias_columns(large="owner", large_size="size", large_rest="remaining")
    )

    def meets_threshold(overlap: Column) -> Column:
        return _ratio_at_least(
            overlap, threshold, F.col("small_size") + F.col("large_size") - overlap
        )

    pair_key = ("small", "large", "small_size", "large_size")
    candidates = (
        small_prefixes.join(large_prefixes, "item")
        .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
        .filter(meets_threshold(F.col("small_size")))
        .groupBy(*pair_key)
        .agg(
            *alias_columns(
                rare_shared=F.count("*"),
                counted_up_to=F.max("frequency"),
                room=F.least(F.min("small_rest"), F.min("large_rest")) - 1,
            )
        )
        .filter(meets_threshold(F.col("rare_shared") + F.col("room")))
    )
    small_items = members.select(F.col("owner").alias("small"), "item", "frequency")
    large_items = members.select(F.col("owner").alias("large"), "item")
    suffix_items = candidates.join(small_items, "small").filter(
        "frequency > counted_up_to"
    )
    suffix_overlaps = (
        suffix_items.join(large_items, ["large", "item"]).groupBy(*pair_key).count()
    )
    verified_pairs = (
        candidates.join(suffix_overlaps, list(pair_key), "left")
        .withColumn("shared", F.col("rare_shared") + coalesce_zero("count"))
        .filter(meets_threshold(F.col("shared")))
    )
    is_small_first = F.col("small") < F.col("large")
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    return verified_pairs.select(
        *alias_columns(
            a=F.least("small", "large"),
            b=F.greatest("small", "large"),
            size_a=F.when(is_small_first, F.col("small_size")).otherwise(
                F.col("large_size")
            ),
            size_b=F.when(is_small_first, F.col("large_size")).otherwise(
                F.col("small_size")
            ),
            shared="shared",
            similarity=F.col("shared") / union_size,
        )
    )
