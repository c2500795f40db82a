"""Skew-tolerant joins for a left side with hot keys, such as a worldwide hit or a missing ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.measures import coalesce_false
from chartloom.operators import Keys, to_key_list

_KEY_HASH_COL = "_key_hash"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join `facts` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup table that was just aggregated by the join key does not, because the join
    reuses that partitioning. Adding the key's hash to the join keys forces a separate shuffle on
    each side. No join hint is set, so a side is broadcast only if it is under the broadcast
    threshold.

    The join keys must have the same types on both sides.
    """
    keys = to_key_list(on)
    key_hash = F.xxhash64(*keys)
    left_df = facts.withColumn(_KEY_HASH_COL, key_hash)
    right_df = lookup.withColumn(_KEY_HASH_COL, key_hash)
    return left_df.join(right_df, [_KEY_HASH_COL, *keys], how).drop(_KEY_HASH_COL)


def flag_matches(
    facts: DataFrame, lookup: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `lookup`.

    `lookup` must have at most one row per key.
    """
    flagged_keys_df = lookup.select(*to_key_list(on), F.lit(True).alias(flag_col))
    return lookup_join(facts, flagged_keys_df, on).withColumn(
        flag_col, coalesce_false(flag_col)
    )
