"""Stratified sharding that preserves the corpus's source mix using proportional interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.rows import unwrap_rows, wrap_rows, deterministic_uniform, with_rank


def assign_shards(
    rows: DataFrame,
    shards: int = 16,
    stratum: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Rows in each stratum are shuffled by a seeded hash of their `identity` columns and spaced
    evenly between 0 and 1. All rows are then sorted by that fractional rank and split into shards
    whose sizes differ by at most one, so every shard, and every range of slots in it, preserves
    the stratum proportions. Each stratum gets its own random offset; otherwise small strata would
    all land in the middle shard.

    Null is treated as its own stratum. Null, empty and long texts get no special handling, and
    duplicate rows each get a slot. If there are fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    row_count = rows.count()
    wrapped_df = wrap_rows(rows, stratum=stratum, identity=F.struct(*identity))
    shuffled_df = with_rank(
        wrapped_df,
        F.col("stratum"),
        deterministic_uniform(seed, "identity"),
        ["identity"],
        row_count,
    )
    fractional_rank = (F.col("rank") + deterministic_uniform(seed, "stratum")) / F.col(
        "group_size"
    )
    ranked_df = shuffled_df.select("row", "stratum", fractional_rank.alias("fraction"))
    interleaved_df = with_rank(
        ranked_df, F.lit(0), F.col("fraction"), ["stratum"], row_count
    )
    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"rank * {shards} div group_size")
    )
    shard_start_rank = F.expr(f"(shard * group_size + {shards - 1}) div {shards}")
    return unwrap_rows(
        sharded_df,
        shard=F.col("shard").cast("int"),
        slot=F.col("rank") - shard_start_rank,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
