"""Order-dependent computations for skewed keys that may have too many rows for one task.

A regular window sends all rows of a key to one task. Here the rows are first range-partitioned
into blocks of roughly equal size. Windows run within each block, and a second window over one
summary row per key and block computes the offset to add to each block.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartloom.functions import alias_columns
from chartloom.functions.measures import coalesce_zero
from chartloom.operators import Keys, to_key_list
from chartloom.operators.joins import lookup_join
from chartloom.storage.workspace import materialize

_BLOCK_COL = "_block"


def _range_partition(
    df: DataFrame, keys: list[str], order_col: str, blocks: int | None
) -> DataFrame:
    partitioned = df.repartitionByRange(*([blocks] if blocks else []), *keys, order_col)
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(partitioned.withColumn(_BLOCK_COL, F.spark_partition_id()))


def _cumulative_window(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_total(
    df: DataFrame,
    keys: Keys,
    order_col: str,
    value_col: str,
    output_col: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `value_col` per key, including the current row.

    `order_col` must be unique within a key and `value_col` must not be null. `blocks` overrides
    the number of blocks, which is otherwise determined like any shuffle's partition count.
    """
    keys = to_key_list(keys)
    partitioned = _range_partition(df, keys, order_col, blocks)
    preceding_blocks_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(_BLOCK_COL), -1
    )
    block_offsets = (
        partitioned.groupBy(*keys, _BLOCK_COL)
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            _BLOCK_COL,
            coalesce_zero(F.sum("_sum").over(preceding_blocks_window)).alias("_carried")
        )
    )
    block_window = _cumulative_window(
        Window.partitionBy(*keys, _BLOCK_COL).orderBy(order_col)
    )
    return (
        lookup_join(partitioned, block_offsets, [*keys, _BLOCK_COL])
        .withColumn(output_col, F.col("_carried") + F.sum(value_col).over(block_window))
        .select(*df.columns, output_col)
    )


def number_runs(
    df: DataFrame,
    keys: Keys,
    order_col: str,
    state_cols: Keys,
    output_col: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add `output_col`, numbering each key's runs of consecutive rows with equal `state_cols` from 1.

    The comparison is null-safe. See `running_total` for `order_col` and `blocks`.
    """
    keys = to_key_list(keys)
    partitioned = _range_partition(df, keys, order_col, blocks).withColumn(
        "_state", F.struct(*to_key_list(state_cols))
    )
    block_window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(order_col)
    is_run_start = ~F.col("_state").eqNullSafe(F.lag("_state").over(block_window))
    local_runs = partitioned.withColumn("_starts", is_run_start.cast("int")).withColumn(
        "_run", F.sum("_starts").over(_cumulative_window(block_window))
    )
    block_summaries = local_runs.groupBy(*keys, _BLOCK_COL).agg(
        *alias_columns(
            first=F.min_by("_state", order_col),
            last=F.max_by("_state", order_col),
            runs=F.max("_run"),
        )
    )
    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COL)
    continues_run = (
        F.col("first").eqNullSafe(F.lag("last").over(cross_block_window)).cast("int")
    )
    cumulative_runs = F.sum(F.col("runs") - F.col("continues")).over(
        _cumulative_window(cross_block_window)
    )
    block_offsets = block_summaries.withColumn("continues", continues_run).select(
        *keys, _BLOCK_COL, (cumulative_runs - F.col("runs")).alias("_carried")
    )
    with_offsets = lookup_join(local_runs, block_offsets, [*keys, _BLOCK_COL])
    return with_offsets.select(
        *df.columns, (F.col("_carried") + F.col("_run")).alias(output_col)
    )
