"""Partition chart rows so that all downstream steps on the same key reuse a single shuffle.

Few chart rows are duplicates, so map-side deduplication saves little and makes each task hold its
entire input. Instead, a small job first counts the rows per key, and the partition count is derived
from the total. Partitioning never affects the results.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.measures import coalesce_zero, total
from chartloom.schemas import CHART_KEY

# Number of rows that one task can deduplicate, join and sort in memory.
ROWS_PER_TASK = 250_000
# Keys with more rows than this may contain many duplicates, so they are reduced before the shuffle.
LARGEST_GROUP = 8 * ROWS_PER_TASK
# Keys with more rows than this are salted to spread them across join tasks.
HOT_ROWS = ROWS_PER_TASK // 4

# Salt column that splits a hot key across partitions.
PARTITION_COL = "_part"


def _task_count(rows: DataFrame, count: int) -> int:
    """Return the number of tasks for `count` rows.

    To use otherwise idle cores, tasks may be as small as a fifth of `ROWS_PER_TASK`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(count / ROWS_PER_TASK), min(ceil(5 * count / ROWS_PER_TASK), num_cores), 2
    )


def _tasks_for_groups(rows: DataFrame, *keys: str) -> int | None:
    """Return the number of tasks for the rows, or None if any key is too large for one task."""
    key_counts_df = rows.groupBy(*keys).count()
    row_count, max_group_size = key_counts_df.agg(
        total("count"), coalesce_zero(F.max("count"))
    ).first()
    return _task_count(rows, row_count) if max_group_size <= LARGEST_GROUP else None


def colocate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` so that later aggregations and windows within a key need no shuffle.

    If any key is too large for one task, the rows are returned unchanged and each downstream step
    performs its own shuffle.
    """
    num_partitions = _tasks_for_groups(rows, key)
    return rows.repartition(num_partitions, key) if num_partitions else rows


def colocate_by_chart(rows: DataFrame) -> DataFrame:
    """Like `colocate_by_key`, but range-partition by chart so each partition holds few dates."""
    num_partitions = _tasks_for_groups(rows, *CHART_KEY)
    return (
        rows.repartitionByRange(num_partitions, "chart_date", "market")
        if num_partitions
        else rows
    )


def reduced_join(
    chart_rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
) -> DataFrame:
    """Apply `reduce` (deduplication by default), then join to `lookup` on the string column `key`.

    Both steps share one shuffle if the grouping columns of `reduce` include `key` and
    `PARTITION_COL`. Hot keys are salted by chart and their lookup rows are replicated, so all rows
    with the same chart and key stay in one partition.
    """
    key_value = F.coalesce(key, F.lit(""))
    group_size = F.col("count")
    # There are at most four hot keys per task, so the collected list stays small.
    stats = (
        total(group_size),
        coalesce_zero(F.max(group_size)),
        F.collect_list(F.when(group_size > HOT_ROWS, key_value)),
    )
    row_count, max_group_size, hot_keys = (
        chart_rows.groupBy(key).count().agg(*stats).first()
    )
    num_partitions = _task_count(chart_rows, row_count)
    num_salts = F.when(
        key_value.isin("", *hot_keys),
        min(4 * max_group_size // HOT_ROWS + 1, num_partitions),
    ).otherwise(1)
    salted_df = chart_rows.withColumn(
        PARTITION_COL, F.pmod(F.hash(*CHART_KEY), num_salts)
    )
    if max_group_size > LARGEST_GROUP:
        salted_df = reduce(salted_df)
    replicated_df = lookup.withColumn(
        PARTITION_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        reduce(salted_df.repartition(num_partitions, key, PARTITION_COL))
        .join(replicated_df, [key, PARTITION_COL], how)
        .drop(PARTITION_COL)
    )


def colocated_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join that shuffles only `lookup` when `rows` is already partitioned by `key`.

    Regenerating the key with `explode` forces a separate shuffle of the lookup, so Spark matches it
    to the partitioning of `rows` rather than the reverse. If `rows` is not partitioned by `key`,
    Spark can split hot keys as in `lookup_join`.
    """
    return rows.join(lookup.withColumn(key, F.explode(F.array(key))), key, "left")
