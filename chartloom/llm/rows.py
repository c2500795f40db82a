"""Helpers for preserving input columns through an operator and ranking without a global window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import alias_columns

_ROWS_PER_RANGE = 200_000
_MIN_RANGES = 2048


def document_key() -> Column:
    """Return a document key that sorts by ID and works as a join key even when the ID is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def wrap_rows(df: DataFrame, **temp_columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct so their names cannot collide with `temp_columns`."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unwrap_rows(wrapped_df: DataFrame, **result_columns: Column | str) -> DataFrame:
    """Flatten the `row` struct and add the result columns, replacing any with the same name."""
    field_names = wrapped_df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    return wrapped_df.select(
        *(columns | dict(zip(result_columns, alias_columns(**result_columns)))).values()
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    wrapped_df = wrap_rows(df, result=struct_col)
    field_names = wrapped_df.schema["result"].dataType.names
    return unwrap_rows(
        wrapped_df, **{name: F.col("result")[name] for name in field_names}
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def with_rank(
    df: DataFrame,
    group_key: Column,
    fraction: Column,
    tiebreakers: list[Column | str],
    row_count: int,
) -> DataFrame:
    """Add `group_size` and a zero-based `rank`, ordered by `fraction` within each group.

    `fraction` must be uniformly distributed between 0 and 1. Each group is split into ranges of
    `fraction` that are ranked independently and then offset by the number of preceding rows, so
    this scales to groups of any size.
    """
    num_ranges = max(_MIN_RANGES, row_count // _ROWS_PER_RANGE)
    bucketed_df = df.withColumns(
        {
            "group": F.struct(group_key.alias("value")),
            "range": F.floor(fraction * num_ranges),
        }
    )
    group_window = Window.partitionBy("group")
    offsets_df = (
        bucketed_df.groupBy("group", "range")
        .count()
        .select(
            "group",
            "range",
            (F.sum("count").over(group_window.orderBy("range")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy("group", "range").orderBy(fraction, *tiebreakers)
    )
    return (
        bucketed_df.join(offsets_df, ["group", "range"])
        .withColumn("rank", F.col("before") + local_rank - 1)
        .drop("group", "range", "before")
    )
