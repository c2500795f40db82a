"""Select rows per key. Rows are reduced map-side before the shuffle, so hot keys stay cheap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, order_keys_for_sort, alias_columns
from chartloom.operators import Keys, to_key_list

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def top_n_per_key(
    rows: DataFrame,
    keys: Keys,
    order: list[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit, so each task shuffles at most `limit` rows per key.
    This applies up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    window = Window.partitionBy(*order_keys_for_sort(to_key_list(keys))).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {limit}"
    )


def _select_one_per_key(
    rows: DataFrame,
    keys: list[str],
    order: tuple[str, ...],
    keep_last: bool,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Select one row per key using the cheapest of three plans, all of which reduce map-side."""
    value_types = {
        name: dtype
        for name, dtype in rows.dtypes
        if name not in keys and name not in aggregates
    }
    grouped = rows.groupBy(*order_keys_for_sort(keys))
    agg_func = "max_by" if keep_last else "min_by"
    if len(order) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        # Hash aggregation avoids a sort, but only supports fixed-width values.
        value_exprs = (
            F.expr(f"{agg_func}({name}, {order[0]}) AS {name}") for name in value_types
        )
        result_df = grouped.agg(*value_exprs, *alias_columns(**aggregates))
    elif aggregates:
        row_expr = F.expr(
            f"{agg_func}(struct({', '.join(value_types)}), struct({', '.join(order)})) AS _row"
        )
        result_df = grouped.agg(row_expr, *alias_columns(**aggregates)).select(
            "*", "_row.*"
        )
    else:
        result_df = top_n_per_key(
            rows,
            keys,
            [F.desc(name) if keep_last else name for name in order],
            1,
            "_nth",
        )
    return result_df.select(*keys, *value_types, *aggregates)


def latest_per_key(
    rows: DataFrame, keys: Keys, *order: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key, plus any per-key `aggregates`.

    The `order` columns must not be null, and rows of a key that tie on them must be duplicates.
    """
    return _select_one_per_key(rows, to_key_list(keys), order, True, aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Keys, *order: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest `order` for each key. See `latest_per_key`."""
    return _select_one_per_key(rows, to_key_list(keys), order, False, aggregates)
