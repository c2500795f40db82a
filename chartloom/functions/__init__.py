"""Column expressions. All of them use only built-in Spark functions and run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def order_keys_for_sort(keys: Sequence[ColumnOrName]) -> list[ColumnOrName]:
    """Reverse keys listed from low to high cardinality so that Spark sorts on them faster.

    Spark compares a short prefix of the first key before comparing full rows, and a track ID
    prefix resolves far more comparisons than a market prefix does.
    """
    return list(reversed(keys))
