"""Typed access to JSON stored as `variant`, which distinguishes missing fields from null ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column
from chartloom.functions.text import to_sql_literal

_DEFAULTS_BY_TYPE = {"string": "''", "int": "0", "bigint": "0", "boolean": "false"}


def is_json_null(value: ColumnOrName) -> Column:
    """Return whether a variant is SQL NULL or JSON null."""
    return as_column(value).isNull() | F.is_variant_null(value)


def try_get_variant(value: ColumnOrName, data_type: str, path: str = "") -> Column:
    """Cast a variant, or its field at a dotted `path`, to `data_type`; return null on failure."""
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def field_or_default(column: str, path: str, data_type: str = "string") -> Column:
    """Return the field at `path`, or '', 0 or false if missing. Explicit nulls are preserved."""
    call_prefix = f"try_variant_get({column}, {to_sql_literal('$.' + path)}"
    return F.expr(
        f"if({call_prefix}, 'variant') IS NULL, {_DEFAULTS_BY_TYPE[data_type]}, {call_prefix}, '{data_type}'))"
    )
