"""Text helpers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName, as_column

NAME_SEPARATOR = ", "

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Maps accented Latin, Greek and Cyrillic letters to their base letters under NFD decomposition.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(
        chr, (*range(0x00C0, 0x0300), *range(0x0386, 0x0500), *range(0x1E00, 0x2000))
    )
    if letter.isalpha() and (parts := unicodedata.normalize("NFD", letter)) != letter
}


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text), F.lit(0)) > 0


def join_array(values: ColumnOrName) -> Column:
    """Join an array's non-null values into a display string, returning '' for a null array."""
    return F.concat_ws(NAME_SEPARATOR, values)


def concat_ordered(value: Column, separator: str, *order_by: ColumnOrName) -> Column:
    """Aggregate the non-null values of a small group into one string, sorted by `order_by`."""
    keyed_value = F.struct(*order_by, value.alias("value"))
    sorted_values = F.sort_array(F.collect_list(F.when(value.isNotNull(), keyed_value)))
    return F.concat_ws(separator, sorted_values["value"])


def normalize_category(text: ColumnOrName) -> Column:
    """Trim and lowercase a record label or genre, returning '' for null."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(""))


def folded_name(name: ColumnOrName) -> Column:
    """Normalize a name by lowercasing, removing accents, and collapsing and trimming whitespace."""
    folded = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = F.regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")
    return F.trim(F.regexp_replace(unaccented, f"[{WHITESPACE_CHARS}]+", " "))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(as_column(text), F.lit(WHITESPACE_CHARS))
