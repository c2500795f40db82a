"""CSV and JSON Lines exports that round-trip losslessly."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.schemas import VARIANT_MAP_TYPE
from chartloom.storage.folder import Folder

# The BOM that starts each exported CSV file, and the run timestamp format used in export names.
BYTE_ORDER_MARK = "\ufeff"
RUN_TIME_FORMAT = "%Y%m%d_%H%M%S"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT}

_CSV_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": "1000000",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
}

# Null is written as an empty field and '' as a quoted one. The reader only distinguishes them if
# `nullValue` is not the empty string, so it is set to a Unicode noncharacter.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\ufdd0"}


def timestamped_name(name: str, run_time: datetime | None) -> str:
    """Append the run timestamp to an export name, defaulting to the current UTC time."""
    return f"{name}_{(run_time or datetime.now(UTC)).strftime(RUN_TIME_FORMAT)}"


def export_csv(
    rows: DataFrame, folder: Folder, divided_by: str | None = None, **options: str
) -> DataFrame:
    """Write spreadsheet-compatible CSV and read it back.

    Every file has a header, escapes quotes by doubling them, starts with a BOM so spreadsheets
    detect UTF-8, and stays within the spreadsheet row limit. If `divided_by` is given, the output
    is partitioned by that column. Extra `options` are passed to the writer.
    """
    partition_cols = [divided_by] if divided_by else []
    first_col = next(name for name in rows.columns if name != divided_by)
    rebalanced = rows.hint("rebalance", divided_by) if divided_by else rows
    # Spark has no option to write a BOM, so prepend it to the first column name.
    with_bom = rebalanced.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    writer = with_bom.write.mode("overwrite").options(**_CSV_OPTIONS | options)
    writer.partitionBy(partition_cols).csv(folder.path)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_READ_OPTIONS)
    return reader.csv(folder.path).select(*rows.columns)


def export_json(rows: DataFrame, folder: Folder, **options: str) -> DataFrame:
    """Write JSON Lines, preserving nulls and non-ASCII text, and read the result back."""
    rows.write.mode("overwrite").options(**JSON_OPTIONS | options).json(folder.path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**JSON_OPTIONS)
        .json(folder.path)
    )


def to_json_line(declared_cols: list[str], extras_col: str) -> Column:
    """Serialize `declared_cols` and the entries of the map `extras_col` as one JSON object.

    Each line contains only its own record's fields, so no merged schema is needed. A map key that
    collides with a declared column gets the suffix `_y`.
    """

    def serialize_entry(entry: Column) -> Column:
        suffix = F.when(
            entry["key"].isin(*declared_cols, "chart_date"), "_y"
        ).otherwise("")
        entry_json = F.to_json(
            F.create_map(F.concat(entry["key"], suffix), entry["value"])
        )
        return F.regexp_extract(entry_json, r"(?s)\{(.*)\}", 1)

    # The declared columns are not nested, so rtrim strips only the object's own closing brace.
    json_prefix = F.rtrim(F.to_json(F.struct(*declared_cols), JSON_OPTIONS), F.lit("}"))
    unclosed_json = F.concat_ws(
        ",", json_prefix, F.transform(F.map_entries(extras_col), serialize_entry)
    )
    return F.concat(unclosed_json, F.lit("}"))


def from_json_line(line_col: str, schema: StructType, extras_col: str) -> list[Column]:
    """Parse the output of `to_json_line` back into the declared columns and the extras map."""
    record = F.from_json(line_col, schema, JSON_OPTIONS)
    extras = F.map_filter(
        F.from_json(line_col, VARIANT_MAP_TYPE),
        lambda name, _: ~name.isin(schema.names),
    )
    return [
        *(record[name].alias(name) for name in schema.names),
        extras.alias(extras_col),
    ]
