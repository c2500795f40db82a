"""Builders for small test landing folders. All ids, names and URLs are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom.schemas import LANDING_SCHEMAS

HEADER = "rank,uri,artist_names,track_name,source,peak_rank,previous_rank,weeks_on_chart,streams"
BOM = "\ufeff"
NOON = datetime(2025, 1, 4, 12, tzinfo=UTC)


def week(number: int) -> date:
    """Return the date `number` weeks after the first Thursday of 2025."""
    return date(2025, 1, 2) + timedelta(weeks=number)


def chart_row(
    track: str | None, rank: int, week_no: int = 0, market: str = "aa", **values
) -> dict:
    """Build an archived chart row with realistic defaults, overridden by `values`."""
    return {
        "market": market,
        "chart_date": week(week_no),
        "rank": rank,
        "uri": track and f"music:track:{track}",
        "artist_names": "Someone",
        "track_name": f"Song {track}",
        "source": "Label",
        "peak_rank": rank,
        "previous_rank": -1,
        "weeks_on_chart": 1,
        "streams": 1000 - rank,
        "source_file": f"regional-{market}-weekly-{week(week_no)}.csv",
        "landed_at": NOON,
    } | values


def chart_line(track: str, rank: int, streams: int = 500) -> str:
    """Build a valid CSV line for a chart file."""
    return f'{rank},"music:track:{track}","Someone","Song {track}","Label",{rank},-1,1,"{streams}"'


def chart_file(*lines: str, week_no: int = 0, market: str = "aa", **values) -> dict:
    """Build a downloaded chart file record containing the header and the given lines."""
    return {
        "file_name": f"regional-{market}-weekly-{week(week_no)}.csv",
        "content": BOM + "".join(f"{line}\r\n" for line in (HEADER, *lines)),
    } | values


def answer(document: dict, **values) -> dict:
    """Build a successful track or artist lookup response."""
    return {"request_id": document["id"], "body": json.dumps(document)} | values


def track(track_id: str, *artist_ids: str | None, **fields) -> dict:
    """Build a track payload that credits the given artists."""
    credits = [
        {"id": artist_id, "name": f"Name {artist_id}"} for artist_id in artist_ids
    ]
    return {
        "id": track_id,
        "uri": f"music:track:{track_id}",
        "artists": credits,
    } | fields


def feature_batch(*records: dict | None, **values) -> dict:
    """Build a successful audio-feature response."""
    request_ids = ",".join(
        record["id"] for record in records if record and record.get("id")
    )
    return {
        "request_ids": request_ids,
        "body": json.dumps({"audio_features": records}),
    } | values


def search(search_id: int, **values) -> dict:
    """Build an unfiltered track search request, with defaults overridden by `values`."""
    return {
        "search_id": search_id,
        "collection_id": 1,
        "query_text": f"query {search_id}",
        "search_type": "track",
        "market": "AA",
        "batch_size": 50,
        "max_items": 200,
    } | values


def search_page(
    search_id: int,
    offset: int,
    items: list,
    more=False,
    total=None,
    key="tracks",
    **values,
):
    """Build a successful response for one page of search results."""
    body = {
        key: {
            "items": items,
            "next": "https://next.example" if more else None,
            "total": total,
        }
    }
    return {
        "search_id": search_id,
        "page_offset": offset,
        "body": json.dumps(body),
    } | values


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(LANDING_SCHEMAS[table]))


class LandingFolder:
    """A landing folder whose tables start empty. Each call to `add` appends one Parquet file."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        self._numbers = itertools.count(1)
        for table in LANDING_SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    def add(self, table: str, *rows: dict) -> None:
        """Append the rows as one file, with default ids, sequence numbers, statuses and times."""
        rows_with_defaults = [
            dict.fromkeys(
                ("seq", "file_id", "run_id", "report_id"), next(self._numbers)
            )
            | {"status": 200, "received_at": NOON, "modified_at": NOON}
            | row
            for row in rows
        ]
        file_path = (
            self.root / f"{table}.parquet" / f"{next(self._numbers):08d}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(rows_with_defaults, _arrow_schema(table)), file_path
        )
