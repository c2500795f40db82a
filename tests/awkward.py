"""Generate a small landing folder with a high density of edge cases.

All data, including the malformed JSON and CSV, is synthetic. It covers ties, nulls, duplicates,
empty ids, dates that are not Thursdays and timestamps on either side of a boundary.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.landing import BOM, HEADER, LandingFolder, chart_row, search, week

MARKETS = ["aa", "AA", "bb", "cc", "d4"]
TRACKS = [*(f"t{number}" for number in range(22)), "T1", "\U0001f319", "～", "a:b"]
ARTISTS = [*(f"a{number}" for number in range(26)), "A1", "\U0001f3b5", "Ａ"]
TEXTS = [
    "Night Song",
    "night",
    "NA",
    "01.50",
    "",
    " padded ",
    'Say "Hi", Twice',
    "back\\slash\\",
    "夜曲",
    "Đêm Mưa",
    "e\u0301",
    "#1",
    "50%_off",
    '"',
    "null",
    "a\tb",
    "a🌙b🎵c",
]
GENRES = ["pop", "Pop", " pop ", "đêm wave", "ĐÊM WAVE", "rock", "", " ", None]
RELEASE_DATES = [
    "2025",
    "2024-06",
    "2025-06-05",
    "2024-06-26",
    "2025-02-30",
    "0000",
    "",
    "2024-6-1",
]
ISRC_CODES = [
    "ZZ001",
    "zz-001",
    "ZZ 002",
    "ZZ002",
    "-",
    "",
    *(f"ZZ1{number}" for number in range(60)),
]
MIDYEAR = datetime(2025, 7, 1, tzinfo=UTC)


class EdgeCaseDataGenerator:
    """Generates random rows for every landing table from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def fill(self, landing: LandingFolder) -> None:
        """Write all landing tables, each shuffled and split across three files."""
        searches = self.searches()
        tables = {
            "chart_rows": self.chart_rows(),
            "chart_files": [self.chart_file() for _ in range(45)],
            "chart_requests": [self.download_run() for _ in range(25)],
            "track_responses": [self.lookup(TRACKS[2:], self.track) for _ in range(70)],
            "artist_responses": [
                self.lookup(ARTISTS[2:], self.artist) for _ in range(150)
            ],
            "feature_responses": [self.feature_response() for _ in range(30)],
            "search_requests": searches,
            "search_responses": [
                p for s in [*searches, search(999)] for p in self.pages(s)
            ],
            "play_reports": self.play_reports(),
        }
        for name, rows in tables.items():
            self.random.shuffle(rows)
            seq_numbers = self.random.sample(range(-50, 10**12), len(rows))
            sequenced_rows = [row | {"seq": seq} for row, seq in zip(rows, seq_numbers)]
            for part in range(3):
                landing.add(name, *sequenced_rows[part::3])

    def one_of(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.8 else self.one_of(*alternatives)

    def some(self, factory, max_size: int) -> list:
        return [
            self.mostly(factory(), factory(), None)
            for _ in range(self.random.randint(0, max_size))
        ]

    def sparse(self, **fields) -> dict:
        """Return a dict in which each field may randomly be null or missing."""
        included = (name for name in fields if self.random.random() > 0.07)
        return {
            name: fields[name] if self.random.random() > 0.07 else None
            for name in included
        }

    def moment(self) -> datetime:
        day_offset = timedelta(days=self.mostly(self.random.randint(-45, 40), 0))
        return (
            MIDYEAR
            + day_offset
            + timedelta(microseconds=self.one_of(0, -1, 1_799_999_999, 7 * 10**10))
        )

    def text(self) -> str:
        return self.mostly(self.one_of(*TEXTS), "two\nlines", "cr\r\nlf", "lone\rcr")

    def uri(self) -> str | None:
        track_id = self.one_of(*TRACKS[: self.one_of(6, len(TRACKS))])
        return self.mostly(
            f"music:track:{track_id}",
            f"\u00a0music:track:{track_id}\u3000",
            f"music:track:{track_id} ",
            track_id,
            "",
            " ",
            None,
            f"https://open.music.example/track/{track_id}?si=a/b",
            f"music:album:{track_id}",
            f"open.music.example/track/x/track/{track_id}/share",
            "music:track:",
        )

    def streams(self) -> int | None:
        return self.mostly(self.one_of(10, 10, 20, 40, 45, 5_000_000_000), None, 0, -10)

    def chart_rows(self) -> list[dict]:
        chart_dates = [
            *map(week, [*range(18, 32), 41, 42, 51]),
            week(22) + timedelta(days=2),
        ]
        rows = [
            chart_row(
                None,
                rank,
                market=market,
                chart_date=chart_date,
                uri=self.uri(),
                artist_names=self.mostly(
                    f"{self.text()}, {self.text()}", None, self.text()
                ),
                track_name=self.mostly(self.text(), None),
                source=self.one_of(
                    "Label", " LABEL ", "Ärzte", "ärzte", "\tLabel", "", None
                ),
                peak_rank=self.one_of(None, 0, 1, 2, rank, 99),
                previous_rank=self.one_of(None, -1, -1, -1, 0, -2, 1, 3, rank, 60),
                weeks_on_chart=self.one_of(None, 0, 1, 1, 1, 2, 9),
                streams=self.streams(),
                source_file=f"regional-{market}-weekly-{chart_date}.csv",
                landed_at=self.moment(),
            )
            for market in MARKETS
            for chart_date in chart_dates
            for rank in self.random.sample(
                [*range(14), 50, 51], self.mostly(12, 0, 1, 2)
            )
        ]
        return rows + self.random.choices(rows, k=80)

    def csv_line(self) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = '"' in text or "," in text or self.random.random() < 0.5
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        rank = self.mostly(
            self.random.randint(1, 9), "", "007", "-3", "1.0", " 1", "+2", 2**31
        )
        streams = self.mostly(self.streams(), "1,000", "1e3", 2**63, 2**63 - 1, "-")
        texts = (self.one_of(*TEXTS, "lone\rcr") for _ in range(3))
        history = (
            self.one_of(1, None),
            self.one_of(-1, 4, None),
            self.mostly(1, 2, -(2**31) - 1),
        )
        line = ",".join(
            map(format_field, (rank, self.uri(), *texts, *history, streams))
        )
        edge_case_lines = (
            "",
            " ",
            line[:-9],
            line + ",x",
            '1,a"b,,,,,,,',
            "1,,,,,,,,",
            HEADER,
        )
        return self.mostly(line, *edge_case_lines)

    def chart_file(self) -> dict:
        prefix = f"regional-{self.one_of(*MARKETS, 'new')}-weekly-"
        chart_date = week(self.one_of(17, 20, 21, 24, 31, 33))
        edge_case_suffixes = (
            f"{chart_date} (1).csv",
            f"{chart_date}.csv.crdownload",
            "latest.csv",
            "2025-02-30.csv",
        )
        line_ending = self.one_of("\n", "\r\n")
        lines = [self.csv_line() for _ in range(self.mostly(9, 0, 1))]
        header = self.one_of(BOM, "") + self.mostly(
            HEADER, HEADER, HEADER + ",x", HEADER.upper()
        )
        content = line_ending.join([header, *lines, *lines[:1]]) + self.one_of(
            line_ending, ""
        )
        return {
            "file_name": prefix + self.mostly(f"{chart_date}.csv", *edge_case_suffixes),
            "modified_at": self.one_of(MIDYEAR, self.moment()),
            "content": self.mostly(content, content, None, "", "<html>"),
        }

    def download_run(self) -> dict:
        return {
            "market": self.one_of(*MARKETS, "new", ""),
            "as_of": week(20) + timedelta(days=self.random.randint(0, 100)),
            "weeks": self.one_of(-1, 0, 1, 2, 30),
        }

    def response(self, payload) -> dict:
        indent = self.one_of(None, 1)
        ensure_ascii = self.one_of(True, False)
        body = json.dumps(payload, indent=indent, ensure_ascii=ensure_ascii)
        invalid_bodies = (
            None,
            "",
            "null",
            "{}",
            f"[{body}]",
            body[:-1],
            body + "x",
            body + body,
            "7",
        )
        if self.random.random() < 0.75:
            return {"status": 200, "received_at": self.moment(), "body": f" {body}\n"}
        status, body = self.one_of(
            (200, self.one_of(*invalid_bodies)),
            (self.one_of(None, 204, 401, 404, 429, 500), body),
        )
        return {"status": status, "received_at": self.moment(), "body": body}

    def credit(self) -> dict:
        return self.sparse(id=self.one_of(*ARTISTS, ""), name=self.text())

    def image(self) -> dict:
        return self.sparse(url=f"https://img.example/{self.random.randint(1, 9)}")

    def album(self, album_id: str) -> dict:
        return self.sparse(
            id=album_id,
            name=self.text(),
            uri=f"music:album:{album_id}",
            album_type=self.one_of("single", "album"),
            release_date=self.one_of(*RELEASE_DATES),
            total_tracks=self.random.randint(0, 3),
            artists=self.some(self.credit, 2),
            images=self.some(self.image, 2),
            external_urls=self.sparse(web="https://album.example"),
        )

    def track(self, track_id: str) -> dict:
        credits = self.some(self.credit, 3)
        return self.sparse(
            id=track_id,
            name=self.text(),
            uri=f"music:track:{track_id}",
            preview_url="https://clip.example",
            duration_ms=self.one_of(50, 200050, 200150, 200250, 200350, 1234567, 2**33),
            popularity=self.one_of(0, 50, 50, 90),
            explicit=self.one_of(True, False),
            track_number=1,
            disc_number=2,
            artists=credits + credits[: self.mostly(0, 1)],
            album=self.album(self.one_of("b1", "b2", "b3", "")),
            external_ids=self.sparse(isrc=self.one_of(*ISRC_CODES)),
            external_urls=self.sparse(web="https://track.example"),
            **{"ID": "other", "odd.key é": [1, {"id": None}]},
        )

    def artist(self, artist_id: str) -> dict:
        return self.sparse(
            id=artist_id,
            name=self.mostly(artist_id, self.text()),
            uri=f"music:artist:{artist_id}",
            popularity=self.mostly(5, 6),
            genres=self.one_of(["pop"], self.some(lambda: self.one_of(*GENRES), 3)),
            followers=self.sparse(total=self.mostly(7, 2**40)),
            images=self.some(self.image, 2),
            external_urls=self.sparse(web="https://artist.example"),
            Émigré=True,
        )

    def lookup(self, ids: list[str], make_payload) -> dict:
        request_id = self.one_of(*ids, "")
        response_id = self.mostly(request_id, request_id, self.one_of(*ids))
        return {"request_id": request_id} | self.response(make_payload(response_id))

    def feature_response(self) -> dict:
        def make_record() -> dict:
            ratio_fields = ("danceability", "energy", "valence", "acousticness")
            return self.sparse(
                id=self.one_of(*TRACKS[1:], ""),
                **{
                    name: self.one_of(0, 1, 0.5, self.random.random())
                    for name in ratio_fields
                },
                tempo=self.one_of(120, 99.9, 1e-7),
                loudness=-7.0,
                source=self.text(),
                time_signature=4,
            )

        request_ids = ",".join(self.random.sample(TRACKS, 5))
        payload = self.sparse(audio_features=self.some(make_record, 9))
        return {"request_ids": request_ids} | self.response(payload)

    def searches(self) -> list[dict]:
        search_terms = (
            "",
            "n",
            "NI",
            "ight s",
            "曲",
            "ĐÊM",
            "%",
            '"hi"',
            "padded ",
            "absent",
            "🌙b🎵",
        )
        filters = {
            **dict.fromkeys(("track", "artist", "album"), search_terms),
            "genre": GENRES,
            "isrc": ISRC_CODES[:8],
            "year_from": (0, 2024, 2025),
            "year_to": (2023, 2024, 2025),
        }
        return [
            search(
                i * 3,
                collection_id=self.one_of(1, 1, 2, -3),
                query_text=self.one_of("one", "One", "two"),
                search_type=self.one_of(
                    "track", "track", "track", "artist", "album", "playlist"
                ),
                market=self.one_of("AA", "aa", "Bb", "D4", "zz"),
                batch_size=self.one_of(-1, 0, 2, 3, 3, 50, 80),
                max_items=self.one_of(0, -1, 1, 5, 6, 120, 120, 2000),
                **{
                    name: self.one_of(*filters[name])
                    for name in self.random.sample(
                        list(filters), self.one_of(0, 1, 1, 1, 2)
                    )
                },
            )
            for i in range(90)
        ]

    def pages(self, request: dict) -> list[dict]:
        search_type = request["search_type"]
        page_size = min(max(request["batch_size"], 1), 50)

        def make_page_response(offset: int) -> dict:
            ids = (*TRACKS[:9], "new1", "new2", "new3", "")
            items = self.some(
                lambda: getattr(self, search_type, self.album)(self.one_of(*ids)), 5
            )
            page = self.sparse(items=items, next="", total=self.one_of(0, 4, 300))
            result_key = (
                self.mostly(search_type, search_type, search_type, "playlist") + "s"
            )
            page_key = {"search_id": request["search_id"], "page_offset": offset}
            return page_key | self.response({result_key: page, "note": "ok"})

        offsets = [i * page_size for i in range(-1, 4)] + [1]
        return [
            make_page_response(offset)
            for offset in offsets
            for _ in range(self.one_of(0, 1, 1, 2, 2, 3, 6))
        ]

    def play_reports(self) -> list[dict]:
        reports = [
            {
                "report_id": report_id,
                "market": self.one_of("aa", "aa", "AA", "", None),
                "played_on": self.mostly(
                    week(24) + timedelta(self.random.randint(0, 24)), None
                ),
                "track_id": self.one_of(*TRACKS[-8:], "", None),
                "plays": self.one_of(None, 0, -5, 5, 5, 10, 2500),
                "received_at": self.moment(),
            }
            for report_id in range(500)
        ]
        return reports + self.random.choices(reports, k=100)
