"""Generate small synthetic edge-case tables that satisfy only key and not-null constraints.

The data includes nulls, ties, duplicates, extreme values and deliberately malformed text. Each
table is skewed so that one game, file or team accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pressbox import schemas
from tests.support import deliveries

INT_MAX = 2**31 - 1
GAMES = [-4, 0, *range(2**40, 2**40 + 48)]
HOT_GAME = GAMES[2]
HOT_TEAM = 1
TEAMS = [HOT_TEAM, 2, 2, 3, 3, 4, 2**35, 2**35, None]
NAMES = [
    "Ants",
    "Ants ",
    "ANTS",
    "Bées",
    "Be\u0301es",
    "\U0001f41d",
    "\uff21",
    "TIE",
    "",
]
BASES = ["", "1B", "2B", "3B"]
UUID = "0123ABCD-0000-4000-a000-00000000000F"
EVENTS = [
    *["single"] * 4,
    *["double"] * 2,
    *["stolen_base_2b"] * 6,
    *[
        "triple",
        "home_run",
        "walk",
        "Single",
        "",
        "stolen_base_2b ",
        "stolen_base_home",
    ],
    *["caught_stealing_3b", "pickoff_1b", "pickoff_caught_stealing_home"],
]
COUNTS = ["0", "0", "0", "1", "2", " 3 ", "+04", "-1", str(INT_MAX)]
INVALID_COUNTS = ["", "x", "1.0", "1\n", "\t1", "\u0663", str(INT_MAX + 1), None]

# Includes one nonexistent and one ambiguous local time from New York's DST transitions.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 10),
    datetime(2024, 3, 11),
    datetime(2024, 11, 3, 1, 30),
]
DATES = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(2024, 3, 10)]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def write_table(folder, spec, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{spec.name}.parquet")


def write_tables(folder, seed):
    generator = _DataGenerator(seed)
    for spec, rows in [
        (schemas.GAME, [generator.game(gamepk) for gamepk in GAMES[:-6]]),
        (schemas.LINESCORE, [generator.half_inning() for _ in range(600)]),
        (schemas.RUNNER_PLAY, [generator.runner_row() for _ in range(2500)]),
        (schemas.FEED_FILES, [generator.file(file_seq) for file_seq in range(-3, 86)]),
        (schemas.GAME_FEED, generator.feed(0, generator.game_versions)),
        (schemas.LINESCORE_FEED, generator.feed(1, generator.line_records)),
        (schemas.RUNNER_FEED, generator.feed(2, generator.movements)),
        (
            schemas.FEED_ARCHIVES,
            [generator.archive(archive_id) for archive_id in range(-2, 40)],
        ),
    ]:
        unique_rows = list(
            {tuple(row[name] for name in spec.key): row for row in rows}.values()
        )
        generator.shuffle(unique_rows)
        write_table(folder, spec, unique_rows)


class _DataGenerator(random.Random):
    def usually(self, common_values, rare_values=(None,), odds=0.1):
        return self.choice(rare_values if self.random() < odds else common_values)

    def game(self, gamepk):
        row = {
            "gamepk": gamepk,
            "gamedate": self.usually(TIMESTAMPS, odds=0.2),
            "officialdate": self.usually(DATES),
            "sportid": self.usually([1]),
            "gametype": self.usually(["R"], ["r", "S", None], odds=0.2),
            "codedgamestate": self.usually("FFFUD"),
            "detailedstate": self.usually(["Final", "", "held up " * 5000]),
            "venueid": self.usually([7, 8]),
            "venuename": self.usually(["", 'The "Yard",\r\nEast ', "\\N"]),
            "scheduledinnings": self.usually([7, 9]),
        }
        teams = self.usually([HOT_TEAM], TEAMS), self.choice(TEAMS)
        for side, team in zip(self.sample(["away", "home"], 2), teams):
            row[f"{side}teamid"] = team
            row[f"{side}teamname"] = self.usually(NAMES)
            row[f"{side}teamscore"] = self.usually(range(4), [None, INT_MAX, -INT_MAX])
        if gamepk == HOT_GAME:
            row.update(
                gametype="R", officialdate=DATES[1], awayteamscore=9, hometeamscore=8
            )
        return row

    def half_inning(self):
        gamepk = self.usually(GAMES[3:], [HOT_GAME], odds=0.5)
        count_cols = ("runs", "hits", "errors", "leftonbase", "battingteam_score")
        return {
            "gamepk": gamepk,
            "inning": self.randrange(-1, 200 if gamepk == HOT_GAME else 6),
            "half": self.usually([0, 1], [2, -1], odds=0.05),
            "battingteamid": self.choice(TEAMS),
            "battingteam_score_diff": self.usually(range(-2, 3)),
            **{
                name: self.usually([0, 0, 1, 2], [None, None, -1, INT_MAX])
                for name in count_cols
            },
        }

    def runner_row(self):
        gamepk = self.usually(GAMES[:2] + GAMES[8:], [HOT_GAME], odds=0.4)
        flag_cols = ("is_out", "is_risp", "is_firsttothird", "is_secondtohome")
        return {
            "gamepk": gamepk,
            "atbatindex": self.randrange(-1, 150 if gamepk == HOT_GAME else 8),
            "playindex": self.choice([0, 5]),
            "runnerid": self.usually(range(2, 9), [2**33], odds=0.4),
            "playid": self.usually(
                [f"{UUID[:-3].lower()}{self.randrange(999):03d}"], [None, ""]
            ),
            "runnerfullname": self.usually(NAMES[:1], NAMES, odds=0.2),
            "startbase": self.usually(["B", "1B", "1B", "2B", "3B"], ["", "4B", "HM"]),
            "endbase": self.usually(["1B", "2B", "3B", "HM"], ["", "4B", "OUT", None]),
            "reachedbase": self.usually(BASES),
            "eventtype": self.choice(EVENTS),
            "movementreason": self.usually(["", "force"]),
            **{name: self.random() < 0.4 for name in flag_cols},
        }

    def file(self, file_seq):
        feed = ["games", "linescores", "runners"][file_seq % 3]
        return {
            "file_seq": file_seq,
            "delivery_id": self.randrange(9),
            "feed": self.usually([feed], ["Games", "runners"]),
            "file_name": f"{feed}.csv",
            "arrived_at": self.choice(TIMESTAMPS)
            + timedelta(days=self.choice([0, 0, 3])),
        }

    def feed(self, first_file_seq, make_records):
        rows = []
        for file_seq in range(first_file_seq, 90, 3):
            is_hot = file_seq == first_file_seq + 6
            error_rate = 0.05 if is_hot else self.choice([0, 0, 0.1])
            row_no = self.randrange(-5, 5)
            for record in make_records(
                300 if is_hot else self.randrange(16), error_rate
            ):
                row_no += self.choice([1, 1, 2, 10**9])
                rows.append(record | {"file_seq": file_seq, "row_no": row_no})
        return rows

    def game_versions(self, count, error_rate):
        for _ in range(count // 3):
            yield self.game(
                self.usually(GAMES, [None, *[HOT_GAME] * 9], odds=16 * error_rate)
            )

    def line_records(self, count, error_rate):
        gamepk, half_index = self.choice(GAMES), 0
        for _ in range(count):
            if self.random() < (0.01 if gamepk == HOT_GAME else 0.2):
                gamepk = self.usually(GAMES, [HOT_GAME], odds=0.3)
                half_index = 0
            yield {
                "gamepk": self.usually([gamepk], odds=error_rate),
                "inning": self.usually(
                    [half_index // 2 + 1], [None, 1, INT_MAX], error_rate
                ),
                "half": self.usually([half_index % 2], [None, 1, 2], error_rate),
                "battingteamid": self.usually([1, 2], odds=error_rate),
                "runs": self.usually(
                    [*COUNTS[:-1], ""], INVALID_COUNTS + COUNTS[-1:], error_rate
                ),
                **{
                    n: self.usually(COUNTS, INVALID_COUNTS, error_rate)
                    for n in schemas.LINE_COUNTS[1:]
                },
            }
            half_index += 1

    def movements(self, count, error_rate):
        key = None
        for _ in range(count):
            if key is None or self.random() < (0.1 if count > 100 else 0.4):
                key = [
                    self.choice(GAMES[:3]),
                    self.randrange(3),
                    0,
                    self.choice([2, 3, 11]),
                ]
            raw_key = [self.usually([part], odds=error_rate / 2) for part in key]
            yield {
                **dict(zip(schemas.RUNNER_PLAY.key, raw_key)),
                "playid": self.usually(
                    [UUID, ""], [None, "pending", UUID + "\n"], error_rate
                ),
                "runnerfullname": self.usually(NAMES, odds=error_rate),
                "originbase": self.usually(BASES, odds=error_rate),
                "move_start": self.usually(BASES, odds=error_rate),
                "move_end": self.usually(
                    [*BASES, *BASES, "score"], [None, "HM", "zz", "Score"]
                ),
                "outbase": self.usually([*BASES, "4B", "4B"], [None, "HM", "score"]),
                "isout": self.usually(
                    ["True", "False", "False", "False"], [None, "", "true"]
                ),
                "eventtype": self.usually(EVENTS, odds=error_rate),
                "movementreason": self.usually(
                    [f'why, "{self.randrange(99)}"\n', ""], odds=error_rate
                ),
            }

    def archive(self, archive_id):
        members = [self.member() for _ in range(self.randrange(8))]
        content = deliveries.make_zip_bytes(members, streamed=self.random() < 0.3)
        return {
            "archive_id": archive_id,
            "file_name": self.choice(["day.zip", "../day.zip", ""]),
            "arrived_at": self.choice(TIMESTAMPS),
            "zip_bytes": self.usually(
                [content], [b"", content[: len(content) * 2 // 3]], 0.15
            ),
        }

    def member(self):
        feed = self.choice(["games", "linescores", "runners"])
        error_rate = self.choice([0, 0, 0, 0.03])
        if feed == "games":
            columns = list(schemas.GAME.columns)
            records = [self.game_as_sent(error_rate) for _ in range(self.randrange(4))]
        else:
            make_records = self.line_records if feed == "linescores" else self.movements
            records = list(make_records(self.randrange(1, 12), error_rate))
            columns = self.sample(
                list(records[0]), len(records[0]) - (self.random() < 0.15)
            )
            columns += self.usually([[]], [["extra"], columns[:1]])
        header = [
            self.choice([str.upper, str.lower])(n.removeprefix("move_"))
            for n in columns
        ]
        lines = [
            header,
            *([record.get(name) for name in columns] for record in records),
        ]
        lines = self.usually([lines], [[], lines[:1], [*lines, [1, 2]]])
        line_end = self.choice(["\n", "\r\n", "\n\n"])
        content = line_end.join(
            ",".join(map(self.field, line)) for line in lines
        ).encode()
        name = self.usually(
            [f"{feed}.csv", f"día 1/late_{feed}.csv"], [f"{feed}.CSV", "folder/"]
        )
        return name, content + self.usually([b"", line_end.encode()], [b"\xff"], 0.05)

    def game_as_sent(self, error_rate):
        row = self.game(self.usually(GAMES[-12:], odds=error_rate))
        if row["gamedate"]:
            timestamp = row["gamedate"].isoformat(self.choice("T "), "seconds")
            row["gamedate"] = timestamp + self.usually(
                ["", "Z", "-04:00"], [".5", " UTC"], 3 * error_rate
            )
        row["officialdate"] = self.usually(
            DATES, ["2023-02-29", "2024-3-1", ""], 3 * error_rate
        )
        return row

    def field(self, value):
        if value is None:
            return ""
        text = str(value)
        if text == "" or set(text) & set(',"\r\n') or self.random() < 0.05:
            return '"' + text.replace('"', '""') + '"'
        return text
