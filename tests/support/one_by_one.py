"""Sequential pure-Python reference implementation of the archive loads, used as a test oracle."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime
from itertools import groupby, pairwise

from pressbox.schemas import GAME, LINESCORE, RUNNER_PLAY
from pressbox.sources.layouts import COLUMN_RENAMES, LINESCORES, RUNNERS
from tests.support.frames import read_rows

FEED_TABLES = {"games": GAME, "linescores": LINESCORE, "runners": RUNNER_PLAY}


@dataclass
class ArchiveMember:
    archive_id: int
    arrived_at: datetime
    member_no: int
    name: str | None = None
    content: bytes | None = None

    @property
    def feed(self):
        return next(
            (feed for feed in FEED_TABLES if (self.name or "").endswith(f"{feed}.csv")),
            None,
        )

    @property
    def origin(self):
        return {"archive_id": self.archive_id, "member_no": self.member_no}


def read_archive_members(folder):
    rows = read_rows(folder, "feed_archives")
    for row in sorted(rows, key=lambda row: (row["arrived_at"], row["archive_id"])):
        metadata = row["archive_id"], row["arrived_at"]
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        except zipfile.BadZipFile:
            yield ArchiveMember(*metadata, 0)
            continue
        for member_no, entry in enumerate(archive.infolist(), start=1):
            yield ArchiveMember(
                *metadata, member_no, entry.filename, archive.read(entry)
            )


def require(condition):
    if not condition:
        raise ValueError("refused")


def parse_csv(content):
    """Parse CSV bytes into lists of fields. Empty unquoted fields become None."""
    lines, fields, state = [], [None], "fresh"
    text = content.decode() + "\n"
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == '"' and state != "plain":
            fields[-1], state = "" if state == "fresh" else fields[-1] + '"', "quoted"
        elif char == ",":
            fields, state = [*fields, None], "fresh"
        elif char == "\n":
            lines = lines + [fields] * (fields != [None])
            fields = [None]
            state = "fresh"
        elif char + next_char != "\r\n":
            fields[-1], state = (fields[-1] or "") + char, "plain"
    require(state != "quoted")
    return lines


def cast_field(text, dtype):
    if text is None or dtype == "string":
        return text
    if dtype == "date":
        require(re.fullmatch(r"\d{4}-\d\d-\d\d", text))
        return date.fromisoformat(text)
    if dtype == "timestamp_ntz":
        require(
            re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?", text)
        )
        return datetime.fromisoformat(text).replace(tzinfo=None)
    require(re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")))
    bound = 2 ** (31 if dtype == "int" else 63)
    require(-bound <= int(text) < bound)
    return int(text)


def game_records(content):
    records = parse_csv(content)[1:]
    return [dict(zip(GAME.columns, record, strict=True)) for record in records]


def parse_records(content, layout):
    header, *records = [
        [field or "" for field in line] for line in parse_csv(content)
    ] or [[]]
    header = [name.lower() for name in header]
    require(not records or set(layout.required) <= set(header) <= set(layout.fields))
    raw_records = [dict(zip(header, record, strict=True)) for record in records]
    return [
        {COLUMN_RENAMES.get(n, n): record.get(n) for n in layout.fields}
        for record in raw_records
    ]


def game_rows(content):
    rows = [
        {name: cast_field(record[name], dtype) for name, dtype in GAME.columns.items()}
        for record in game_records(content)
    ]
    require(len({row["gamepk"] for row in rows} - {None}) == len(rows))
    return rows, len(rows)


def linescore_rows(content):
    rows = []
    for record in parse_records(content, LINESCORES):
        record["runs"] = record["runs"] or None
        rows.append(
            {
                name: cast_field(text, LINESCORE.columns[name])
                for name, text in record.items()
            }
        )
    for _, half_innings in groupby(rows, lambda row: row["gamepk"]):
        half_innings = list(half_innings)
        require((half_innings[0]["inning"], half_innings[0]["half"]) == (1, 0))
        transitions = {
            (b["inning"] - a["inning"], b["half"]) for a, b in pairwise(half_innings)
        }
        require(transitions <= {(1, 0), (0, 1)})
        for index, row in enumerate(half_innings):
            batting_score = sum(
                r["runs"] or 0 for r in half_innings[:index] if r["half"] == row["half"]
            )
            fielding_score = sum(
                r["runs"] or 0 for r in half_innings[:index] if r["half"] != row["half"]
            )
            row["battingteam_score"] = cast_field(str(batting_score), "int")
            row["battingteam_score_diff"] = cast_field(
                str(batting_score - fielding_score), "int"
            )
    return rows, len(rows)


def resolve_runner_outcome(moves):
    """Recursively reduce a runner's movements to (end base, reached base, reason, event)."""
    *prior_moves, move = moves
    is_out = move["isout"] == "True"
    safe_base = {"score": "HM"}.get(move["move_end"], move["move_end"])
    if not prior_moves:
        bases = ({"4B": "HM"}.get(move["outbase"], move["outbase"]), None)
        return (
            *(bases if is_out else (safe_base, safe_base)),
            move["movementreason"],
            move["eventtype"],
        )
    end, reached, reason, event = resolve_runner_outcome(prior_moves)
    event = (
        event
        if prior_moves[-1]["move_start"] < move["move_start"]
        else move["eventtype"]
    )
    if is_out:
        return move["outbase"], reached, move["movementreason"], event
    if move["move_end"] == "score" or move["move_end"] >= end:
        return safe_base, safe_base, move["movementreason"], event
    return end, end, reason, event


def runner_rows(content):
    records = parse_records(content, RUNNERS)
    rows = []

    def parse_key(record):
        return {
            name: cast_field(record[name], RUNNER_PLAY.columns[name])
            for name in RUNNER_PLAY.key
        }

    for key, moves in groupby(records, parse_key):
        moves = list(moves)
        playid = moves[-1]["playid"].lower()
        start = moves[0]["originbase"] or "B"
        require(
            re.sub("[0-9a-f]", "0", playid)
            in ("", "00000000-0000-0000-0000-000000000000")
        )
        end, reached, reason, event = resolve_runner_outcome(moves)
        transition = (start, end) if event != "home_run" else None
        values = [playid or None, moves[-1]["runnerfullname"], start, end, reached]
        values += [any(move["isout"] == "True" for move in moves), event, reason]
        values += [
            start in ("2B", "3B"),
            transition == ("1B", "3B"),
            transition == ("2B", "HM"),
        ]
        rows.append(
            dict(zip(RUNNER_PLAY.columns, [*key.values(), *values], strict=True))
        )
    return rows, len(records)


FEED_READERS = {
    "games": game_rows,
    "linescores": linescore_rows,
    "runners": runner_rows,
}


def load(folder):
    """Load the archives in `folder` and return the three tables by name and a per-file report."""
    tables = {feed: {} for feed in FEED_TABLES}

    def merge_rows(feed, rows):
        for row in rows:
            key = tuple(row[name] for name in FEED_TABLES[feed].key)
            dates = tables[feed].setdefault(key, row).get("gamedate"), row.get(
                "gamedate"
            )
            if all(dates) and dates[0] < dates[1]:
                tables[feed][key] = row

    for feed, spec in FEED_TABLES.items():
        merge_rows(feed, read_rows(folder, spec.name))
    report, failed_feeds = [], set()
    for member in read_archive_members(folder):
        if member.name is not None and member.feed is None:
            continue
        status, count = "skipped", None
        if (member.archive_id, member.feed) not in failed_feeds:
            try:
                require(member.feed)
                rows, count = FEED_READERS[member.feed](member.content)
                merge_rows(member.feed, rows)
                status = "loaded"
            except ValueError:
                failed_feeds.add((member.archive_id, member.feed))
                status = "rejected"
        file_info = member.origin | {"member_name": member.name, "feed": member.feed}
        report.append(file_info | {"status": status, "num_records": count})
    return {
        spec.name: list(tables[feed].values()) for feed, spec in FEED_TABLES.items()
    }, report
