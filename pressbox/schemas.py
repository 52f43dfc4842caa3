"""Schemas and keys for the stored tables and the incoming feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their Spark SQL types, its key and its non-null columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, key: tuple[str, ...] = ()) -> TableSpec:
        """Create a spec from the schema of `df`."""
        return cls(name, dict(df.dtypes), key)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of the spec with the given columns added or their types overridden."""
        return replace(self, columns={**self.columns, **columns})

    def from_rows(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Create a small, possibly empty DataFrame whose exact size is known to the optimizer."""
        schema = StructType.fromDDL(self.ddl)
        records = [dict(zip(self.columns, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return spark.createDataFrame(table, schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns by name, in schema order, and cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


class TableSource(Protocol):
    """A source of tables, such as a Parquet folder, a warehouse or a database."""

    def read(self, spec: TableSpec) -> DataFrame: ...


GAME = TableSpec(
    "game",
    {
        "gamepk": "bigint",
        "gamedate": "timestamp_ntz",
        "officialdate": "date",
        "sportid": "bigint",
        "gametype": "string",
        "codedgamestate": "string",
        "detailedstate": "string",
        "awayteamid": "bigint",
        "awayteamname": "string",
        "awayteamscore": "int",
        "hometeamid": "bigint",
        "hometeamname": "string",
        "hometeamscore": "int",
        "venueid": "bigint",
        "venuename": "string",
        "scheduledinnings": "int",
    },
    key=("gamepk",),
    required=("gamepk",),
)

LINESCORE = TableSpec(
    "linescore",
    {
        "gamepk": "bigint",
        "inning": "int",
        "half": "int",
        "battingteamid": "bigint",
        "runs": "int",
        "hits": "int",
        "errors": "int",
        "leftonbase": "int",
        "battingteam_score": "int",
        "battingteam_score_diff": "int",
    },
    key=("gamepk", "inning", "half"),
    required=("gamepk", "inning", "half"),
)
LINE_COUNTS = ("runs", "hits", "errors", "leftonbase")

RUNNER_PLAY = TableSpec(
    "runner_play",
    {
        "gamepk": "bigint",
        "atbatindex": "int",
        "playindex": "int",
        "runnerid": "bigint",
        "playid": "string",
        "runnerfullname": "string",
        "startbase": "string",
        "endbase": "string",
        "reachedbase": "string",
        "is_out": "boolean",
        "eventtype": "string",
        "movementreason": "string",
        "is_risp": "boolean",
        "is_firsttothird": "boolean",
        "is_secondtohome": "boolean",
    },
    key=("gamepk", "atbatindex", "playindex", "runnerid"),
    required=(
        "gamepk",
        "atbatindex",
        "playindex",
        "runnerid",
        "runnerfullname",
        "startbase",
        "is_out",
        "eventtype",
        "is_risp",
        "is_firsttothird",
        "is_secondtohome",
    ),
)

STORED_TABLES = (GAME, LINESCORE, RUNNER_PLAY)

# Global sort key for feed records: file arrival order, then row number within the file.
ARRIVAL_ORDER = ("file_seq", "row_no")
_ARRIVAL_COLUMNS = dict.fromkeys(ARRIVAL_ORDER, "bigint")

FEED_ARCHIVES = TableSpec(
    "feed_archives",
    {
        "archive_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "zip_bytes": "binary",
    },
    key=("archive_id",),
)

FEED_FILES = TableSpec(
    "feed_files",
    {
        "file_seq": "bigint",
        "delivery_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
    },
    key=("file_seq",),
)

GAME_FEED = TableSpec(
    "game_feed",
    {**_ARRIVAL_COLUMNS, **GAME.columns},
    key=ARRIVAL_ORDER,
    required=GAME.key,
)

LINESCORE_FEED = TableSpec(
    "linescore_feed",
    {
        **_ARRIVAL_COLUMNS,
        "gamepk": "bigint",
        "inning": "int",
        "half": "int",
        "battingteamid": "bigint",
        **dict.fromkeys(LINE_COUNTS, "string"),
    },
    key=ARRIVAL_ORDER,
    required=LINESCORE.key,
)

RUNNER_FEED = TableSpec(
    "runner_feed",
    {
        **_ARRIVAL_COLUMNS,
        "gamepk": "bigint",
        "atbatindex": "int",
        "playindex": "int",
        "playid": "string",
        "runnerid": "bigint",
        "runnerfullname": "string",
        "originbase": "string",
        "move_start": "string",
        "move_end": "string",
        "outbase": "string",
        "isout": "string",
        "outnumber": "string",
        "event_label": "string",
        "eventtype": "string",
        "movementreason": "string",
        "isscoringevent": "string",
        "rbi": "string",
        "earned": "string",
        "teamunearned": "string",
        "responsiblepitcherid": "bigint",
    },
    key=ARRIVAL_ORDER,
    required=(*RUNNER_PLAY.key, "runnerfullname", "eventtype"),
)
