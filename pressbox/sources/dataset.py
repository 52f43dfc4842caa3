"""Read-only access to a folder of plain Parquet tables (`<table>.parquet`) or warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pressbox import schemas
from pressbox.filesystem import HadoopPath
from pressbox.schemas import TableSpec
from pressbox.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """Reader for stored tables and feeds that uses declared schemas instead of schema inference."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        folder = HadoopPath(self.spark, self.folder)
        parquet_name = f"{spec.name}.parquet"
        if not folder.contains(parquet_name) and folder.contains(spec.name):
            return Table(self.spark, self.folder, spec).read()
        return self.spark.read.schema(spec.ddl).parquet(f"{self.folder}/{parquet_name}")

    @property
    def game(self) -> DataFrame:
        return self.read(schemas.GAME)

    @property
    def linescore(self) -> DataFrame:
        return self.read(schemas.LINESCORE)

    @property
    def runner_play(self) -> DataFrame:
        return self.read(schemas.RUNNER_PLAY)

    @property
    def feed_archives(self) -> DataFrame:
        return self.read(schemas.FEED_ARCHIVES)

    @property
    def feed_files(self) -> DataFrame:
        return self.read(schemas.FEED_FILES)

    @property
    def game_feed(self) -> DataFrame:
        return self.read(schemas.GAME_FEED)

    @property
    def linescore_feed(self) -> DataFrame:
        return self.read(schemas.LINESCORE_FEED)

    @property
    def runner_feed(self) -> DataFrame:
        return self.read(schemas.RUNNER_FEED)
