"""Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed by adding a marker file. A job that fails
midway leaves a folder without a marker, which readers ignore. Nothing is overwritten, renamed or
deleted, so writes are also atomic on object stores.

As commits accumulate, the small, recent ones are compacted into one. Large compactions are
partitioned by a hash of the first key column, so a small batch reads only its games' partitions.

A table supports one writer at a time. If two runs accidentally overlap, one is rejected.
"""

from __future__ import annotations

import re
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import settings
from pressbox.filesystem import HadoopPath
from pressbox.operators import constraints
from pressbox.operators.merge import last_per_key
from pressbox.operators.skew import join_null_safe, union_all
from pressbox.schemas import TableSpec

COMMIT_MARKER = "_PUBLISHED"
_BUCKET_COLUMN = "key_bucket"

MAX_LIVE_WRITES = 16

WriteMode = Literal["replace", "append", "upsert"]
_FOLDER_NAME_PATTERN = re.compile(
    r"(\d{10})-(replace|append|upsert)(?:-from(\d+)-in(\d+))?"
)


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table while this one was working on it."""


class Commit(NamedTuple):
    """A numbered write with a bucket count. A compaction supersedes commits from `since` onward."""

    number: int
    mode: WriteMode
    since: int = 0
    buckets: int = 1

    @property
    def name(self) -> str:
        compaction_suffix = f"-from{self.since}-in{self.buckets}" if self.since else ""
        return f"{self.number:010d}-{self.mode}{compaction_suffix}"


class Table:
    """A table defined by `spec` and stored at `<root>/<spec.name>`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self.folder = f"{root}/{spec.name}"
        self._location = HadoopPath(spark, self.folder)
        self._last_read: list[Commit] | None = None

    def exists(self) -> bool:
        return bool(self._current_writes())

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows that is unaffected by later writes."""
        self._last_read = self._current_writes()
        return self._resolve(self._last_read)

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Like `read`, but prune buckets using the values of the batch's first key column."""
        self._last_read = self._current_writes()
        # Bucket counts are powers of two, so ids for the largest count determine all the others.
        max_buckets = max((commit.buckets for commit in self._last_read), default=1)
        if max_buckets == 1:
            return self._resolve(self._last_read)
        bucket_rows = batch_df.select(self._bucket(max_buckets)).distinct().collect()
        return self._resolve(self._last_read, [bucket for (bucket,) in bucket_rows])

    def prepare_lookups(self) -> None:
        """Compact large unbucketed commits into buckets. Worthwhile before many small batches."""
        commits = self._current_writes()
        max_bytes = 2 * settings.bucket_bytes(self.spark)
        for i, commit in enumerate(commits):
            if not commit.since and self._size(commit) > max_bytes:
                self._fold(commits[i:])
                return

    def insert(self, rows: DataFrame) -> None:
        """Validate and append rows, rejecting the whole batch on any constraint violation."""
        commit = self.draft(rows, "append")
        constraints.enforce_constraints(
            self.spec, self.read().unionByName(self._scan([commit]))
        )
        self.publish(commit)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows without validation. Keys must be unique and not already in the table."""
        return self.publish(self.draft(rows, "append"))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert rows, which must have unique keys. Only `rows` is written (merge-on-read)."""
        return self.publish(self.draft(rows, "upsert"))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        return self.publish(self.draft(rows, "replace"))

    def compact(self) -> str:
        """Compact the table into a single folder of plain Parquet files and return its path."""
        if [commit.buckets for commit in self._current_writes()] != [1]:
            self.replace(self.read())
        return self._path(self._current_writes()[0])

    def draft(self, rows: DataFrame, mode: WriteMode) -> Commit:
        """Stage rows, matching columns by name, without making them visible to readers."""
        commit = Commit(self._next_number(), mode)
        self.spec.conform(rows).write.parquet(self._path(commit))
        return commit

    def publish(self, commit: Commit) -> DataFrame:
        """Commit a staged write, making it visible to readers, and read its rows back."""
        active = self._current_writes()
        if self._all_writes()[-1] != commit or self._last_read not in (None, active):
            raise ConcurrentWriteError(f"{self.folder} has another writer")
        HadoopPath(self.spark, f"{self._path(commit)}/{COMMIT_MARKER}").touch()
        self._last_read = None
        if (
            commit.mode != "replace"
            and not commit.since
            and len(active) + 1 >= MAX_LIVE_WRITES
        ):
            self._fold(self._small_tail([*active, commit]))
        return self._scan([commit])

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which can be deleted while no job is running."""
        active = self._current_writes()
        return [
            self._path(commit) for commit in self._all_writes() if commit not in active
        ]

    def _all_writes(self) -> list[Commit]:
        matches = map(_FOLDER_NAME_PATTERN.fullmatch, self._location.children())
        return [
            Commit(int(m[1]), m[2], int(m[3] or 0), int(m[4] or 1))
            for m in matches
            if m
        ]

    def _next_number(self) -> int:
        return max((commit.number for commit in self._all_writes()), default=0) + 1

    def _current_writes(self) -> list[Commit]:
        """List published commits from the last replace onward, unless superseded by compaction."""
        active = []
        for commit in reversed(self._all_writes()):
            is_superseded = active and 0 < active[-1].since <= commit.number
            if not is_superseded and self._location.contains(
                f"{commit.name}/{COMMIT_MARKER}"
            ):
                active.append(commit)
                if commit.mode == "replace":
                    break
        return active[::-1]

    def _path(self, commit: Commit) -> str:
        return f"{self.folder}/{commit.name}"

    def _size(self, commit: Commit) -> int:
        return HadoopPath(self.spark, self._path(commit)).size()

    def _bucket(self, num_buckets: int) -> Column:
        name = self.spec.key[0]
        return F.pmod(
            F.xxhash64(F.col(name).cast(self.spec.columns[name])), num_buckets
        )

    def _small_tail(self, commits: list[Commit]) -> list[Commit]:
        """Select commits to compact, starting at the first no larger than all later ones combined.

        At least the last two are selected. Each compaction moves a row to a folder about twice the
        size, which limits write amplification.
        """
        sizes = [self._size(commit) for commit in commits]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return commits[min(next(start_indices, len(commits)), len(commits) - 2) :]

    def _fold(self, commits: list[Commit]) -> None:
        size = sum(map(self._size, commits)) if self.spec.key else 0
        num_buckets = 1 << (size // settings.bucket_bytes(self.spark)).bit_length()
        self._last_read = self._current_writes()
        if self._last_read[-len(commits) :] != commits:
            raise ConcurrentWriteError(f"{self.folder} has another writer")
        mode = (
            "upsert" if any(commit.mode == "upsert" for commit in commits) else "append"
        )
        mode = "replace" if commits == self._last_read else mode
        compaction = Commit(
            self._next_number(),
            mode,
            commits[0].since or commits[0].number,
            num_buckets,
        )

        rows = self._resolve(commits)
        if num_buckets == 1:
            rows.hint("rebalance").write.parquet(self._path(compaction))
        else:
            bucketed_df = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(num_buckets)
            ).hint("rebalance", _BUCKET_COLUMN)
            sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.spec.key)
            sorted_df.write.parquet(self._path(compaction), partitionBy=_BUCKET_COLUMN)
        self.publish(compaction)

    def _resolve(
        self, commits: list[Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Merge the commits on read, with later upserts replacing earlier rows by key."""
        rows = self._scan(
            [commit for commit in commits if commit.mode != "upsert"], bucket_ids
        )
        upserts = [
            self._scan([commit], bucket_ids).withColumn("_write", F.lit(commit.number))
            for commit in commits
            if commit.mode == "upsert"
        ]
        if not upserts:
            return rows
        key, changes = self.spec.key, union_all(upserts)
        latest_df = (
            last_per_key(changes, key, ["_write"]) if len(upserts) > 1 else changes
        )
        unchanged_df = join_null_safe(rows, changes.select(*key), key, "left_anti")
        return unchanged_df.unionByName(latest_df.drop("_write"))

    def _scan(
        self, commits: list[Commit], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        def read_commits(*selected: Commit) -> DataFrame:
            return self.spark.read.schema(self.spec.ddl).parquet(
                *map(self._path, selected)
            )

        unbucketed = [commit for commit in commits if commit.buckets == 1]
        dfs = [read_commits(*unbucketed)] if unbucketed else []
        for commit in (commit for commit in commits if commit.buckets > 1):
            rows = read_commits(commit)
            if bucket_ids is not None and _BUCKET_COLUMN in rows.columns:
                rows = rows.filter(
                    F.col(_BUCKET_COLUMN).isin(
                        {bucket % commit.buckets for bucket in bucket_ids}
                    )
                )
            dfs.append(rows.drop(_BUCKET_COLUMN))
        return union_all(dfs) if dfs else self.spec.from_rows(self.spark, [])


def save(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the contents of table `name` under `root` with `rows`, and read them back."""
    return Table(rows.sparkSession, root, TableSpec.like(name, rows)).replace(rows)
