"""Streaming job definition: a source stream, a micro-batch handler and a checkpoint location."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pressbox import scratch, settings
from pressbox.schemas import TableSpec
from pressbox.session import DEFAULTS, LISTING_TASKS
from pressbox.sources.tables import Table


@dataclass(frozen=True)
class StreamJob:
    """Applies each micro-batch of `changes` to output tables; `result` reads their current state.

    Spark replays the last batch after a stop or failure, so `apply` must be idempotent.
    No job sets a watermark, because corrections can arrive months late and must not be dropped.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    target: str
    has_state: bool = False
    finish: Callable[[], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`.

        A query captures its configuration at startup. Library defaults, such as the RocksDB state
        store, apply to any property the session has not set. The session itself is left unchanged.
        """
        spark = self.changes.sparkSession
        properties = {
            name: spark.conf.get(name, value) for name, value in DEFAULTS.items()
        }
        if self.has_state:
            properties[settings.SHUFFLE_PARTITIONS] = settings.state_partitions(spark)
        with settings.overridden(spark, properties):
            return (
                self.changes.writeStream.outputMode("update")
                .foreachBatch(self._apply_and_tidy)
                .option("checkpointLocation", f"{self.target}/progress")
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop and call `finish`."""
        spark = self.changes.sparkSession
        listing_tasks = spark.conf.get(LISTING_TASKS, DEFAULTS[LISTING_TASKS])
        # File sources read this setting from the session on every batch, not from the query.
        with settings.overridden(spark, {LISTING_TASKS: listing_tasks}):
            self.start(availableNow=True).awaitTermination()
        if self.finish:
            self.finish()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(batch_df.sparkSession):
            self.apply(batch_df, batch_id)


def upsert_into(
    aggregate_df: DataFrame, target: str, table_name: str, key: tuple[str, ...]
) -> StreamJob:
    """Upsert a streaming aggregate into `table_name`, writing only the changed rows."""
    table = Table(
        aggregate_df.sparkSession, target, TableSpec.like(table_name, aggregate_df, key)
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return StreamJob(aggregate_df, process_batch, table.read, target, has_state=True)
