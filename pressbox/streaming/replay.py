"""Replay historical data through a streaming job, to backfill it or compare it with a batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import settings
from pressbox.filesystem import HadoopPath
from pressbox.operators.waves import wave_number
from pressbox.streaming.job import StreamJob

NUM_DELIVERIES = 3

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class Replay:
    """Stages `rows` as Parquet deliveries that are moved to a stream's source directory one by one.

    Rows are split by the `order` column, ascending, or hash-partitioned if it is not given.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        order: str | None = None,
        num_deliveries: int = NUM_DELIVERIES,
    ) -> None:
        self.deliveries = num_deliveries
        self._spark = rows.sparkSession
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        HadoopPath(self._spark, self._inbox).make_folder()
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )
        if order:
            delivery_id = wave_number(rows, order, num_deliveries)
        else:
            delivery_id = F.pmod(F.xxhash64(*rows.columns), num_deliveries)
        deliveries_df = rows.withColumn("delivery", delivery_id)
        # A task that reaches the concurrent writer limit buffers and sorts all its remaining rows.
        with settings.overridden(self._spark, {_MAX_WRITERS_CONF: num_deliveries + 1}):
            deliveries_df.write.parquet(self._waiting, partitionBy="delivery")

    def deliver(self, delivery_id: int) -> None:
        partition_path = HadoopPath(
            self._spark, f"{self._waiting}/delivery={delivery_id}"
        )
        if partition_path.exists():
            partition_path.move_to(f"{self._inbox}/{delivery_id}")


def run(job: StreamJob, *replays: Replay) -> DataFrame:
    """Replay the deliveries in order, restarting the job from its checkpoint after each one."""
    for delivery_id in range(max(replay.deliveries for replay in replays)):
        for replay in replays:
            replay.deliver(delivery_id)
        job.catch_up()
    return job.result()
