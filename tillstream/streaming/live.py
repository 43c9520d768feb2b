"""Live product volumes for the last minute, refreshed on wall-clock time even without new data."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND_MS, floor_to_interval
from tillstream.operators import parsing
from tillstream.operators.volumes import LAST_MINUTE, SlidingWindows
from tillstream.sources.sinks import BatchTable
from tillstream.streaming.job import LATEST, TableJob


class LiveVolumes(TableJob):
    """Refresh ``live`` with each product's volume over the orders received in the last minute.

    Spark runs no batches while a source is idle, so the orders are unioned with a heartbeat source.
    The table then empties when orders stop, instead of showing stale volumes indefinitely.
    The only state between refreshes is the per-second counts in ``recent``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = LAST_MINUTE,
        clock: Callable[[], float] = time.time,
    ):
        super().__init__(spark, folder)
        self.windows = windows
        self.clock = clock
        self.recent = BatchTable(
            spark,
            f"{folder}/recent",
            "second_ms bigint, product_name string, volume bigint",
        )
        self.live = BatchTable(
            spark,
            f"{folder}/live",
            "window_start timestamp, window_end timestamp, product_name string, volume bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        orders_df = parsing.parse_orders(stream_df).select(
            floor_to_interval("unix_millis(received_at)", SECOND_MS).alias("second_ms"),
            "product_name",
            F.lit(1).alias("volume"),
        )
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat_df = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
        return orders_df.unionByName(
            heartbeat_df.select(F.lit(0).alias("volume")), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        end_ms = (int(self.clock()) + 1) * SECOND_MS
        start_ms = end_ms - self.windows.length_ms
        recent_df = (
            batch_df.unionByName(self.recent.latest())
            .filter(F.col("second_ms") >= start_ms)
            .groupBy("second_ms", "product_name")
            .agg(F.sum("volume").alias("volume"))
        )
        self.recent.write(batch_no, recent_df)
        live_df = (
            self.recent.latest()
            .filter((F.col("second_ms") >= start_ms) & (F.col("second_ms") < end_ms))
            .groupBy("product_name")
            .agg(F.sum("volume").alias("volume"))
            .withColumn("window_start", F.timestamp_millis(F.lit(start_ms)))
            .withColumn("window_end", F.timestamp_millis(F.lit(end_ms)))
        )
        self.live.write(batch_no, live_df)

    def result(self) -> DataFrame:
        return self.live.latest()

    def refresh(
        self, stream_df: DataFrame, times: int, start_at: str = LATEST
    ) -> DataFrame:
        """Refresh once per slide interval, stop after ``times`` refreshes, and return the table."""
        self._run(stream_df, start_at, lambda row_counts: len(row_counts) >= times)
        return self.result()

    def refresh_until_idle(
        self, stream_df: DataFrame, start_at: str = LATEST
    ) -> DataFrame:
        """Refresh until a batch has no new messages, and return every refresh with its window."""
        self._run(
            stream_df,
            start_at,
            lambda row_counts: any(count <= 1 for count in row_counts),
        )
        return self.live.read().withColumnRenamed("batch_no", "refresh_no")

    def _run(
        self,
        stream_df: DataFrame,
        start_at: str,
        should_stop: Callable[[list[int]], bool],
    ) -> None:
        """Run the query until ``should_stop`` returns true.

        The predicate receives the input row count of each batch in this run, including heartbeats.
        """
        first_batch_no = self.live.next_batch()
        row_counts = {}
        query = self.start(stream_df, f"{self.windows.slide_ms} milliseconds", start_at)
        try:
            while not should_stop(
                list(row_counts.values())
            ) and not query.awaitTermination(0.2):
                new_batches = (
                    batch
                    for batch in query.recentProgress
                    if batch.batchId >= first_batch_no
                )
                row_counts.update(
                    (batch.batchId, batch.numInputRows) for batch in new_batches
                )
        finally:
            query.stop()
        query.awaitTermination()
