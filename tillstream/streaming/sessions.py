"""Sessionization of the order stream by consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import parsing, sessions
from tillstream.sources.sinks import MergeOnReadTable
from tillstream.streaming.job import TableJob


class ConsumerSessions(TableJob):
    """Aggregate each consumer's ``activity`` into time slots, and merge them into sessions on read.

    Spark's session windows require a watermark and drop late data. Slots accept arbitrarily late
    orders, including those that merge two existing sessions.
    """

    layout = 2

    def __init__(
        self, spark: SparkSession, folder: str, gap_ms: int = sessions.SESSION_GAP_MS
    ):
        super().__init__(spark, folder, gap_ms)
        self.gap_ms = gap_ms
        self.activity = MergeOnReadTable(
            spark,
            f"{folder}/activity",
            "consumer string, slot_ms bigint, first_ts_ms bigint, last_ts_ms bigint, "
            "orders bigint, sales decimal(28,2)",
            keys=["consumer", "slot_ms"],
            measures={
                "first_ts_ms": F.min,
                "last_ts_ms": F.max,
                "orders": F.sum,
                "sales": F.sum,
            },
            period="slot_ms",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parsing.parse_orders(stream_df).select("consumer", "ts_ms", "price")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.activity.write(
            batch_no, sessions.aggregate_activity_slots(batch_df, self.gap_ms)
        )

    def result(self) -> DataFrame:
        return sessions.merge_slots_into_sessions(self.activity.rows(), self.gap_ms)
