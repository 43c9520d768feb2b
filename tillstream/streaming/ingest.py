"""Jobs that ingest the order topic, raw or parsed, and monitor its data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.lines import ORDER_FIELDS
from tillstream.operators import parsing
from tillstream.sources.sinks import BatchTable, cached
from tillstream.sources.tables import MESSAGE_SCHEMA, ORDER_SCHEMA
from tillstream.streaming.job import AggregateJob, TableJob


class Quarantine(BatchTable):
    """Table of rejected lines and their rejection reasons."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "message_id bigint, batch_id bigint, line string, token_count int, reason string"
        super().__init__(spark, f"{folder}/quarantine", schema)

    @staticmethod
    def classify(messages_df: DataFrame, *columns: str) -> DataFrame:
        """Classify lines and select ``columns``, keeping the raw text only for rejected lines."""
        rejected_line = F.when(parsing.is_rejected(), F.col("line")).alias("line")
        return parsing.classify_lines(messages_df).select(
            "message_id", "batch_id", "status", rejected_line, *columns
        )

    def take_rejects(self, batch_no: int, classified_df: DataFrame) -> DataFrame:
        """Quarantine the rejected lines of a batch and return its accepted orders."""
        self.write(
            batch_no,
            parsing.get_rejected_lines(classified_df, "message_id", "batch_id"),
        )
        return classified_df.filter(parsing.is_accepted())


class RawArchive(TableJob):
    """Copy every message, including malformed ones, to the ``archive`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = BatchTable(spark, f"{folder}/archive", MESSAGE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.archive.write(batch_no, batch_df)

    def result(self) -> DataFrame:
        """Return control totals per source batch for reconciliation against the topic."""
        line_bytes = F.coalesce(F.octet_length("line"), F.lit(0))
        return (
            self.archive.rows()
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("message_id").alias("first_message_id"),
                F.max("message_id").alias("last_message_id"),
                F.count_if(line_bytes == 0).alias("empty_lines"),
                F.sum(line_bytes).alias("line_bytes"),
            )
        )


class OrderIngest(TableJob):
    """Write orders with their time buckets to ``orders``, and rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, zone: str = "UTC"):
        super().__init__(spark, folder, zone)
        self.zone = zone
        self.quarantine = Quarantine(spark, folder)
        self.orders = BatchTable(
            spark,
            f"{folder}/orders",
            f"message_id bigint, {ORDER_SCHEMA}, "
            "event_time timestamp, day_key string, hour_key string, minute_key string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.quarantine.classify(stream_df, *ORDER_FIELDS)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            orders_df = self.quarantine.take_rejects(batch_no, batch_df)
            self.orders.write(batch_no, parsing.add_time_buckets(orders_df, self.zone))

    def result(self) -> DataFrame:
        return self.orders.rows()


class FeedQuality(AggregateJob):
    """Count accepted, skipped and rejected lines for each UTC hour of arrival."""

    statuses = (parsing.ACCEPTED, parsing.SKIPPED, *parsing.REJECT_REASONS)
    schema = "hour_start timestamp, messages bigint, " + ", ".join(
        f"{s} bigint" for s in statuses
    )
    keys = ["hour_start"]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counts = (
            F.count_if(F.col("status") == status).alias(status)
            for status in self.statuses
        )
        return (
            parsing.classify_lines(stream_df)
            .groupBy(F.window("received_at", "1 hour"))
            .agg(F.count("*").alias("messages"), *counts)
            .withColumn("hour_start", F.col("window.start"))
        )
