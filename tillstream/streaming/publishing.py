"""Streaming jobs that publish checkouts as order messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.functions.clock import day_key_or_unknown, to_epoch_minute
from tillstream.functions.lines import format_order_line
from tillstream.functions.money import coalesce_to_zero
from tillstream.operators.publishing import Outbox, prepare_checkouts
from tillstream.sources.kafka import DEFAULT_TOPIC
from tillstream.sources.sinks import cached
from tillstream.sources.tables import SCHEMAS, file_stream_options
from tillstream.streaming.job import AppendJob, TableJob


class CheckoutPublisher(TableJob):
    """Enrich streamed checkouts with ``catalog`` prices and write each to an outbox exactly once.

    The checkpoint tracks processed checkouts, so batches need no deduplication against the whole
    outbox. ``send``, if given, receives the new messages after every batch. Delivery is
    at-least-once, as messages may be resent after a crash. If ``partitions`` is set, messages are
    partitioned by key suffix.
    """

    source = "checkouts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        topic: str = DEFAULT_TOPIC,
        send: Callable[[DataFrame], None] | None = None,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, topic)
        self.catalog = catalog
        self.send = send
        # The batch publisher numbers its writes differently, so it must not share these tables.
        self.outbox = Outbox(spark, f"{folder}/streamed", topic, partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return prepare_checkouts(stream_df, self.catalog)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            self.outbox.hold_back(batch_no, batch_df)
            self.outbox.add(batch_no, batch_df)
        if self.send:
            self.outbox.relay(self.send)

    def result(self) -> DataFrame:
        return self.outbox.messages.rows()


class CheckoutFeeder(AppendJob):
    """Publish streamed checkouts to a table that downstream jobs can consume like a topic.

    Keyed order lines go to ``feed/outcome=published``, and rejected checkouts, with their
    ``reason``, to ``feed/outcome=quarantined``. Both partitions are written in a single commit.
    """

    source = "checkouts"
    table = "feed"
    schema = (
        f"{SCHEMAS['checkouts']}, reason string, msg_key string, line string, "
        "received_at timestamp, outcome string"
    )

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = F.isnull("reason")
        return prepare_checkouts(stream_df, self.catalog).select(
            *stream_df.columns,
            "reason",
            F.when(is_valid, F.col("ts_ms").cast("string")).alias("msg_key"),
            F.when(is_valid, format_order_line()).alias("line"),
            F.current_timestamp().alias("received_at"),
            F.when(is_valid, "published").otherwise("quarantined").alias("outcome"),
        )

    def messages(self) -> DataFrame:
        """Stream the published lines as ``order_messages``. The job must be started first."""
        options = file_stream_options(self.spark, files_per_batch=None)
        reader = self.spark.readStream.schema(self.schema).options(**options)
        published_df = reader.parquet(f"{self.folder}/{self.table}").filter(
            "outcome = 'published'"
        )
        return published_df.select(
            F.col("checkout_id").alias("message_id"),
            "msg_key",
            "line",
            to_epoch_minute("received_at").alias("batch_id"),
            "received_at",
        )

    def account(self, daily_totals_df: DataFrame) -> DataFrame:
        """Reconcile submitted and rejected checkout counts per UTC day with a consumer's totals.

        Once the consumer has caught up, ``orders + rejected`` equals ``submitted``.
        """
        orders = F.coalesce("orders", F.lit(0)).alias("orders")
        sales = coalesce_to_zero(F.col("sales")).alias("sales")
        return (
            self.result()
            .groupBy(day_key_or_unknown("ts_ms").alias("day_key"))
            .agg(F.count("*").alias("submitted"), F.count("reason").alias("rejected"))
            .join(daily_totals_df, "day_key", "left")
            .select("day_key", "submitted", "rejected", orders, sales)
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return super()._writer(df).partitionBy("outcome")
