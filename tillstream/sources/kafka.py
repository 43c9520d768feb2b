"""Kafka source and sink. Both require Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import to_epoch_minute

FORMAT = "kafka"

# Default topic for order messages.
DEFAULT_TOPIC = "test"

# Maximum messages per core in a micro-batch, which limits batch size when processing a backlog.
_BATCH_MESSAGES_PER_CORE = 5_000_000

# A message ID packs the offset into its low bits and the partition into its high bits.
_OFFSET_BITS = 48


def read_order_stream(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    start_at: str = "latest",
) -> DataFrame:
    """Subscribe to a topic and return a stream with the ``order_messages`` schema.

    ``start_at`` is ``latest`` or ``earliest`` and applies only to a job's first run; a restart
    resumes from the job's checkpoint.
    """
    num_cores = spark.sparkContext.defaultParallelism
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start_at,
        # Producers may skew data toward one partition, so split its reads across multiple tasks.
        "minPartitions": num_cores,
        "maxOffsetsPerTrigger": num_cores * _BATCH_MESSAGES_PER_CORE,
    }
    return from_records(spark.readStream.format(FORMAT).options(**options).load())


def publish_keyed(messages_df: DataFrame, servers: str) -> None:
    """Publish ``(topic, msg_key, line)`` rows from all executors with at-least-once delivery."""
    to_records(messages_df).write.format(FORMAT).options(**sink_options(servers)).mode(
        "append"
    ).save()


def sink_options(servers: str) -> dict[str, str]:
    """Return the Kafka sink options. Writes require only the partition leader's acknowledgment."""
    return {"kafka.bootstrap.servers": servers, "kafka.acks": "1"}


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the arrival minute as the source batch ID."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records_df.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
        to_epoch_minute("timestamp").alias("batch_id"),
        F.col("timestamp").alias("received_at"),
    )


def to_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Without ``partition_no``, Kafka partitions by key hash."""
    columns = [
        F.col("topic"),
        F.col("msg_key").alias("key"),
        F.col("line").alias("value"),
    ]
    if "partition_no" in messages_df.columns:
        columns.append(F.col("partition_no").alias("partition"))
    return messages_df.select(*columns)
