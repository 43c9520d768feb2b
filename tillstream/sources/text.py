"""Read and write order lines as UTF-8 text files, one order per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import to_epoch_minute
from tillstream.sources.files import literal
from tillstream.sources.tables import file_stream_options


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all text files in a folder into a ``line`` column."""
    return spark.read.text(literal(folder), recursiveFileLookup=True).toDF("line")


def read_order_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder, mapped to the ``order_messages`` schema.

    ``message_id`` and ``msg_key`` are null. ``received_at`` is the file's modification time, and
    ``batch_id`` is the epoch minute of that time.
    """
    reader = spark.readStream.options(**file_stream_options(spark, files_per_batch))
    modified_at_col = "_metadata.file_modification_time"
    return reader.text(literal(folder), recursiveFileLookup=True).select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value").alias("line"),
        to_epoch_minute(modified_at_col).alias("batch_id"),
        F.col(modified_at_col).alias("received_at"),
    )


def write_daily_lines(lines_df: DataFrame, folder: str) -> None:
    """Write ``(day_key, line)`` rows to a new folder, partitioned by day.

    Rebalancing writes a low-volume day to a single file and splits a skewed day across tasks.
    """
    rebalanced_df = lines_df.select("day_key", "line").hint("rebalance", "day_key")
    rebalanced_df.write.mode("errorifexists").partitionBy("day_key").text(folder)


def read_daily_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_daily_lines` as ``(day_key, line)`` rows."""
    df = spark.read.text(literal(folder))
    day_key = F.col("day_key") if "day_key" in df.columns else F.lit(None)
    return df.select(
        day_key.cast("string").alias("day_key"), F.col("value").alias("line")
    )
