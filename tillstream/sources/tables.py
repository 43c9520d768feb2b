"""Batch and streaming readers for the input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.sources.files import is_folder, literal

ORDER_SCHEMA = (
    "ts_ms bigint, consumer string, product_name string, price decimal(18,2), "
    "country string, province string, city string"
)
MESSAGE_SCHEMA = "message_id bigint, msg_key string, line string, batch_id bigint, received_at timestamp"

SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_history": ORDER_SCHEMA,
    "checkouts": (
        "checkout_id bigint, ts_ms bigint, consumer string, product_name string, address string"
    ),
    "batch_deliveries": "message_id bigint, batch_id bigint, attempt int, line string",
    "seller_sales": (
        "sale_id bigint, seller string, total_price decimal(18,2), sold_at timestamp, "
        "batch_id bigint"
    ),
    "stored_totals": (
        "write_id bigint, store_name string, total_key string, batch_id bigint, "
        "amount decimal(18,2), written_at timestamp"
    ),
    "lookup_requests": "request_id bigint, service string, args string, requested_at timestamp",
    "product_catalog": "product_name string, price decimal(18,2)",
    "address_book": "address string",
}

# Cap micro-batch size per core to limit reprocessing if a job fails partway through a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20

# By default a file stream silently ignores files that are a week older than its newest one,
# which can drop copied or restored files.
_UNLIMITED_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: a Parquet file, or a folder that may be partitioned."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{literal(data_dir)}/{name}.parquet")
    return _select_schema_columns(df, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream, including files that are added later.

    A partitioned table needs at least one partition when the stream is defined.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    basename = f"{name}.parquet"
    # A streaming source path must be a folder or a glob, so a single file is passed as a glob.
    path = basename if is_folder(spark, f"{data_dir}/{basename}") else f"{{{basename}}}"
    reader = reader.options(**file_stream_options(spark, files_per_batch))
    return _select_schema_columns(reader.parquet(f"{literal(data_dir)}/{path}"), name)


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file source options that disable the file age limit and cap micro-batch size.

    Without ``files_per_batch``, the cap is in bytes and scales with the cluster's parallelism.
    """
    if files_per_batch:
        return {
            "maxFileAge": _UNLIMITED_FILE_AGE,
            "maxFilesPerTrigger": files_per_batch,
        }
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return {"maxFileAge": _UNLIMITED_FILE_AGE, "maxBytesPerTrigger": batch_bytes}


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in schema order, since Spark appends partition columns last."""
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)
