"""Jobs that read, validate and ingest the raw order topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.keys import LOCATION_COLUMNS
from tillstream.functions.lines import ORDER_FIELDS
from tillstream.operators import loading, parsing, publishing
from tillstream.plans.inputs import (
    TOPIC_ORDERS_CTE,
    parse_numbers_sql,
    read_topic_orders,
)
from tillstream.sources.scratch import resolve_job_folder, write_table
from tillstream.sources.tables import read_table
from tillstream.streaming.ingest import OrderIngest, RawArchive


def read_order_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the raw archive and return the archived messages."""
    job = RawArchive(spark, resolve_job_folder(spark, output_dir))
    job.drain(data_dir)
    return job.archive.rows()


READ_ORDER_STREAM_SQL = """
SELECT message_id, msg_key, line, batch_id, make_timestamp(epoch_us(received_at)) AS received_at
FROM order_messages"""


def drop_empty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages whose line is null or empty."""
    messages = read_table(spark, data_dir, "order_messages")
    return parsing.drop_empty_records(messages).select("message_id", "line")


DROP_EMPTY_RECORDS_SQL = "SELECT message_id, line FROM order_messages WHERE line <> ''"


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into the seven typed order fields."""
    return read_topic_orders(spark, data_dir).select("message_id", *ORDER_FIELDS)


PARSE_ORDERS_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT message_id, ts_ms, consumer, product_name, price, country, province, city
FROM topic_orders"""


def add_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's event time with its UTC day, hour and minute keys."""
    orders = parsing.add_time_buckets(read_topic_orders(spark, data_dir))
    return orders.select(
        "message_id", "event_time", "day_key", "hour_key", "minute_key"
    )


ADD_TIME_BUCKETS_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT message_id, epoch_ms(ts_ms) AS event_time, day_key, hour_key, minute_key FROM topic_orders"""


def project_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's day key and price, the only columns needed for daily totals."""
    return parsing.add_day_key(read_topic_orders(spark, data_dir)).select(
        "day_key", "price"
    )


PROJECT_DAY_PRICE_SQL = (
    f"WITH {TOPIC_ORDERS_CTE} SELECT day_key, price FROM topic_orders"
)


def add_region_hour_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price with its region-hour grouping key."""
    orders = parsing.add_region_hour_key(read_topic_orders(spark, data_dir))
    return orders.select("message_id", "region_hour_key", "price")


ADD_REGION_HOUR_KEY_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT message_id, region_hour_key, price FROM topic_orders"""


def ingest_order_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into a typed order table, quarantine invalid lines, and return the table.

    Downstream jobs can then read typed columns without reparsing. Orders are accepted regardless of
    lateness and assigned UTC day, hour and minute keys based on event time.
    """
    return OrderIngest.over_table(spark, data_dir, output_dir)


INGEST_ORDER_STREAM_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT message_id, ts_ms, consumer, product_name, price, country, province, city,
  epoch_ms(ts_ms) AS event_time, day_key, hour_key, minute_key
FROM topic_orders"""


def quarantine_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table, and return the table.

    The raw line is preserved so that the producer can be fixed and the order resent. Empty lines
    are excluded because they contain nothing to recover.
    """
    classified = parsing.classify_lines(read_table(spark, data_dir, "order_messages"))
    rejected = parsing.get_rejected_lines(classified, "message_id", "batch_id")
    return write_table(rejected, f"{resolve_job_folder(spark, output_dir)}/quarantine")


QUARANTINE_ORDER_LINES_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT message_id, batch_id, line,
  (CASE WHEN t = [''] THEN 0 ELSE len(t) END)::INT AS token_count, status AS reason
FROM classified WHERE status NOT IN ('accepted', 'skipped')"""


def strict_batch_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only source batches with no invalid lines, and return each batch's validation result.

    Intended for consumers that prefer a delay to a partial load. All messages in a failed batch go
    to the ``retry`` table without blocking other batches.
    """
    messages = read_table(spark, data_dir, "order_messages")
    return loading.load_valid_batches(messages, resolve_job_folder(spark, output_dir))


STRICT_BATCH_VALIDATION_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
judged AS (
  SELECT *, status NOT IN ('accepted', 'skipped') AS bad,
    status = 'accepted' AND NOT bool_or(bad) OVER (PARTITION BY batch_id) AS loaded
  FROM classified)
SELECT batch_id, count(*) AS messages, count(*) FILTER (bad) AS bad_lines,
  NOT bool_or(bad) AS passed,
  min(message_id) FILTER (bad) AS first_bad_message_id,
  arg_min(status, message_id) FILTER (bad) AS first_reason,
  count(*) FILTER (loaded) AS loaded_orders,
  coalesce(sum(price) FILTER (loaded), 0) AS loaded_sales
FROM judged GROUP BY batch_id"""


def recover_glued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover orders from lines with a missing delimiter, inferring the product from the price.

    The faulty producer omits the product and the first space. ``candidates`` is the number of
    catalog products with the order's price, and ``product_name`` is set only for a unique match.
    """
    recovered = parsing.parse_missing_delimiter_lines(
        read_table(spark, data_dir, "order_messages")
    )
    orders = recovered.select(
        "message_id", "ts_ms", "consumer", "price", *LOCATION_COLUMNS
    )
    return publishing.match_products_by_price(
        orders, read_table(spark, data_dir, "product_catalog")
    )


RECOVER_GLUED_LINES_SQL = f"""
WITH glued AS (
  SELECT message_id, string_split(line, '"') AS t FROM order_messages
  WHERE regexp_full_match(line, '"[^" ]*""[^" ]*" "[^" ]*" "[^" ]*" "[^" ]*" "[^" ]*"')),
converted AS (SELECT *, {parse_numbers_sql("t[2]", "t[6]")} FROM glued)
SELECT message_id, ts_ms, t[4] AS consumer, price, t[8] AS country, t[10] AS province,
  t[12] AS city, count(product_name) AS candidates,
  CASE WHEN count(product_name) = 1 THEN min(product_name) END AS product_name
FROM converted LEFT JOIN product_catalog USING (price)
WHERE ts_ms IS NOT NULL AND price IS NOT NULL
GROUP BY message_id, ts_ms, price, t"""
