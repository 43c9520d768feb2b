"""DataFrame readers and SQL fragments for inputs shared across jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.lookups import filter_by_service
from tillstream.operators.parsing import parse_orders, filter_valid_orders
from tillstream.sources.tables import read_table

# Models train on the history before this cutoff. The final two weeks are held out for evaluation.
MODEL_CUTOFF = datetime(2023, 12, 11, tzinfo=UTC)


def read_topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse orders from the raw topic."""
    return parse_orders(read_table(spark, data_dir, "order_messages"))


def read_history_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid orders from the typed history table."""
    return filter_valid_orders(read_table(spark, data_dir, "order_history"))


def read_service_requests(
    spark: SparkSession, data_dir: str, *services: str
) -> DataFrame:
    """Read lookup requests for the given services."""
    return filter_by_service(read_table(spark, data_dir, "lookup_requests"), *services)


_LABELS_SQL = """
    strftime(epoch_ms(ts_ms), '%Y%m%d') AS day_key,
    strftime(epoch_ms(ts_ms), '%Y%m%d%H') AS hour_key,
    strftime(epoch_ms(ts_ms), '%Y%m%d%H%M') AS minute_key"""


def floored_ms_sql(timestamp: str, step_ms: int = 1) -> str:
    """Build SQL for a timestamp's epoch milliseconds floored to ``step_ms``, even before 1970."""
    micros = f"epoch_us({timestamp})"
    step_us = step_ms * 1000
    return f"(({micros} - ({micros} % {step_us} + {step_us}) % {step_us}) // 1000)"


def parse_numbers_sql(time_token: str, price_token: str) -> str:
    """Build SQL that parses two tokens into ``ts_ms`` and ``price``; invalid tokens become null."""
    return rf"""
    CASE WHEN regexp_full_match({time_token}, '[+-]?[0-9]+')
          AND try_cast({time_token} AS BIGINT) BETWEEN 0 AND 253402214399999
         THEN try_cast({time_token} AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match({price_token}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast({price_token} AS DECIMAL(18, 2)) END AS price"""


def parsed_lines_sql(table: str) -> str:
    """Build the ``classified`` and ``topic_orders`` CTEs for a table with a ``line`` column."""
    return f"""
tokenised AS (SELECT *, string_split(rtrim(replace(line, '"', ''), ' '), ' ') AS t FROM {table}),
converted AS (SELECT *, {parse_numbers_sql("t[1]", "t[4]")} FROM tokenised),
classified AS (
  SELECT *, t[2] AS consumer, t[3] AS product_name, t[5] AS country, t[6] AS province, t[7] AS city,
    CASE WHEN line IS NULL OR line = '' THEN 'skipped'
         WHEN len(t) < 7 THEN 'too_few_fields'
         WHEN ts_ms IS NULL THEN 'bad_timestamp'
         WHEN price IS NULL THEN 'bad_price'
         ELSE 'accepted' END AS status
  FROM converted),
topic_orders AS (
  SELECT *, {_LABELS_SQL},
    city || '_' || province || '_' || country || '_' || hour_key AS region_hour_key
  FROM classified WHERE status = 'accepted')"""


TOPIC_ORDERS_CTE = parsed_lines_sql("order_messages")

HISTORY_ORDERS_CTE = f"""
history_orders AS (
  SELECT *, {_LABELS_SQL}, ts_ms // 86400000 AS day_no
  FROM order_history WHERE price IS NOT NULL AND ts_ms BETWEEN 0 AND 253402214399999)"""

DAY_OR_UNKNOWN_SQL = """
CASE WHEN ts_ms BETWEEN 0 AND 253402214399999 THEN strftime(epoch_ms(ts_ms), '%Y%m%d')
     ELSE 'unknown' END"""

REQUEST_KEYS_CTE = """
requests AS (
  SELECT *, list_filter(string_split(coalesce(args, ''), ' '), lambda piece: piece <> '') AS pieces
  FROM lookup_requests),
request_keys AS (
  SELECT request_id, service, requested_at,
    unnest(range(len(pieces)))::INT AS key_pos, unnest(pieces) AS request_key
  FROM requests)"""

CURRENT_WRITES_CTE = """
current_writes AS (
  SELECT * FROM stored_totals
  QUALIFY row_number() OVER (
    PARTITION BY store_name, total_key ORDER BY batch_id DESC, write_id DESC) = 1)"""

KEY_SUFFIXES_CTE = r"""
key_suffixes AS (
  SELECT *,
    CASE WHEN NOT contains(msg_key[2:], '.') THEN 0
         ELSE try_cast(nullif(regexp_extract(msg_key, '\.([+-]?[0-9]+)$', 1), '') AS INT)
         END AS suffix
  FROM order_messages)"""
