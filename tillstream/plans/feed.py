"""Jobs that report on the health of the order feed and of the lookup service."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import feed
from tillstream.operators import deliveries
from tillstream.plans.inputs import (
    KEY_SUFFIXES_CTE,
    REQUEST_KEYS_CTE,
    TOPIC_ORDERS_CTE,
    floored_ms_sql,
    parsed_lines_sql,
    read_topic_orders,
)
from tillstream.sources.tables import read_table
from tillstream.streaming.ingest import FeedQuality


def feed_quality_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return hourly counts of accepted, skipped and rejected lines.

    Counts are grouped by arrival hour, so a spike in one column shows when and how a producer
    failed.
    """
    return FeedQuality.over_table(spark, data_dir, output_dir)


FEED_QUALITY_STREAM_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
  count(*) AS messages,
  count(*) FILTER (status = 'accepted') AS accepted,
  count(*) FILTER (status = 'skipped') AS skipped,
  count(*) FILTER (status = 'too_few_fields') AS too_few_fields,
  count(*) FILTER (status = 'bad_timestamp') AS bad_timestamp,
  count(*) FILTER (status = 'bad_price') AS bad_price
FROM classified GROUP BY ALL"""


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily sales from duplicate orders, which may be producer retries."""
    return feed.compute_duplicate_impact(read_topic_orders(spark, data_dir))


REPEATED_LINE_IMPACT_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
numbered AS (
  SELECT day_key, price, row_number() OVER (
    PARTITION BY ts_ms, consumer, product_name, price, country, province, city) AS copy_no
  FROM topic_orders)
SELECT day_key, count(*) AS orders, sum(price) AS sales,
  count(*) FILTER (copy_no > 1) AS repeat_orders,
  coalesce(sum(price) FILTER (copy_no > 1), 0) AS repeat_sales, max(copy_no) AS most_copies
FROM numbered GROUP BY day_key"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of order arrival delay, for tuning watermarks."""
    return feed.compute_arrival_delay_percentiles(read_topic_orders(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
delays AS (
  SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y%m%d%H') AS arrival_hour,
    {floored_ms_sql("received_at")} - ts_ms AS delay
  FROM topic_orders)
SELECT arrival_hour, count(*) AS orders,
  count(*) FILTER (delay < 0) AS early_orders, count(*) FILTER (delay > 60000) AS late_orders,
  list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_ms,
  list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
  list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms,
  max(delay) AS max_ms
FROM delays GROUP BY arrival_hour"""


def late_order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the region-hour totals that changed after the hour ended, and by how much.

    Downstream reports produced at the close of an hour need these corrections.
    """
    return feed.late_order_restatements(read_topic_orders(spark, data_dir))


LATE_ORDER_RESTATEMENTS_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
judged AS (
  SELECT *, epoch_us(received_at) >= (ts_ms // 3600000 + 1) * 3600000000 AS late FROM topic_orders)
SELECT region_hour_key, coalesce(sum(price) FILTER (NOT late), 0) AS sales_at_close,
  count(*) FILTER (late) AS late_orders, sum(price) FILTER (late) AS late_sales,
  sum(price) AS final_sales, make_timestamp(epoch_us(max(received_at))) AS last_received_at
FROM judged GROUP BY region_hour_key HAVING bool_or(late)"""


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew under key-suffix routing for a topic with 4, 12 or 48 partitions.

    Keys without a suffix all go to partition 0. Messages that cannot be routed are listed under -1.
    """
    return feed.compute_partition_load(read_table(spark, data_dir, "order_messages"))


PARTITION_LOAD_REPORT_SQL = f"""
WITH {KEY_SUFFIXES_CTE},
sized AS (SELECT *, unnest([4, 12, 48]) AS n FROM key_suffixes),
by_key AS (
  SELECT n AS partition_count, coalesce((suffix % n + n) % n, -1) AS partition_no, msg_key,
    count(*) AS key_messages, sum(coalesce(strlen(line), 0)) AS key_bytes
  FROM sized GROUP BY ALL)
SELECT partition_count, partition_no, sum(key_messages)::BIGINT AS messages,
  sum(key_bytes)::BIGINT AS line_bytes,
  sum(key_messages) / (SELECT count(*) FROM order_messages) AS share,
  first(msg_key ORDER BY key_messages DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
  coalesce(max(key_messages) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM by_key GROUP BY partition_count, partition_no"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were lost or committed more than once across batch retries.

    A batch's highest-numbered attempt is the committed one. The result is empty under exactly-once
    processing.
    """
    return deliveries.audit_deliveries(read_table(spark, data_dir, "batch_deliveries"))


DELIVERY_AUDIT_SQL = """
WITH judged AS (
  SELECT DISTINCT message_id, batch_id, attempt,
    attempt = max(attempt) OVER (PARTITION BY batch_id) AS is_final
  FROM batch_deliveries)
SELECT message_id, if(bool_or(is_final), 'doubled', 'lost') AS finding,
  count(*) FILTER (is_final) AS committed_batches, count(*) AS deliveries,
  min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM judged GROUP BY message_id HAVING committed_batches <> 1"""


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region-hour sales and order deltas that correct for lost or duplicated messages."""
    return deliveries.compute_delivery_corrections(
        read_table(spark, data_dir, "batch_deliveries")
    )


DELIVERY_CORRECTIONS_SQL = f"""
WITH weighted AS (
  SELECT *,
    (row_number() OVER (PARTITION BY message_id ORDER BY batch_id DESC, attempt DESC) = 1)::INT
      - (attempt = max(attempt) OVER (PARTITION BY batch_id))::INT AS change
  FROM (SELECT DISTINCT * FROM batch_deliveries)),
faulty AS (SELECT * FROM weighted SEMI JOIN ({DELIVERY_AUDIT_SQL}) USING (message_id)),
{parsed_lines_sql("faulty")}
SELECT region_hour_key, sum(price::DECIMAL(28, 2) * change) AS sales, sum(change)::BIGINT AS orders
FROM topic_orders GROUP BY region_hour_key HAVING sales <> 0 OR orders <> 0"""


def lookup_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup hits, keys not yet available and unknown keys by service and day."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return feed.compute_lookup_hit_rates(requests, read_topic_orders(spark, data_dir))


LOOKUP_HIT_RATES_SQL = f"""
WITH {TOPIC_ORDERS_CTE}, {REQUEST_KEYS_CTE},
offered AS (
  SELECT unnest(['day_sales', 'day_orders', 'region_hour_sales']) AS service,
    unnest([day_key, day_key, region_hour_key]) AS request_key, received_at
  FROM topic_orders),
first_seen AS (SELECT service, request_key, min(received_at) AS seen_at FROM offered GROUP BY ALL),
answers AS (
  SELECT request_id, request_key, seen_at
  FROM request_keys LEFT JOIN first_seen USING (service, request_key))
SELECT service, strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d') AS request_day,
  count(DISTINCT request_id) AS requests,
  count(*) FILTER (request_key IS NULL) AS empty_requests,
  count(*) FILTER (seen_at <= requested_at) AS hits,
  count(*) FILTER (seen_at > requested_at) AS too_early,
  count(request_key) FILTER (seen_at IS NULL) AS unknown_keys
FROM requests LEFT JOIN answers USING (request_id)
WHERE service IN ('day_sales', 'day_orders', 'region_hour_sales') GROUP BY ALL"""
