"""Jobs that serve lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import lookups, totals, volumes
from tillstream.operators.lookups import (
    DAY_ORDERS,
    DAY_SALES,
    PRODUCT_VOLUME,
    REGION_HOUR_SALES,
)
from tillstream.plans.inputs import (
    CURRENT_WRITES_CTE,
    REQUEST_KEYS_CTE,
    TOPIC_ORDERS_CTE,
    floored_ms_sql,
    read_service_requests,
    read_topic_orders,
)
from tillstream.sources.scratch import resolve_job_folder
from tillstream.sources.tables import read_table
from tillstream.streaming.requests import RequestReplies
from tillstream.streaming.service import OrderService
from tillstream.streaming.totals import DailyTotals

_ORDERS_AND_KEYS_CTE = f"""{TOPIC_ORDERS_CTE}, {REQUEST_KEYS_CTE},
daily AS (SELECT day_key, sum(price) AS sales, count(*) AS orders FROM topic_orders GROUP BY ALL)"""


def explode_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode requests for all services into one row per requested key."""
    keys = lookups.explode_request_keys(read_table(spark, data_dir, "lookup_requests"))
    return keys.select("request_id", "key_pos", "service", "request_key")


EXPLODE_REQUEST_KEYS_SQL = f"""
WITH {REQUEST_KEYS_CTE}
SELECT request_id, key_pos, service, request_key FROM request_keys"""


def lookup_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sales for each requested day, omitting unknown days and keeping duplicate keys."""
    daily = totals.daily_totals(read_topic_orders(spark, data_dir))
    return lookups.lookup_days(
        read_service_requests(spark, data_dir, DAY_SALES), daily, "sales"
    )


LOOKUP_DAILY_SALES_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE}
SELECT request_id, key_pos, day_key, sales
FROM request_keys JOIN daily ON request_key = day_key WHERE service = 'day_sales'"""


def lookup_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order count for each requested day, omitting unknown days."""
    daily = totals.daily_totals(read_topic_orders(spark, data_dir))
    return lookups.lookup_days(
        read_service_requests(spark, data_dir, DAY_ORDERS), daily, "orders"
    )


LOOKUP_DAILY_ORDERS_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE}
SELECT request_id, key_pos, day_key, orders
FROM request_keys JOIN daily ON request_key = day_key WHERE service = 'day_orders'"""


def order_service_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Stream orders into the daily totals store, then serve every daily request from it.

    ``tillstream run`` is the entry point for both local and cluster runs. It forwards the run's
    ``name``, ``data_dir`` and ``output_dir``.
    """
    job = DailyTotals(spark, resolve_job_folder(spark, output_dir))
    job.drain(data_dir, name)
    return lookups.build_daily_replies(
        read_table(spark, data_dir, "lookup_requests"), job.result()
    )


ORDER_SERVICE_REPLIES_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE},
found AS (
  SELECT request_id, key_pos,
    '["' || day_key || '",' || if(service = 'day_sales', sales::TEXT, orders::TEXT) || ']' AS pair
  FROM request_keys JOIN daily ON request_key = day_key)
SELECT request_id, service, len(pieces)::INT AS keys_asked, count(pair)::INT AS keys_found,
  '[' || coalesce(string_agg(pair, ',' ORDER BY key_pos), '') || ']' AS reply
FROM requests LEFT JOIN found USING (request_id)
WHERE service IN ('day_sales', 'day_orders') GROUP BY request_id, service, pieces"""


def lookup_region_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sales for each requested region-hour key, returning null for keys without orders."""
    region_totals = totals.region_hour_totals(read_topic_orders(spark, data_dir))
    return lookups.lookup_region_hours(
        read_service_requests(spark, data_dir, REGION_HOUR_SALES), region_totals
    )


LOOKUP_REGION_HOUR_SALES_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE}
SELECT request_id, key_pos, request_key AS region_hour_key, sum(price) AS sales
FROM request_keys LEFT JOIN topic_orders ON request_key = region_hour_key
WHERE service = 'region_hour_sales' GROUP BY request_id, key_pos, request_key"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop misses from the region-hour lookup results, for callers that only need matched keys."""
    return lookups.drop_missing(lookup_region_hour_sales(spark, data_dir), "sales")


DROP_MISSING_SQL = (
    f"SELECT * FROM ({LOOKUP_REGION_HOUR_SALES_SQL}) WHERE sales IS NOT NULL"
)


def lookup_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested product's volume in the latest complete window as of the request.

    Windows are one minute long and slide every 20 seconds. Unsold and unknown products have
    volume 0.
    """
    requests = read_service_requests(spark, data_dir, PRODUCT_VOLUME)
    windows = lookups.resolve_request_windows(requests)
    window_volumes = volumes.compute_volume_for_windows(
        read_topic_orders(spark, data_dir), windows
    )
    return lookups.lookup_volumes(requests, window_volumes)


LOOKUP_PRODUCT_VOLUME_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE},
asked AS (
  SELECT *, {floored_ms_sql("requested_at", 20_000)} AS end_ms
  FROM request_keys WHERE service = 'product_volume')
SELECT request_id, key_pos, request_key AS product_name, epoch_ms(end_ms) AS window_end,
  count(ts_ms) AS volume
FROM asked LEFT JOIN topic_orders
  ON request_key = product_name AND ts_ms >= end_ms - 60000 AND ts_ms < end_ms
GROUP BY request_id, key_pos, request_key, end_ms"""


def order_service_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate all three stores in one pass over the topic, then serve every service from them."""
    service = OrderService(spark, resolve_job_folder(spark, output_dir))
    service.drain(data_dir)
    return service.answer(read_table(spark, data_dir, "lookup_requests"))


ORDER_SERVICE_ANSWERS_SQL = f"""
SELECT request_id, key_pos, 'day_sales' AS service, day_key AS request_key, sales, NULL AS orders
FROM ({LOOKUP_DAILY_SALES_SQL})
UNION ALL SELECT request_id, key_pos, 'day_orders', day_key, NULL, orders
FROM ({LOOKUP_DAILY_ORDERS_SQL})
UNION ALL SELECT request_id, key_pos, 'region_hour_sales', region_hour_key, sales, NULL
FROM ({LOOKUP_REGION_HOUR_SALES_SQL})
UNION ALL SELECT request_id, key_pos, 'product_volume', product_name, NULL, volume
FROM ({LOOKUP_PRODUCT_VOLUME_SQL})"""


def lookup_daily_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested day's totals as of the request time.

    Only orders received by that time are counted, which reproduces a polling client's responses.
    """
    requests = read_service_requests(spark, data_dir, DAY_SALES, DAY_ORDERS)
    return lookups.lookup_days_as_of(requests, read_topic_orders(spark, data_dir))


LOOKUP_DAILY_TOTALS_AS_OF_SQL = f"""
WITH {_ORDERS_AND_KEYS_CTE},
seen AS (
  SELECT DISTINCT day_key, received_at, sum(price) OVER w AS sales, count(*) OVER w AS orders
  FROM topic_orders WINDOW w AS (PARTITION BY day_key ORDER BY received_at))
SELECT request_id, key_pos, day_key, sales, orders
FROM request_keys ASOF JOIN seen ON request_key = day_key AND requested_at >= received_at
WHERE service IN ('day_sales', 'day_orders')"""


def request_stream_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the stream of sales requests from the versioned store, and return the reply table."""
    writes = read_table(spark, data_dir, "stored_totals")
    return RequestReplies.over_table(spark, data_dir, output_dir, writes=writes)


REQUEST_STREAM_LOOKUP_SQL = f"""
WITH {REQUEST_KEYS_CTE}, {CURRENT_WRITES_CTE}
SELECT request_id, key_pos, service, request_key, amount, batch_id
FROM request_keys LEFT JOIN current_writes ON store_name = service AND total_key = request_key
WHERE service = 'region_hour_sales' OR (service = 'day_sales' AND amount IS NOT NULL)"""
