"""Jobs that report sales by region and by time of day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import periods, regions
from tillstream.models.city_profiles import cluster_cities
from tillstream.models.forecast import forecast_orders
from tillstream.plans.inputs import (
    HISTORY_ORDERS_CTE,
    MODEL_CUTOFF,
    TOPIC_ORDERS_CTE,
    floored_ms_sql,
    read_history_orders,
    read_topic_orders,
)
from tillstream.sources.tables import read_table


def intraday_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's running sales by minute, alongside the previous day's at the same time."""
    return periods.intraday_running_sales(read_topic_orders(spark, data_dir))


INTRADAY_RUNNING_SALES_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
minutes AS (
  SELECT minute_key, ts_ms // 86400000 AS day_no, ts_ms // 60000 AS minute_no,
    sum(price) AS sales, count(*) AS orders
  FROM topic_orders GROUP BY ALL),
so_far AS (
  SELECT *, sum(sales) OVER w AS running_sales, (sum(orders) OVER w)::BIGINT AS running_orders
  FROM minutes WINDOW w AS (PARTITION BY day_no ORDER BY minute_no))
SELECT t.minute_key, t.sales, t.orders, t.running_sales, t.running_orders,
  coalesce(y.running_sales, 0) AS yesterday_sales
FROM so_far t
ASOF LEFT JOIN so_far y ON t.day_no - 1 = y.day_no AND t.minute_no - 1440 >= y.minute_no"""


def local_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by local day and hour in the UTC, Shanghai and New York time zones."""
    return periods.compute_local_time_totals(read_history_orders(spark, data_dir))


LOCAL_TIME_TOTALS_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
zoned AS (
  SELECT ts_ms, price, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS zone_name
  FROM history_orders),
hours AS (
  SELECT zone_name,
    strftime(timezone(zone_name, timezone('UTC', epoch_ms(ts_ms))), '%Y%m%d%H') AS hour_key,
    sum(price) AS sales, count(*) AS orders
  FROM zoned GROUP BY ALL)
SELECT zone_name, hour_key, hour_key[:8] AS day_key, sales, orders,
  sum(sales) OVER (PARTITION BY zone_name, hour_key[:8]) AS day_sales
FROM hours"""


def region_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily sales, orders and distinct consumers by city, province, country and overall."""
    return regions.compute_sales_rollup(read_history_orders(spark, data_dir))


REGION_SALES_ROLLUP_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
levels AS (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM history_orders)
SELECT day_key, ['all', 'country', 'province', 'city'][depth + 1] AS region_level,
  if(depth >= 1, coalesce(country, ''), '') AS country,
  if(depth >= 2, coalesce(province, ''), '') AS province,
  if(depth >= 3, coalesce(city, ''), '') AS city,
  sum(price) AS sales, count(*) AS orders, count(DISTINCT consumer) AS consumers
FROM levels GROUP BY 1, 2, 3, 4, 5"""


def region_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series for each served province, with a trailing 24-hour total.

    Hours without orders are zero-filled so that charts and averages do not skip them. The series
    spans the topic's first to last arrival.
    """
    provinces = regions.get_distinct_provinces(
        read_table(spark, data_dir, "address_book")
    )
    time_range = regions.get_arrival_time_range(
        read_table(spark, data_dir, "order_messages")
    )
    return regions.build_hourly_series(
        read_topic_orders(spark, data_dir), provinces, time_range
    )


REGION_HOUR_SERIES_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
provinces AS (
  SELECT DISTINCT split_part(address, ',', 1) AS country, split_part(address, ',', 2) AS province
  FROM address_book WHERE contains(address, ',')),
arrivals AS (
  SELECT {floored_ms_sql("received_at", 3_600_000)} // 3600000 AS hour_no FROM order_messages),
grid AS (
  SELECT *, unnest((SELECT range(min(hour_no), max(hour_no) + 1) FROM arrivals)) AS hour_no
  FROM provinces)
SELECT g.country, g.province, strftime(epoch_ms(hour_no * 3600000), '%Y%m%d%H') AS hour_key,
  coalesce(sum(price) FILTER (ts_ms // 3600000 = hour_no), 0) AS sales,
  count(*) FILTER (ts_ms // 3600000 = hour_no) AS orders, coalesce(sum(price), 0) AS sales_24h
FROM grid g LEFT JOIN topic_orders o ON o.country = g.country AND o.province = g.province
  AND ts_ms // 3600000 BETWEEN hour_no - 23 AND hour_no
GROUP BY g.country, g.province, hour_no"""


def top_cities_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by sales for each country and hour."""
    return regions.top_cities_per_hour(read_history_orders(spark, data_dir))


TOP_CITIES_PER_HOUR_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
cities AS (
  SELECT country, hour_key, province, city, sum(price) AS sales, count(*) AS orders
  FROM history_orders WHERE country || province || city IS NOT NULL GROUP BY ALL)
SELECT country, hour_key,
  (row_number() OVER (PARTITION BY country, hour_key ORDER BY sales DESC, province, city))::INT
    AS rank_no,
  province, city, sales, orders, sum(sales) OVER (PARTITION BY country, hour_key) AS country_sales
FROM cities QUALIFY rank_no <= 3"""


def region_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a province's order count is at least three times its hour-of-day median."""
    return regions.detect_hourly_spikes(read_history_orders(spark, data_dir))


REGION_HOUR_SPIKES_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
hours AS (
  SELECT country, province, hour_key, count(*) AS orders, sum(price) AS sales
  FROM history_orders WHERE country || province IS NOT NULL GROUP BY ALL)
SELECT country, province, hour_key, orders,
  list_sort(list(orders) OVER w)[(count(*) OVER w + 1) // 2] AS usual_orders, sales
FROM hours WINDOW w AS (PARTITION BY country, province, hour_key[9:])
QUALIFY orders >= 3 * usual_orders"""


def approx_rolling_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct consumers for each country, per day and over the trailing week.

    The standard error is below 1%, and estimates are unaffected by duplicates or row order.
    """
    return regions.estimate_rolling_consumers(read_history_orders(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each province."""
    return regions.estimate_price_quantiles(read_history_orders(spark, data_dir))


def forecast_province_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Forecast each province's daily orders for two weeks from ``as_of``, alongside actuals.

    The model trains only on orders before ``as_of``. ``baseline_orders`` is a seasonal naive
    baseline that repeats the last week before the cutoff.
    """
    return forecast_orders(read_history_orders(spark, data_dir), as_of)


def cluster_city_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into six clusters by their hour-of-day order distribution."""
    return cluster_cities(read_history_orders(spark, data_dir))
