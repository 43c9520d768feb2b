"""Jobs that aggregate sales by day and by city and hour."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import totals
from tillstream.operators.deliveries import IdempotentTotals
from tillstream.operators.parsing import add_day_key, add_region_hour_key
from tillstream.plans.inputs import (
    TOPIC_ORDERS_CTE,
    parsed_lines_sql,
    read_topic_orders,
)
from tillstream.sources.scratch import resolve_job_folder
from tillstream.sources.tables import read_table
from tillstream.streaming.totals import DailyChangelog, DailyTotals, RegionHourTotals


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and order counts per UTC day in a single pass over the raw lines."""
    return totals.daily_totals(read_topic_orders(spark, data_dir))


DAILY_TOTALS_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT day_key, sum(price) AS sales, count(*) AS orders FROM topic_orders GROUP BY day_key"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per UTC day."""
    return daily_totals(spark, data_dir).select("day_key", "sales")


DAILY_SALES_SQL = f"SELECT day_key, sales FROM ({DAILY_TOTALS_SQL})"


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per UTC day."""
    return daily_totals(spark, data_dir).select("day_key", "orders")


DAILY_ORDERS_SQL = f"SELECT day_key, orders FROM ({DAILY_TOTALS_SQL})"


def daily_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of daily sales and order counts and return its current values.

    There is no watermark: a late order always updates the day on which it was placed. Malformed
    lines are written to a quarantine table.
    """
    return DailyTotals.over_table(spark, data_dir, output_dir).select(
        "day_key", "sales", "orders"
    )


DAILY_TOTALS_STREAM_SQL = DAILY_TOTALS_SQL


def totals_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each day's totals after every micro-batch that updated that day."""
    return DailyChangelog.over_table(spark, data_dir, output_dir)


def persist_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a streaming daily aggregate's updates to a durable table and return its values."""
    job = DailyChangelog(spark, resolve_job_folder(spark, output_dir))
    job.drain(data_dir)
    return job.totals.rows()


PERSIST_TOTALS_SQL = DAILY_TOTALS_SQL


def batch_daily_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and order counts per source batch and day."""
    return totals.compute_batch_subtotals(
        add_day_key(read_topic_orders(spark, data_dir)), "day_key"
    )


BATCH_DAILY_SUBTOTALS_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT batch_id, day_key, sum(price) AS sales, count(*) AS orders FROM topic_orders GROUP BY ALL"""


def daily_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's running totals after every source batch that updated that day.

    A replica that applies the rows in batch order reaches the final totals and can validate each
    update against ``previous_sales``.
    """
    changelog_df = totals.build_changelog(
        batch_daily_subtotals(spark, data_dir), "day_key"
    )
    return changelog_df.drop("previous_batch_id")


DAILY_TOTALS_CHANGELOG_SQL = f"""
WITH changes AS (
  SELECT batch_id, day_key, sum(sales) OVER w AS sales, (sum(orders) OVER w)::BIGINT AS orders
  FROM ({BATCH_DAILY_SUBTOTALS_SQL}) WINDOW w AS (PARTITION BY day_key ORDER BY batch_id))
SELECT *, lag(sales) OVER (PARTITION BY day_key ORDER BY batch_id) AS previous_sales FROM changes"""


def region_hour_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of sales and order counts per city and hour and return its values.

    Each stored row also records its batch number and previous values. There is no watermark, so
    late orders are always counted.
    """
    return RegionHourTotals.over_table(spark, data_dir, output_dir)


REGION_HOUR_TOTALS_STREAM_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT region_hour_key, sum(price) AS sales, count(*) AS orders FROM topic_orders GROUP BY ALL"""


def region_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per city and UTC hour."""
    totals_df = totals.region_hour_totals(read_topic_orders(spark, data_dir))
    return totals_df.select("region_hour_key", "sales")


REGION_HOUR_SALES_SQL = (
    f"SELECT region_hour_key, sales FROM ({REGION_HOUR_TOTALS_STREAM_SQL})"
)


def region_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per city and UTC hour."""
    totals_df = totals.region_hour_totals(read_topic_orders(spark, data_dir))
    return totals_df.select("region_hour_key", "orders")


REGION_HOUR_ORDERS_SQL = (
    f"SELECT region_hour_key, orders FROM ({REGION_HOUR_TOTALS_STREAM_SQL})"
)


def region_hour_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-hour key's running sales after every source batch that updated it."""
    orders_df = add_region_hour_key(read_topic_orders(spark, data_dir))
    subtotals_df = totals.compute_batch_subtotals(orders_df, "region_hour_key")
    return totals.build_changelog(subtotals_df, "region_hour_key").drop("orders")


REGION_HOUR_CHANGELOG_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
changes AS (
  SELECT DISTINCT batch_id, region_hour_key,
    sum(price) OVER (PARTITION BY region_hour_key ORDER BY batch_id) AS sales
  FROM topic_orders)
SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(sales) OVER w AS previous_sales
FROM changes WINDOW w AS (PARTITION BY region_hour_key ORDER BY batch_id)"""


def replay_safe_region_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute city-hour totals from the delivery log, using only each batch's last attempt.

    A retry may contain different messages from the previous attempt, so it replaces that attempt
    instead of being skipped. ``previous_sales`` is the total before the key's last batch.
    """
    store = IdempotentTotals(spark, resolve_job_folder(spark, output_dir))
    store.apply(read_table(spark, data_dir, "batch_deliveries"))
    return store.result()


REPLAY_SAFE_REGION_TOTALS_SQL = f"""
WITH final_attempts AS (
  SELECT DISTINCT * FROM batch_deliveries
  QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)),
{parsed_lines_sql("final_attempts")}
SELECT region_hour_key, sum(price) AS sales, count(*) AS orders, last_batch_id,
  sum(price) FILTER (batch_id < last_batch_id) AS previous_sales
FROM (SELECT *, max(batch_id) OVER (PARTITION BY region_hour_key) AS last_batch_id
      FROM topic_orders)
GROUP BY region_hour_key, last_batch_id"""
