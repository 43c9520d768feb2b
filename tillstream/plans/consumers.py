"""Consumer analytics jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import consumers
from tillstream.models import repeat_purchase
from tillstream.plans.inputs import (
    HISTORY_ORDERS_CTE,
    MODEL_CUTOFF,
    TOPIC_ORDERS_CTE,
    read_history_orders,
)
from tillstream.streaming.sessions import ConsumerSessions


def consumer_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each consumer's streamed orders with a 30-minute inactivity gap.

    The output includes open sessions, and a late order may merge two sessions.
    """
    return ConsumerSessions.over_table(spark, data_dir, output_dir)


CONSUMER_SESSIONS_STREAM_SQL = f"""
WITH {TOPIC_ORDERS_CTE},
paused AS (
  SELECT consumer, ts_ms, price,
    ts_ms - lag(ts_ms) OVER (PARTITION BY consumer ORDER BY ts_ms) AS pause
  FROM topic_orders WHERE consumer <> ''),
numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY consumer ORDER BY ts_ms) AS visit
  FROM paused)
SELECT consumer, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) AS orders,
  sum(price) AS sales
FROM numbered GROUP BY consumer, visit"""


def consumer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each consumer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the consumer's quintile. The shared ``guest`` account is excluded.
    """
    return consumers.compute_rfm_scores(read_history_orders(spark, data_dir))


CONSUMER_VALUE_SCORES_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
consumers AS (
  SELECT consumer, max(ts_ms) AS last_ts_ms, count(*) AS orders, sum(price) AS sales
  FROM history_orders WHERE consumer NOT IN ('', 'guest') GROUP BY consumer)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY last_ts_ms) - 1) // count(*) OVER ())::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS spend_score
FROM consumers"""


def consumer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for consumer cohorts, grouped by week of first order."""
    return consumers.compute_cohort_retention(read_history_orders(spark, data_dir))


CONSUMER_COHORT_RETENTION_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
weeks AS (
  SELECT consumer, price, date_trunc('week', epoch_ms(ts_ms))::DATE AS monday,
    min(monday) OVER (PARTITION BY consumer) AS cohort
  FROM history_orders WHERE consumer NOT IN ('', 'guest')),
sizes AS (SELECT cohort, count(DISTINCT consumer) AS cohort_size FROM weeks GROUP BY cohort)
SELECT strftime(cohort, '%Y%m%d') AS cohort_week, ((monday - cohort) // 7)::INT AS week_no,
  count(DISTINCT consumer) AS consumers, sum(price) AS sales, cohort_size,
  count(DISTINCT consumer) / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort) GROUP BY cohort, monday, cohort_size"""


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Return each consumer's probability of ordering in the two weeks after ``as_of``, and the outcome."""
    return repeat_purchase.predict_repeat_purchase(
        read_history_orders(spark, data_dir), as_of
    )
