"""Jobs that compute product sales volume over one-minute windows that slide every 20 seconds."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import volumes
from tillstream.plans.inputs import TOPIC_ORDERS_CTE, read_topic_orders
from tillstream.streaming.volumes import (
    BestSellers,
    FinalVolumes,
    Leaderboard,
    OnTimeVolumes,
    ProductVolumes,
    SurgeAlerts,
)

_VOLUMES_CTE = f"""{TOPIC_ORDERS_CTE},
placed AS (SELECT *, (ts_ms // 20000 - unnest([0, 1, 2])) * 20000 AS start_ms FROM topic_orders),
volumes AS (SELECT start_ms, product_name, count(*) AS volume FROM placed GROUP BY ALL)"""


def sliding_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's volume for every window in which it sold, in a single batch pass."""
    return volumes.sliding_product_volume(read_topic_orders(spark, data_dir))


SLIDING_PRODUCT_VOLUME_SQL = f"""
WITH {_VOLUMES_CTE}
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end,
  product_name, volume
FROM volumes"""


def sliding_product_volume_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return a table of product volumes, including arbitrarily late orders."""
    return ProductVolumes.over_table(spark, data_dir, output_dir)


SLIDING_PRODUCT_VOLUME_STREAM_SQL = SLIDING_PRODUCT_VOLUME_SQL


def on_time_product_volume_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain product volumes with a one-minute grace period after each window ends.

    An order is counted in each of its three windows that was still open when it was received. If
    any had already closed, the order is also written to the ``late`` table.
    """
    return OnTimeVolumes.over_table(spark, data_dir, output_dir)


ON_TIME_PRODUCT_VOLUME_STREAM_SQL = f"""
WITH {_VOLUMES_CTE}
SELECT epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end,
  product_name, count(*) AS volume
FROM placed WHERE epoch_us(received_at) < (start_ms + 120000) * 1000 GROUP BY ALL"""


def final_product_volume_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each window's on-time volumes, marked final once the feed passes its grace period."""
    return FinalVolumes.over_table(spark, data_dir, output_dir)


FINAL_PRODUCT_VOLUME_STREAM_SQL = f"""
SELECT *, epoch_us(window_end) + 60000000 <= (
  WITH {TOPIC_ORDERS_CTE} SELECT max(epoch_us(received_at)) FROM topic_orders) AS is_final
FROM ({ON_TIME_PRODUCT_VOLUME_STREAM_SQL})"""


def top_products_per_window_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return a leaderboard of the top three products by volume in each window."""
    return Leaderboard.over_table(spark, data_dir, output_dir)


TOP_PRODUCTS_PER_WINDOW_STREAM_SQL = f"""
WITH {_VOLUMES_CTE}
SELECT epoch_ms(start_ms) AS window_start,
  (row_number() OVER (PARTITION BY start_ms ORDER BY volume DESC, product_name))::INT AS rank_no,
  product_name, volume, (sum(volume) OVER (PARTITION BY start_ms))::BIGINT AS window_volume
FROM volumes QUALIFY rank_no <= 3"""


def product_surge_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a product's volume is at least 5 and at least triple the previous minute's.

    This detects flash sales. An alert is retracted if late orders raise the previous minute's
    volume so that the threshold is no longer met.
    """
    return SurgeAlerts.over_table(spark, data_dir, output_dir)


PRODUCT_SURGE_ALERTS_STREAM_SQL = f"""
WITH {_VOLUMES_CTE}
SELECT epoch_ms(v.start_ms) AS window_start, v.product_name, v.volume,
  coalesce(p.volume, 0) AS previous_volume
FROM volumes v
LEFT JOIN volumes p ON p.product_name = v.product_name AND p.start_ms = v.start_ms - 60000
WHERE v.volume >= 5 AND v.volume >= 3 * coalesce(p.volume, 0)"""


def approx_best_sellers_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track products with at least 1% of a day's orders and estimate their volumes.

    The state per day has a fixed size. Products with a share below 0.5% are never reported.
    """
    return BestSellers.over_table(spark, data_dir, output_dir)
