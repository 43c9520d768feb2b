"""Sales totals by day and by city and hour, with per-batch subtotals and changelogs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import TOTAL_TYPE, sales_and_orders_aggs
from tillstream.operators.parsing import add_day_key, add_region_hour_key


def daily_totals(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Aggregate ``sales`` and ``orders`` by day in time zone ``zone``.

    Partial aggregation means the hot key (the current day) shuffles only one row per task.
    """
    return add_day_key(orders, zone).groupBy("day_key").agg(*sales_and_orders_aggs())


def compute_daily_product_totals(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Aggregate ``sales`` and ``orders`` by product and day in time zone ``zone``."""
    return (
        add_day_key(orders, zone)
        .groupBy("day_key", "product_name")
        .agg(*sales_and_orders_aggs())
    )


def region_hour_totals(orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Aggregate ``sales`` and ``orders`` by ``region_hour_key``, retaining ``hour_key``."""
    keyed = add_region_hour_key(orders, zone)
    return keyed.groupBy("region_hour_key", "hour_key").agg(*sales_and_orders_aggs())


def compute_batch_subtotals(orders: DataFrame, key_col: str) -> DataFrame:
    """Aggregate ``sales`` and ``orders`` by source batch and key."""
    return orders.groupBy("batch_id", key_col).agg(*sales_and_orders_aggs())


def build_changelog(subtotals: DataFrame, key_col: str) -> DataFrame:
    """Return each key's running totals after every batch that updated it, with the previous values.

    The window runs over subtotals, so a key has at most one row per source batch, regardless of
    its order count.
    """
    key_window = Window.partitionBy(key_col).orderBy("batch_id")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return subtotals.select(
        "batch_id",
        key_col,
        F.sum("sales").over(cumulative_window).cast(TOTAL_TYPE).alias("sales"),
        F.sum("orders").over(cumulative_window).alias("orders"),
        F.lag("batch_id").over(key_window).alias("previous_batch_id"),
        F.sum("sales").over(preceding_window).cast(TOTAL_TYPE).alias("previous_sales"),
    )
