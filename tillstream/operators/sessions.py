"""Sessionize each consumer's orders. A session ends when inactivity exceeds the session gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE_MS, floor_to_interval
from tillstream.functions.money import sales_and_orders_aggs, total

SESSION_GAP_MS = 30 * MINUTE_MS


def aggregate_activity_slots(
    orders: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate each non-anonymous consumer's orders into fixed time slots of ``gap_ms``.

    A slot cannot span two sessions, so pre-aggregating preserves session boundaries. Slots can be
    merged in any order, and reduce even a hot key such as a shared account to a few rows per day.
    """
    return (
        orders.filter(F.col("consumer") != "")
        .groupBy("consumer", floor_to_interval("ts_ms", gap_ms).alias("slot_ms"))
        .agg(
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            *sales_and_orders_aggs(),
        )
    )


def merge_slots_into_sessions(
    slots: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge slots into sessions. Inactivity of exactly ``gap_ms`` does not end a session."""
    consumer_window = Window.partitionBy("consumer").orderBy("slot_ms")
    idle_ms = F.col("first_ts_ms") - F.lag("last_ts_ms").over(consumer_window)
    return (
        slots.withColumn(
            "opens", F.when(idle_ms.isNull() | (idle_ms > gap_ms), F.col("first_ts_ms"))
        )
        .withColumn("first_ts_ms", F.max("opens").over(consumer_window))
        .groupBy("consumer", "first_ts_ms")
        .agg(
            F.max("last_ts_ms").alias("last_ts_ms"),
            F.sum("orders").alias("orders"),
            total("sales").alias("sales"),
        )
    )
