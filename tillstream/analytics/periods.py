"""Time-based sales reports: intraday running totals and hourly totals by time zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, floor_to_interval
from tillstream.functions.money import (
    TOTAL_TYPE,
    coalesce_to_zero,
    sales_and_orders_aggs,
    total,
)

REPORTING_ZONES = ("UTC", "Asia/Shanghai", "America/New_York")


def intraday_running_sales(orders: DataFrame) -> DataFrame:
    """Compute sales per UTC minute, with running totals for the current and previous day.

    Each minute is also copied to the next day and sorted before that day's matching minute. One
    window with at most two rows per minute then yields both running sums without a join.
    """
    minute = floor_to_interval("ts_ms", MINUTE_MS).alias("minute_ms")
    minute_totals = orders.groupBy(minute).agg(*sales_and_orders_aggs())
    exploded_totals = minute_totals.withColumn(
        "days_ago", F.explode(F.lit([0, 1]))
    ).withColumn("minute_ms", F.col("minute_ms") + F.col("days_ago") * DAY_MS)
    running_window = Window.partitionBy(floor_to_interval("minute_ms", DAY_MS)).orderBy(
        "minute_ms", F.desc("days_ago")
    )
    is_today = F.col("days_ago") == 0
    return (
        exploded_totals.select(
            clock.minute_key("minute_ms").alias("minute_key"),
            "sales",
            "orders",
            coalesce_to_zero(
                F.sum(F.when(is_today, F.col("sales"))).over(running_window)
            ).alias("running_sales"),
            F.sum(F.when(is_today, F.col("orders")))
            .over(running_window)
            .alias("running_orders"),
            coalesce_to_zero(
                F.sum(F.when(~is_today, F.col("sales"))).over(running_window)
            ).alias("yesterday_sales"),
            "days_ago",
        )
        .filter(is_today)
        .drop("days_ago")
    )


def compute_local_time_totals(
    orders: DataFrame, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Compute totals by local hour in each time zone, along with the local day's total sales.

    Orders are aggregated once, grouped by the local hours of all zones, so only the aggregates are
    exploded per zone. When daylight saving time ends, both occurrences of the hour share a row.
    """
    local_hours = [
        floor_to_interval("ts_ms", HOUR_MS, zone).alias(f"hour_{index}")
        for index, zone in enumerate(zones)
    ]
    zone_hours = F.array(
        *(
            F.struct(
                F.lit(zone).alias("zone_name"), F.col(f"hour_{index}").alias("hour_ms")
            )
            for index, zone in enumerate(zones)
        )
    )
    hourly_totals = (
        orders.groupBy(*local_hours)
        .agg(*sales_and_orders_aggs())
        .select(F.inline(zone_hours), "sales", "orders")
        .groupBy("zone_name", "hour_ms")
        .agg(total("sales").alias("sales"), F.sum("orders").alias("orders"))
    )
    local_day_window = Window.partitionBy(
        "zone_name", floor_to_interval("hour_ms", DAY_MS)
    )
    return hourly_totals.select(
        "zone_name",
        clock.hour_key("hour_ms").alias("hour_key"),
        clock.day_key("hour_ms").alias("day_key"),
        "sales",
        "orders",
        F.sum("sales").over(local_day_window).cast(TOTAL_TYPE).alias("day_sales"),
    )
