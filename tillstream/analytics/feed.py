"""Order feed metrics: arrival delays, duplicates, restatements, partition load and lookup hits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    day_key,
    floor_to_interval,
    hour_key,
)
from tillstream.functions.keys import parse_key_suffix
from tillstream.functions.lines import ORDER_FIELDS
from tillstream.functions.money import total, sum_if
from tillstream.operators import lookups
from tillstream.operators.parsing import add_day_key, add_region_hour_key

# Sentinel partition number for unroutable messages in the load report.
UNROUTED_PARTITION = -1


def compute_duplicate_impact(orders: DataFrame) -> DataFrame:
    """Compute daily totals and the contribution of duplicate orders, matched on all seven fields."""
    order_counts = orders.groupBy(*ORDER_FIELDS).agg(F.count("*").alias("copies"))
    return (
        add_day_key(order_counts)
        .groupBy("day_key")
        .agg(
            F.sum("copies").alias("orders"),
            total("price * copies").alias("sales"),
            F.expr("sum(copies - 1)").alias("repeat_orders"),
            total("price * (copies - 1)").alias("repeat_sales"),
            F.max("copies").alias("most_copies"),
        )
    )


def compute_arrival_delay_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_threshold_ms: int = MINUTE_MS,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of order-to-arrival delay for each arrival hour.

    Uses a cumulative count over distinct delays, because Spark's exact percentile would hold
    all of an hour's delays in the memory of a single task.
    """
    delay = F.col("delay_ms")
    frequency = F.col("tied")
    delay_counts = orders.groupBy(
        floor_to_interval("unix_millis(received_at)", HOUR_MS).alias("hour_ms"),
        F.expr("unix_millis(received_at) - ts_ms").alias("delay_ms"),
    ).agg(F.count("*").alias("tied"))
    cumulative_counts = add_running_aggregates(
        delay_counts, ["hour_ms"], ["delay_ms"], F.sum, {"position": "tied"}
    )
    hourly_counts = cumulative_counts.groupBy("hour_ms").agg(
        F.sum(frequency).alias("orders")
    )

    def compute_percentile(p: int) -> Column:
        meets_rank = F.col("position") * 100 >= F.col("orders") * p
        return F.min(F.when(meets_rank, delay)).alias(f"p{p}_ms")

    delay_stats = (
        lookup_join(cumulative_counts, hourly_counts, ["hour_ms"])
        .groupBy("hour_ms", "orders")
        .agg(
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("early_orders"),
            F.sum(F.when(delay > late_threshold_ms, frequency).otherwise(0)).alias(
                "late_orders"
            ),
            *map(compute_percentile, percentiles),
            F.max(delay).alias("max_ms"),
        )
    )
    return delay_stats.select(
        hour_key("hour_ms").alias("arrival_hour"), *delay_stats.columns[1:]
    )


def late_order_restatements(orders: DataFrame) -> DataFrame:
    """Return hourly city totals restated by orders that arrived after the hour closed."""
    is_late = (
        F.unix_millis("received_at") >= floor_to_interval("ts_ms", HOUR_MS) + HOUR_MS
    )
    return (
        add_region_hour_key(orders)
        .withColumn("late", is_late)
        .groupBy("region_hour_key")
        .agg(
            sum_if("NOT late", "price").alias("sales_at_close"),
            F.count_if("late").alias("late_orders"),
            sum_if("late", "price").alias("late_sales"),
            total("price").alias("final_sales"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("late_orders") > 0)
    )


def compute_partition_load(
    messages: DataFrame, partition_counts: Sequence[int] = (4, 12, 48)
) -> DataFrame:
    """Simulate key-suffix routing and report each partition's load and most frequent key.

    Messages are pre-aggregated by key, then by suffix, before being routed once per partition count.
    """
    load_by_key = messages.groupBy("msg_key").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).alias("line_bytes"),
    )
    # The minimum of this struct is the most frequent key, with ties broken by code point order.
    sort_key = F.expr(
        "if(msg_key IS NULL, NULL, struct(-messages AS negated, msg_key))"
    )
    load_aggs = [
        F.sum("messages").alias("messages"),
        F.sum("line_bytes").alias("line_bytes"),
        F.min("top").alias("top"),
    ]
    partition_id = F.coalesce(
        F.pmod("suffix", "partition_count"), F.lit(UNROUTED_PARTITION)
    )
    load_by_partition = (
        load_by_key.withColumn("top", sort_key)
        .groupBy(parse_key_suffix("msg_key").alias("suffix"))
        .agg(*load_aggs)
        .withColumn("partition_count", F.explode(F.lit(list(partition_counts))))
        .groupBy("partition_count", partition_id.alias("partition_no"))
        .agg(*load_aggs)
    )
    total_messages = F.sum("messages").over(Window.partitionBy("partition_count"))
    return load_by_partition.select(
        "partition_count",
        "partition_no",
        "messages",
        "line_bytes",
        (F.col("messages") / total_messages).alias("share"),
        F.col("top.msg_key").alias("top_key"),
        F.coalesce(-F.col("top.negated"), F.lit(0)).alias("top_key_messages"),
    )


def compute_lookup_hit_rates(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Count lookup hits, keys requested before they arrived, and unknown keys by service and day."""
    lookup_keys = F.array(
        F.struct(F.lit(False).alias("regional"), F.col("day_key").alias("request_key")),
        F.struct(
            F.lit(True).alias("regional"), F.col("region_hour_key").alias("request_key")
        ),
    )
    first_seen = (
        add_region_hour_key(add_day_key(orders))
        .select(F.inline(lookup_keys), "received_at")
        .groupBy("regional", "request_key")
        .agg(F.min("received_at").alias("first_received_at"))
    )
    services = (lookups.DAY_SALES, lookups.DAY_ORDERS, lookups.REGION_HOUR_SALES)
    requested_keys = lookups.explode_request_keys(
        lookups.filter_by_service(requests, *services), keep_empty=True
    ).withColumn("regional", F.col("service") == lookups.REGION_HOUR_SALES)

    is_empty_request = F.isnull("key_pos")
    first_received = F.col("first_received_at")
    return (
        lookup_join(requested_keys, first_seen, ["regional", "request_key"], "left")
        .groupBy("service", day_key("unix_millis(requested_at)").alias("request_day"))
        .agg(
            F.count_if(is_empty_request | (F.col("key_pos") == 0)).alias("requests"),
            F.count_if(is_empty_request).alias("empty_requests"),
            F.count_if(first_received <= F.col("requested_at")).alias("hits"),
            F.count_if(first_received > F.col("requested_at")).alias("too_early"),
            F.count_if(~is_empty_request & first_received.isNull()).alias(
                "unknown_keys"
            ),
        )
    )
