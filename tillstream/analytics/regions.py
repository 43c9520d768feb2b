"""Regional sales. Windows run over hourly or daily aggregates, so the time range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.distributed.ranking import aggregate_top_n
from tillstream.functions.clock import (
    DAY_MS,
    HOUR_MS,
    day_key,
    floor_to_interval,
    hour_key,
    hour_of_day,
)
from tillstream.functions.keys import LOCATION_COLUMNS
from tillstream.functions.money import (
    PRICE_TYPE,
    coalesce_to_zero,
    sales_and_orders_aggs,
    total,
)
from tillstream.operators.publishing import split_address

PROVINCE_COLUMNS = ["country", "province"]

# 2^14 registers give a standard error of 0.8% in at most 8 KB per sketch.
_HLL_LG_CONFIG_K = 14
# This size gives the quantile sketch a rank error of about 0.03%.
_KLL_SKETCH_SIZE = 8192
# Each task builds one KLL sketch per province. Merging them is spread across this many tasks.
_KLL_MERGE_BUCKETS = 256


def compute_sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up daily sales, orders and distinct consumers by city, province, country and overall.

    Both null location names and rolled-up columns are filled with the empty string; use
    ``region_level`` to distinguish them.
    """
    levels = {
        "city": LOCATION_COLUMNS,
        "province": LOCATION_COLUMNS[:2],
        "country": LOCATION_COLUMNS[:1],
        "all": (),
    }
    level_index = sum(F.grouping(name).cast("int") for name in LOCATION_COLUMNS)
    rolled_up = (
        orders.fillna("", list(LOCATION_COLUMNS))
        .groupBy(
            floor_to_interval("ts_ms", DAY_MS).alias("day_ms"),
            *LOCATION_COLUMNS,
            "consumer",
        )
        .agg(*sales_and_orders_aggs())
        .groupingSets(
            [["day_ms", *columns] for columns in levels.values()],
            "day_ms",
            *LOCATION_COLUMNS,
        )
        .agg(
            F.get(F.lit(list(levels)), level_index).alias("region_level"),
            total("sales").alias("sales"),
            F.sum("orders").alias("orders"),
            F.count_distinct("consumer").alias("consumers"),
        )
    )
    return rolled_up.fillna("", list(LOCATION_COLUMNS)).select(
        day_key("day_ms").alias("day_key"),
        "region_level",
        *LOCATION_COLUMNS,
        "sales",
        "orders",
        "consumers",
    )


def get_distinct_provinces(address_book: DataFrame) -> DataFrame:
    """Return the distinct (country, province) pairs in the address book."""
    return split_address(address_book).select(*PROVINCE_COLUMNS).dropna().distinct()


def get_arrival_time_range(messages: DataFrame) -> DataFrame:
    """Return one row with the earliest (``first_ms``) and latest (``last_ms``) arrival times."""
    return messages.agg(
        F.unix_millis(F.min("received_at")).alias("first_ms"),
        F.unix_millis(F.max("received_at")).alias("last_ms"),
    )


def build_hourly_series(
    orders: DataFrame, provinces: DataFrame, time_range: DataFrame
) -> DataFrame:
    """Compute hourly and rolling 24-hour sales per province for every UTC hour in ``time_range``.

    An hourly grid is generated per province and merged with the actual totals using a window, so
    hours without orders are zero-filled.
    """
    bounds = time_range.select(F.struct("first_ms", "last_ms")).scalar()
    first_ms, last_ms = (
        floor_to_interval(f"span.{bound}_ms", HOUR_MS) for bound in ("first", "last")
    )
    hours = F.sequence(first_ms, last_ms, F.lit(HOUR_MS))
    hourly_grid = provinces.withColumn("span", bounds).select(
        *PROVINCE_COLUMNS,
        F.explode(hours).alias("hour_ms"),
        F.lit(True).alias("listed"),
    )
    hourly_totals = lookup_join(
        _aggregate_by_province_hour(orders), provinces, PROVINCE_COLUMNS, "left_semi"
    )

    province_window = Window.partitionBy(*PROVINCE_COLUMNS).orderBy("hour_ms")
    current_hour_window = province_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    rolling_24h_window = province_window.rangeBetween(
        HOUR_MS - DAY_MS, Window.currentRow
    )
    return (
        hourly_grid.unionByName(hourly_totals, allowMissingColumns=True)
        .select(
            *PROVINCE_COLUMNS,
            hour_key("hour_ms").alias("hour_key"),
            coalesce_to_zero(F.sum("sales").over(current_hour_window)).alias("sales"),
            F.coalesce(F.sum("orders").over(current_hour_window), F.lit(0)).alias(
                "orders"
            ),
            coalesce_to_zero(F.sum("sales").over(rolling_24h_window)).alias(
                "sales_24h"
            ),
            "listed",
        )
        .filter("listed")
        .drop("listed")
    )


def top_cities_per_hour(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top cities by sales per country and UTC hour, with the country's total sales."""
    ranked = aggregate_top_n(
        orders.dropna(subset=list(LOCATION_COLUMNS)).withColumn(
            "hour_ms", floor_to_interval("ts_ms", HOUR_MS)
        ),
        group=["country", "hour_ms"],
        member=["province", "city"],
        aggregates=sales_and_orders_aggs(),
        by="sales",
        n=top_n,
        totals={"country_sales": "sales"},
    )
    return ranked.select(
        "country",
        hour_key("hour_ms").alias("hour_key"),
        "rank_no",
        "province",
        "city",
        "sales",
        "orders",
        "country_sales",
    )


def detect_hourly_spikes(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Find hours with at least ``factor`` times the province's median orders for that hour of day.

    Hours without orders are excluded. For an even number of hours, the lower median is used.
    """
    hour_of_day_window = Window.partitionBy(*PROVINCE_COLUMNS, hour_of_day("hour_ms"))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY orders)")
    return (
        _aggregate_by_province_hour(orders.dropna(subset=PROVINCE_COLUMNS))
        .withColumn(
            "usual_orders", lower_median.over(hour_of_day_window).cast("bigint")
        )
        .filter(F.col("orders") >= factor * F.col("usual_orders"))
        .select(
            *PROVINCE_COLUMNS,
            hour_key("hour_ms").alias("hour_key"),
            "orders",
            "usual_orders",
            "sales",
        )
    )


def estimate_rolling_consumers(orders: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct consumers per country for each UTC day and the trailing ``window_days``.

    Orders are scanned once to build daily HyperLogLog sketches, which are merged over the window.
    """
    # Hash the name first: the sketch ignores empty strings, which count as a consumer here.
    sketch = F.hll_sketch_agg(F.xxhash64("consumer"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        orders.dropna(subset=["country", "consumer"])
        .groupBy("country", floor_to_interval("ts_ms", DAY_MS).alias("day_ms"))
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    )
    rolling_window = (
        Window.partitionBy("country")
        .orderBy("day_ms")
        .rangeBetween((1 - window_days) * DAY_MS, 0)
    )
    return daily_sketches.withColumn(
        "week_sketch", F.hll_union_agg("sketch").over(rolling_window)
    ).select(
        "country",
        day_key("day_ms").alias("day_key"),
        "orders",
        _estimate_distinct_count("sketch").alias("day_consumers"),
        _estimate_distinct_count("week_sketch").alias("week_consumers"),
    )


def estimate_price_quantiles(orders: DataFrame) -> DataFrame:
    """Compute each province's exact min and max price and approximate p50, p90 and p99.

    The KLL sketch stores integer cents, so every estimate is an observed price at any magnitude.
    """
    cents = (F.col("price") * 100).cast("bigint")
    partial_stats = (
        orders.dropna(subset=PROVINCE_COLUMNS)
        .withColumn("slice", F.spark_partition_id() % _KLL_MERGE_BUCKETS)
        .groupBy(*PROVINCE_COLUMNS, "slice")
        .agg(
            F.count("*").alias("orders"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.kll_sketch_agg_bigint(cents, _KLL_SKETCH_SIZE).alias("sketch"),
        )
    )
    province_stats = partial_stats.groupBy(*PROVINCE_COLUMNS).agg(
        F.sum("orders").alias("orders"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.kll_merge_agg_bigint("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
    )

    def estimate_percentile(p: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        return (estimate.cast("decimal(20,0)") / 100).cast(PRICE_TYPE).alias(f"p{p}")

    return province_stats.select(
        *PROVINCE_COLUMNS,
        "orders",
        "min_price",
        *map(estimate_percentile, (50, 90, 99)),
        "max_price",
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Return an HLL distinct count estimate that is independent of insertion order.

    A sketch's direct estimate depends on insertion order; a union with itself removes that dependence.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))


def _aggregate_by_province_hour(orders: DataFrame) -> DataFrame:
    hour = floor_to_interval("ts_ms", HOUR_MS).alias("hour_ms")
    return orders.groupBy(*PROVINCE_COLUMNS, hour).agg(*sales_and_orders_aggs())
