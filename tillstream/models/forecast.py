"""Top-down forecasting of daily order counts per province.

Most provinces have too few orders to estimate their own weekly seasonality or trend. Both are
therefore fitted on shop-wide totals, and the forecast is allocated by each province's share. The
full history is used, with exponentially decaying weights that halve every ``half_life_days``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.analytics.regions import PROVINCE_COLUMNS
from tillstream.functions.clock import DAY_MS, day_key, to_epoch_ms
from tillstream.sources.scratch import materialize

HALF_LIFE_DAYS = 56

_DAYS_PER_WEEK = 7

# Zero-fill at most this many days after a day with orders. Beyond that the shop is assumed to be
# closed, so an outlier date in 1970 does not add decades of zeros.
_OPEN_DAYS = 2 * _DAYS_PER_WEEK

# Only fit a trend when the variance of the day offsets is at least that of three full weeks.
_MIN_VARIANCE = (3 * _DAYS_PER_WEEK) ** 2 / 12


def forecast_orders(
    orders: DataFrame,
    cutoff: datetime,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily orders from ``cutoff`` onward for every province with earlier orders.

    Returns ``forecast_orders`` alongside ``actual_orders`` and ``baseline_orders``, a seasonal
    naive baseline: the count on the same weekday in the last week before the cutoff.
    """
    cutoff_ms = to_epoch_ms(cutoff)
    day = F.col("day")
    daily_counts = materialize(
        orders.dropna(subset=PROVINCE_COLUMNS)
        .groupBy(
            *PROVINCE_COLUMNS,
            F.floor((F.col("ts_ms") - cutoff_ms) / DAY_MS).alias("day"),
        )
        .agg(F.count("*").alias("orders"))
    )
    daily_totals = (
        daily_counts.filter(day < 0).groupBy("day").agg(F.sum("orders").alias("orders"))
    )
    total_forecast = F.lit(
        forecast_daily_orders(
            remove_outlier_days(daily_totals, half_life_days), horizon_days
        )
    )

    def sum_orders_on_day(offset: int) -> Column:
        return F.expr(f"sum(if(day = {offset}, orders, 0))")

    weighted_orders = F.sum(
        F.when(day < 0, _decay_weight(half_life_days) * F.col("orders"))
    )
    provinces = (
        daily_counts.groupBy(*PROVINCE_COLUMNS)
        .agg(
            weighted_orders.alias("weighted"),
            F.array(*map(sum_orders_on_day, range(-_DAYS_PER_WEEK, 0))).alias(
                "last_week"
            ),
            F.array(*map(sum_orders_on_day, range(horizon_days))).alias("actual"),
        )
        .dropna(subset="weighted")
    )
    share = F.col("weighted") / (daily_totals.agg(weighted_orders).first()[0] or 1)
    return provinces.select(
        "*", F.posexplode("actual").alias("day", "actual_orders")
    ).select(
        *PROVINCE_COLUMNS,
        day_key(f"{cutoff_ms} + day * {DAY_MS}L").alias("day_key"),
        (share * F.get(total_forecast, day)).alias("forecast_orders"),
        F.get("last_week", day % _DAYS_PER_WEEK).alias("baseline_orders"),
        "actual_orders",
    )


def remove_outlier_days(
    daily_totals: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return shop-wide ``orders`` for each open ``day`` before day 0, excluding outliers.

    An outlier, such as a holiday or an outage, deviates from its weekday's weighted median by more
    than 50% plus an allowance for random noise. Adds ``weight`` and ``weekday`` columns.
    """
    open_days = F.explode(
        F.sequence("day", F.least(F.col("day") + _OPEN_DAYS, F.lit(-1)))
    )
    frequency = F.ceil(F.col("weight") * 1_000_000)
    median = F.percentile("orders", 0.5, frequency).over(Window.partitionBy("weekday"))
    return (
        daily_totals.select("day", "orders")
        .union(daily_totals.select(open_days, F.lit(0)))
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
        .withColumns(
            {
                "weight": _decay_weight(half_life_days),
                "weekday": F.pmod("day", F.lit(_DAYS_PER_WEEK)),
            }
        )
        .withColumn("median", median)
        .filter("abs(orders - median) <= median / 2 + 3 * sqrt(median + 1)")
        .drop("median")
    )


def forecast_daily_orders(history: DataFrame, horizon_days: int) -> list[float]:
    """Extrapolate outlier-free history from day 0 as each weekday's mean times a linear trend."""
    terms = {
        "n": "1",
        "x": "day",
        "xx": "day * day",
        "y": "orders",
        "xy": "day * orders",
    }
    weighted_sums = (
        F.expr(f"sum(weight * {term}) AS {name}") for name, term in terms.items()
    )
    weekday_stats = sorted(
        history.filter("weight > 0").groupBy("weekday").agg(*weighted_sums).collect()
    )
    nonzero_stats = [row for row in weekday_stats if row.y]
    if not nonzero_stats:
        return [0.0] * horizon_days
    overall_mean = sum(row.y for row in weekday_stats) / sum(
        row.n for row in weekday_stats
    )
    level = dict.fromkeys(range(_DAYS_PER_WEEK), overall_mean) | {
        row.weekday: row.y / row.n for row in weekday_stats
    }

    # Weighted least squares on each day's ratio to its weekday's level. The ratios average 1.
    total_weight = sum(row.n for row in nonzero_stats)
    mean_day = sum(row.x for row in nonzero_stats) / total_weight
    variance = sum(row.xx for row in nonzero_stats) / total_weight - mean_day**2
    covariance = (
        sum(row.xy / level[row.weekday] for row in nonzero_stats) / total_weight
        - mean_day
    )
    slope = covariance / variance if variance >= _MIN_VARIANCE else 0.0
    return [
        level[day % _DAYS_PER_WEEK] * max(1 + slope * (day - mean_day), 0)
        for day in range(horizon_days)
    ]


def _decay_weight(half_life_days: float) -> Column:
    return F.pow(2.0, F.col("day") / half_life_days)
