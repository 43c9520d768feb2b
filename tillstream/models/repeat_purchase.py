"""Repeat purchase prediction with logistic regression.

The model is trained on a snapshot taken one horizon before the cutoff, where labels are already
known, and then scores the same features computed as of the cutoff.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.consumers import filter_known_consumers
from tillstream.functions.clock import DAY_MS, to_epoch_ms, floor_to_interval
from tillstream.sources.scratch import materialize


def predict_repeat_purchase(
    orders: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Predict the ``probability`` that each consumer known at ``cutoff`` orders within the horizon.

    ``ordered_again`` holds the actual outcome, for evaluation.
    """
    cutoff_ms = to_epoch_ms(cutoff)
    horizon_ms = horizon_days * DAY_MS
    snapshots = materialize(
        _build_snapshots(
            filter_known_consumers(orders),
            [cutoff_ms - horizon_ms, cutoff_ms],
            horizon_ms,
        )
    ).withColumn("features", _build_feature_vector())
    training = snapshots.filter(F.col("as_of_ms") < cutoff_ms).select(
        "features", F.col("ordered_again").cast("double").alias("label")
    )
    current = snapshots.filter(F.col("as_of_ms") == cutoff_ms)

    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        # Round off floating-point noise caused by the summation order of the training rows.
        probability = F.round(vector_to_array("probability")[1], 6)
        scored = model.transform(current).withColumn("probability", probability)
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = current.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        "consumer", "past_orders", "last_ts_ms", "probability", "ordered_again"
    )


def _build_snapshots(
    orders: DataFrame, cutoffs_ms: Sequence[int], horizon_ms: int
) -> DataFrame:
    """Aggregate each consumer's history as of each cutoff and flag orders in the next horizon.

    Cutoffs must be whole days apart, so daily buckets aligned to the first never span a cutoff.
    """
    daily_counts = orders.groupBy(
        "consumer", floor_to_interval(f"ts_ms - {cutoffs_ms[0]}", DAY_MS)
    ).agg(F.count("*").alias("orders"), F.max("ts_ms").alias("ts_ms"))
    ts_ms, as_of = F.col("ts_ms"), F.col("as_of_ms")
    is_past = ts_ms < as_of
    return (
        daily_counts.withColumn(
            "as_of_ms", F.explode(F.lit(list(cutoffs_ms)).cast("array<bigint>"))
        )
        .groupBy("consumer", "as_of_ms")
        .agg(
            F.sum(F.when(is_past, F.col("orders"))).alias("past_orders"),
            F.min(F.when(is_past, ts_ms)).alias("first_ts_ms"),
            F.max(F.when(is_past, ts_ms)).alias("last_ts_ms"),
            F.count_if(is_past).alias("active_days"),
            F.count_if(is_past & (ts_ms >= as_of - horizon_ms)).alias(
                "days_in_last_horizon"
            ),
            F.count_if(is_past & (ts_ms >= as_of - 2 * horizon_ms)).alias(
                "days_in_last_two"
            ),
            F.bool_or(~is_past & (ts_ms < as_of + horizon_ms)).alias("ordered_again"),
        )
        .filter(F.col("active_days") > 0)
    )


def _build_feature_vector() -> Column:
    recency_days = (F.col("as_of_ms") - F.col("last_ts_ms")) / DAY_MS
    tenure_days = (F.col("as_of_ms") - F.col("first_ts_ms")) / DAY_MS
    active_days_per_week = 7 * F.col("active_days") / (tenure_days + 7)
    features = [
        recency_days,
        active_days_per_week,
        recency_days * active_days_per_week,
        F.col("active_days"),
        F.col("days_in_last_horizon"),
        F.col("days_in_last_two"),
    ]
    return array_to_vector(F.array(*map(F.log1p, features)))
