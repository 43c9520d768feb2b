"""Consumer analytics: RFM scoring and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.clock import WEEK_MS, day_key, week_start
from tillstream.functions.money import TOTAL_TYPE, sales_and_orders_aggs, total
from tillstream.sources.scratch import materialize

# Names that do not identify an individual: the empty string and the shop's shared account.
ANONYMOUS_CONSUMERS = ("", "guest")


def filter_known_consumers(orders: DataFrame) -> DataFrame:
    """Drop orders with a null or anonymous consumer."""
    return orders.filter(~F.col("consumer").isin(*ANONYMOUS_CONSUMERS))


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each consumer from 1 to ``num_buckets`` on recency, frequency and monetary value.

    Scores are based on the exact fraction of consumers with a strictly lower value, so ties get
    the same score. Ranking runs over counts of distinct values, and consumers are never sorted
    in a single task.
    """
    consumer_metrics = materialize(
        filter_known_consumers(orders)
        .groupBy("consumer")
        .agg(F.max("ts_ms").alias("last_ts_ms"), *sales_and_orders_aggs())
    )
    score_columns = {
        "last_ts_ms": "recency_score",
        "orders": "frequency_score",
        "sales": "spend_score",
    }
    value_counts = (
        consumer_metrics.select(
            *(F.col(measure).cast(TOTAL_TYPE) for measure in score_columns)
        )
        .unpivot([], list(score_columns), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("tied"))
    )
    cumulative_counts = add_running_aggregates(
        value_counts, ["measure"], ["value"], F.sum, {"position": "tied"}
    )
    lower_count = F.col("position") - F.col("tied")
    total_consumers = consumer_metrics.agg(F.count("*")).scalar()
    score = (
        F.call_function("div", lower_count * num_buckets, total_consumers).cast("int")
        + 1
    )
    score_lookup = materialize(
        cumulative_counts.select("measure", "value", score.alias("grade"))
    )

    scored = consumer_metrics
    for measure, score_column in score_columns.items():
        measure_scores = score_lookup.filter(F.col("measure") == measure).select(
            "value", "grade"
        )
        join_condition = F.col(measure).cast(TOTAL_TYPE) == F.col("value")
        scored = scored.join(
            measure_scores.toDF("value", score_column), join_condition
        ).drop("value")
    return scored.select("consumer", *score_columns, *score_columns.values())


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first order week. Weeks start on Monday."""
    weekly_sales = (
        filter_known_consumers(orders)
        .groupBy("consumer", week_start("ts_ms").alias("week_ms"))
        .agg(total("price").alias("sales"))
    )
    cohorts = (
        weekly_sales.withColumn(
            "cohort_ms", F.min("week_ms").over(Window.partitionBy("consumer"))
        )
        .groupBy("cohort_ms", "week_ms")
        .agg(F.count("*").alias("consumers"), total("sales").alias("sales"))
    )
    cohort_size = F.first("consumers").over(
        Window.partitionBy("cohort_ms").orderBy("week_ms")
    )
    return cohorts.select(
        day_key("cohort_ms").alias("cohort_week"),
        ((F.col("week_ms") - F.col("cohort_ms")) / WEEK_MS)
        .cast("int")
        .alias("week_no"),
        "consumers",
        "sales",
        cohort_size.alias("cohort_size"),
        (F.col("consumers") / cohort_size).alias("retention"),
    )
