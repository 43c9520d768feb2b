"""Batch jobs that resume from totals written to the versioned store by a previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.functions.money import total
from tillstream.operators.lookups import DAY_SALES, REGION_HOUR_SALES
from tillstream.operators.parsing import add_day_key, add_region_hour_key
from tillstream.operators.totals import compute_batch_subtotals
from tillstream.operators.versions import get_initial_state
from tillstream.sources.sinks import SEED_BATCH, KeyedTable, plus


class RegionHourStore:
    """City-hour sales, updated incrementally from source batches not yet applied to each key.

    ``stored_sales`` is a key's initial value, and ``new_orders`` counts the orders merged since.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.totals = KeyedTable(
            spark,
            f"{base_dir}/totals",
            "region_hour_key string, stored_sales decimal(28,2), new_orders bigint, "
            "sales decimal(28,2), last_batch_id bigint",
            keys=["region_hour_key"],
        )

    def seed(self, writes: DataFrame) -> None:
        """Initialize the table from the versioned store. No-op if already initialized."""
        initial_state = get_initial_state(writes, REGION_HOUR_SALES, "region_hour_key")
        columns = {
            "stored_sales": F.col("amount"),
            "new_orders": F.lit(0),
            "sales": F.col("amount"),
            "last_batch_id": F.col("batch_id"),
        }
        self.totals.write(SEED_BATCH, initial_state.withColumns(columns))

    def merge(self, orders: DataFrame) -> None:
        """Merge orders from batches after each key's ``last_batch_id``. Reruns are idempotent."""
        subtotals = compute_batch_subtotals(
            add_region_hour_key(orders), "region_hour_key"
        )
        existing = self.totals.rows().withColumnRenamed("sales", "held_sales")
        is_new = F.isnull("last_batch_id") | (
            F.col("batch_id") > F.col("last_batch_id")
        )
        updates = (
            lookup_join(subtotals, existing, ["region_hour_key"], "left")
            .filter(is_new)
            .groupBy("region_hour_key")
            .agg(
                F.max("stored_sales").alias("stored_sales"),
                plus(F.sum("orders"), F.max("new_orders")).alias("new_orders"),
                plus(total("sales"), F.max("held_sales")).alias("sales"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )
        self.totals.write(self.totals.next_batch(), updates)


class DailyStore:
    """Daily sales that can be backfilled from orders. ``stored_sales`` is a day's initial value."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.totals = KeyedTable(
            spark,
            f"{base_dir}/totals",
            "day_key string, sales decimal(28,2), history_orders bigint, topic_orders bigint, "
            "stored_sales decimal(28,2)",
            keys=["day_key"],
        )

    def seed(self, writes: DataFrame) -> None:
        """Initialize the table from the versioned store. No-op if already initialized."""
        initial_state = get_initial_state(writes, DAY_SALES, "day_key")
        columns = {
            "sales": F.col("amount"),
            "history_orders": F.lit(0),
            "topic_orders": F.lit(0),
            "stored_sales": F.col("amount"),
        }
        self.totals.write(SEED_BATCH, initial_state.withColumns(columns))

    def backfill(self, history_orders: DataFrame, topic_orders: DataFrame) -> None:
        """Recompute every day with orders in either source, and upsert the days that changed."""
        orders = history_orders.selectExpr(
            "ts_ms", "price", "false AS in_topic"
        ).unionByName(topic_orders.selectExpr("ts_ms", "price", "true AS in_topic"))
        recomputed = (
            add_day_key(orders)
            .groupBy("day_key")
            .agg(
                total("price").alias("sales"),
                F.count_if(~F.col("in_topic")).alias("history_orders"),
                F.count_if("in_topic").alias("topic_orders"),
            )
        )
        measures = F.struct("sales", "history_orders", "topic_orders")
        existing = self.totals.rows().select(
            "day_key", "stored_sales", measures.alias("held")
        )
        updates = recomputed.join(existing, "day_key", "left").filter(
            ~measures.eqNullSafe(F.col("held"))
        )
        self.totals.write(self.totals.next_batch(), updates)
