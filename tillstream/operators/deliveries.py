"""Handling of a feed whose failed batches are retried, possibly with different messages.

The delivery log has one row per message delivery. The latest attempt of a batch is the committed
one, and it supersedes everything delivered by earlier attempts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.functions.money import total, sum_if
from tillstream.operators import parsing
from tillstream.sources.scratch import materialize
from tillstream.sources.sinks import BatchTable, KeyedTable


def mark_committed(deliveries: DataFrame) -> DataFrame:
    """Add a ``committed`` flag marking deliveries from the latest attempt of their batch."""
    final_attempts = deliveries.groupBy("batch_id").agg(
        F.max("attempt").alias("final_attempt")
    )
    is_committed = F.col("attempt") == F.col("final_attempt")
    joined = lookup_join(deliveries, final_attempts, ["batch_id"])
    return joined.withColumn("committed", is_committed).drop("final_attempt")


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find messages never committed (``lost``) or committed in multiple batches (``doubled``)."""
    deduplicated = deliveries.select("message_id", "batch_id", "attempt").distinct()
    message_stats = (
        mark_committed(deduplicated)
        .groupBy("message_id")
        .agg(
            F.count_if("committed").alias("committed_batches"),
            F.count("*").alias("deliveries"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    finding = F.when(F.col("committed_batches") == 0, "lost").otherwise("doubled")
    return message_stats.filter(F.col("committed_batches") != 1).select(
        "message_id", finding.alias("finding"), *message_stats.columns[1:]
    )


def compute_delivery_corrections(deliveries: DataFrame) -> DataFrame:
    """Compute deltas to city-hour totals so each lost or duplicated message counts exactly once.

    Every committed copy of such a message is retracted, and its latest delivery is added back.
    """
    affected_ids = audit_deliveries(deliveries).select("message_id")
    affected = materialize(
        lookup_join(
            mark_committed(deliveries), affected_ids, ["message_id"], "left_semi"
        ).distinct()
    )
    retractions = affected.filter("committed").select("line", F.lit(-1).alias("change"))
    additions = (
        affected.groupBy("message_id")
        .agg(F.max_by("line", F.struct("batch_id", "attempt")).alias("line"))
        .select("line", F.lit(1).alias("change"))
    )
    return (
        parsing.add_region_hour_key(
            parsing.parse_orders(retractions.unionByName(additions))
        )
        .groupBy("region_hour_key")
        .agg(total("price * change").alias("sales"), F.sum("change").alias("orders"))
        .filter("sales <> 0 OR orders <> 0")
    )


class IdempotentTotals:
    """City-hour totals where reapplying a batch replaces its previous contribution.

    A retry may omit a key entirely or arrive after newer batches, so a key's previous value is
    not enough to roll back a batch. Each attempt's contribution is therefore stored in
    ``subtotals``, from which the keys affected by a run are recomputed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.subtotals = BatchTable(
            spark,
            f"{base_dir}/subtotals",
            "batch_id bigint, attempt int, region_hour_key string, sales decimal(28,2), "
            "orders bigint",
        )
        self.totals = KeyedTable(
            spark,
            f"{base_dir}/totals",
            "region_hour_key string, sales decimal(28,2), orders bigint, last_batch_id bigint, "
            "previous_sales decimal(28,2)",
            keys=["region_hour_key"],
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Apply a segment of the delivery log. Every attempt in it must be complete."""
        run_no = self.subtotals.next_batch()
        self.subtotals.write(run_no, self._attempt_subtotals(deliveries))
        self.totals.write(run_no, self._totals_touched_since(self.totals.next_batch()))

    def result(self) -> DataFrame:
        """Return the totals for keys with at least one committed order."""
        return self.totals.rows().filter(F.col("orders") > 0)

    @staticmethod
    def _attempt_subtotals(deliveries: DataFrame) -> DataFrame:
        """Aggregate committed deliveries by batch, attempt and key.

        Non-order lines are kept under a null key so their attempt still supersedes earlier ones.
        """
        lines = parsing.classify_lines(mark_committed(deliveries).filter("committed"))
        sanitized = lines.withColumns(
            {
                name: F.when(parsing.is_accepted(), F.col(name))
                for name in ("ts_ms", "price")
            }
        )
        key = F.when(parsing.is_accepted(), F.col("region_hour_key")).alias(
            "region_hour_key"
        )
        return (
            parsing.add_region_hour_key(sanitized)
            .select("batch_id", "attempt", "message_id", key, "price")
            .distinct()
            .groupBy("batch_id", "attempt", "region_hour_key")
            .agg(total("price").alias("sales"), F.count("price").alias("orders"))
        )

    def _totals_touched_since(self, run_no: int) -> DataFrame:
        log = self.subtotals.read()
        # If two runs applied the same attempt, the later run takes precedence.
        log = mark_committed(log.withColumn("attempt", F.struct("attempt", "batch_no")))
        if run_no > 0:
            batch_ids = self.subtotals.read(since=run_no).select("batch_id").distinct()
            affected = lookup_join(
                self.subtotals.read(), batch_ids, ["batch_id"], "left_semi"
            )
            log = log.join(
                affected.select("region_hour_key"), "region_hour_key", "left_semi"
            )
        return (
            log.filter("region_hour_key IS NOT NULL")
            .groupBy("region_hour_key")
            .agg(
                sum_if("committed", "sales").alias("sales"),
                F.expr("sum(if(committed, orders, 0)) AS orders"),
                F.expr("max(batch_id) FILTER (WHERE committed) AS last_batch_id"),
                F.expr(
                    "max_by(sales, batch_id) FILTER (WHERE committed) AS last_sales"
                ),
                F.count_if("committed").alias("batches"),
            )
            .withColumn(
                "previous_sales", F.expr("if(batches > 1, sales - last_sales, NULL)")
            )
        )
