"""Sliding-window product volumes, and the leaderboard and surge alerts derived from them.

Windows accept arbitrarily late orders, so volumes are stored in a table instead of executor state.
Each micro-batch upserts its counts without reading existing data, even for late orders. Readers
filter by window, so only the files containing those windows are scanned.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE_MS, to_epoch_ms
from tillstream.functions.lines import ORDER_FIELDS
from tillstream.operators import parsing, volumes
from tillstream.operators.volumes import LAST_MINUTE, SlidingWindows
from tillstream.sources.sinks import BatchTable, MergeOnReadTable, cached
from tillstream.sources.tables import ORDER_SCHEMA
from tillstream.streaming.job import AggregateJob, TableJob


class ProductVolumes(TableJob):
    """Maintain each product's volume per sliding window in the ``volumes`` table."""

    layout = 2

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        windows: SlidingWindows = LAST_MINUTE,
        *job_params: object,
    ):
        super().__init__(
            spark, base_dir, windows.length_ms, windows.slide_ms, *job_params
        )
        self.windows = windows
        self.volumes = MergeOnReadTable(
            spark,
            f"{base_dir}/volumes",
            "start_ms bigint, product_name string, volume bigint",
            keys=["start_ms", "product_name"],
            measures={"volume": F.sum},
            period="start_ms",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parsing.parse_orders(stream_df).select("ts_ms", "product_name")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._add(batch_id, volumes.sliding_product_volume(batch_df, self.windows))

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return volumes, optionally limited to windows starting at or after ``since``."""
        return self._stored(since)

    def _add(self, batch_id: int, volumes_df: DataFrame) -> None:
        self.volumes.write(
            batch_id, volumes_df.withColumn("start_ms", F.unix_millis("window_start"))
        )

    def _stored(self, since: datetime | None, earlier_ms: int = 0) -> DataFrame:
        volumes_df = self.volumes.rows()
        if since:
            volumes_df = volumes_df.filter(
                F.col("start_ms") >= to_epoch_ms(since) - earlier_ms
            )
        return volumes.with_window_bounds(volumes_df, self.windows)


class OnTimeVolumes(ProductVolumes):
    """Finalize volumes ``grace_ms`` after a window ends and route later arrivals to ``late``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        windows: SlidingWindows = LAST_MINUTE,
        grace_ms: int = MINUTE_MS,
    ):
        super().__init__(spark, base_dir, windows, grace_ms)
        self.grace_ms = grace_ms
        self.late = BatchTable(
            spark,
            f"{base_dir}/late",
            f"message_id bigint, {ORDER_SCHEMA}, received_at timestamp, missed_windows int",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parsing.parse_orders(stream_df).select(
            "message_id", *ORDER_FIELDS, "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.late.write(
                batch_id,
                volumes.find_late_orders(batch_df, self.windows, self.grace_ms),
            )
            self._add(
                batch_id,
                volumes.compute_on_time_product_volume(
                    batch_df, self.windows, self.grace_ms
                ),
            )


class FinalVolumes(OnTimeVolumes):
    """Mark on-time volumes ``is_final`` once the watermark reaches the end of their grace period.

    The watermark tracks arrival time rather than event time, so a future-dated order cannot close
    windows early. Every order is counted in the volumes or written to ``late``, regardless of
    delivery order.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        windows: SlidingWindows = LAST_MINUTE,
        grace_ms: int = MINUTE_MS,
    ):
        super().__init__(spark, base_dir, windows, grace_ms)
        self.progress = BatchTable(
            spark, f"{base_dir}/progress", "received_at timestamp"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().store(batch_df, batch_id)
            arrival_times_df = batch_df.select("received_at").union(
                self.progress.latest()
            )
            self.progress.write(
                batch_id,
                arrival_times_df.agg(F.max("received_at").alias("received_at")),
            )

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return final and open windows, optionally only those starting at or after ``since``."""
        watermark_ms = (
            self.progress.latest().agg(F.unix_millis(F.max("received_at"))).first()[0]
        )
        is_final = F.unix_millis("window_end") + self.grace_ms <= F.lit(watermark_ms)
        return self._stored(since).withColumn(
            "is_final", F.coalesce(is_final, F.lit(False))
        )


class Leaderboard(ProductVolumes):
    """Rank the best-selling products in each window.

    Rankings are computed at read time, so late orders trigger no re-ranking on write, and products
    that drop out of the top N leave no stale rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        windows: SlidingWindows = LAST_MINUTE,
        places: int = 3,
    ):
        super().__init__(spark, base_dir, windows)
        self.places = places

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return top products, optionally limited to windows starting at or after ``since``."""
        return volumes.get_top_products_per_window(self._stored(since), self.places)


class SurgeAlerts(ProductVolumes):
    """Alert when a volume is at least ``min_volume`` and ``surge_factor`` times the prior window's.

    Alerts are derived from volumes at read time, so late orders can trigger or retract them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        windows: SlidingWindows = LAST_MINUTE,
        min_volume: int = 5,
        surge_factor: int = 3,
    ):
        super().__init__(spark, base_dir, windows)
        self.min_volume = min_volume
        self.factor = surge_factor

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return alerts, optionally limited to windows starting at or after ``since``."""
        volumes_df = self._stored(since, earlier_ms=self.windows.length_ms)
        alerts_df = volumes.detect_surges(
            volumes_df, self.windows, self.min_volume, self.factor
        )
        return (
            alerts_df.filter(F.unix_millis("window_start") >= to_epoch_ms(since))
            if since
            else alerts_df
        )


class BestSellers(AggregateJob):
    """Track products that account for at least ``min_share`` of a UTC day's orders.

    Each day's state is one fixed-size frequent-items sketch, regardless of product cardinality.
    Its error is below ``0.1 * min_share`` and the reporting threshold is ``0.75 * min_share``, so
    products at or above ``min_share`` are always reported and those below half of it never are.
    """

    schema = "day_key string, day_orders bigint, top array<struct<item: string, count: bigint>>"
    keys = ["day_key"]

    def __init__(self, spark: SparkSession, base_dir: str, min_share: float = 0.01):
        super().__init__(spark, base_dir, min_share)
        self.share = min_share

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        k = math.ceil(2 / self.share)
        max_items_tracked = math.ceil(40 / self.share)
        top_k = F.call_function(
            "approx_top_k", F.col("product_name"), F.lit(k), F.lit(max_items_tracked)
        )
        orders_df = parsing.add_day_key(parsing.parse_orders(stream_df))
        return orders_df.groupBy("day_key").agg(
            F.count("*").alias("day_orders"), top_k.alias("top")
        )

    def result(self) -> DataFrame:
        top_products = F.inline("top").alias("product_name", "estimated_volume")
        return (
            self.totals.rows()
            .select("day_key", top_products, "day_orders")
            .filter(
                F.col("estimated_volume") >= 0.75 * self.share * F.col("day_orders")
            )
        )
