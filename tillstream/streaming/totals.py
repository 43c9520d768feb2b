"""Running sales totals, aggregated by event-time day and hour with no limit on late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.keys import LOCATION_COLUMNS
from tillstream.functions.money import sales_and_orders_aggs
from tillstream.operators import parsing, totals
from tillstream.sources.sinks import TotalsTable, cached, plus
from tillstream.streaming.ingest import Quarantine
from tillstream.streaming.job import AggregateJob, TableJob


class DailyTotals(TableJob):
    """Maintain daily sales and order counts in ``daily_totals``.

    Invalid records are written to ``quarantine``. Both measures are stored in the same row, so
    readers always see them updated together.
    """

    def __init__(self, spark: SparkSession, base_dir: str, zone: str = "UTC"):
        super().__init__(spark, base_dir, zone)
        self.zone = zone
        self.quarantine = Quarantine(spark, base_dir)
        self.totals = TotalsTable(
            spark,
            f"{base_dir}/daily_totals",
            "day_key string, sales decimal(28,2), orders bigint, first_received_at timestamp",
            keys=["day_key"],
            measures={"sales": plus, "orders": plus, "first_received_at": F.least},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.quarantine.classify(stream_df, "ts_ms", "price", "received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.add_orders(self.quarantine.take_rejects(batch_id, batch_df), batch_id)

    def add_orders(self, orders_df: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of orders by day and merge it into the running totals."""
        batch_totals_df = (
            parsing.add_day_key(orders_df, self.zone)
            .groupBy("day_key")
            .agg(
                *sales_and_orders_aggs(),
                F.min("received_at").alias("first_received_at"),
            )
        )
        self.totals.add(batch_id, batch_totals_df)

    def result(self) -> DataFrame:
        return self.totals.rows()


class DailyChangelog(AggregateJob):
    """Emit the daily totals updated by each micro-batch, for downstream replicas."""

    schema = "day_key string, sales decimal(28,2), orders bigint"
    keys = ["day_key"]

    def __init__(self, spark: SparkSession, base_dir: str, zone: str = "UTC"):
        super().__init__(spark, base_dir, zone)
        self.zone = zone

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return totals.daily_totals(parsing.parse_orders(stream_df), self.zone)

    def result(self) -> DataFrame:
        """Return the full changelog, including the ``batch_no`` that produced each row."""
        return self.totals.read()


class RegionHourTotals(TableJob):
    """Maintain sales and order counts per city and hour, along with their previous values."""

    def __init__(self, spark: SparkSession, base_dir: str, zone: str = "UTC"):
        super().__init__(spark, base_dir, zone)
        self.zone = zone
        self.totals = TotalsTable(
            spark,
            f"{base_dir}/region_hour_totals",
            "region_hour_key string, hour_key string, sales decimal(28,2), orders bigint, "
            "previous_sales decimal(28,2), previous_orders bigint",
            keys=["region_hour_key", "hour_key"],
            measures={"sales": plus, "orders": plus},
            period="hour_key",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parsing.parse_orders(stream_df).select(
            "ts_ms", "price", *LOCATION_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_id, totals.region_hour_totals(batch_df, self.zone))

    def result(self) -> DataFrame:
        return self.totals.rows().select("region_hour_key", "sales", "orders")
