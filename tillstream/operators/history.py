"""The typed order history table, loaded incrementally from the topic."""

from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import day_key_or_unknown
from tillstream.functions.lines import ORDER_FIELDS
from tillstream.operators import parsing
from tillstream.sources import files
from tillstream.sources.scratch import materialize
from tillstream.sources.sinks import SEED_BATCH, KeyedTable
from tillstream.sources.tables import ORDER_SCHEMA

_COLUMNS = ["day_key", "message_id", *ORDER_FIELDS]
_SCHEMA = f"day_key string, message_id bigint, {ORDER_SCHEMA}"


class OrderHistory:
    """Orders partitioned by UTC day, with one directory of well-sized files per partition.

    A run rewrites only the partitions that receive new orders. Its output becomes visible once the
    ``days`` manifest table points to it, so an interrupted run leaves the history unchanged.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/history"
        self.days = KeyedTable(
            spark, f"{base_dir}/days", "day_key string, run string", ["day_key"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{base_dir}/quarantine",
            "message_id bigint, batch_id bigint, line string, token_count int, reason string",
            keys=["message_id"],
            period="batch_id",
        )

    def seed(self, orders: DataFrame) -> None:
        """Initialize the history from a typed order table. No-op if already initialized."""
        if not self.days.holds(SEED_BATCH):
            columns = {
                "day_key": day_key_or_unknown("ts_ms"),
                "message_id": F.expr("bigint(NULL)"),
            }
            self._replace_days(SEED_BATCH, orders.withColumns(columns))

    def fold(self, messages: DataFrame) -> None:
        """Insert orders from messages not yet in the history, and quarantine rejected lines."""
        line = F.when(parsing.is_rejected(), F.col("line"))
        day_key = F.when(parsing.is_accepted(), F.col("day_key"))
        classified = parsing.add_day_key(parsing.classify_lines(messages))
        incoming, incoming_days = _materialize_with_day_keys(
            classified.withColumns({"line": line, "day_key": day_key})
        )
        rejected = parsing.get_rejected_lines(incoming, "message_id", "batch_id")
        self.quarantine.insert_new(self.quarantine.next_batch(), rejected.distinct())

        orders = incoming.filter(parsing.is_accepted()).select(*_COLUMNS)
        existing_ids = (
            self.rows(self._day_keys(incoming_days)).select("message_id").dropna()
        )
        new_orders, new_days = _materialize_with_day_keys(
            orders.join(existing_ids, "message_id", "left_anti").distinct()
        )
        if new_days:
            existing_orders = self.rows(self._day_keys(new_days))
            self._replace_days(
                self.days.next_batch(), existing_orders.unionByName(new_orders)
            )

    def rows(self, day_keys: DataFrame | None = None) -> DataFrame:
        """Return all orders, or only those matching the ``day_key`` column of ``day_keys``."""
        days = self.days.rows() if day_keys is None else self.days.lookup(day_keys)
        # Safe to collect: one row per day is no larger than Spark's own directory listing.
        return self._read(
            f"{self.path}/{day.run}/day={day.day_key}" for day in days.collect()
        )

    def _read(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA)
        return reader.parquet(*map(files.literal, paths), recursiveFileLookup=True)

    def _day_keys(self, days: Iterable[str]) -> DataFrame:
        table = pa.table({"day_key": pa.array(days, pa.string())})
        return self.spark.createDataFrame(table).coalesce(1)

    def _replace_days(self, run_no: int, orders: DataFrame) -> None:
        run_dir = f"run_{run_no}_{uuid4().hex}"
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        by_day = orders.select(*_COLUMNS, F.col("day_key").alias("day")).hint(
            "rebalance", "day"
        )
        by_day.write.partitionBy("day").parquet(f"{self.path}/{run_dir}")
        names = files.child_names(self.spark, f"{self.path}/{run_dir}")
        written_days = [
            name.removeprefix("day=") for name in names if name.startswith("day=")
        ]
        self.days.write(
            run_no, self._day_keys(written_days).withColumn("run", F.lit(run_dir))
        )


def _materialize_with_day_keys(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and collect its distinct day keys in the same pass to avoid a rescan."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.collect_set("day_key").alias("days"))
    )
    return materialized, list(observation.get["days"])
