"""Combined order service that serves all four lookups from a single read of the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.functions.keys import LOCATION_COLUMNS, extract_hour_key
from tillstream.operators import lookups
from tillstream.operators.lookups import (
    DAY_SALES,
    PRODUCT_VOLUME,
    REGION_HOUR_SALES,
    SERVICE_KEY,
)
from tillstream.sources.scratch import materialize
from tillstream.sources.sinks import BatchTable, cached
from tillstream.sources.tables import stream_table
from tillstream.streaming.job import EARLIEST, TableJob
from tillstream.streaming.totals import DailyTotals, RegionHourTotals
from tillstream.streaming.volumes import ProductVolumes

_ORDER_COLUMNS = ("ts_ms", "product_name", "price", *LOCATION_COLUMNS, "received_at")


class OrderService(TableJob):
    """Maintain daily totals, hourly totals per city and product volumes, parsing each line once.

    It uses the same tables and table names as the three standalone jobs, so :meth:`look_up` also
    works on a folder written by any one of them.
    """

    layout = 2

    def __init__(self, spark: SparkSession, folder: str, zone: str = "UTC"):
        super().__init__(spark, folder, zone)
        self.days = DailyTotals(spark, folder, zone)
        self.regions = RegionHourTotals(spark, folder, zone)
        self.products = ProductVolumes(spark, folder)
        self.quarantine = self.days.quarantine

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.quarantine.classify(stream_df, *_ORDER_COLUMNS)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            self._add_orders(self.quarantine.take_rejects(batch_no, batch_df), batch_no)

    def result(self) -> DataFrame:
        """Return the daily totals."""
        return self.days.result()

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Answer requests for all services from a consistent snapshot, even while the job runs."""
        return self.look_up(requests_df, before=self.days.totals.next_batch())

    def look_up(self, requests_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return one row per requested key with its stored ``sales`` or ``orders``.

        An unknown day returns no row, an unknown city and hour returns null, and an unknown product
        returns 0.
        """
        request_keys_df = materialize(lookups.extract_service_keys(requests_df))
        stored_df = self._stored(request_keys_df, before)
        return lookups.build_service_replies(
            lookup_join(request_keys_df, stored_df, SERVICE_KEY, "left")
        )

    def _add_orders(self, orders_df: DataFrame, batch_no: int) -> None:
        self.products.store(orders_df, batch_no)
        self.regions.store(orders_df, batch_no)
        # Write daily totals last, so a batch committed there is committed in every table.
        self.days.add_orders(orders_df, batch_no)

    def _stored(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        """Read stored ``sales`` and ``orders`` for the given keys, scanning only their periods.

        All daily totals are returned, as the table is too small to benefit from filtering.
        """

        def get_store_keys(store: str, key_col: str) -> DataFrame:
            return keys_df.filter(F.col("store") == store).withColumnRenamed(
                "request_key", key_col
            )

        region_keys_df = get_store_keys(REGION_HOUR_SALES, "region_hour_key")
        region_keys_df = region_keys_df.withColumn(
            "hour_key", extract_hour_key("region_hour_key")
        )
        days_df = self.days.totals.current(before)
        regions_df = self.regions.totals.lookup(region_keys_df, before)
        products_df = self.products.volumes.lookup(
            get_store_keys(PRODUCT_VOLUME, "product_name"), before
        )
        total_cols = [F.lit(0), "sales", "orders"]
        volume_cols = ["start_ms", F.lit(None), "volume"]
        return (
            days_df.select(F.lit(DAY_SALES), "day_key", *total_cols)
            .union(
                regions_df.select(
                    F.lit(REGION_HOUR_SALES), "region_hour_key", *total_cols
                )
            )
            .union(
                products_df.select(F.lit(PRODUCT_VOLUME), "product_name", *volume_cols)
            )
            .toDF(*SERVICE_KEY, "sales", "orders")
        )


class LiveService(OrderService):
    """Maintain the service's totals and append a reply to ``replies`` for each streamed request.

    Messages and requests share one query and therefore one checkpoint. A reply includes all earlier
    micro-batches, plus orders in the same micro-batch received at or before the request time.
    If both streams arrive in time order, replies are point-in-time correct.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = "UTC"):
        super().__init__(spark, folder, zone)
        self.replies = BatchTable(
            spark,
            f"{folder}/replies",
            "request_id bigint, key_pos int, service string, request_key string, "
            "sales decimal(28,2), orders bigint",
        )

    @staticmethod
    def together(messages_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        """Union messages and requests into one stream, nesting requests in a ``request`` struct."""
        nested_requests_df = requests_df.select(F.struct("*").alias("request"))
        return messages_df.unionByName(nested_requests_df, allowMissingColumns=True)

    def drain(self, data_dir: str, name: str | None = None) -> None:
        tables = (self.source, "lookup_requests")
        stream_df = self.together(
            *(stream_table(self.spark, data_dir, table) for table in tables)
        )
        self.start(stream_df, start_at=EARLIEST, name=name).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.quarantine.classify(stream_df, *_ORDER_COLUMNS, "request")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            orders_df = self.quarantine.take_rejects(batch_no, batch_df)
            # Filter on the whole struct rather than its fields so Spark can skip cached messages.
            request_keys_df = lookups.extract_service_keys(
                batch_df.filter(F.isnotnull("request")).select("request.*")
            )
            if not self.replies.holds(batch_no) and not request_keys_df.isEmpty():
                self._reply(request_keys_df, orders_df, batch_no)
            self._add_orders(orders_df, batch_no)

    def result(self) -> DataFrame:
        """Return all replies written so far."""
        return self.replies.rows()

    def _reply(
        self, request_keys_df: DataFrame, orders_df: DataFrame, batch_no: int
    ) -> None:
        # Deduplicate and cache the keys: many requests share them, and each lookup reads them twice.
        with cached(request_keys_df.select(*SERVICE_KEY).distinct()) as keys_df:
            increments_df = lookups.explode_orders_by_service_key(
                orders_df, self.days.zone
            ).unionByName(
                self._stored(keys_df, before=batch_no), allowMissingColumns=True
            )
            as_of_totals_df = lookups.add_totals_as_of(
                request_keys_df, increments_df, SERVICE_KEY
            )
            self.replies.write(batch_no, lookups.build_service_replies(as_of_totals_df))
