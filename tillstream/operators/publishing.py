"""Convert checkouts and orders to keyed messages: pricing, address parsing, serialization and routing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.keys import LOCATION_COLUMNS, address_pieces, parse_key_suffix
from tillstream.functions.lines import format_order_line, get_serialization_error
from tillstream.operators.parsing import add_day_key
from tillstream.sources import files, text
from tillstream.sources.kafka import DEFAULT_TOPIC
from tillstream.sources.scratch import write_table
from tillstream.sources.sinks import BatchTable, cached
from tillstream.sources.tables import MESSAGE_SCHEMA, SCHEMAS


def price_from_catalog(checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the list ``price`` of each row's product, or null if it is not in the catalog.

    Spark broadcasts the catalog if its files are small enough, and uses a shuffle join otherwise.
    """
    priced = checkouts.join(
        catalog.select("product_name", "price"), "product_name", "left"
    )
    return priced.select(*checkouts.columns, "price")


def match_products_by_price(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the number of products matching each row's price, and the product name if unique."""
    products_by_price = catalog.groupBy("price").agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min("product_name")).alias("product_name"),
    )
    return lookup_join(orders, products_by_price, ["price"], "left").fillna(
        {"candidates": 0}
    )


def find_duplicate_checkouts(checkouts: DataFrame) -> DataFrame:
    """Return duplicates of earlier checkouts, with each group's ``first_checkout_id`` and ``copies``."""
    dedup_cols = [name for name in checkouts.columns if name != "checkout_id"]
    duplicate_groups = (
        checkouts.groupBy(*dedup_cols)
        .agg(
            F.min("checkout_id").alias("first_checkout_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return lookup_join(checkouts, duplicate_groups, dedup_cols).filter(
        "checkout_id > first_checkout_id"
    )


def split_address(df: DataFrame) -> DataFrame:
    """Split ``address`` into ``country``, ``province`` and ``city``; missing parts are null."""
    # A single-row generator keeps Catalyst from repeating the split in every filter on the parts.
    with_parts = df.withColumn("pieces", F.explode(F.array(address_pieces("address"))))
    location_cols = {
        name: F.get("pieces", position)
        for position, name in enumerate(LOCATION_COLUMNS)
    }
    return with_parts.withColumns(location_cols).drop("pieces")


def mark_served(locations: DataFrame, address_book: DataFrame) -> DataFrame:
    """Add a ``served`` flag, true if the row's location is complete and in the address book."""
    served = split_address(address_book).select(*LOCATION_COLUMNS).dropna().distinct()
    flagged = lookup_join(
        locations, served.withColumn("served", F.lit(True)), LOCATION_COLUMNS, "left"
    )
    return flagged.fillna({"served": False})


def prepare_checkouts(checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert checkouts to orders, setting a rejection ``reason`` on unpublishable rows."""
    reason = (
        F.when(F.isnull("price"), "unknown_product")
        .when(F.isnull("city"), "incomplete_address")
        .otherwise(get_serialization_error())
    )
    return split_address(price_from_catalog(checkouts, catalog)).withColumn(
        "reason", reason
    )


def filter_serializable_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders that can be serialized to the line format."""
    return orders.filter(get_serialization_error().isNull())


def build_keyed_messages(
    orders: DataFrame, *id_cols: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Build messages from serializable orders, keyed by order time so reruns are deterministic."""
    return orders.select(
        *id_cols,
        F.lit(topic).alias("topic"),
        F.col("ts_ms").cast("string").alias("msg_key"),
        format_order_line().alias("line"),
    )


def route_by_key_suffix(
    messages: DataFrame,
    partitions: int,
    key_col: str = "msg_key",
    output_col: str = "partition_no",
) -> DataFrame:
    """Add each message's topic partition, or null if its key cannot be routed.

    String keys are routed by the number after the last dot. Other key types are routed by the
    length of their string representation.
    """
    if partitions < 1:
        raise ValueError("a topic has at least one partition")
    is_string_key = dict(messages.dtypes)[key_col] == "string"
    routing_value = (
        parse_key_suffix(key_col)
        if is_string_key
        else F.length(F.col(key_col).cast("string"))
    )
    return messages.withColumn(output_col, F.pmod(routing_value, F.lit(partitions)))


def write_partitions(routed: DataFrame, output_dir: str) -> DataFrame:
    """Write messages to ``topic/partition_no=N`` or ``unrouted``, then read them all back.

    No shuffle is needed: every task writes its own rows for each partition, regardless of skew.
    """
    topic_path = f"{output_dir}/topic"
    routed.filter(F.isnotnull("partition_no")).write.partitionBy(
        "partition_no"
    ).parquet(topic_path)
    unrouted = write_table(
        routed.filter(F.isnull("partition_no")), f"{output_dir}/unrouted"
    )
    written = routed.sparkSession.read.schema(routed.schema).parquet(
        files.literal(topic_path)
    )
    return unrouted.unionByName(written)


def export_order_lines(orders: DataFrame, output_dir: str) -> DataFrame:
    """Write orders as text to ``lines``, partitioned by day, then read the lines back.

    Orders that cannot be serialized go to the ``quarantine`` table with their ``reason``.
    """
    rejected = orders.withColumn("reason", get_serialization_error()).filter(
        F.isnotnull("reason")
    )
    write_table(rejected, f"{output_dir}/quarantine")
    lines = add_day_key(filter_serializable_orders(orders)).withColumn(
        "line", format_order_line()
    )
    text.write_daily_lines(lines, f"{output_dir}/lines")
    return text.read_daily_lines(orders.sparkSession, f"{output_dir}/lines")


class _Outbox:
    """Base outbox with one batch of ``messages`` per run and a ``quarantine`` for rejected rows."""

    def __init__(
        self, spark: SparkSession, base_dir: str, message_schema: str, offered: str
    ):
        self.messages = BatchTable(spark, f"{base_dir}/outbox", message_schema)
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine", f"{offered}, reason string"
        )
        self.sent = BatchTable(spark, f"{base_dir}/sent", "messages bigint")

    def hold_back(self, batch_no: int, prepared: DataFrame) -> None:
        """Quarantine the rows that have a rejection ``reason``."""
        self.quarantine.write(batch_no, prepared.filter(F.isnotnull("reason")))

    def held_back(self) -> DataFrame:
        """Return the rows quarantined by the latest run, each with its ``reason``."""
        return self.quarantine.latest()

    def relay(self, send: Callable[[DataFrame], None]) -> None:
        """Pass unsent messages to ``send``. On failure, the next call retries them (at-least-once)."""
        start_batch = self.sent.next_batch()
        end_batch = self.messages.next_batch()
        if start_batch < end_batch:
            unsent = self.messages.read(since=start_batch, before=end_batch).drop(
                "batch_no"
            )
            send(self._for_sending(unsent))
            self.sent.write(end_batch - 1, unsent.agg(F.count("*").alias("messages")))

    def _for_sending(self, messages: DataFrame) -> DataFrame:
        return messages


class Outbox(_Outbox):
    """Outbox for checkout messages.

    If ``partitions`` is set, each message gets a ``partition_no`` derived from its key suffix.
    Otherwise routing is left to the default partitioner.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        topic: str = DEFAULT_TOPIC,
        partitions: int | None = None,
    ):
        base_schema = "checkout_id bigint, topic string, msg_key string, line string"
        partition_field = ", partition_no int" if partitions is not None else ""
        super().__init__(
            spark, base_dir, base_schema + partition_field, SCHEMAS["checkouts"]
        )
        self.topic = topic
        self.partitions = partitions

    def publish(self, checkouts: DataFrame, catalog: DataFrame) -> None:
        """Append a message for each valid checkout that is not already in the outbox.

        Invalid checkouts are quarantined and retried on the next run, since their product may
        have been added to the catalog by then.
        """
        pending = checkouts.join(self.messages.rows(), "checkout_id", "left_anti")
        with cached(prepare_checkouts(pending, catalog)) as prepared:
            self.hold_back(self.quarantine.next_batch(), prepared)
            self.add(self.messages.next_batch(), prepared)

    def add(self, batch_no: int, prepared: DataFrame) -> None:
        """Write messages for the prepared checkouts that have no rejection ``reason``."""
        orders = prepared.filter(F.isnull("reason"))
        messages = build_keyed_messages(orders, "checkout_id", topic=self.topic)
        if self.partitions is not None:
            messages = route_by_key_suffix(messages, self.partitions)
        self.messages.write(batch_no, messages)


class RoutedOutbox(_Outbox):
    """Outbox that routes messages by key suffix and assigns per-partition sequence numbers."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        partitions: int,
        topic: str = DEFAULT_TOPIC,
    ):
        base_schema = (
            "message_id bigint, topic string, partition_no int, send_no bigint"
        )
        super().__init__(
            spark,
            base_dir,
            f"{base_schema}, msg_key string, line string",
            MESSAGE_SCHEMA,
        )
        self.topic = topic
        self.partitions = partitions

    def publish(self, messages: DataFrame) -> None:
        """Append messages that are not already in the outbox, and quarantine unroutable ones.

        ``send_no`` is ordered by arrival time and id, and continues from the previous run.
        Numbering is distributed across tasks, even for a heavily skewed partition.
        """
        published = self.messages.rows()
        pending = messages.join(published, "message_id", "left_anti")
        numbered = add_running_aggregates(
            route_by_key_suffix(pending, self.partitions),
            group=["partition_no"],
            order=["received_at", "message_id"],
            combine=F.count,
            columns={"so_far": "*"},
        )
        # The sort has clustered the unroutable messages in storage, so this read skips the rest.
        unroutable = numbered.filter(F.isnull("partition_no"))
        reason = F.when(F.isnull("msg_key"), "no_key").otherwise("bad_suffix")
        self.hold_back(
            self.quarantine.next_batch(), unroutable.withColumn("reason", reason)
        )

        # Small enough to broadcast: one row per topic partition.
        published_counts = F.broadcast(
            published.groupBy("partition_no").agg(F.count("*").alias("earlier"))
        )
        queued = numbered.dropna(subset=["partition_no", "message_id"])
        queued = queued.join(published_counts, "partition_no", "left")
        send_no = F.coalesce("earlier", F.lit(0)) + F.col("so_far") - 1
        metadata_cols = {"topic": F.lit(self.topic), "send_no": send_no}
        self.messages.write(
            self.messages.next_batch(), queued.withColumns(metadata_cols)
        )

    def _for_sending(self, messages: DataFrame) -> DataFrame:
        # Ordering is only guaranteed per producer, so send each topic partition from a single task.
        return messages.repartition("partition_no").sortWithinPartitions(
            "partition_no", "send_no"
        )
