"""Jobs that publish checkouts and order tables as messages and files."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.keys import LOCATION_COLUMNS
from tillstream.operators import publishing
from tillstream.plans.inputs import (
    DAY_OR_UNKNOWN_SQL,
    HISTORY_ORDERS_CTE,
    KEY_SUFFIXES_CTE,
)
from tillstream.sources import kafka
from tillstream.sources.scratch import resolve_job_folder
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.job import EARLIEST
from tillstream.streaming.publishing import CheckoutFeeder, CheckoutPublisher
from tillstream.streaming.totals import DailyTotals

_LINE_SQL = """
  '"' || ts_ms || '" "' || consumer || '" "' || product_name || '" "' || price || '" "'
      || country || '" "' || province || '" "' || city || '"'"""

_WRITABLE_SQL = r"""
  ts_ms BETWEEN 0 AND 253402214399999 AND city <> ''
  AND NOT regexp_matches(consumer || product_name || country || province || city, '[ "\r\n]')"""

_PLACE_SQL = """
  string_split(address, ',')[1] AS country, string_split(address, ',')[2] AS province,
  string_split(address, ',')[3] AS city"""


def price_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each checkout's list price, returning null for products missing from the catalog."""
    checkouts = read_table(spark, data_dir, "checkouts").select(
        "checkout_id", "product_name"
    )
    return publishing.price_from_catalog(
        checkouts, read_table(spark, data_dir, "product_catalog")
    )


PRICE_FROM_CATALOG_SQL = """
SELECT checkout_id, product_name, price
FROM checkouts LEFT JOIN product_catalog USING (product_name)"""


def double_submitted_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier checkouts, with the price that each would charge again."""
    duplicates = publishing.find_duplicate_checkouts(
        read_table(spark, data_dir, "checkouts")
    )
    priced = publishing.price_from_catalog(
        duplicates, read_table(spark, data_dir, "product_catalog")
    )
    return priced.select(
        "checkout_id",
        "first_checkout_id",
        "copies",
        "consumer",
        "product_name",
        "price",
    )


DOUBLE_SUBMITTED_CHECKOUTS_SQL = """
SELECT checkout_id, min(checkout_id) OVER alike AS first_checkout_id, count(*) OVER alike AS copies,
  consumer, product_name, price
FROM checkouts LEFT JOIN product_catalog USING (product_name)
WINDOW alike AS (PARTITION BY ts_ms, consumer, product_name, address)
QUALIFY checkout_id > first_checkout_id"""


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each checkout's address into country, province and city."""
    checkouts = read_table(spark, data_dir, "checkouts")
    return publishing.split_address(checkouts).select("checkout_id", *LOCATION_COLUMNS)


SPLIT_ADDRESS_SQL = f"SELECT checkout_id, {_PLACE_SQL} FROM checkouts"


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each checkout's address into country, province and city, and flag served locations."""
    address_book = read_table(spark, data_dir, "address_book")
    return publishing.mark_served(split_address(spark, data_dir), address_book)


SPLIT_ADDRESSES_SQL = f"""
SELECT *, EXISTS (
  SELECT 1 FROM (SELECT {_PLACE_SQL} FROM address_book) b
  WHERE b.country = c.country AND b.province = c.province AND b.city = c.city) AS served
FROM ({SPLIT_ADDRESS_SQL}) c"""


def publish_checkouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Price checkouts, publish each once to an outbox, and return all outbox messages.

    A checkout with an unknown product, an incomplete address or an unserializable field is
    quarantined and retried on the next run with the same ``output_dir``.
    """
    outbox = publishing.Outbox(
        spark, resolve_job_folder(spark, output_dir), partitions=partitions
    )
    outbox.publish(
        read_table(spark, data_dir, "checkouts"),
        read_table(spark, data_dir, "product_catalog"),
    )
    return outbox.messages.rows()


PUBLISH_CHECKOUTS_SQL = f"""
SELECT checkout_id, 'test' AS topic, ts_ms::TEXT AS msg_key, {_LINE_SQL} AS line
FROM (SELECT *, {_PLACE_SQL} FROM checkouts JOIN product_catalog USING (product_name))
WHERE {_WRITABLE_SQL}"""


def publish_checkouts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish checkouts as a stream that resumes on restart, and return all outbox messages."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return CheckoutPublisher.over_table(spark, data_dir, output_dir, catalog=catalog)


PUBLISH_CHECKOUTS_STREAM_SQL = PUBLISH_CHECKOUTS_SQL


def checkout_to_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and aggregate checkouts concurrently, then reconcile the totals with all checkouts.

    The producer and consumer have separate checkpoints, so each can stop and resume independently.
    """
    folder = resolve_job_folder(spark, output_dir)
    catalog = read_table(spark, data_dir, "product_catalog")
    producer = CheckoutFeeder(spark, f"{folder}/feeder", catalog)
    consumer = DailyTotals(spark, f"{folder}/consumer")
    producer_query = producer.start(
        stream_table(spark, data_dir, producer.source), start_at=EARLIEST
    )
    with ExitStack() as stack:
        stack.callback(producer_query.stop)
        consumer_query = consumer.start(
            producer.messages(), "200 milliseconds", start_at=EARLIEST
        )
        stack.callback(consumer_query.stop)
        producer_query.awaitTermination()
        consumer_query.processAllAvailable()
    # The consumer may have polled for new lines just before the producer's last commit.
    return producer.account(consumer.catch_up(producer.messages()))


CHECKOUT_TO_TOTALS_STREAM_SQL = f"""
SELECT {DAY_OR_UNKNOWN_SQL} AS day_key, count(*) AS submitted, count(*) - count(line) AS rejected,
  count(line) AS orders, coalesce(sum(price) FILTER (line IS NOT NULL), 0) AS sales
FROM checkouts LEFT JOIN product_catalog USING (product_name)
LEFT JOIN ({PUBLISH_CHECKOUTS_SQL}) USING (checkout_id) GROUP BY ALL"""


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Kafka records for replaying the order history to the topic."""
    orders = publishing.filter_serializable_orders(
        read_table(spark, data_dir, "order_history")
    )
    return kafka.to_records(publishing.build_keyed_messages(orders))


PUBLISH_KEYED_SQL = f"""
WITH {HISTORY_ORDERS_CTE}
SELECT 'test' AS topic, ts_ms::TEXT AS key, {_LINE_SQL} AS value
FROM history_orders WHERE {_WRITABLE_SQL}"""


def export_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the order history as daily text files, and return the lines read back from them.

    Every exported line parses back to the original order. Orders that would not round-trip are
    quarantined with a rejection reason.
    """
    history = read_table(spark, data_dir, "order_history")
    return publishing.export_order_lines(history, resolve_job_folder(spark, output_dir))


EXPORT_ORDER_LINES_SQL = f"""
WITH {HISTORY_ORDERS_CTE}
SELECT day_key, {_LINE_SQL} AS line FROM history_orders WHERE {_WRITABLE_SQL}"""


def route_by_key_suffix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 4,
) -> DataFrame:
    """Write messages to one directory per key-suffix partition, and return the assignments.

    ``id_partition_no`` is the partition a message would be assigned if keyed by its numeric ID.
    """
    messages = read_table(spark, data_dir, "order_messages")
    routed = publishing.route_by_key_suffix(messages, partitions)
    written = publishing.write_partitions(routed, resolve_job_folder(spark, output_dir))
    assignments = written.select("message_id", "msg_key", "partition_no")
    return publishing.route_by_key_suffix(
        assignments, partitions, "message_id", "id_partition_no"
    )


ROUTE_BY_KEY_SUFFIX_SQL = f"""
WITH {KEY_SUFFIXES_CTE}
SELECT message_id, msg_key, (suffix % 4 + 4) % 4 AS partition_no,
  (length(message_id::TEXT) % 4)::INT AS id_partition_no
FROM key_suffixes"""


def publish_routed_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 4,
) -> DataFrame:
    """Publish each message once to its key-suffix partition, in arrival order.

    Messages with unroutable keys are quarantined. Returns all outbox messages.
    """
    outbox = publishing.RoutedOutbox(
        spark, resolve_job_folder(spark, output_dir), partitions
    )
    outbox.publish(read_table(spark, data_dir, "order_messages"))
    return outbox.messages.rows()


PUBLISH_ROUTED_MESSAGES_SQL = f"""
WITH {KEY_SUFFIXES_CTE}
SELECT message_id, 'test' AS topic, (suffix % 4 + 4) % 4 AS partition_no,
  row_number() OVER (PARTITION BY partition_no ORDER BY received_at, message_id) - 1 AS send_no,
  msg_key, line
FROM key_suffixes WHERE suffix IS NOT NULL"""
