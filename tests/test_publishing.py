"""Tests for partition routing, the outbox, text exports and Kafka record conversion."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_results_equal, to_sorted_rows
from tests.samples import add_input_file, make_dataframe, to_utc_datetime
from tillstream.operators import parsing, publishing
from tillstream.operators.loading import load_lines, load_valid_batches
from tillstream.sources import kafka
from tillstream.sources.tables import read_table
from tillstream.sources.text import read_lines


def test_string_keys_are_routed_by_suffix(spark):
    expected = {
        "1647327600000": 0,
        "": 0,
        "10.0.0.7": 3,
        "a.8": 0,
        ".7": 0,
        "..7": 3,
        "a.-7": 1,
    }
    expected |= {"a.+06": 2, "a.-2147483648": 0}
    expected |= dict.fromkeys(
        ["a.b", "a.", "a.2147483648", "a. 1", "a.1\n", "a.٣", None]
    )
    keys_df = make_dataframe(spark, [(key,) for key in expected], "msg_key string")
    assert dict(to_sorted_rows(publishing.route_by_key_suffix(keys_df, 4))) == expected


def test_non_string_keys_are_routed_by_length(spark):
    keys_df = make_dataframe(spark, [(12345,), (-12,)], "msg_key bigint")
    assert dict(to_sorted_rows(publishing.route_by_key_suffix(keys_df, 4))) == {
        12345: 1,
        -12: 3,
    }


def test_write_partitions_separates_routed_and_unrouted_messages(spark, tmp_path):
    keys_df = make_dataframe(
        spark, [("a.1",), ("b.5",), ("c",), ("d.x",)], "msg_key string"
    )
    publishing.write_partitions(
        publishing.route_by_key_suffix(keys_df, 4), str(tmp_path)
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/topic/partition_no=1")) == [
        ("a.1",),
        ("b.5",),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/unrouted")) == [("d.x", None)]


def test_outbox_publishes_each_checkout_once_and_retries_failures(spark, tmp_path):
    checkouts_df = make_dataframe(
        spark,
        [
            (1, 5, "ada", "lamp", "X,P,hub"),
            (2, 5, "ada", "mat", "X,P,hub"),
            (3, 5, "ada", "lamp", "X,P"),
            (4, 5, "ada lee", "lamp", "X,P,hub"),
            (5, -1, "ada", "lamp", "X,P,hub"),
        ],
        "checkouts",
    )
    catalog_rows = [("lamp", Decimal("0.50")), ("mat", Decimal("2.00"))]
    outbox = publishing.Outbox(spark, str(tmp_path))
    sent_rows = []

    def failing_send(_):
        raise ConnectionError

    outbox.publish(
        checkouts_df, make_dataframe(spark, catalog_rows[:1], "product_catalog")
    )
    assert dict(to_sorted_rows(outbox.held_back().select("checkout_id", "reason"))) == {
        2: "unknown_product",
        3: "incomplete_address",
        4: "unsafe_character",
        5: "bad_timestamp",
    }
    with pytest.raises(ConnectionError):
        outbox.relay(failing_send)

    for _ in range(2):
        outbox.publish(
            checkouts_df, make_dataframe(spark, catalog_rows, "product_catalog")
        )
        outbox.relay(lambda df: sent_rows.extend(to_sorted_rows(df)))
    assert sent_rows == [
        (1, "test", "5", '"5" "ada" "lamp" "0.50" "X" "P" "hub"'),
        (2, "test", "5", '"5" "ada" "mat" "2.00" "X" "P" "hub"'),
    ]
    assert to_sorted_rows(outbox.messages.rows()) == sent_rows
    assert outbox.held_back().count() == 3


def test_routed_outbox_continues_sequence_numbers_across_runs(spark, tmp_path):
    arrivals = [("a.1", 5), ("b.3", 4), ("c", 9), (None, 0), ("d.x", 0), ("e.1", 0)]
    rows = [
        (n, key, None, 0, to_utc_datetime(ms))
        for n, (key, ms) in enumerate(arrivals, 1)
    ]
    outbox = publishing.RoutedOutbox(spark, str(tmp_path), partitions=2)
    sent_rows = []
    for input_rows in (rows[:5], rows):
        outbox.publish(make_dataframe(spark, input_rows, "order_messages"))
    outbox.relay(
        lambda df: sent_rows.extend(df.drop("topic", "msg_key", "line").collect())
    )
    assert [tuple(row) for row in sent_rows if row.partition_no] == [
        (2, 1, 0),
        (1, 1, 1),
        (6, 1, 2),
    ]
    assert len(sent_rows) == 4
    quarantined_df = outbox.held_back().select("message_id", "reason")
    assert to_sorted_rows(quarantined_df) == [(4, "no_key"), (5, "bad_suffix")]


def test_routed_outbox_handles_nulls_duplicate_ids_and_empty_input(spark, tmp_path):
    arrivals = [
        (1, to_utc_datetime(5)),
        (1, to_utc_datetime(5)),
        (2, None),
        (None, to_utc_datetime(6)),
        (3, to_utc_datetime(7)),
    ]
    rows = [(n, "", None, None, ts) for n, ts in arrivals] + [
        (None, None, "x", 4, to_utc_datetime(1))
    ] * 2
    outbox = publishing.RoutedOutbox(spark, str(tmp_path), partitions=2)
    for input_rows in ([], rows):
        outbox.publish(make_dataframe(spark, input_rows, "order_messages"))
    published_df = outbox.messages.rows().select("send_no", "message_id")
    assert to_sorted_rows(published_df) == [(0, 2), (1, 1), (2, 1), (4, 3)]
    quarantined_df = outbox.held_back().select(
        "message_id", "line", "batch_id", "reason"
    )
    assert to_sorted_rows(quarantined_df) == [(None, "x", 4, "no_key")] * 2


def test_routed_outbox_shuffles_once_and_avoids_rescan_for_quarantine(
    spark, tmp_path, stages_of
):
    keys = [None, "a.0", *["hot.1"] * 98]
    # The Parquet reader only skips whole pages, which hold up to 20,000 rows.
    rows = [(n, keys[n % 100], None, 0, to_utc_datetime(0)) for n in range(100_000)]
    add_input_file(tmp_path, "order_messages", rows)
    input_df = read_table(spark, str(tmp_path), "order_messages")
    outbox = publishing.RoutedOutbox(spark, f"{tmp_path}/out", partitions=2)
    stages = stages_of("publish", lambda: outbox.publish(input_df))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(rows)
    assert sum(stage.inputRecords() for stage in stages) < 4.5 * len(rows)
    hot_partition_df = (
        outbox.messages.rows()
        .filter("partition_no = 1")
        .select("send_no", "message_id")
    )
    assert to_sorted_rows(hot_partition_df) == list(
        enumerate(n for n, key, *_ in rows if key == "hot.1")
    )


def test_order_line_export_round_trips(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "order_history")
    publishing.export_order_lines(history_df, f"{tmp_path}/export")
    loaded_df = load_lines(
        read_lines(spark, f"{tmp_path}/export/lines"), f"{tmp_path}/load"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/export/quarantine")

    assert_results_equal(
        loaded_df.unionByName(quarantined_df.drop("reason")), history_df
    )
    assert spark.read.parquet(f"{tmp_path}/load/quarantine").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publishing.export_order_lines(history_df, f"{tmp_path}/export")


def test_strict_load_saves_entire_failed_batches_for_retry(
    spark, awkward_dir, tmp_path
):
    messages_df = read_table(spark, awkward_dir, "order_messages")
    passed_by_batch = dict(
        to_sorted_rows(
            load_valid_batches(messages_df, str(tmp_path)).select("batch_id", "passed")
        )
    )
    in_valid_batch = messages_df.batch_id.isin(
        [batch_id for batch_id, passed in passed_by_batch.items() if passed]
    )

    assert set(passed_by_batch.values()) == {True, False}
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/retry"), messages_df.filter(~in_valid_batch)
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/orders")
    assert_results_equal(
        loaded_df, parsing.parse_orders(messages_df.filter(in_valid_batch))
    )


def test_converts_kafka_records_to_messages(spark):
    records_df = make_dataframe(
        spark,
        [
            (b"k", "杯".encode(), 0, 7, to_utc_datetime(119_999)),
            (None, None, 1, 7, to_utc_datetime(120_000)),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    expected = [
        (7, "k", "杯", 1, to_utc_datetime(119_999)),
        (2**48 + 7, None, None, 2, to_utc_datetime(120_000)),
    ]
    assert_results_equal(
        kafka.from_records(records_df),
        make_dataframe(spark, expected, "order_messages"),
    )


def test_converts_messages_to_kafka_records(spark):
    messages_df = make_dataframe(
        spark, [("test", "till.3", "x")], "topic string, msg_key string, line string"
    )
    assert kafka.to_records(messages_df).columns == ["topic", "key", "value"]
    routed_df = kafka.to_records(publishing.route_by_key_suffix(messages_df, 2))
    assert routed_df.first().asDict() == dict(
        topic="test", key="till.3", value="x", partition=1
    )
    assert kafka.sink_options("broker:9092")["kafka.acks"] == "1"
