"""Test which orders are visible to a micro-batch's requests, and the scan and shuffle cost of replying."""

from decimal import Decimal

from tests.compare import to_sorted_rows
from tests.samples import (
    START_MS,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.functions.clock import HOUR_MS, MINUTE_MS
from tillstream.streaming.service import LiveService


def store(job, batch_no, order_messages, requests):
    batch = job.together(
        make_dataframe(job.spark, order_messages, "order_messages"),
        make_dataframe(job.spark, requests, "lookup_requests"),
    )
    job.store(job.prepare(batch), batch_no)


def test_window_counts_late_orders_until_its_last_request(spark, tmp_path):
    job = LiveService(spark, str(tmp_path))
    end_ms = START_MS + MINUTE_MS
    delays = [0, 1, 19_999, 20_000]
    order_messages = [
        messages([make_order_line(START_MS)], ms, end_ms + ms)[0] for ms in delays
    ]
    store(
        job,
        0,
        order_messages,
        [(ms, "product_volume", "lamp", to_utc_datetime(end_ms + ms)) for ms in delays],
    )
    assert to_sorted_rows(job.result().select("request_id", "orders")) == list(
        zip(delays, [1, 2, 3, 0])
    )
    assert to_sorted_rows(job.products.result().select("volume")) == [(4,)] * 3


def test_replies_with_nulls_duplicates_and_empty_batch(spark, tmp_path):
    job = LiveService(spark, str(tmp_path))
    requested_at = to_utc_datetime(START_MS + MINUTE_MS)
    # The malformed line is synthetic.
    order_messages = [
        (9, None, make_order_line(START_MS), 0, None),
        *messages([make_order_line(START_MS), None, "", "?"]) * 2,
    ]
    requests = [
        (1, "product_volume", "lamp  lamp mat", requested_at),
        *[(2, "day_sales", "20231225", requested_at)] * 2,
        (3, "region_hour_sales", "hub_P_X_2023122500 nowhere", requested_at),
        (4, "day_orders", None, requested_at),
        (5, None, "20231225", requested_at),
        (6, "day_orders", "20231225", None),
    ]
    store(job, 0, order_messages, [])
    store(job, 1, [], [])
    store(job, 2, order_messages, requests)
    assert to_sorted_rows(
        job.result().select("request_id", "key_pos", "sales", "orders")
    ) == [
        (1, 0, None, 6),
        (1, 1, None, 6),
        (1, 2, None, 0),
        *[(2, 0, Decimal(6), None)] * 2,
        (3, 0, Decimal(6), None),
        (3, 1, None, None),
    ]


def test_window_aggregation_skips_orders_too_late_for_any_request(
    spark, tmp_path, stages_of
):
    order_messages = messages(
        [make_order_line(START_MS - HOUR_MS, product=f"p{n}") for n in range(2000)]
    )

    def count_shuffled_rows(label, requests):
        job = LiveService(spark, f"{tmp_path}/{label}")
        stages = stages_of(label, lambda: store(job, 0, order_messages, requests))
        return sum(stage.shuffleWriteRecords() for stage in stages)

    request = (0, "product_volume", "p0", to_utc_datetime(START_MS))
    assert count_shuffled_rows("asked", [request]) - count_shuffled_rows(
        "unasked", []
    ) < 3 * len(order_messages)


def test_stored_totals_lookup_does_not_rescan_messages(spark, tmp_path, stages_of):
    job = LiveService(spark, str(tmp_path))
    order_messages = messages([make_order_line(START_MS)] * 20_000)
    requests = [(0, "day_orders", "20231225", to_utc_datetime(START_MS))]

    def count_bytes_read(batch_no):
        stages = stages_of(
            batch_no, lambda: store(job, batch_no, order_messages, requests)
        )
        return sum(stage.inputBytes() for stage in stages)

    bytes_with_empty_stores = count_bytes_read(0)
    assert count_bytes_read(1) < 1.2 * bytes_with_empty_stores
