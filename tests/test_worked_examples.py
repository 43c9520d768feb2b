"""Small test cases with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.samples import (
    SAMPLE_ORDER_LINES,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.analytics import consumers, feed, regions
from tillstream.functions.clock import HOUR_MS
from tillstream.operators import (
    lookups,
    parsing,
    publishing,
    sellers,
    totals,
    versions,
    volumes,
)
from tillstream.operators.volumes import SlidingWindows


@pytest.fixture
def orders(spark):
    return parsing.parse_orders(
        make_dataframe(spark, messages(SAMPLE_ORDER_LINES), "order_messages")
    )


def make_lookup_request(spark, args, requested_ms=0):
    return make_dataframe(
        spark,
        [(1, "day_sales", args, to_utc_datetime(requested_ms))],
        "lookup_requests",
    )


def test_each_order_is_counted_in_three_sliding_windows(orders):
    volume_df = volumes.sliding_product_volume(orders)
    assert tuple(volume_df.agg(F.count("*"), F.sum("volume")).first()) == (16, 24)
    kite_df = volume_df.filter("product_name = 'Kite'").select(
        F.unix_millis("window_start"), "volume"
    )
    assert to_sorted_rows(kite_df) == [
        (1647273540000, 2),
        (1647273560000, 3),
        (1647273580000, 3),
        (1647273600000, 1),
    ]


def test_sliding_volume_supports_custom_windows_and_quantity_column(spark):
    sales_df = make_dataframe(
        spark,
        [(9, "lamp", 2), (10, "lamp", 5)],
        "ts_ms int, product_name string, n int",
    )
    volume_df = volumes.sliding_product_volume(
        sales_df, SlidingWindows(20, 10), quantity="n"
    )
    result_df = volume_df.select(F.unix_millis("window_end"), "volume")
    assert to_sorted_rows(result_df) == [(10, 2), (20, 7), (30, 5)]


def test_volume_lookup_uses_latest_closed_window(spark, orders):
    request_df = make_lookup_request(
        spark, "Drum 风筝线 Kite", requested_ms=1647327645000
    )
    volume_df = volumes.compute_volume_for_windows(
        orders, lookups.resolve_request_windows(request_df)
    )
    result_df = lookups.lookup_volumes(request_df, volume_df).select(
        "key_pos", "volume"
    )
    assert to_sorted_rows(result_df) == [(0, 1), (1, 2), (2, 0)]


def test_day_lookup_skips_unknown_keys_and_preserves_duplicates(spark, orders):
    request_df = make_lookup_request(spark, " 20220315  19990101 20220315")
    result_df = lookups.lookup_days(
        request_df, totals.daily_totals(orders, "Asia/Shanghai"), "orders"
    )
    assert to_sorted_rows(result_df) == [(1, 0, "20220315", 5), (1, 2, "20220315", 5)]


def test_seller_totals_include_sellers_with_zero_net_sales(spark):
    rows = [("s1", "10.10"), ("s2", "5.00"), ("s1", "0.20"), ("s2", "-5.00")]
    sales_df = make_dataframe(
        spark, [(s, Decimal(p)) for s, p in rows], "shop string, paid decimal(18,2)"
    )
    assert to_sorted_rows(sellers.seller_totals(sales_df, "shop", "paid")) == [
        ("s1", Decimal("10.30"), 2),
        ("s2", Decimal("0.00"), 2),
    ]


def test_split_address_returns_null_for_missing_parts_and_preserves_empty_parts(spark):
    expected = {
        "岚国,南岭,石桥,x": ("岚国", "南岭", "石桥"),
        "岚国,南岭": ("岚国", "南岭", None),
        "岚国,南岭,": ("岚国", "南岭", ""),
        "": ("", None, None),
        None: (None, None, None),
    }
    result_df = publishing.split_address(
        make_dataframe(spark, [(a,) for a in expected], "address string")
    )
    assert {
        address: tuple(parts) for address, *parts in to_sorted_rows(result_df)
    } == expected


def test_reconcile_sales_reports_zero_difference_only_when_stores_match(spark):
    stored_totals = [
        ("day_sales", "20240101", 7, 5),
        ("region_hour_sales", "hub_P_X_2024010100", 6, 2),
        ("region_hour_sales", "hub_P_X_2024010123", 7, 3),
        ("day_sales", "20240102", 9, 1),
        ("region_hour_sales", "hub_P_X_2024010200", 8, 1),
        ("region_hour_sales", "hub_P_X_2024010200", 9, 2),
    ]
    writes = [
        (n, *row[:3], Decimal(row[3]), to_utc_datetime(0))
        for n, row in enumerate(stored_totals)
    ]
    result_df = versions.reconcile_sales(make_dataframe(spark, writes, "stored_totals"))
    assert dict(to_sorted_rows(result_df.select("day_key", "difference"))) == {
        "20240101": 0,
        "20240102": -1,
    }


def make_received_orders(spark, *orders):
    """Build a parsed orders DataFrame from ``(ts_ms, received_ms, price)`` tuples."""
    rows = [
        messages([make_order_line(ts_ms, price=price)], 0, received_ms)[0]
        for ts_ms, received_ms, price in orders
    ]
    return parsing.parse_orders(make_dataframe(spark, rows, "order_messages"))


def test_as_of_lookup_includes_orders_received_at_or_before_request_time(spark):
    prices = {
        1: 1,
        60_000: 2,
        70_000: 4,
        75_000: 8,
        80_000: 16,
        80_001: 32,
        119_999: 64,
    }
    orders = make_received_orders(
        spark, *((0, received_ms, price) for received_ms, price in prices.items())
    )
    expected = {
        0: None,
        59_999: 1,
        70_000: 7,
        74_999: 7,
        75_000: 15,
        80_000: 31,
        120_000: 127,
    }
    requests = [
        (requested_ms, "day_sales", "19700101", to_utc_datetime(requested_ms))
        for requested_ms in expected
    ]
    result_df = lookups.lookup_days_as_of(
        make_dataframe(spark, requests, "lookup_requests"), orders
    )
    assert (
        to_sorted_rows(result_df.select("request_id", "sales"))
        == list(expected.items())[1:]
    )


def test_writes_with_same_timestamp_do_not_mark_each_other_stale(spark):
    write_log = [(5, 1, 10), (4, 2, 10), (5, 1, 20), (5, 3, 20), (3, 4, 20), (4, 5, 30)]
    writes = [
        (
            write_id,
            "day_sales",
            "k",
            batch_id,
            Decimal(amount),
            to_utc_datetime(written_ms),
        )
        for write_id, (batch_id, amount, written_ms) in enumerate(write_log)
    ]
    audit_df = versions.audit_writes(
        make_dataframe(spark, writes, "stored_totals")
    ).drop(*versions.KEY)
    assert to_sorted_rows(audit_df) == [
        (3, 5, True, 1, False, None),
        (4, 3, False, None, True, 5),
        (5, 4, True, 2, True, 5),
    ]


def test_delay_percentiles_use_nearest_rank(spark):
    delays = [-1, 5, 5, 60_000, 60_001, 90_000]
    result_df = feed.compute_arrival_delay_percentiles(
        make_received_orders(spark, *((10, 10 + ms, 1) for ms in delays))
    )
    assert to_sorted_rows(result_df) == [
        ("1970010100", 6, 1, 2, 5, 90_000, 90_000, 90_000)
    ]


def test_tied_metrics_get_equal_rfm_scores(spark):
    rows = [
        (1, "a", 9),
        (2, "b", 9),
        (2, "c", 1),
        (3, "d", 1),
        (4, "d", -5),
        (9, "guest", 99),
    ]
    schema = "ts_ms bigint, consumer string, price decimal(18,2)"
    scores_df = consumers.compute_rfm_scores(make_dataframe(spark, rows, schema))
    assert to_sorted_rows(scores_df.drop("last_ts_ms", "orders", "sales")) == [
        ("a", 1, 1, 3),
        ("b", 2, 1, 3),
        ("c", 2, 1, 2),
        ("d", 4, 4, 1),
    ]


def test_tied_sellers_share_a_rank_and_leave_a_gap(spark):
    rows = [("a", 6), ("b", 2), ("c", 2), ("d", -2)]
    ranked_df = sellers.rank_sellers(
        make_dataframe(spark, rows, "seller string, total_price decimal(18,2)")
    )
    assert to_sorted_rows(ranked_df) == [
        ("a", 6, 1, 6, 0.75, 0.75),
        ("b", 2, 2, 10, 0.25, 1.25),
        ("c", 2, 2, 10, 0.25, 1.25),
        ("d", -2, 4, 8, -0.25, 1.0),
    ]


def test_hourly_series_zero_fills_gaps_and_rolling_sum_includes_orders_before_range(
    spark,
):
    orders = make_received_orders(
        spark, (HOUR_MS - 1, 0, 1), (HOUR_MS, 0, 2), (25 * HOUR_MS, 0, 4)
    )
    provinces = make_dataframe(spark, [("X", "P")], "country string, province string")
    time_range = make_dataframe(
        spark, [(24 * HOUR_MS - 1, 25 * HOUR_MS)], "first_ms bigint, last_ms bigint"
    )
    assert to_sorted_rows(
        regions.build_hourly_series(orders, provinces, time_range).drop(
            "country", "province"
        )
    ) == [
        ("1970010123", 0, 0, 3),
        ("1970010200", 0, 0, 2),
        ("1970010201", 4, 1, 4),
    ]
