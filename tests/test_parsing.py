"""Test order line parsing and time bucketing."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import to_sorted_rows
from tests.samples import (
    SAMPLE_ORDER_LINES,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.functions import clock
from tillstream.functions.lines import ORDER_FIELDS
from tillstream.operators import parsing, totals

BYTE_ORDER_MARK = chr(0xFEFF)


def classify(spark, lines):
    """Return the status of each line, followed by its parsed fields if it is accepted."""
    classified_df = parsing.classify_lines(
        make_dataframe(spark, messages(lines), "order_messages")
    )
    results = to_sorted_rows(
        classified_df.select("message_id", "status", *ORDER_FIELDS)
    )
    return [row[1:] if row[1] == "accepted" else row[1:2] for row in results]


def reference_parse_line(line):
    if not line:
        return ("skipped",)
    tokens = line.replace('"', "").split(" ")
    while tokens and not tokens[-1]:
        tokens.pop()
    if len(tokens) < 7:
        return ("too_few_fields",)
    if (
        not re.fullmatch("[+-]?[0-9]+", tokens[0])
        or not 0 <= int(tokens[0]) <= clock.MAX_TS_MS
    ):
        return ("bad_timestamp",)
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", tokens[3]
    ):
        return ("bad_price",)
    if Decimal(tokens[3]).copy_abs() >= Decimal("9999999999999999.995"):
        return ("bad_price",)
    with localcontext(prec=100):
        price = Decimal(tokens[3]).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return "accepted", int(tokens[0]), tokens[1], tokens[2], price, *tokens[4:7]


def test_classifies_malformed_lines(spark):
    # Synthetic lines, deliberately malformed.
    expected = {
        None: "skipped",
        "": "skipped",
        " ": "too_few_fields",
        '""': "too_few_fields",
        '"1""ada" "1.00" "a" "b" "c"': "too_few_fields",
        '1 ada lamp 1.00 a b ""': "too_few_fields",
        "1\tada\tlamp\t1.00\ta\tb\tc": "too_few_fields",
        "x ada lamp NaN a b c": "bad_timestamp",
        "9223372036854775807 ada lamp 1.00 a b c": "bad_timestamp",
        f"{BYTE_ORDER_MARK}1 ada lamp 1.00 a b c": "bad_timestamp",
        "1\n ada lamp 1.00 a b c": "bad_timestamp",
        '1 ada "big lamp" 1.00 a b c': "bad_price",
        "1  ada lamp 1.00 a b c": "bad_price",
        "1 ada lamp NaN a b c": "bad_price",
        "1 ada lamp １ a b c": "bad_price",
        "1 ada lamp 1.00\n a b c": "bad_price",
        '1 ada lamp 1.00 a b "New York"': "accepted",
        '1 "" lamp -1.00 a b \t': "accepted",
    }
    statuses = [result[0] for result in classify(spark, list(expected))]
    assert dict(zip(expected, statuses)) == expected


def test_prices_round_to_cents_for_any_exponent(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "+.5": "0.50",
        "5.": "5.00",
        "1.0E7": "10000000.00",
        "5e-3": "0.01",
        "0e99999999999": "0.00",
        "1e-999999999": "0.00",
        "0" * 60 + "7": "7.00",
        "0." + "0" * 60 + "7e61": "7.00",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        "1e16": None,
        "1e2147483647": None,
    }
    results = classify(spark, [make_order_line(1, price=token) for token in expected])
    prices = [str(result[4]) if result[0] == "accepted" else None for result in results]
    assert dict(zip(expected, prices)) == expected


def test_fuzzed_lines_match_reference_parser(spark):
    # Synthetic lines, each with a few characters replaced at random.
    rng = random.Random(1)
    lines = []
    for _ in range(5000):
        characters = list(
            make_order_line(
                rng.choice([0, 17, clock.MAX_TS_MS]), "a", "杯", "12.345", "xyz"
            )
        )
        for _ in range(rng.randint(0, 4)):
            characters[rng.randrange(len(characters))] = rng.choice(
                [*' "+-.eE059\n\t٣', ""]
            )
        lines.append("".join(characters))
    results = classify(spark, lines)
    assert results == [reference_parse_line(line) for line in lines]
    assert {result[0] for result in results} == {"accepted", *parsing.REJECT_REASONS}


def test_strict_parsing_skips_blank_lines_and_raises_on_malformed_lines(spark):
    def parse(lines):
        return parsing.parse_orders(
            make_dataframe(spark, messages(lines), "order_messages"), strict=True
        )

    assert parse([make_order_line(1), "", None]).count() == 1
    with pytest.raises(SparkRuntimeException, match="bad_price"):
        parse([make_order_line(1), make_order_line(1, price="free")]).count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_buckets_respect_time_zone(spark, zone):
    dst_end_ms = 1_699_164_000_000
    leap_day_ms = 1_709_164_800_000
    timestamps = [0, dst_end_ms - 1, dst_end_ms, leap_day_ms, clock.MAX_TS_MS]
    orders = make_dataframe(spark, [(ms,) for ms in timestamps], "ts_ms bigint")
    minute_keys = [
        f"{to_utc_datetime(ms).astimezone(ZoneInfo(zone)):%Y%m%d%H%M}"
        for ms in timestamps
    ]
    assert to_sorted_rows(
        parsing.add_time_buckets(orders, zone).drop("event_time")
    ) == [(ms, key[:8], key[:10], key) for ms, key in zip(timestamps, minute_keys)]


def test_rejects_sql_injection_in_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        clock.day_key("ts_ms", "UTC')) --")


def test_totals_for_sample_orders(spark):
    orders = parsing.parse_orders(
        make_dataframe(spark, messages(SAMPLE_ORDER_LINES), "order_messages")
    )
    assert to_sorted_rows(totals.daily_totals(orders)) == [
        ("20220314", Decimal("38.49"), 4),
        ("20220315", Decimal("97.60"), 4),
    ]
    assert to_sorted_rows(totals.daily_totals(orders, "Asia/Shanghai")) == [
        ("20220314", Decimal("25.99"), 3),
        ("20220315", Decimal("110.10"), 5),
    ]
    assert to_sorted_rows(
        totals.region_hour_totals(orders, "Asia/Shanghai").drop("hour_key")
    ) == [
        ("云港_东屿_岚国_2022031423", Decimal("25.00"), 2),
        ("云港_东屿_岚国_2022031500", Decimal("12.50"), 1),
        ("柳湾_北原_岚国_2022031423", Decimal("0.99"), 1),
        ("石桥_南岭_岚国_2022031515", Decimal("94.50"), 3),
        ("石桥_南岭_岚国_2022031516", Decimal("3.10"), 1),
    ]
